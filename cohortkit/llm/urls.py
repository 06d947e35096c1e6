"""URL parsing and normalization, and extraction of page aliases (canonical links and meta-refresh redirects)."""

from __future__ import annotations

import re
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import Batches, map_batches

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Comments and scripts are matched but not captured, so tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_REFRESH = re.compile(r"\s*[\d.]+\s*[;,]\s*(?:url\s*=)?(.*)", re.IGNORECASE | re.DOTALL)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return F.translate(_extract_url_part(url, r"://([^/?#]*)"), _UPPER, _UPPER.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def normalize_url(url: Column | str) -> Column:
    """Strip the scheme and fragment, which do not affect page identity. Return null if the URL has no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.lit("://"),
        F.nullif(extract_host(url), F.lit("")),
        path,
        _extract_url_part(url, r"://[^?#]*([^#]*)"),
    )


def extract_aliases(df: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Extract the `source` and `target` URL of every canonical link and meta-refresh redirect in the pages.

    Relative targets are resolved against the page URL. Tags are filtered in the JVM, so only candidates reach Python.
    """
    tags_df = df.select(
        F.col(url).alias("source"),
        F.explode(F.regexp_extract_all(html, F.lit(_TAGS))).alias("tag"),
    )
    candidates_df = tags_df.where(
        F.col("source").isNotNull() & F.col("tag").rlike("(?i)canonical|refresh")
    )
    return map_batches(
        candidates_df, _resolve_aliases, "source string, target string"
    ).dropna()


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _resolve_aliases(batches: Batches) -> Batches:
    for batch in batches:
        targets = map(
            _resolve_target_url, batch["source"].to_pylist(), batch["tag"].to_pylist()
        )
        yield pa.record_batch(
            {
                "source": batch["source"],
                "target": pa.array(targets, batch["source"].type),
            }
        )


def _resolve_target_url(page: str, tag: str) -> str | None:
    attributes = {
        name.lower(): unescape("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(tag))
    }
    target = ""
    if (
        "link" in attributes
        and "canonical" in attributes.get("rel", "").lower().split()
    ):
        target = attributes.get("href", "").strip()
    elif attributes.get("http-equiv", "").lower() == "refresh":
        refresh_match = _REFRESH.match(attributes.get("content", ""))
        target = refresh_match[1].strip().strip("'\"") if refresh_match else ""
    try:
        return urljoin(page, target) if target else None
    except ValueError:
        return None
