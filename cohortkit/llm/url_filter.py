"""URL filtering with allow and block rules. Blocks propagate to the aliases of a blocked page."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components, with_roots
from cohortkit.llm.urls import normalize_url, extract_host, extract_path
from cohortkit.operators.joins import LookupTable
from cohortkit.sources.tables import create_small_df

ALLOW = "allow"
BLOCK = "block"


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` (lowercase) or any of its subdomains whose path starts with `path`."""

    action: str
    host: str
    path: str = ""


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a small rule set. Read large blocklists from files into the same schema instead."""
    return create_small_df(spark, rules, "action string, host string, path string")


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    aliases_df: DataFrame,
    id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return each page's id, `host`, `path`, `rule`, `verdict` and `blocked_alias`.

    The longest matching rule applies, with ties going to allow. A page with no matching rule is blocked if
    `aliases_df` (undirected edges between `source` and `target` URLs) transitively links it to a URL blocked by a
    rule, whether or not that URL was crawled. `blocked_alias` is then the first such URL in sort order. Blocks
    therefore propagate but never override an explicit allow.

    A URL that is null or lacks `://` has an empty host and path and no aliases, and is allowed. Duplicate rows are
    preserved. Other columns are ignored, as are rules and aliases containing nulls. Any input may be empty.
    """
    index = _RuleIndex(rules_df)
    matches_df = index.with_rule(
        pages_df.select(F.col(id).alias("id"), F.col(url).alias("url"))
    )
    joined_df = _blocked_addresses(aliases_df, index).attach(
        matches_df.withColumn("node", normalize_url("url"))
    )
    inherited_block = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    return joined_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        F.col("id").alias(id),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        F.col("rule.name").alias("rule"),
        F.when(F.coalesce("rule.allows", inherited_block.isNull()), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        inherited_block.alias("blocked_alias"),
    )


class _RuleIndex:
    """Matches URLs to rules with equi-joins, to avoid comparing a URL against every rule for a popular host.

    Each host suffix is joined to the path lengths it has rules for, then path prefixes of those lengths are looked up.
    """

    def __init__(self, rules_df: DataFrame) -> None:
        deduped_df = (
            _prepare_rules(rules_df)
            .groupBy("suffix", "cut", "place")
            .agg(F.max("rule").alias("rule"))
        )
        self._rules = LookupTable.write(deduped_df, "place")
        prefix_lengths_df = self._rules.rows.groupBy("suffix").agg(
            F.collect_set("cut").alias("cuts")
        )
        self._cuts = LookupTable.write(prefix_lengths_df, "suffix")
        self._depth = self._cuts.rows.agg(F.max(_label_count("suffix"))).first()[0] or 1

    def with_rule(self, df: DataFrame) -> DataFrame:
        """Return distinct rows with the best matching `rule` for their `url` and their row count in `copies`."""
        parsed_df = df.withColumns(
            {"host": extract_host("url"), "path": extract_path("url")}
        )
        label_counts = F.sequence(
            F.lit(0), F.least(_label_count("host"), F.lit(self._depth))
        )
        # The zero-label suffix matches no rule, so it yields exactly one row per input row for counting duplicates.
        suffix = F.when(
            F.col("labels") > 0, F.expr("substring_index(host, '.', -labels)")
        )
        suffixes_df = self._cuts.attach(
            parsed_df.withColumn("labels", F.explode(label_counts)).withColumn(
                "suffix", suffix
            )
        )
        prefixes_df = suffixes_df.withColumn(
            "cut", F.explode_outer(F.filter("cuts", lambda n: n <= F.length("path")))
        )
        keyed_df = prefixes_df.select(
            *df.columns, "labels", _rule_join_key("suffix", F.left("path", "cut"))
        )
        row_count = F.count_if(F.col("labels") == 0).alias("copies")
        return (
            self._rules.attach(keyed_df)
            .groupBy(*df.columns)
            .agg(F.max("rule").alias("rule"), row_count)
        )


def _prepare_rules(rules_df: DataFrame) -> DataFrame:
    """Return each rule's host `suffix`, path length `cut`, join key `place`, and a `rule` that sorts by precedence."""
    name = F.concat("host", "path")
    action = F.col("action")
    invalid_action_error = F.raise_error(
        F.concat(F.lit(f"A URL rule must {ALLOW} or {BLOCK}, not "), action)
    )
    allows = F.when(action.isin(ALLOW, BLOCK), action == ALLOW).otherwise(
        invalid_action_error
    )
    rule = F.struct(
        F.length(name).alias("length"), allows.alias("allows"), name.alias("name")
    ).alias("rule")
    non_null_df = rules_df.dropna(subset=list(UrlRule._fields))
    return non_null_df.select(
        F.col("host").alias("suffix"),
        F.length("path").alias("cut"),
        _rule_join_key("host", "path"),
        rule,
    )


def _rule_join_key(host: str, path: Column | str) -> Column:
    """Combine host and path into one join key. The `#` separator cannot occur in a URL's host or path."""
    return F.concat(host, F.lit("#"), path).alias("place")


def _label_count(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def _blocked_addresses(aliases_df: DataFrame, index: _RuleIndex) -> LookupTable:
    """Map each alias graph `node` to the first blocked URL in its component, omitting components without one."""
    components_df = connected_components(
        aliases_df.select(normalize_url("source"), normalize_url("target")).toDF(
            "source", "target"
        )
    )
    nodes_df = with_roots(components_df)
    matches_df = index.with_rule(nodes_df.withColumnRenamed("node", "url"))
    first_blocked = F.regexp_replace(F.min("url"), "^://", "").alias("blocked_alias")
    blocked = LookupTable.write(
        matches_df.where("NOT rule.allows").groupBy("component").agg(first_blocked),
        "component",
    )
    return LookupTable.write(
        blocked.attach(nodes_df, "inner").drop("component"), "node"
    )
