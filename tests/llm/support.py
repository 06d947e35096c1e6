"""Test helpers and small corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import joins
from cohortkit.sources.tables import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id label node component fingerprint mask value rank hash row stream stays vector copies rule host".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate text from random syllables, with four sentences per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa ve dor il an po ri".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, words, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS ",
    "\n\nsame line\nsame line\nsame line\r\n \n \n",
    "ÉCOLE école nbsp   　wide \x1f\x00 \x85 日本語のテキスト 🙂🙂 é",
    "it's  '   s they'll <|endoftext|> 12345 #$%&*|<>" + " " * 77 + "end",
    "a" * 5_001,
    "again " * 300,
    prose(0, 200_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 2,
) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def evaluate_column(
    spark: SparkSession, texts: Iterable[str | None], column: Column
) -> list:
    """Evaluate `column` for each text and return the results in input order."""
    result_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", column.alias("result")
    )
    return result_df.toArrow().sort_by("doc_id")["result"].to_pylist()


def force_skew_join(monkeypatch: pytest.MonkeyPatch, broadcast_bytes: int = 0) -> None:
    """Force a shuffle join for tables above `broadcast_bytes` and lower the hot key threshold to 20 rows."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
