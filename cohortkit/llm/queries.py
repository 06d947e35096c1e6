"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.cluster import spread
from cohortkit.llm import sentence_pieces
from cohortkit.llm.embedding_dedup import near_duplicate_vectors
from cohortkit.llm.language import LanguageModel
from cohortkit.llm.licenses import license_notices
from cohortkit.llm.packing import pack_documents
from cohortkit.llm.quality import QualityModel
from cohortkit.llm.sharding import SHARD, ShardDirectory
from cohortkit.llm.simhash import near_duplicate_groups
from cohortkit.llm.toxicity import ToxicityModel
from cohortkit.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    create_rule_table,
)
from cohortkit.llm.urls import extract_aliases
from cohortkit.llm.word_cache import resolve_tokenizer_path
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.sources.tables import read_table

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(spread(_read_documents(spark, data_dir)))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, line labels, and quality filter result."""
    docs = _read_documents(spark, data_dir)
    model = QualityModel.fit(docs, read_table(spark, data_dir, "labels"))
    return (
        spread(docs)
        .select("doc_id", model.assess("text").alias("quality"))
        .select("doc_id", "quality.*")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules and aliases of blocked URLs."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, create_rule_table(spark, URL_RULES), extract_aliases(pages)
    )


def hash_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to shards of bounded size and return each document's shard assignment."""
    docs = _read_documents(spark, data_dir)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    directory = ShardDirectory.build(docs, "doc_id", size)
    stored = directory.write(docs, output).select(
        "doc_id", size.alias("n_bytes"), SHARD
    )
    shards = broadcast_if_small(directory.shards).withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    return stored.join(shards, SHARD).select("doc_id", "n_bytes", *shards.columns)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir),
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoding = sentence_pieces.encode_verified(
        "text", resolve_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    )
    encoded = spread(_read_documents(spark, data_dir)).select(
        "doc_id", encoding.alias("found")
    )
    return encoded.select("doc_id", F.size("found.ids").alias("n_tokens"), "found.*")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    prediction = LanguageModel.fit(docs.where(~held_out)).identify("text")
    predicted = spread(docs).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predicted.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all of its license notices with their spans."""
    scanned = spread(_read_documents(spark, data_dir)).select(
        "doc_id", license_notices("text").alias("notices")
    )
    best_match_cols = [
        F.get("notices", 0)[name].alias(name)
        for name in ("license", "category", "coverage")
    ]
    return scanned.select("doc_id", *best_match_cols, "notices")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity, its grade, and whether it is toxic."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs, read_table(spark, data_dir, "labels"))
    return (
        spread(docs)
        .select("doc_id", model.assess("text").alias("toxicity"))
        .select("doc_id", "toxicity.*")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
