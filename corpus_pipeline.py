"""Filter raw documents by toxicity and language, deduplicate them and pack them into training sequences.

Every stage takes (spark, docs, sf_dir). Filter stages return the retained rows of `docs` with all their
columns. Their models are fitted on the tables in the data directory `sf_dir`.

Stages never truncate text and read only `doc_id` and `text`, so other columns may be null or have any name.
Null ids and duplicate rows are treated like any other row. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.cluster import ScratchTable
from cohortkit.llm.language import UNDETERMINED, LanguageModel
from cohortkit.llm.packing import pack_documents
from cohortkit.llm.queries import BYTE_PAIR_FILE
from cohortkit.llm.simhash import drop_near_duplicates
from cohortkit.llm.toxicity import ToxicityModel
from cohortkit.llm.word_cache import resolve_tokenizer_path
from cohortkit.sources.tables import read_table

# Low enough to keep a text that quotes another language for half of its length.
MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Ties and null or empty texts are kept."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.where(~model.assess("text")["toxic"])


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the model cannot identify.

    This covers texts with no letters, including null and empty ones, and texts scoring below MIN_LANGUAGE_SCORE.
    """
    prediction = LanguageModel.fit(read_table(spark, sf_dir, "documents")).identify(
        "text"
    )
    return docs.where(
        (prediction["language"] != UNDETERMINED)
        & (prediction["score"] >= MIN_LANGUAGE_SCORE)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows collapse to one. Null and empty texts form one group. A null id is kept only if its group
    has no non-null id.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each chunk with its token ids, checksum and position.

    Null or empty text yields only the end token. Best-fit ties between sequences are broken in FIFO order.
    """
    return pack_documents(docs, resolve_tokenizer_path(BYTE_PAIR_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable.write(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
