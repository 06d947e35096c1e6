"""Document-level toxicity scoring: ordinal regression predicts a severity grade from word and stem features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import Batches, map_batches, to_list_array
from cohortkit.cluster import ScratchTable
from cohortkit.llm.ordinal import OrdinalModel, SparseRows
from cohortkit.llm.samples import stratified_sample
from cohortkit.llm.terms import Terms
from cohortkit.llm.texts import slice_by_bytes, to_struct_array, apply_text_udf

# Feature selection threshold: the minimum z-score of a term's frequency in toxic texts relative to chance.
MIN_ASSOCIATION = 2.5


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training settings. The model is fitted on at most `max_rows` labelled texts and `max_terms` terms.

    With binary (0/1) labels, a first fit ranks the positive examples, which are then binned into `flag_grades`
    equal-frequency severity grades for a second fit. Graded labels are used as is.
    """

    max_rows: int = 8_000
    max_terms: int = 4_096
    flag_grades: int = 3
    penalty: float = 0.1
    steps: int = 250
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    terms: pa.StringArray
    grades: np.ndarray
    regression: OrdinalModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        labels_df: DataFrame,
        id: str = "doc_id",
        text: str = "text",
        grade: str = "toxic",
        training: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    ) -> ToxicityModel:
        """Fit on documents joined to `labels_df` by id. Grade 0 is non-toxic, and higher integers are more severe.

        Rows with nulls, negative grades, duplicate rows and other columns are ignored. With no labelled text, the
        model always predicts non-toxic. With only one distinct grade, it always predicts that grade.
        """
        grades_df = (
            labels_df.select(id, F.col(grade).cast("int"))
            .toDF("id", "label")
            .where("label >= 0")
        )
        train_df = stratified_sample(
            df.select(id, text).toDF("id", "text"),
            grades_df,
            training.max_rows,
            training.seed,
        )
        sample = ScratchTable.write(train_df, toxic=F.count_if(F.col("label") > 0))
        terms = _select_toxic_terms(sample, training.max_terms)
        features, labels = _design_matrix(sample.rows, terms)
        sample.release()

        grades, ranks = np.unique(labels, return_inverse=True)
        regression = OrdinalModel.fit(features, ranks, training.penalty, training.steps)
        if grades.tolist() == [0, 1] and training.flag_grades > 1:
            features = features._replace(
                values=features.values * (regression.weights > 0)[features.columns]
            )
            severities = _flags_to_grades(
                features.times(regression.weights), labels, training.flag_grades
            )
            grades, ranks = np.unique(severities, return_inverse=True)
            regression = OrdinalModel.fit(
                features, ranks, training.penalty, training.steps
            )
        is_active = regression.weights > 0
        grades = grades if len(grades) else np.zeros(1, int)
        return cls(
            terms.filter(is_active),
            grades,
            regression._replace(weights=regression.weights[is_active]),
        )

    def assess(self, text: Column | str) -> Column:
        """Score each text, returning a struct of expected `severity`, median `grade`, `p_toxic` and `toxic`.

        `p_toxic` is the probability of a grade above 0, and `toxic` is true if it is strictly greater than 0.5.
        Null or empty text scores the same as any text with no toxic terms. Texts are never truncated.
        The result depends only on the text column, so duplicate rows get the same score, other columns cannot
        conflict, and empty input yields empty output.
        """
        return apply_text_udf(
            self._assess,
            text,
            "struct<severity: double, grade: int, p_toxic: double, toxic: boolean>",
        )

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        p_above = self.regression.exceedance(Terms.of(texts).features(self.terms))
        p_at_least = np.column_stack([np.ones(len(texts)), p_above])
        p_toxic = p_at_least[:, self.grades > 0].max(axis=1, initial=0)
        return to_struct_array(
            severity=p_at_least @ np.diff(self.grades, prepend=0),
            grade=self.grades[(p_above > 0.5).sum(axis=1)].astype(np.int32),
            p_toxic=p_toxic,
            toxic=p_toxic > 0.5,
        )


def _select_toxic_terms(sample: ScratchTable, limit: int) -> pa.StringArray:
    """Return up to `limit` terms that are overrepresented in toxic texts, ordered by descending z-score."""
    base_rate = sample.totals["toxic"] / max(sample.size, 1)
    counts_df = map_batches(
        sample.rows, _count_terms, "term string, texts bigint, toxic bigint"
    )
    n_texts, n_toxic = F.sum("texts"), F.sum("toxic")
    z_score = F.try_divide(
        n_toxic - base_rate * n_texts, F.sqrt(n_texts * base_rate * (1 - base_rate))
    ).alias("association")
    selected_df = (
        counts_df.groupBy("term")
        .agg(z_score)
        .where(F.col("association") >= MIN_ASSOCIATION)
    )
    return pa.array(
        [
            row.term
            for row in selected_df.orderBy(F.desc("association"), "term").take(limit)
        ],
        pa.string(),
    )


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            terms = Terms.of(batch["text"][row_slice])
            vocabulary = terms.spellings.unique()
            matrix = terms.features(vocabulary)
            is_toxic = batch["label"][row_slice].to_numpy()[matrix.rows] > 0
            count = partial(np.bincount, minlength=len(vocabulary))
            yield pa.record_batch(
                {
                    "term": vocabulary,
                    "texts": count(matrix.columns),
                    "toxic": count(matrix.columns[is_toxic]),
                }
            )


def _design_matrix(
    sample_df: DataFrame, terms: pa.StringArray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's feature matrix and labels, in a row order that is independent of partitioning."""

    def featurize(texts: pa.Array) -> pa.ListArray:
        matrix = Terms.of(texts).features(terms)
        entries = to_struct_array(
            term=matrix.columns.astype(np.int32), value=matrix.values.astype(np.float32)
        )
        return to_list_array(entries, np.bincount(matrix.rows, minlength=len(texts)))

    entries = apply_text_udf(
        featurize, "text", "array<struct<term: int, value: float>>"
    ).alias("entries")
    table = (
        sample_df.select(F.xxhash64("text", "label").alias("order"), "label", entries)
        .toArrow()
        .sort_by("order")
    )
    entry_lists = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entry_lists.flatten().flatten())
    features = SparseRows(
        pc.list_parent_indices(entry_lists).to_numpy(),
        columns,
        values,
        (len(table), len(terms)),
    )
    return features, table["label"].to_numpy()


def _flags_to_grades(
    scores: np.ndarray, flags: np.ndarray, n_grades: int
) -> np.ndarray:
    bin_edges = np.quantile(scores[flags == 1], np.arange(1, n_grades) / n_grades)
    return flags * (1 + np.searchsorted(bin_edges, scores))
