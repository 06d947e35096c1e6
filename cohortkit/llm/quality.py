"""Quality filtering: label each line as content or boilerplate, and keep texts based on their content fraction."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import lengths_to_offsets, to_list_array
from cohortkit.llm.crf import LinearChainCRF
from cohortkit.llm.line_features import LineFeatures
from cohortkit.llm.optimizer import Adam
from cohortkit.llm.samples import excerpt, stratified_sample
from cohortkit.llm.texts import to_struct_array, apply_text_udf

_REPORT_SCHEMA = """struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    base_failed: boolean, kept: boolean, content_share: double, content_lines: array<boolean>>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. All limits are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Settings for training the CRF on up to `max_rows` labeled texts, using `excerpt_chars` characters of each.

    Each training sequence concatenates `runs` randomly sampled runs of `run_lines` consecutive lines, so that the
    CRF sees transitions between content and boilerplate as well as long stretches of either.
    """

    max_rows: int = 1_500
    excerpt_chars: int = 4_000
    run_lines: int = 2
    runs: int = 8
    batch_size: int = 64
    steps: int = 300
    learning_rate: float = 0.5
    penalty: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    field: LinearChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        training: QualityTrainingSettings = QualityTrainingSettings(),
    ) -> QualityModel:
        """Train on documents joined by id to `labels`, which marks them as good (1) or bad (0).

        Lines of a good text are labeled content unless they duplicate an earlier line; all others are boilerplate.
        Rows with nulls, duplicate rows and other columns are ignored. Unless the sample contains both classes, the
        model predicts content for every line.
        """
        binary_labels = labels.select(id_col, F.col(label_col).cast("boolean")).toDF(
            "id", "label"
        )
        sample = stratified_sample(
            docs.select(id_col, text_col).toDF("id", "text"),
            binary_labels,
            training.max_rows,
            training.seed,
        )
        sample = sample.select(
            "label", excerpt("text", training.excerpt_chars).alias("text")
        ).toArrow()
        sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
        lines = LineFeatures.of(sample["text"].combine_chunks())
        return cls(
            _train(
                lines.features(),
                sample["label"].to_numpy()[lines.text] & ~lines.is_repeat,
                training,
            )
        )

    def assess(
        self, text: Column | str, rules: QualityRules = QualityRules()
    ) -> Column:
        """Return a struct of quality metrics and filter flags for each text.

        - `n_words`, `word_chars` and `n_symbols` count words, their characters, and the characters `#*$%&|<>`.
        - `n_dup_lines` counts the non-blank lines that duplicate an earlier line.
        - `n_repeat_words` counts the words in repeated trigrams.
        - `base_failed` is true if the text has too few words or too many repeated words.
        - `content_lines` labels each non-blank line, and `content_share` is the content fraction of `word_chars`.
        - `kept` is true if the text passes the base rules and has enough content.

        A null or empty text has no words and fails the base rules. Label ties resolve to content, and long texts are
        not truncated. The result depends only on the text, so duplicate rows get the same result, other columns
        cannot conflict, and empty input yields empty output.
        """
        return apply_text_udf(partial(self._assess, rules), text, _REPORT_SCHEMA)

    def _assess(self, rules: QualityRules, texts: pa.Array) -> pa.StructArray:
        lines = LineFeatures.of(texts)

        def sum_by_text(values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(lines.text, values, len(texts)).astype(np.int64)

        is_content = self.field.decode(
            lines.features(), lengths_to_offsets(sum_by_text())
        )
        words = sum_by_text(lines.words)
        chars = sum_by_text(lines.characters)
        repeats = sum_by_text(lines.repeat_words)
        content_share = sum_by_text(lines.characters * is_content) / np.maximum(
            chars, 1
        )
        base_failed = (words < rules.min_words) | (
            100 * repeats > rules.max_repeat_percent * words
        )
        return to_struct_array(
            n_words=words,
            word_chars=chars,
            n_symbols=sum_by_text(lines.symbols),
            n_dup_lines=sum_by_text(lines.is_repeat),
            n_repeat_words=repeats,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= rules.min_content_share),
            content_share=content_share,
            content_lines=to_list_array(is_content, sum_by_text()),
        )


def _train(
    features: np.ndarray, is_content: np.ndarray, training: QualityTrainingSettings
) -> LinearChainCRF:
    crf = LinearChainCRF(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if is_content.all() or not is_content.any():
        return crf
    rng = np.random.default_rng(training.seed)
    optimizer = Adam(crf, training.learning_rate, training.steps)
    for _ in range(training.steps):
        starts = rng.integers(
            len(is_content), size=(training.runs, 1, training.batch_size)
        )
        line_idx = (starts + np.arange(training.run_lines)[:, None]).reshape(
            -1, training.batch_size
        ) % len(is_content)
        gradients = crf.gradients(features[line_idx], is_content[line_idx])
        optimizer.step(
            [
                gradient + training.penalty * param
                for gradient, param in zip(gradients, crf, strict=True)
            ]
        )
    return crf
