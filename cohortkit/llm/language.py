"""Language identification by mean-pooling a recurrent network's per-byte probabilities over each text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import lengths_to_offsets
from cohortkit.llm.gru import PADDING, ByteTagger
from cohortkit.llm.optimizer import Adam
from cohortkit.llm.samples import excerpt, stratified_sample
from cohortkit.llm.texts import TextBytes, to_struct_array, apply_text_udf

UNDETERMINED = "und"
LETTER = r"\pL"
# Texts are processed in consecutive windows of this many bytes, so memory use does not depend on text length.
WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 1_024


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Hyperparameters for training on at most `max_rows` labeled texts, using `excerpt_chars` characters of each."""

    max_rows: int = 4_000
    excerpt_chars: int = 1_000
    units: int = 8
    steps: int = 250
    batch_size: int = 64
    unrolled_bytes: int = 48
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    tagger: ByteTagger

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        id: str = "doc_id",
        text: str = "text",
        language: str = "lang",
        training: LanguageTrainingSettings = LanguageTrainingSettings(),
    ) -> LanguageModel:
        """Fit the model on a stratified sample with an equal share of each language.

        Rows with a null id or language, texts with no letters, duplicate rows and other columns are ignored. If there
        is no training data, the model labels every text as undetermined.
        """
        labeled = docs.select(id, text, F.col(language).cast("string")).toDF(
            "id", "text", "label"
        )
        sample = stratified_sample(
            labeled, labeled, training.max_rows, training.seed
        ).where(F.col("text").rlike(LETTER))
        sample = sample.select(
            "label", excerpt("text", training.excerpt_chars).alias("text")
        ).toArrow()
        sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
        languages, label_counts = np.unique(
            sample["label"].to_numpy(), return_counts=True
        )
        return cls(
            tuple(languages),
            _train(sample["text"].combine_chunks(), label_counts, training),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the text's most probable `language` and its pooled probability as `score`.

        Null texts and texts with no letters return `und` with score 0. Ties are broken alphabetically. Long texts are
        not truncated. The result depends only on the text, so duplicate rows get the same result, other columns
        cannot conflict, and empty input produces an empty result.
        """
        return apply_text_udf(
            self._identify, text, "struct<language: string, score: double>"
        )

    def pooled_probabilities(self, texts: TextBytes) -> np.ndarray:
        """Return the mean probability over all bytes, indexed by (text, language)."""
        lengths = np.diff(texts.offsets)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(lengths)), window_counts)
        starts = (
            texts.offsets[text_idx]
            + (np.arange(len(text_idx)) - lengths_to_offsets(window_counts)[text_idx])
            * WINDOW_BYTES
        )
        sums = np.zeros((len(lengths), len(self.languages)))
        for window_idx in np.array_split(
            np.arange(len(text_idx)), max(1, round(len(text_idx) / _WINDOWS_PER_BATCH))
        ):
            if len(window_idx):
                tokens = _extract_windows(
                    texts, text_idx[window_idx], starts[window_idx], WINDOW_BYTES
                )
                np.add.at(
                    sums,
                    text_idx[window_idx],
                    self.tagger.probabilities(tokens).sum(axis=1).T,
                )
        return np.minimum(sums / np.maximum(lengths, 1)[:, None], 1)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(False)
        if self.languages and has_letter.any():
            probabilities = self.pooled_probabilities(
                TextBytes.of(texts.filter(has_letter))
            )
            language[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            score[has_letter] = probabilities.max(axis=1)
        return to_struct_array(language=pa.array(language, pa.string()), score=score)


def _train(
    excerpts: pa.Array, label_counts: np.ndarray, training: LanguageTrainingSettings
) -> ByteTagger:
    """Train the tagger on mini-batches, sampling a language, an excerpt and a start offset for each sequence."""
    rng = np.random.default_rng(training.seed)
    tagger = ByteTagger.random(training.units, len(label_counts), rng)
    if len(label_counts) < 2:
        return tagger
    texts = TextBytes.of(excerpts)
    optimizer = Adam(tagger, training.learning_rate, training.steps)
    start_limits = np.maximum(np.diff(texts.offsets) - training.unrolled_bytes // 2, 1)
    for _ in range(training.steps):
        labels = rng.integers(len(label_counts), size=training.batch_size)
        text_idx = lengths_to_offsets(label_counts)[labels] + rng.integers(
            label_counts[labels]
        )
        tokens = _extract_windows(
            texts,
            text_idx,
            texts.offsets[text_idx] + rng.integers(start_limits[text_idx]),
            training.unrolled_bytes,
        )
        # Randomly truncate some sequences to simulate short texts.
        ends = rng.integers(
            training.unrolled_bytes // 4,
            3 * training.unrolled_bytes,
            training.batch_size,
        )
        tokens[np.arange(training.unrolled_bytes)[:, None] > ends] = PADDING
        optimizer.step(tagger.gradients(tokens, labels))
    return tagger


def _extract_windows(
    texts: TextBytes, text_idx: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    tokens = texts.data.take(positions, mode="clip").astype(np.intp)
    tokens[positions >= texts.offsets[text_idx + 1]] = PADDING
    return tokens
