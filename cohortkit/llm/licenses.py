"""Detect license notices anywhere in a text using patience alignment against license templates."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cohortkit.llm.license_templates import TEMPLATES, LicenseTemplate
from cohortkit.llm.patience import Pair, align
from cohortkit.llm.texts import apply_text_udf

MIN_COVERAGE = 0.8
# Inserted words may lengthen a notice by this fraction of its length, plus MAX_EXTRA_WORDS.
MAX_STRETCH = 0.3
MAX_EXTRA_WORDS = 2

_WORD = re.compile(r"[^\W_]+")
_NOTICES = "array<struct<license: string, category: string, coverage: double, start: bigint, end: bigint>>"


class LicenseNotice(NamedTuple):
    license: str
    category: str
    coverage: float
    start: int
    end: int


_NOTICE_TYPE = pa.struct(
    zip(
        LicenseNotice._fields,
        [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()],
    )
)


def license_notices(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """Return an array of the notices in a text, each with `license`, `category`, `coverage`, `start` and `end`.

    Coverage is the fraction of a template's words that align, ignoring case and punctuation. Spans are zero-based,
    end-exclusive character offsets. Notices are ranked by aligned minus missing words, with ties broken by position
    and then license name. The array is in rank order, and the higher-ranked notice is kept when two overlap. Null or
    empty texts have no notices, and long texts are not truncated. The result depends only on the text, so duplicate
    rows get the same notices, other columns cannot conflict, and empty input produces an empty result.

    A notice must reach `min_coverage` of its template or of one of its prefixes (`openings`). A grant without its
    disclaimers is therefore still detected, but reports its lower coverage of the full license.
    """
    return apply_text_udf(
        LicenseScanner(templates, min_coverage).scan_all, text, _NOTICES
    )


class _TemplateVariant(NamedTuple):
    """A tokenized template text or prefix. `cues` indexes its anchor words; every match contains at least one."""

    template: LicenseTemplate
    words: list[str]
    counts: Counter[str]
    required: set[str]
    cues: list[int]
    whole_length: int

    @classmethod
    def of(
        cls, template: LicenseTemplate, text: str, min_coverage: float
    ) -> _TemplateVariant:
        words = _tokenize(text)
        required = _tokenize(template.required)
        if not words or not set(required) <= set(words):
            raise ValueError(
                f"The template of {template.license} must have words, and may require only its own"
            )
        counts = Counter(words)
        if required:
            anchors = [pos for pos, word in enumerate(words) if word == required[0]]
        else:
            by_rarity = sorted(
                range(len(words)),
                key=lambda pos: (-len(words[pos]) / counts[words[pos]], pos),
            )
            anchors = [
                pos
                for num_missing, pos in enumerate(by_rarity)
                if (len(words) - num_missing) / len(words) >= min_coverage
            ]
        return cls(
            template,
            words,
            counts,
            set(required),
            anchors,
            len(_tokenize(template.text)),
        )


class LicenseScanner:
    """Finds notices by aligning each template with the text around every occurrence of its anchor words.

    The anchor is the template's first required word. If none is required, its rarest words are used, one more than a
    match may omit. Every match thus contains an anchor, and words that repeat in a long text stay unique in the window.
    """

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._min_coverage = min_coverage
        self._wordings = [
            _TemplateVariant.of(template, text, min_coverage)
            for template in templates
            for text in (template.text, *template.openings)
        ]
        self._cue_words = {
            variant.words[pos] for variant in self._wordings for pos in variant.cues
        }
        self._cues = (
            rf"(?i)(^|[^a-z0-9])({'|'.join(sorted(self._cue_words))})($|[^a-z0-9])"
        )

    def scan_all(self, texts: pa.Array) -> pa.ListArray:
        anchor_mask = pc.match_substring_regex(texts, self._cues).to_pylist()
        notices = [
            self.scan(text.as_py()) if has_anchor else []
            for text, has_anchor in zip(texts, anchor_mask, strict=True)
        ]
        return pa.array(notices, pa.list_(_NOTICE_TYPE))

    def scan(self, text: str) -> list[LicenseNotice]:
        words = _tokenize(text)
        matches = sorted(self._matches(words))
        spans = [word.span() for word in _WORD.finditer(text)] if matches else []
        notices, covered_positions = [], set()
        for _, first, last, template, coverage in matches:
            if covered_positions.isdisjoint(range(first, last + 1)):
                covered_positions.update(range(first, last + 1))
                notices.append(
                    LicenseNotice(
                        template.license,
                        template.category,
                        coverage,
                        spans[first][0],
                        spans[last][1],
                    )
                )
        return notices

    def _matches(
        self, words: list[str]
    ) -> Iterator[tuple[int, int, int, LicenseTemplate, float]]:
        """Yield (rank, first word index, last word index, template, coverage) for each qualifying alignment."""
        vocabulary = set(words)
        anchor_positions = defaultdict(list)
        for pos, word in enumerate(words):
            if word in self._cue_words:
                anchor_positions[word].append(pos)
        for (
            template,
            variant_words,
            counts,
            required,
            anchors,
            full_length,
        ) in self._wordings:
            if (
                not required <= vocabulary
                or sum(word in vocabulary for word in variant_words)
                / len(variant_words)
                < self._min_coverage
            ):
                continue
            for offset in {
                pos - anchor
                for anchor in anchors
                for pos in anchor_positions[variant_words[anchor]]
            }:
                pairs = self._align_from(words, offset, variant_words, counts)
                coverage = len(pairs) / len(variant_words)
                if coverage >= self._min_coverage and required <= {
                    variant_words[index] for index, _ in pairs
                }:
                    yield len(variant_words) - 2 * len(pairs), pairs[0][1], pairs[-1][
                        1
                    ], template, len(pairs) / full_length

    def _align_from(
        self,
        words: list[str],
        offset: int,
        variant_words: list[str],
        counts: Counter[str],
    ) -> list[Pair]:
        """Align against a template-length window and an expanded window, and return the longer alignment."""
        best = []
        for margin in (0, round(MAX_STRETCH * len(variant_words)) + MAX_EXTRA_WORDS):
            start = max(0, offset - margin)
            window = words[start : offset + len(variant_words) + margin]
            upper_bound = (counts & Counter(window)).total()
            if (
                upper_bound > len(best)
                and upper_bound / len(variant_words) >= self._min_coverage
            ):
                best = max(
                    best,
                    [
                        (index, start + window_pos)
                        for index, window_pos in align(variant_words, window)
                    ],
                    key=len,
                )
        return best


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]
