"""Detect licence text in documents, even if reflowed, truncated or with placeholders filled in.

All patterns are compiled into one word-level suffix automaton. Streaming a text through it gives
the longest match ending at each word. Long matches that appear in the same order in the text and
in a template are then chained, and chains that cover enough of their template are reported.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from forgelens.llm.columns import apply_text_udf, expand_struct
from forgelens.llm.license_texts import PHRASES, TEMPLATES
from forgelens.llm.suffix_automaton import SuffixAutomaton
from forgelens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

Wordings = Sequence[tuple[str, str]]

# Short notices can differ by a single word, so templates up to this length must match in full.
_EXACT_MATCH_MAX_WORDS = 12

_SPAN_FIELDS = {"label": pa.string(), "start": pa.int64(), "end": pa.int64()}
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct(_SPAN_FIELDS)),
        "spans": pa.list_(pa.struct({**_SPAN_FIELDS, "coverage": pa.float64()})),
    }
)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Wordings = TEMPLATES,
    phrases: Wordings = PHRASES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan each full text and add ``n_words``, matched ``phrases`` and matched template ``spans``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Both lists are
    sorted by position, and each item has a ``label`` and word offsets ``start`` and ``end``
    (exclusive). Every occurrence of a phrase is listed. A span chains matches of at least
    ``min_match`` words that are at most ``max_gap`` words apart, and its ``coverage`` is the
    fraction of the template matched. When spans overlap, the one covering the most words is kept,
    with ties broken by template order.

    A null or empty text has no words and no findings. Rows are scanned independently, including
    duplicates, and an empty input gives an empty result. Existing columns are preserved unless
    their names conflict with the new ones.
    """
    scanner = _LicenseScanner(phrases, templates, min_match, max_gap, min_coverage)
    result_type = from_arrow_type(_FINDINGS_TYPE).simpleString()
    return expand_struct(docs, apply_text_udf(scanner.scan, text, result_type))


class _MatchChain(NamedTuple):
    """A chain of matches from ``start`` to ``end`` in a text, with ``covered`` template words."""

    end: int
    start: int
    template_end: int
    covered: int


class _LicenseScanner:
    """Matches texts against licence patterns, indexed with phrases first and then templates."""

    def __init__(
        self,
        phrases: Wordings,
        templates: Wordings,
        min_match: int,
        max_gap: int,
        coverage: float,
    ):
        patterns = [*phrases, *templates]
        words = TokenizedTexts(
            pa.array([pattern for _, pattern in patterns], pa.string()),
            NOT_ALPHANUMERIC,
        )
        self._labels = [label for label, _ in patterns]
        self._sizes = words.counts().tolist()
        self._phrase_count = len(phrases)
        self._max_gap = max_gap
        self._vocabulary = words.vocabulary()
        self._automaton = SuffixAutomaton(
            [codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])]
        )
        self._least_match = [
            size if pattern_id < len(phrases) else min(size, min_match)
            for pattern_id, size in enumerate(self._sizes)
        ]
        self._least_covered = [
            min(size, max(_EXACT_MATCH_MAX_WORDS, math.ceil(coverage * size)))
            for size in self._sizes
        ]
        self._occurrences = list(
            map(self._long_occurrences, range(len(self._automaton)))
        )
        self._telling_length = np.array(
            [
                min(
                    (self._least_match[pattern_id] for pattern_id, _, _ in occurrences),
                    default=math.inf,
                )
                for occurrences in self._occurrences
            ]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        matches = self._maximal_matches(words)
        word_counts = words.counts().tolist()
        findings = [
            self._findings(count, matches.get(text_idx, {}))
            for text_idx, count in enumerate(word_counts)
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    def _long_occurrences(self, state: int) -> list[tuple[int, int, int]]:
        return [
            (pattern_id, end, length)
            for (pattern_id, end), length in self._automaton.occurrences(state).items()
            if length >= self._least_match[pattern_id]
        ]

    def _maximal_matches(
        self, words: TokenizedTexts
    ) -> dict[int, dict[int, list[_MatchChain]]]:
        """Return the maximal matches that meet the minimum length, grouped by text and pattern."""
        tokens = words.ids(self._vocabulary)
        # One out-of-vocabulary word resets the automaton, so the rest of such a run can be skipped.
        positions = np.flatnonzero((tokens >= 0) | np.roll(tokens >= 0, 1))
        states, lengths = self._automaton.matching_statistics(
            tokens[positions].tolist()
        )
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        ends = positions + 1 - words.offsets[text_indices]
        lengths = np.minimum(lengths, ends)

        candidates = np.column_stack((text_indices, ends, states, lengths))
        candidates = candidates[lengths >= self._telling_length[states]]
        longest_matches = {}
        for text_idx, end, state, length in candidates.tolist():
            for pattern_id, template_end, max_length in self._occurrences[state]:
                match_length = min(length, max_length)
                match = _MatchChain(end, end - match_length, template_end, match_length)
                longest_matches[
                    text_idx, pattern_id, match.start, template_end - match_length
                ] = match

        matches = defaultdict(lambda: defaultdict(list))
        for (text_idx, pattern_id, _, _), match in longest_matches.items():
            matches[text_idx][pattern_id].append(match)
        return matches

    def _findings(
        self, word_count: int, matches: dict[int, list[_MatchChain]]
    ) -> tuple:
        phrases, candidates = [], []
        for pattern_id, pattern_matches in matches.items():
            if pattern_id < self._phrase_count:
                phrases += [
                    (self._labels[pattern_id], match.start, match.end)
                    for match in pattern_matches
                ]
            else:
                candidates += [
                    (-chain.covered, pattern_id, chain)
                    for chain in self._chains(pattern_matches)
                ]

        spans, span_mask = [], np.zeros(word_count, bool)
        for _, pattern_id, chain in sorted(candidates):
            word_range = slice(chain.start, chain.end)
            if (
                chain.covered >= self._least_covered[pattern_id]
                and not span_mask[word_range].any()
            ):
                span_mask[word_range] = True
                coverage = chain.covered / self._sizes[pattern_id]
                spans.append(
                    (self._labels[pattern_id], chain.start, chain.end, coverage)
                )
        return (
            word_count,
            sorted(phrases, key=_finding_sort_key),
            sorted(spans, key=_finding_sort_key),
        )

    def _chains(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match of a single template."""
        active_chains: list[_MatchChain] = []
        for match in sorted(matches):
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self._max_gap
            ]
            best = match
            for chain in active_chains:
                advance = min(
                    match.end - chain.end, match.template_end - chain.template_end
                )
                covered = chain.covered + min(match.covered, advance)
                if advance > 0 and covered > best.covered:
                    best = match._replace(start=chain.start, covered=covered)
            active_chains.append(best)
            yield best


def _finding_sort_key(finding: tuple) -> tuple:
    label, start, end = finding[:3]
    return start, end, label
