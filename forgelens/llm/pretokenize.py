r"""Pre-tokenization for byte-level BPE, without a regular expression.

Text is split into pieces that BPE encodes separately. These are the matches of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class to a transition function of a small DFA.
Function composition is associative, so one prefix scan computes the state at every code point.
"""

import sys
import unicodedata

import numpy as np

# Character classes. The last four need lookahead: a space or other whitespace directly before
# non-whitespace, and an apostrophe before a one- or two-letter contraction suffix.
_CLASSES = range(8)
_LETTER, _NUMBER, _SYMBOL, _SPACE, _LAST_BLANK, _LAST_SPACE, _QUOTE_1, _QUOTE_2 = (
    _CLASSES
)

# DFA states. The first four represent runs of the first four classes and share their ids.
_STATES = range(8)
_AFTER_BLANK, _CLOSED, _ONE_LEFT, _TWO_LEFT = _STATES[4:]

_CONTRACTIONS = {_QUOTE_1: ["s", "t", "m", "d"], _QUOTE_2: ["re", "ve", "ll"]}

# Control characters treated as whitespace, in addition to the Unicode separators.
_SPACE_CONTROLS = "\t\n\x0b\x0c\r\x85"

# Code point ranges of letters and numbers added in Unicode 16. Python 3.13 ships Unicode 15.1.
_NEWER_CHARACTERS = {
    _LETTER: (
        "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 "
        "11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA "
        "16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"
    ),
    _NUMBER: (
        "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
    ),
}


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character class, and whether the character starts a piece."""
    if state in (_ONE_LEFT, _TWO_LEFT):
        return (_CLOSED if state == _ONE_LEFT else _ONE_LEFT), False
    if char_class in _CONTRACTIONS:
        if state in (_SYMBOL, _AFTER_BLANK):
            return _SYMBOL, False
        return (_ONE_LEFT if char_class == _QUOTE_1 else _TWO_LEFT), True
    if char_class in (_LAST_BLANK, _LAST_SPACE):
        return (_AFTER_BLANK if char_class == _LAST_BLANK else _CLOSED), True
    return char_class, state not in (char_class, _AFTER_BLANK)


class PreTokenizer:
    """Table-driven pre-tokenizer. Every composition of transition functions has an integer id."""

    def __init__(self) -> None:
        self._class_of = _code_point_classes()
        self._begins = np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        )
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        initial_transitions = [
            (function[_CLOSED],) * len(_STATES) for function in transitions
        ]
        functions = _closure(transitions + initial_transitions)
        function_to_id = {function: index for index, function in enumerate(functions)}
        self._inner = np.array(
            [function_to_id[function] for function in transitions], np.uint16
        )
        self._opening = np.array(
            [function_to_id[function] for function in initial_transitions], np.uint16
        )
        self._state_after = np.array(
            [function[_CLOSED] for function in functions], np.uint8
        )
        self._composed = np.array(
            [
                [function_to_id[_compose(first, second)] for second in functions]
                for first in functions
            ],
            np.uint16,
        )

    def piece_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece in concatenated, valid UTF-8 texts."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[np.searchsorted(char_offsets, text_offsets)] = True

        classes = self._classes(code_points, is_boundary)
        function_ids = self._inner.take(classes)
        function_ids[is_boundary[:-1]] = self._opening[classes[is_boundary[:-1]]]
        previous_states = np.roll(self._state_after.take(self._scan(function_ids)), 1)
        return char_offsets[
            _look_up(self._begins, previous_states, classes) | is_boundary[:-1]
        ]

    def _classes(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        classes = self._class_of.take(code_points)
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        classes[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), _LAST_BLANK, _LAST_SPACE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for char_class, suffixes in _CONTRACTIONS.items():
            for suffix in suffixes:
                matches = apostrophes
                for offset, letter in enumerate(suffix, 1):
                    matches = matches[~is_boundary[matches + offset]]
                    matches = matches[code_points[matches + offset] == ord(letter)]
                classes[matches] = char_class
        return classes

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan by composing adjacent pairs and recursing on them."""
        if len(function_ids) < 2:
            return function_ids
        pair_prefixes = self._scan(
            _look_up(self._composed, function_ids[:-1:2], function_ids[1::2])
        )
        prefixes = function_ids.copy()
        remaining = function_ids[2::2]
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = _look_up(
            self._composed, pair_prefixes[: len(remaining)], remaining
        )
        return prefixes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.int32) * table.shape[1] + columns)


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    closure = set(generators)
    while (
        new_functions := {
            _compose(first, second) for first in closure for second in generators
        }
        - closure
    ):
        closure |= new_functions
    return sorted(closure)


def _code_point_classes() -> np.ndarray:
    category_to_class = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (category_to_class.get(category[0], _SYMBOL) for category in categories),
        np.uint8,
    )
    classes[list(map(ord, _SPACE_CONTROLS))] = _SPACE
    for char_class, hex_ranges in _NEWER_CHARACTERS.items():
        for hex_range in hex_ranges.split():
            first, _, last = hex_range.partition("-")
            classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return classes
