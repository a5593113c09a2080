"""Generalised suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np


class SuffixAutomaton:
    """Automaton whose states each represent the substrings with the same set of end positions.

    State 0 is the empty string. A state's suffix link points to the state of its longest suffix
    that also ends at other positions.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._moves[state][token]
                for suffix in self._suffix_states(state):
                    self._ends[suffix].append((sequence_id, end))

    def __len__(self) -> int:
        return len(self._moves)

    def matching_statistics(
        self, tokens: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        states, lengths = [], []
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            states.append(state)
            lengths.append(length)
        return np.array(states, np.int64), np.array(lengths, np.int64)

    def occurrences(self, state: int) -> dict[tuple[int, int], int]:
        """Map (sequence, end) to the match length for suffixes of the state's longest substring."""
        match_lengths: dict[tuple[int, int], int] = {}
        for suffix in self._suffix_states(state):
            for position in self._ends[suffix]:
                match_lengths.setdefault(position, self._longest[suffix])
        return match_lengths

    def _suffix_states(self, state: int) -> Iterator[int]:
        while state:
            yield state
            state = self._links[state]

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add({}, 0, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest string is this one's plus the token, cloning if needed."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
