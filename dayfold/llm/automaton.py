"""A suffix automaton for vectorized parsing of many text blocks at once."""

from __future__ import annotations

import numpy as np

END_BYTE = 0


class SuffixAutomaton:
    """Accepts the substrings of a text, which must not contain :data:`END_BYTE`.

    It has fewer than two states and three transitions per byte. Transitions are packed into one table, indexed by
    the state's base offset plus the input byte. An entry belongs to that state if its label equals the byte.
    """

    def __init__(self, text: bytes) -> None:
        self.length = len(text)
        transitions = _build_transitions(text)
        offsets, used_slots, offset = [], set(), 0
        for outgoing in transitions:
            while any(offset + byte in used_slots for byte in outgoing):
                offset += 1
            used_slots.update(offset + byte for byte in outgoing)
            offsets.append(offset)
            offset += 1

        self._labels = np.full(offset + 256, END_BYTE, np.uint8)
        self._targets = np.zeros(offset + 256, np.int32)
        for offset, outgoing in zip(offsets, transitions):
            for byte, state in outgoing.items():
                self._labels[offset + byte], self._targets[offset + byte] = (
                    byte,
                    offsets[state],
                )

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column. A byte not in the text is one phrase.

        Columns must be padded with :data:`END_BYTE`.
        """
        dead_state = len(self._labels) - 256
        restart_states = np.where(
            self._labels[:256] == np.arange(256), self._targets[:256], dead_state
        )
        states = np.full(byte_matrix.shape[1], dead_state)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for row in byte_matrix:
            slots = states + row.astype(np.intp)
            mismatches = np.flatnonzero(
                (self._labels.take(slots) != row) & (row != END_BYTE)
            )
            states = self._targets.take(slots)
            states[mismatches] = restart_states.take(row[mismatches])
            phrase_counts[mismatches] += 1
        return phrase_counts


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's outgoing transitions with the online algorithm of Blumer et al. State 0 is the initial state."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        suffix_links[last] = suffix_links[target] = clone = add_state(
            dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions
