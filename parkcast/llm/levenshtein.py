"""Fuzzy-matches words to terms by intersecting their Levenshtein automata with a trie.

A word's automaton has one bit vector per edit count: bit `j` of vector `e` is set if the characters
read so far are within `e` edits of the word's first `j` characters. All automata traverse the trie
together, and each is pruned from a branch once it has no active states.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_EDITS = 2
MAX_TERM_LENGTH = 28
_WIDTH = MAX_TERM_LENGTH + MAX_EDITS


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance. Short terms must match exactly to limit false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else MAX_EDITS


class Trie:
    """A term lexicon. An edit is an insertion, deletion, substitution or adjacent transposition."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"Terms must have 1 to {MAX_TERM_LENGTH} letters")
        self.alphabet = sorted({ord(char) for term in terms for char in term})
        self.children: list[dict[int, int]] = [{}]
        self.term_at: dict[int, tuple[int, int]] = {}
        self.edits_below = [MAX_EDITS]
        for term_id, term in enumerate(terms):
            node = 0
            for char in term:
                branches = self.children[node]
                node = branches.setdefault(
                    self.alphabet.index(ord(char)), len(self.children)
                )
                if node == len(self.children):
                    self.children.append({})
                    self.edits_below.append(0)
                self.edits_below[node] = max(
                    self.edits_below[node], max_edit_distance(term)
                )
            self.term_at[node] = term_id, max_edit_distance(term)

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (-1 if none) and the edit distance to it.

        Ties are broken by the lowest term index.
        """
        term_ids = np.full(len(words), -1)
        min_edits = np.full(len(words), MAX_EDITS + 1)
        lengths = pc.utf8_length(words).to_numpy()
        eligible = np.flatnonzero(lengths <= _WIDTH)
        for batch in np.array_split(
            eligible, len(eligible) * len(self.alphabet) // 8_000_000 + 1
        ):
            for term_id, matched, edits in self._intersect(
                words.take(batch), lengths[batch]
            ):
                matched = batch[matched]
                is_better = (edits < min_edits[matched]) | (
                    edits == min_edits[matched]
                ) & (term_id < term_ids[matched])
                term_ids[matched[is_better]], min_edits[matched[is_better]] = (
                    term_id,
                    edits[is_better],
                )
        return term_ids, min_edits

    def _intersect(self, words: pa.Array, lengths: np.ndarray):
        """Yield (term index, indices of matching words, their edit distances)."""
        char_masks = self._letter_places(words)
        accept_masks = np.uint32(1) << lengths.astype(np.uint32)
        initial_masks = np.array(
            [(2 << edits) - 1 for edits in range(MAX_EDITS + 1)], np.uint32
        )
        initial_states = np.repeat(initial_masks[:, None], len(words), axis=1)
        initial_swaps = np.zeros_like(initial_states[1:])
        stack = [
            (*branch, np.arange(len(words)), initial_states, initial_swaps)
            for branch in self._branches(0)
        ]
        while stack:
            char_id, node, active, states, swaps = stack.pop()
            max_edits = self.edits_below[node]
            states, swaps = _advance_automaton(
                states[: max_edits + 1],
                swaps[:max_edits],
                char_masks[char_id].take(active),
            )
            remaining = np.flatnonzero(states[-1])
            if len(remaining) < len(active):
                active, states, swaps = (
                    active[remaining],
                    states.take(remaining, 1),
                    swaps.take(remaining, 1),
                )
            if not len(active):
                continue
            if node in self.term_at:
                term_id, allowed_edits = self.term_at[node]
                accepts = (states[: allowed_edits + 1] & accept_masks[active]) > 0
                yield term_id, active[accepts[-1]], accepts.argmax(axis=0)[accepts[-1]]
            stack += [
                (*branch, active, states, swaps) for branch in self._branches(node)
            ]

    def _branches(self, node: int):
        return self.children[node].items()

    def _letter_places(self, words: pa.Array) -> np.ndarray:
        """Return a bitmask of the positions of each alphabet character in each word."""
        padded_words = np.array(words.to_numpy(zero_copy_only=False), f"U{_WIDTH}")
        code_points = padded_words.view(np.uint32).reshape(len(words), _WIDTH)
        char_ids = np.full(0x110000, len(self.alphabet), np.int32)
        char_ids[self.alphabet] = np.arange(len(self.alphabet))
        char_masks = np.zeros((len(self.alphabet) + 1, len(words)), np.uint32)
        for pos in range(_WIDTH):
            word_ids = np.flatnonzero(code_points[:, pos])
            char_masks[char_ids[code_points[word_ids, pos]], word_ids] |= np.uint32(
                2 << pos
            )
        return char_masks


def _advance_automaton(
    states: np.ndarray, swaps: np.ndarray, char_masks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Consume one character, given its position masks. `swaps` tracks pending transpositions."""
    next_states = (states << 1) & char_masks
    for edits in range(1, len(states)):
        prev_row = states[edits - 1]
        next_states[edits] |= (
            prev_row
            | (prev_row | next_states[edits - 1]) << 1
            | swaps[edits - 1] & char_masks << 1
        )
    return next_states, (states[:-1] << 2) & char_masks
