"""Fuzzy matching of words against a lexicon within a maximum edit distance.

Each word has a Levenshtein automaton, stored as one bitset per edit count (Wu and Manber 1992):
bit ``i`` of bitset ``d`` is set if the letters consumed so far are within ``d`` edits of the word's
first ``i`` letters. The automata for a batch of words traverse the lexicon's trie together,
breadth-first. A branch is pruned as soon as the automaton has no active states.

A term ending in ``*`` is a *stem* (prefix match): its last edge matches any remaining suffix. Terms
too long for the bitsets fall back to exact matching.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from genoloom.errors import InputError
from genoloom.functions.batches import concat_bytes, spans, vector
from genoloom.llm.tokens import lengths_to_offsets, ranges

MAX_EDITS = 2
MAX_TERM_LETTERS = 60
SUFFIX_WILDCARD = "*"

# Label of a stem's last edge. Unlike an asterisk, a space never occurs inside a word.
_SUFFIX_MARKER = " "

_EDIT_DISTANCES = range(MAX_EDITS + 1)
_WORDS_PER_BATCH = 2048
_ONE = np.uint64(1)


class Trie:
    """Array-backed trie of terms, stored in level order, with a maximum edit distance per term."""

    def __init__(self, terms: Sequence[str], edits: Sequence[int]) -> None:
        if not all(terms):
            raise InputError("a term has at least one letter")
        self.long_terms = {
            term: term_id
            for term_id, term in enumerate(terms)
            if len(term) > MAX_TERM_LETTERS
        }
        encoded_terms = {
            term_id: (
                term[:-1] + _SUFFIX_MARKER if term.endswith(SUFFIX_WILDCARD) else term
            )
            for term_id, term in enumerate(terms)
            if term not in self.long_terms
        }
        prefixes = {
            term[:n] for term in encoded_terms.values() for n in range(len(term) + 1)
        } | {""}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        last_letters = np.array(
            [ord(prefix[-1:] or "\0") for prefix in sorted_prefixes], np.uint32
        )
        self.alphabet, self.letters = np.unique(last_letters, return_inverse=True)
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in sorted_prefixes[1:]], np.int64
        )
        self.children = np.bincount(parents, minlength=len(node_by_prefix))
        self.first_child = lengths_to_offsets(self.children)[:-1] + 1
        self.term_edits = np.array(edits, np.int64).clip(0, MAX_EDITS)
        self.ending = np.full(len(node_by_prefix), -1)
        self.takes_rest = np.zeros(len(node_by_prefix), bool)
        # Per node: the maximum edits and a bitset of word lengths accepted by any term in its subtree.
        self.edits = np.zeros(len(node_by_prefix), np.int64)
        self.lengths = np.zeros(len(node_by_prefix), np.uint64)
        self.outlines = set()
        for term_id, term in encoded_terms.items():
            max_edits = int(self.term_edits[term_id])
            path = [node_by_prefix[term[:length]] for length in range(len(term) + 1)]
            self.ending[path[-1]] = term_id
            self.edits[path] = self.edits[path].clip(max_edits)
            self.takes_rest[path[-1]] = is_stem = term.endswith(_SUFFIX_MARKER)
            min_length = max(len(term) - is_stem - max_edits, 0)
            max_length = (MAX_TERM_LETTERS if is_stem else len(term)) + max_edits
            self.lengths[path] |= np.uint64((2 << max_length) - (1 << min_length))
            letter_mask = np.uint64(
                sum({1 << ord(letter) % 64 for letter in term.rstrip(_SUFFIX_MARKER)})
            )
            self.outlines.add((letter_mask, max_edits, min_length, max_length))

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index and distance, or -1. Ties go to the earliest term."""
        lengths = vector(pc.utf8_length(words))
        n_terms = max(len(self.term_edits), 1)
        no_match = (MAX_EDITS + 1) * n_terms
        best = np.full(len(words), no_match)
        candidate_rows = np.flatnonzero(self._may_match(words, lengths))
        for span in spans(len(candidate_rows), _WORDS_PER_BATCH):
            batch_rows = candidate_rows[span]
            for rows, term_ids, distances in self._walk(
                words.take(batch_rows), lengths[batch_rows]
            ):
                np.minimum.at(best, batch_rows[rows], distances * n_terms + term_ids)
        for row in (
            np.flatnonzero(lengths > MAX_TERM_LETTERS) if self.long_terms else ()
        ):
            best[row] = min(
                best[row], self.long_terms.get(words[row].as_py(), no_match)
            )
        has_match = best < no_match
        return np.where(has_match, best % n_terms, -1), np.where(
            has_match, best // n_terms, -1
        )

    def _may_match(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of candidate words, prefiltered by length and missing letters.

        Each letter of a term that is missing from a word costs an edit, which rules out most words.
        """
        letter_bits = _ONE << np.append(_to_code_points(words) % 64, 0).astype(
            np.uint64
        )
        missing_letters = ~np.bitwise_or.reduceat(
            letter_bits, lengths_to_offsets(lengths)[:-1]
        )
        clipped_lengths = lengths.clip(max=255).astype(np.uint8)
        is_candidate = np.zeros(len(words), bool)
        for letter_mask, max_edits, min_length, max_length in self.outlines:
            length_in_range = (clipped_lengths >= min_length) & (
                clipped_lengths <= max_length
            )
            is_candidate |= length_in_range & (
                np.bitwise_count(missing_letters & letter_mask) <= max_edits
            )
        return is_candidate

    def _walk(
        self, words: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the trie, yielding each level's matches as (word rows, term indices, distances)."""
        position_masks = self._places_of_letters(words, lengths).ravel()
        accept_bits = _ONE << lengths.astype(np.uint64)
        rows = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        states = np.array(
            [np.full(len(words), (2 << d) - 1, np.uint64) for d in _EDIT_DISTANCES]
        )
        while len(rows):
            child_counts = self.children.take(nodes)
            parent_idx = np.repeat(np.arange(len(rows)), child_counts)
            nodes = ranges(self.first_child.take(nodes), child_counts)
            length_bits = accept_bits.take(rows).repeat(child_counts)
            valid_length_idx = np.flatnonzero(
                self.lengths.take(nodes) & length_bits != 0
            )
            parent_idx = parent_idx.take(valid_length_idx)
            nodes = nodes.take(valid_length_idx)
            rows = rows.take(parent_idx)
            match_masks = position_masks.take(
                rows * len(self.alphabet) + self.letters.take(nodes)
            )
            stem_idx = np.flatnonzero(self.takes_rest.take(nodes))
            stem_states = (states[:, parent_idx[stem_idx]] != 0) * accept_bits[
                rows[stem_idx]
            ]
            states = _advance_states(states.take(parent_idx, axis=1), match_masks)
            states[:, stem_idx] = stem_states

            max_edit_states = states.take(
                self.edits.take(nodes) * len(rows) + np.arange(len(rows))
            )
            active_idx = np.flatnonzero(max_edit_states != 0)
            rows = rows.take(active_idx)
            nodes = nodes.take(active_idx)
            states = states.take(active_idx, axis=1)
            terminal_idx = np.flatnonzero(self.ending.take(nodes) >= 0)
            term_ids = self.ending[nodes[terminal_idx]]
            distances = (
                states[:, terminal_idx] & accept_bits[rows[terminal_idx]] == 0
            ).sum(axis=0)
            is_match = distances <= self.term_edits[term_ids]
            yield rows[terminal_idx[is_match]], term_ids[is_match], distances[is_match]

    def _places_of_letters(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return, per word and alphabet letter, a bitset of the letter's 1-based positions."""
        code_points = _to_code_points(words)
        letter_ids = self.alphabet.searchsorted(code_points).clip(
            max=len(self.alphabet) - 1
        )
        position_bits = (self.alphabet[letter_ids] == code_points) * (
            _ONE << ranges(1, lengths).view(np.uint64)
        )
        position_masks = np.zeros((len(words), len(self.alphabet)), np.uint64)
        flat_indices = (
            np.repeat(np.arange(len(words)), lengths) * len(self.alphabet) + letter_ids
        )
        np.add.at(position_masks.ravel(), flat_indices, position_bits)
        return position_masks


def _to_code_points(words: pa.Array) -> np.ndarray:
    return np.frombuffer(
        str(concat_bytes(words), "utf-8").encode("utf-32-le"), np.uint32
    )


def _advance_states(states: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Advance the automata by one letter, allowing a match, insertion, substitution or deletion."""
    next_states = states << _ONE & match_masks
    for edits in _EDIT_DISTANCES[1:]:
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << _ONE
        )
    return next_states
