"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*, that is, encodes
as itself. The encoding of a prefix therefore ends in the unique token that is a suffix of it and is compatible with
the last token of the preceding bytes. A suffix automaton lists the candidate tokens for each prefix, the last token is
stored for every prefix, and backtracking from the end yields the token ids. Merges are never applied to the text, and
the running time is linear in its length. Encoding is vectorized across the words of a batch, one byte per step.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wellpanel.llm.kernels import expand_counts

_NO_MERGE = 2**40
# Sentinel inserted before every word. No token contains it.
_WORD_START_TOKEN = 256
_PAIR_CACHE_SIZE = 1_048_573
# Words longer than this many bytes are faster to encode individually, as a batch takes one step per byte.
_LONG_WORD_LENGTH = 4096


class _PairTable:
    """Vectorized lookup table keyed by integer pairs."""

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int):
        self._keys = pd.Index(
            [(first << 32) | second for first, second in entries], np.int64
        )
        self._values = np.array([*entries.values(), default], np.int64)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer((first << 32) | second)]


class PrefixEncoder:
    """BPE encoder for merge lists that produce each token exactly once, from earlier tokens."""

    def __init__(
        self, token_ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        pieces = [bytes([byte]) for byte in range(256)] + [
            left + right for left, right in merges
        ]
        vocab = {piece: token_ids[piece] for piece in pieces}
        # Sentinel for the last token of an empty prefix. It is compatible with every token.
        self._nothing = max(token_ids.values()) + 1
        self._length = np.zeros(self._nothing + 1, np.int64)
        self._length[list(vocab.values())] = list(map(len, vocab))
        self._index_suffixes(vocab)

        merged_ids = [token_ids[left + right] for left, right in merges]
        merge_pairs = [(token_ids[left], token_ids[right]) for left, right in merges]
        self._merge_rank = _PairTable(
            {pair: rank for rank, pair in enumerate(merge_pairs)}, _NO_MERGE
        )
        self._rank, self._left_half, self._right_half = np.full(
            (3, self._nothing + 1), -1
        )
        left_ids, right_ids = np.array(merge_pairs, np.int64).reshape(-1, 2).T
        (
            self._rank[merged_ids],
            self._left_half[merged_ids],
            self._right_half[merged_ids],
        ) = (range(len(merged_ids)), left_ids, right_ids)
        is_ordered = (
            np.maximum(self._rank[left_ids], self._rank[right_ids])
            < self._rank[merged_ids]
        ).all()
        if (
            len(vocab) < len(pieces)
            or not is_ordered
            or not self._meet_intact(left_ids, right_ids).all()
        ):
            raise ValueError(
                "The merges do not make each token once, from earlier tokens"
            )
        self._remembered = np.full(_PAIR_CACHE_SIZE, -1)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word in a binary array."""
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        data = b"".join(words.to_numpy(zero_copy_only=False))
        symbols = np.insert(
            np.frombuffer(data, np.uint8).astype(np.int16),
            np.cumsum(lengths) - lengths,
            _WORD_START_TOKEN,
        )
        ends = np.cumsum(lengths + 1) - 1
        last_tokens = self._last_tokens(
            self._longest_suffixes(symbols), ends - lengths, ends
        )

        is_token_end = np.zeros(len(symbols), bool)
        token_counts = np.zeros(len(lengths), np.int32)
        word_indices = np.flatnonzero(lengths)
        positions = ends[word_indices]
        while len(word_indices):
            is_token_end[positions] = True
            token_counts[word_indices] += 1
            positions -= self._length[last_tokens[positions]]
            is_active = last_tokens[positions] != self._nothing
            word_indices = word_indices[is_active]
            positions = positions[is_active]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(token_counts)),
            last_tokens[is_token_end].astype("<u4"),
        )

    def _index_suffixes(self, vocab: Mapping[bytes, int]) -> None:
        """Build the automaton, with one state per token suffix, and index the tokens that are suffixes of each token."""
        states = {b"": 0}
        suffix_tokens = [[] for _ in self._length]
        for piece, token_id in vocab.items():
            for suffix in (piece[start:] for start in range(len(piece))):
                states.setdefault(suffix, len(states))
                if suffix in vocab:
                    suffix_tokens[token_id].append(vocab[suffix])
        self._step = _PairTable(
            {
                (states[suffix[1:]], suffix[0]): state
                for suffix, state in states.items()
                if suffix
            },
            -1,
        )
        self._token_of_state = np.array(
            [vocab.get(suffix, -1) for suffix in states], np.int32
        )
        self._endings = np.array(
            [suffix_id for suffix_ids in suffix_tokens for suffix_id in suffix_ids]
        )
        self._ending_count = np.array(list(map(len, suffix_tokens)))
        self._first_ending = np.cumsum(self._ending_count) - self._ending_count

    def _longest_suffixes(self, symbols: np.ndarray) -> np.ndarray:
        """Find the longest token that is a suffix of each prefix by running the automaton over the prefix in reverse."""
        longest_matches = np.full(len(symbols), self._nothing, np.int32)
        positions = np.arange(len(symbols))
        states = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(positions):
            states = self._step(states, symbols[positions - depth])
            active = np.flatnonzero(states >= 0)
            positions = positions[active]
            states = states[active]
            depth = depth + 1
            tokens = self._token_of_state[states]
            matched = np.flatnonzero(tokens >= 0)
            longest_matches[positions[matched]] = tokens[matched]
        return longest_matches

    def _last_tokens(
        self, longest_matches: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the last token of every prefix of the words spanning ``positions`` (exclusive) to ``ends`` (inclusive)."""
        last_tokens = np.full(len(longest_matches), self._nothing)
        is_long = ends - positions > _LONG_WORD_LENGTH
        for start, end in zip(positions[is_long], ends[is_long]):
            last_tokens[start : end + 1] = self._last_tokens_of_one(
                longest_matches[start + 1 : end + 1]
            )
        positions = positions[~is_long]
        ends = ends[~is_long]
        while (is_active := positions < ends).any():
            positions = positions[is_active] + 1
            ends = ends[is_active]
            matches = longest_matches[positions]
            word_indices, offsets = expand_counts(self._ending_count[matches])
            candidates = self._endings[
                self._first_ending[matches][word_indices] + offsets
            ]
            last_tokens[positions] = candidates[
                self._compatible(
                    last_tokens[positions[word_indices] - self._length[candidates]],
                    candidates,
                )
            ]
        return last_tokens

    def _last_tokens_of_one(self, longest_matches: np.ndarray) -> list[int]:
        """Return the last token of every prefix of a single word, starting with the empty prefix."""

        @lru_cache(len(self._length))
        def get_candidates(match: int) -> list[tuple[int, int]]:
            tokens = self._endings[self._first_ending[match] :][
                : self._ending_count[match]
            ]
            return list(zip(tokens.tolist(), self._length[tokens].tolist()))

        @lru_cache(len(self._length))
        def is_compatible(left: int, right: int) -> bool:
            return self._compatible(np.array([left]), np.array([right])).item()

        last_tokens = [self._nothing]
        for match in longest_matches.tolist():
            last_tokens.append(
                next(
                    token
                    for token, length in get_candidates(match)
                    if is_compatible(last_tokens[-length], token)
                )
            )
        return last_tokens

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair encodes as itself. Recent results are stored in a fixed-size cache."""
        pair_keys = left * len(self._length) + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            left, right = left[misses], right[misses]
            is_compatible = (
                self._merge_rank(left, right) == _NO_MERGE
            ) & self._meet_intact(left, right)
            self._remembered[slots[misses]] = entries[misses] = (
                pair_keys[misses] << 1
            ) | is_compatible
        return (entries & 1).astype(bool)

    def _meet_intact(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether two adjacent tokens can both form without an earlier merge across their boundary.

        Their merges are undone in reverse order. At each step, the two pieces at the boundary would have merged if
        their rank is lower than that of the merge just undone. Ties are broken in favor of the leftmost merge.
        """
        is_intact = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while (
            is_active := is_intact[pair_indices]
            & (np.maximum(self._rank[left], self._rank[right]) >= 0)
        ).any():
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._rank[left] > self._rank[right]
            min_rank = np.where(left_is_later, self._rank[left], self._rank[right] + 1)
            left = np.where(left_is_later, self._right_half[left], left)
            right = np.where(left_is_later, right, self._left_half[right])
            is_intact[pair_indices] = self._merge_rank(left, right) >= min_rank
        return is_intact
