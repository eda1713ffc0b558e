"""Code points, word hashes and shingle hashes for a batch of texts, as flat NumPy arrays."""

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wellpanel.llm.expressions import WHITE_SPACE

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class CharacterMap:
    """Lazily populated character-to-integer lookup table that calls its mapping function once per distinct character."""

    _UNSEEN = 2**32 - 1

    def __init__(self, map_fn: Callable[[str], int]):
        self._rule = map_fn
        self._table = None

    def __getstate__(self) -> dict:
        return {"_rule": self._rule, "_table": None}

    def __call__(self, codepoints: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.full(sys.maxunicode + 1, self._UNSEEN, np.uint32)
        mapped = self._table.take(codepoints)
        if mapped.max(initial=0) < self._UNSEEN:
            return mapped
        unseen = np.unique(codepoints[mapped == self._UNSEEN]).tolist()
        self._table[unseen] = [self._rule(chr(codepoint)) for codepoint in unseen]
        return self._table.take(codepoints)


def lower_code_point(character: str) -> int:
    """Return the code point of a character's lowercase form."""
    return ord(character.lower()[0])


def is_combining_mark(character: str) -> bool:
    """Return whether a character is a Unicode combining mark, such as an accent or vowel sign."""
    return unicodedata.category(character).startswith("M")


# Character normalization modes for word splitting. Each maps word separators to 0.
CASE_SENSITIVE_MAP = CharacterMap(lambda c: 0 if c in WHITE_SPACE else ord(c) + 1)
CASE_INSENSITIVE_MAP = CharacterMap(
    lambda c: 0 if c in WHITE_SPACE else lower_code_point(c) + 1
)
ALPHANUMERIC_MAP = CharacterMap(
    lambda c: lower_code_point(c) if c.isalnum() or is_combining_mark(c) else 0
)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def concat_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each followed by a newline, and each text's start offset."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return code_points("\n".join([*texts, ""])), np.cumsum(lengths) - lengths


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values that makes every output bit pseudorandom."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class Hashes:
    """64-bit hashes of words or shingles. ``rows`` holds the index of each hash's source text, in ascending order."""

    values: np.ndarray
    rows: np.ndarray
    row_count: int

    def ranges(self) -> list[slice]:
        """Return the slice of ``values`` for each text."""
        bounds = np.searchsorted(self.rows, np.arange(self.row_count + 1)).tolist()
        return [slice(start, stop) for start, stop in pairwise(bounds)]

    def sizes(self) -> np.ndarray:
        """Return the number of hashes per text."""
        return np.diff(np.searchsorted(self.rows, np.arange(self.row_count + 1)))

    def counted(self) -> tuple["Hashes", np.ndarray]:
        """Return each text's distinct hashes in ascending order, and their counts within that text."""
        values = self.values.copy()
        for row_slice in self.ranges():
            values[row_slice].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = (values[1:] != values[:-1]) | (self.rows[1:] != self.rows[:-1])
        run_starts = np.flatnonzero(is_first)
        return Hashes(
            values[run_starts], self.rows[run_starts], self.row_count
        ), np.diff(run_starts, append=len(values))


def find_word_starts(codes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of non-zero codes."""
    is_start = codes != 0
    is_start[1:] &= codes[:-1] == 0
    return np.flatnonzero(is_start)


def hash_words(codes: np.ndarray, text_starts: np.ndarray) -> Hashes:
    """Compute a polynomial hash of each word, vectorized across all words."""
    word_starts = find_word_starts(codes)
    powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(codes)))
    sums = np.add.reduceat(codes * powers, word_starts)
    # Dividing by the power at a word's start (via its modular inverse) makes the hash position-independent.
    inverses = powers[::-1][word_starts] * np.uint64(
        pow(int(GOLDEN_GAMMA), -len(codes), 2**64)
    )
    word_counts = np.diff(
        np.searchsorted(word_starts, text_starts), append=len(word_starts)
    )
    return Hashes(
        mix64(sums * inverses),
        np.repeat(np.arange(len(word_counts)), word_counts),
        len(word_counts),
    )


def hash_windows(words: Hashes, width: int) -> tuple[Hashes, np.ndarray]:
    """Return the hash of every sliding window of ``width`` words within a text, and the index of its first word."""
    window_count = max(len(words.values) - width + 1, 0)
    rolling_hashes = np.zeros(window_count, np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += words.values[offset : offset + window_count]
    window_starts = np.flatnonzero(words.rows[:window_count] == words.rows[width - 1 :])
    return (
        Hashes(
            mix64(rolling_hashes[window_starts]),
            words.rows[window_starts],
            words.row_count,
        ),
        window_starts,
    )


def hash_shingles(texts: pa.Array, width: int, char_map: CharacterMap) -> Hashes:
    """Hash each text's shingles in order. Texts under ``width`` words are padded to one shingle; those with no words have none."""
    codepoints, text_starts = concat_code_points(texts.to_pylist())
    words = hash_words(char_map(codepoints), text_starts)
    word_counts = words.sizes()
    padding_rows = np.repeat(
        np.arange(len(word_counts)),
        np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0),
    )
    if len(padding_rows):
        ends = np.cumsum(word_counts)[padding_rows]
        words = Hashes(
            np.insert(words.values, ends, 0),
            np.insert(words.rows, ends, padding_rows),
            words.row_count,
        )
    return hash_windows(words, width)[0]


def validate_similarity_options(threshold: float, shingle_words: int) -> None:
    """Raise ``ValueError`` if the similarity threshold or shingle size is out of range."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
