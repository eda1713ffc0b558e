"""BPE token counting, with a fast path for single-token words.

A vocabulary entry does not necessarily encode as one token, since the merges may never produce it. Every piece is
therefore encoded on its own up front, and those that yield one token are recorded. Texts are then split into
pre-tokens at boundaries that no piece can span. A recorded pre-token counts as 1, and only the rest are BPE-encoded.
"""

import re
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wellpanel.llm.bpe import BytePairCodec, read_supported_tokenizer
from wellpanel.llm.kernels import cache_per_worker, make_text_udf
from wellpanel.llm.vocabulary import (
    TOKENIZER_SLICE_BYTES,
    pre_tokenize,
    read_vocabulary,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SINGLE_PRE_TOKEN_PATTERN = re.compile(r" *[^ \n]*|\n")
# This text's token count changes if the model normalizes text, trims spaces or omits the leading space.
_PROBE_TEXT = "Uncharacteristically  \N{LATIN SMALL LIGATURE FI}ne,\te\N{COMBINING ACUTE ACCENT}\n\U00013000 1234   "
# Limits of each worker's LRU cache of token counts: number of entries, and pre-token length in bytes.
_REMEMBERED_WORDS, _LONGEST_REMEMBERED = 2**19, 32


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, using a byte-level BPE ``.json`` or SentencePiece BPE model.

    No BOS or EOS token is added. A special token in a text counts as one token with a ``.json`` model, and as ordinary
    text with SentencePiece. Null and empty texts count as 0. Rows are counted independently. An existing ``n_tokens``
    column is replaced, and all others pass through. Models that normalize text or whose pieces span words are rejected.
    """
    if model_path.endswith(".json"):
        counter_cls, model = BytePairCounter, read_supported_tokenizer(model_path)
    else:
        counter_cls, model = SentencePieceCounter, read_vocabulary(model_path)
    single_tokens = counter_cls(model).whole_tokens()
    get_worker_state = cache_per_worker(
        docs.sparkSession, lambda: (counter_cls(model), single_tokens)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        counter, cached_single_tokens = get_worker_state()
        return pa.array(counter.count(texts, cached_single_tokens))

    return docs.withColumn(
        "n_tokens", make_text_udf(count_batch, "long", TOKENIZER_SLICE_BYTES)("text")
    )


class _CachingTokenCounter(ABC):
    """Base counter that counts known single-token pre-tokens as 1 and encodes the rest, caching recent counts."""

    def __init__(self):
        self._recent = pa.table(
            {"word": pa.array([], pa.binary()), "length": pa.array([], pa.int64())}
        )

    @abstractmethod
    def merged_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token after BPE merges."""

    def _totals(
        self,
        single_tokens: pa.Array,
        pre_tokens: pa.DictionaryArray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        distinct = pre_tokens.dictionary
        unmatched_indices = np.flatnonzero(
            ~pc.is_in(distinct, single_tokens).to_numpy(zero_copy_only=False)
        )
        lengths = np.ones(len(distinct), np.int64)
        lengths[unmatched_indices] = self._recalled_or_merged(
            distinct.take(unmatched_indices)
        )
        return np.diff(
            np.append(0, np.cumsum(lengths[pre_tokens.indices.to_numpy()]))[bounds]
        )

    def _recalled_or_merged(self, words: pa.Array) -> np.ndarray:
        word_indices = pc.index_in(self._recent["word"], words)
        lengths = np.zeros(len(words), np.int64)
        lengths[word_indices.drop_null().to_numpy()] = (
            self._recent["length"].filter(word_indices.is_valid()).to_numpy()
        )
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self.merged_lengths(words.take(misses))
        is_cacheable = pc.less_equal(pc.binary_length(words), _LONGEST_REMEMBERED)
        latest_entries = pa.table({"word": words, "length": lengths}).filter(
            is_cacheable
        )
        self._recent = pa.concat_tables(
            [latest_entries, self._recent.filter(word_indices.is_null())]
        )
        self._recent = self._recent[:_REMEMBERED_WORDS].combine_chunks()
        return lengths


class SentencePieceCounter(_CachingTokenCounter):
    """Token counter for a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=model)

    def whole_tokens(self) -> pa.Array:
        """Validate that pre-tokens can be counted independently, and return the pieces that encode as a single token."""
        processor = self._processor
        reserved_checks = processor.is_control, processor.is_unknown, processor.is_byte
        pieces = [
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            for token_id in range(processor.get_piece_size())
            if not any(check(token_id) for check in reserved_checks)
        ]
        if not all(map(_SINGLE_PRE_TOKEN_PATTERN.fullmatch, pieces)):
            raise ValueError("The model has pieces that span words or lines")
        (probe_count,) = self.count(pa.array([_PROBE_TEXT]), pa.array([], pa.binary()))
        if probe_count != len(processor.encode(_PROBE_TEXT)):
            raise ValueError(
                "The model changes a text in other ways than by putting a space before it"
            )
        piece_bytes = pa.array(pieces, pa.binary())
        return piece_bytes.filter(self.merged_lengths(piece_bytes) == 1)

    def count(self, texts: pa.Array, single_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each text. The model prepends a space to every non-empty text."""
        prefixed_texts = pa.array(
            [
                text and " " + text.replace(_SPACE_MARK, " ")
                for text in texts.to_pylist()
            ]
        )
        return self._totals(
            single_tokens, *pre_tokenize(prefixed_texts, _find_pre_token_starts)
        )

    def merged_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token after BPE merges. A newline isolates the model's leading space."""
        words = pre_tokens.cast(pa.string()).to_numpy(zero_copy_only=False)
        encoded = self._processor.encode(
            ["\n", *("\n" + word for word in words)], num_threads=1
        )
        lengths = np.fromiter(map(len, encoded), np.int64)
        return lengths[1:] - lengths[0]


class BytePairCounter(_CachingTokenCounter):
    """Counts the tokens of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, model: bytes):
        super().__init__()
        self._codec = BytePairCodec(model)

    def whole_tokens(self) -> pa.Array:
        """Return the vocabulary entries that encode as a single token."""
        return self._codec.spellings.filter(
            self.merged_lengths(self._codec.spellings) == 1
        )

    def count(self, texts: pa.Array, single_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        split_texts, pre_tokens, bounds = self._codec.split(texts)
        segment_counts = np.array([len(parts) // 2 + 1 for parts in split_texts])
        ordinary_token_counts = np.add.reduceat(
            self._totals(single_tokens, pre_tokens, bounds),
            np.cumsum(segment_counts) - segment_counts,
        )
        return ordinary_token_counts + segment_counts - 1

    def merged_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token after BPE merges."""
        return np.diff(self._codec.encoder.encode(pre_tokens).offsets.to_numpy())


def _find_pre_token_starts(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return the start offset of each pre-token, which is either a newline or a word with its leading spaces."""
    byte_values = np.frombuffer(data, np.uint8)
    is_space = byte_values == ord(" ")
    is_newline = byte_values == ord("\n")
    is_start = is_newline.copy()
    is_start[1:] |= is_newline[:-1] | (is_space[1:] & ~is_space[:-1])
    is_start[bounds[bounds < len(byte_values)]] = True
    return np.flatnonzero(is_start)
