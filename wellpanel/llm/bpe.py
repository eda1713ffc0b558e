"""Encode and decode documents with a byte-level BPE vocabulary, using the algorithm in ``prefix_encoder``.

Token ids are stored as packed little-endian unsigned 32-bit integers: read them with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
import re
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from wellpanel.llm.kernels import cache_per_worker, make_text_udf
from wellpanel.llm.prefix_encoder import PrefixEncoder
from wellpanel.llm.shingles import CharacterMap, code_points
from wellpanel.llm.vocabulary import (
    TOKENIZER_SLICE_BYTES,
    pre_tokenize,
    read_vocabulary,
)
from wellpanel.operators.columns import unique_column_name

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPACE, _LETTER, _NUMBER, _SIGN = range(4)


def encode_documents(
    docs_df: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, the packed ids of the whole ``text`` under a byte-level BPE ``tokenizer.json``.

    With ``decode``, the ids are decoded again in the same pass, into ``decoded``. Special tokens in a text are
    recognised, and none is added. Null and empty texts have no tokens. Each row is encoded on its own. Columns with
    the names of the results are replaced, and all others pass through.
    """
    get_codec = cache_per_worker(
        docs_df.sparkSession,
        partial(BytePairCodec, read_supported_tokenizer(tokenizer_path)),
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["token_ids", "decoded"]
        )

    if not decode:
        encode_udf = make_text_udf(
            lambda texts: get_codec().encode(texts), "binary", TOKENIZER_SLICE_BYTES
        )
        return docs_df.withColumn("token_ids", encode_udf("text"))
    temp_col = unique_column_name(docs_df, "round_trip")
    round_trip_udf = make_text_udf(
        round_trip, "token_ids binary, decoded string", TOKENIZER_SLICE_BYTES
    )
    encoded_df = docs_df.withColumn(temp_col, round_trip_udf("text"))
    return encoded_df.withColumns(
        {name: F.col(temp_col)[name] for name in ("token_ids", "decoded")}
    ).drop(temp_col)


def decode_documents(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the packed ``token_ids``, including special tokens, into a ``decoded`` column.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    get_codec = cache_per_worker(
        df.sparkSession,
        partial(BytePairCodec, read_supported_tokenizer(tokenizer_path)),
    )
    return df.withColumn(
        "decoded",
        make_text_udf(lambda ids: get_codec().decode(ids), "string")("token_ids"),
    )


def read_supported_tokenizer(path: str) -> bytes:
    """The content of a ``tokenizer.json``, refused if it asks for anything that ``BytePairCodec`` does not do."""
    content = read_vocabulary(path)
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} does not define a plain byte-level BPE tokenizer")
    return content


class BytePairCodec:
    """Turns batches of texts into packed ids and back, given the content of a ``tokenizer.json``."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        char_to_byte = _build_char_to_byte_map()
        token_bytes = {
            text: bytes(map(char_to_byte.get, text))
            for text in vocabulary
            if text not in special_tokens
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        bytes_to_id = {raw: vocabulary[text] for text, raw in token_bytes.items()}
        self.encoder = PrefixEncoder(
            bytes_to_id,
            [(token_bytes[left], token_bytes[right]) for left, right in merge_pairs],
        )

        id_to_bytes = {i: raw for raw, i in bytes_to_id.items()} | {
            i: text.encode() for text, i in special_tokens.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._special_ids = {
            text: token_id.to_bytes(4, "little")
            for text, token_id in special_tokens.items()
        }
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def split(
        self, texts: pa.Array
    ) -> tuple[list[list[str]], pa.DictionaryArray, np.ndarray]:
        """Split each text into alternating ordinary spans and special tokens, and ``pre_tokenize`` the spans."""
        split_texts = [self._special_pattern.split(text) for text in texts.to_pylist()]
        ordinary_spans = pa.array(
            [part for parts in split_texts for part in parts[::2]], pa.string()
        )
        return split_texts, *pre_tokenize(ordinary_spans, _find_pre_token_starts)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        split_texts, pre_tokens, bounds = self.split(texts)
        encoded = self.encoder.encode(pre_tokens.dictionary).take(pre_tokens.indices)
        ids = encoded.values.to_numpy()
        span_ids = (
            ids[start:stop].tobytes()
            for start, stop in pairwise(encoded.offsets.to_numpy()[bounds])
        )
        packed = [
            b"".join([self._special_ids.get(part) or next(span_ids) for part in parts])
            for parts in split_texts
        ]
        return pa.array(packed, pa.binary())

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        rows = [np.frombuffer(row, "<u4") for row in packed.to_pylist()]
        token_bytes = self.spellings.take(
            np.minimum(np.concatenate(rows), len(self.spellings) - 1)
        )
        bounds = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(bounds, token_bytes), b"")
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"))
    return next(
        (
            char_class
            for char_class, example in examples
            if len(split(example + character)) == 1
        ),
        _SPACE,
    )


_CHAR_CLASSES = CharacterMap(_classify_character)


def _find_pre_token_starts(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each pre-token starts.

    A pre-token is a contraction, or a run of one character class with an optional leading space. A whitespace run
    excludes its last character if more text follows.
    """
    offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    chars = code_points(data.decode() + "\n")
    classes = _CHAR_CLASSES(chars)
    is_text_start = np.zeros(len(chars), bool)
    is_text_start[np.searchsorted(offsets, bounds)] = True

    is_token_start = is_text_start.copy()
    is_token_start[1:] |= (classes[1:] != classes[:-1]) & (chars[:-1] != ord(" "))
    is_token_start[:-1] |= (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:]
    )
    apostrophes = np.flatnonzero(is_token_start & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[
                (chars[matches + distance] == ord(letter))
                & ~is_text_start[matches + distance]
            ]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return offsets[is_token_start[:-1]]
