"""Tests for byte-pair encoding and token counts against the tokenizers and SentencePiece libraries."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    extra_columns_unchanged,
    in_id_order,
    make_documents,
    random_text,
    table,
)
from wellpanel.llm import jobs
from wellpanel.llm.bpe import BytePairCodec, decode_documents, encode_documents
from wellpanel.llm.prefix_encoder import PrefixEncoder
from wellpanel.llm.token_counts import (
    BytePairCounter,
    SentencePieceCounter,
    count_tokens,
)
from wellpanel.llm.vocabulary import read_vocabulary, vocabulary_path

FRAGMENTS = [
    *"astdmlrve  '''\n\t\r01-=.é日😀▁\xa0\x1c\x85 ́\U00011db0",
    "<|endoftext|>",
    "<s>",
    " the",
    "ing",
]
LONG_WORDS = [
    "a" * 3001,
    "x " + "a" * 200_001,
    " " * 700 + "x",
    "-" * 9999,
    random_text(2, 1500, "acgt").replace(" ", ""),
]
TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    *LONG_WORDS,
    "<|endoftext|>",
    "it's  I'LL 're",
    random_text(1, 50_000),
]


@pytest.fixture(scope="module")
def byte_pairs() -> str:
    return vocabulary_path(jobs.BPE_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def pieces() -> str:
    return vocabulary_path(jobs.SENTENCEPIECE_MODEL_FILE)


def make_random_texts() -> list[str]:
    rng = random.Random(3)
    fragment_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(6000)
    ]
    code_points = [
        code_point
        for code_point in range(0, 0x32400, 17)
        if not 0xD800 <= code_point < 0xE000
    ]
    return fragment_texts + [
        f"a{chr(code_point)}'s 1{chr(code_point)}!" for code_point in code_points
    ]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_codec_matches_reference_and_round_trips_random_texts(byte_pairs):
    texts = make_random_texts()
    codec = BytePairCodec(read_vocabulary(byte_pairs))
    reference = Tokenizer.from_file(byte_pairs)
    encoded = codec.encode(pa.array(texts))
    assert list(map(unpacked, encoded.to_pylist())) == [
        reference.encode(text).ids for text in texts
    ]
    assert codec.decode(encoded).to_pylist() == texts


def test_prefix_encoder_picks_compatible_last_token_over_longest_match():
    merges = [(b"a", b"b"), (b"b", b"c"), (b"bc", b"d"), (b"a", b"a")]
    ids = {bytes([byte]): byte for byte in range(256)} | {
        b"ab": 256,
        b"bc": 257,
        b"bcd": 258,
        b"aa": 259,
    }
    encoded = PrefixEncoder(ids, merges).encode(
        pa.array([b"abcd", b"bcd", b"", b"aaa", b"aab"])
    )
    assert encoded.to_pylist() == [[256, 99, 100], [258], [], [259, 97], [97, 256]]
    with pytest.raises(ValueError, match="each token once"):
        PrefixEncoder(ids | {b"abc": 260}, [*merges, (b"a", b"bc")])


def test_documents_round_trip_through_encode_and_decode(spark, byte_pairs):
    reference = Tokenizer.from_file(byte_pairs)
    docs_df = make_documents(spark, TOKENIZER_EDGE_CASES)
    two_step_df = decode_documents(encode_documents(docs_df, byte_pairs), byte_pairs)
    for rows in map(
        in_id_order, (encode_documents(docs_df, byte_pairs, decode=True), two_step_df)
    ):
        assert [unpacked(row.token_ids) for row in rows] == [
            reference.encode(text or "").ids for text in TOKENIZER_EDGE_CASES
        ]
        assert [row.decoded for row in rows] == [
            text or "" for text in TOKENIZER_EDGE_CASES
        ]
        assert extra_columns_unchanged(rows)


def test_decoding_invalid_ids_matches_reference(spark, byte_pairs):
    # Synthetic ids covering an incomplete UTF-8 sequence, an out-of-vocabulary id and a special token.
    ids = [64, 127, 70_000, 50_256]
    encoded_df = table(
        spark,
        [(0, np.array(ids, "<u4").tobytes()), (1, None)],
        "doc_id long, token_ids binary",
    )
    expected = Tokenizer.from_file(byte_pairs).decode(ids, skip_special_tokens=False)
    assert [
        row.decoded for row in in_id_order(decode_documents(encoded_df, byte_pairs))
    ] == [expected, ""]


def test_rejects_tokenizer_with_normalizer(spark, byte_pairs, tmp_path):
    tokenizer_path = tmp_path / "tokenizer.json"
    tokenizer_path.write_text(
        json.dumps(
            json.loads(read_vocabulary(byte_pairs)) | {"normalizer": {"type": "NFC"}}
        )
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        encode_documents(make_documents(spark, []), str(tokenizer_path))


def reference_token_counts(path: str, texts: list[str]) -> list[int]:
    if path.endswith(".json"):
        return list(map(len, map(Tokenizer.from_file(path).encode, texts)))
    return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        (jobs.SENTENCEPIECE_MODEL_FILE, SentencePieceCounter),
        (jobs.BPE_VOCABULARY_FILE, BytePairCounter),
    ],
)
def test_counts_match_reference_and_single_token_words_skip_merging(
    name, kind, monkeypatch
):
    texts = make_random_texts()
    path = vocabulary_path(name)
    counter = kind(read_vocabulary(path))
    merged_words = set()
    whole_tokens = counter.whole_tokens()
    original_merge = counter.merged_lengths
    monkeypatch.setattr(
        counter,
        "merged_lengths",
        lambda words: merged_words.update(words.to_pylist()) or original_merge(words),
    )
    for batch in (texts, [""], ["the"], ["<|endoftext|>"]):
        assert counter.count(
            pa.array(batch), whole_tokens
        ).tolist() == reference_token_counts(path, batch)
    assert (
        b" the" in whole_tokens.to_pylist()
        and merged_words
        and merged_words.isdisjoint(whole_tokens.to_pylist())
    )


def test_cached_words_skip_merging_and_eviction_preserves_counts(pieces, monkeypatch):
    monkeypatch.setattr("wellpanel.llm.token_counts._REMEMBERED_WORDS", 60)
    counter = SentencePieceCounter(read_vocabulary(pieces))
    cache_misses = []
    whole_tokens = counter.whole_tokens()
    original_merge = counter.merged_lengths
    monkeypatch.setattr(
        counter,
        "merged_lengths",
        lambda words: cache_misses.append(len(words)) or original_merge(words),
    )
    for text in (
        random_text(0, 50),
        random_text(0, 50),
        random_text(1, 50),
        random_text(0, 50),
    ):
        assert counter.count(
            pa.array([text]), whole_tokens
        ).tolist() == reference_token_counts(pieces, [text])
    assert cache_misses[1] == 0 < cache_misses[3] < cache_misses[0]


@pytest.mark.parametrize(
    "name", [jobs.SENTENCEPIECE_MODEL_FILE, jobs.BPE_VOCABULARY_FILE]
)
def test_count_tokens_handles_edge_case_documents(spark, name):
    path = vocabulary_path(name)
    rows = in_id_order(count_tokens(make_documents(spark, TOKENIZER_EDGE_CASES), path))
    assert [row.n_tokens for row in rows] == reference_token_counts(
        path, [text or "" for text in TOKENIZER_EDGE_CASES]
    )
    assert extra_columns_unchanged(rows)


@pytest.mark.parametrize(
    "rows", [[], [(None, "the end"), (1, "the end"), (1, "the end")]]
)
def test_handles_empty_input_null_ids_and_duplicate_rows(
    spark, byte_pairs, pieces, rows
):
    result_df = count_tokens(encode_documents(table(spark, rows), byte_pairs), pieces)
    assert [(row.n_tokens, len(row.token_ids)) for row in result_df.collect()] == [
        (2, 8)
    ] * len(rows)


def test_jobs_match_reference_tokenizers_on_sample_data(
    spark, sample_dir, byte_pairs, pieces
):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    reference = Tokenizer.from_file(byte_pairs)
    ids_per_doc = [np.array(reference.encode(text).ids, "<u4") for text in texts]
    assert [
        tuple(row)[1:]
        for row in in_id_order(jobs.byte_pair_round_trip(spark, sample_dir))
    ] == [
        (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for token_ids, text in zip(ids_per_doc, texts)
    ]
    counts = map(len, SentencePieceProcessor(model_file=pieces).encode(texts))
    assert [
        tuple(row)[1:] for row in in_id_order(jobs.token_counts(spark, sample_dir))
    ] == [
        (len(text.encode()), count, count > 4096) for text, count in zip(texts, counts)
    ]
