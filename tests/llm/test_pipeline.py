"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import replace_random_words, random_text, table
from wellpanel.llm.jobs import BPE_VOCABULARY_FILE
from wellpanel.llm.vocabulary import vocabulary_path
from wellpanel.sources.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    item = random_text("item", 25)
    footer = random_text("footer", 90)
    clean_texts = {doc_id: random_text(doc_id, 100) for doc_id in range(12)}
    texts = {doc_id: f"{text}\n{footer}" for doc_id, text in clean_texts.items()}
    # Document 23 is a near duplicate of document 3 only after the footer is removed.
    texts |= {
        20: None,
        21: "12345",
        22: texts[2],
        23: replace_random_words(clean_texts[3], 0, 1),
        24: f"{random_text(24, 200)} {item}",
    }
    rows = [(doc_id, text, "made-up", None, None) for doc_id, text in texts.items()]
    table(spark, rows + rows[:2], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(0, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    reference_tokenizer = Tokenizer.from_file(vocabulary_path(BPE_VOCABULARY_FILE))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in encoded
    ) == [
        (doc_id, reference_tokenizer.encode(text).ids)
        for doc_id, text in clean_texts.items()
    ]


def test_line_deduplication_updates_n_chars(spark):
    docs = table(
        spark,
        [(doc_id, f"é{doc_id}\nshared", "made-up", "web", 9) for doc_id in range(10)],
        SCHEMA,
    )
    assert {
        row.n_chars
        for row in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()
    } == {2}


def test_empty_table_preserves_schema_until_last_stage(spark, sample_dir):
    docs = table(spark, [], SCHEMA)
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
    assert docs.collect() == []
