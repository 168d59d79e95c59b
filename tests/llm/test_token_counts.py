import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from noticemart.llm.__main__ import main
from noticemart.llm.token_counts import count_batch, count_tokens
from tests.llm.corpus import generate_text, table, row_counts, tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"'strevmld S1.\n\t\r\x00\x1c\x85\xa0 é中٣🙂",
    "  ",
    "'re",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_counts_match_tokenizers_library(library_count, texts):
    assert count_batch(tokenizer_path(BYTE_BPE), pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_edge_case_rows_are_counted_without_truncation(spark, library_count):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=30_000))
    texts = [
        None,
        "",
        " ",
        "a" * 100_001,
        "=" * 777 + " " * 555,
        long_word,
        generate_text(1, 40_000),
        "x<|endoftext|> y",
    ]
    rows = [*enumerate(texts), (None, "no id"), (2, " "), (2, "the same id")]
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert row_counts(
        count_tokens(table(spark, rows), tokenizer_path(BYTE_BPE))
    ) == row_counts(expected)


def test_multi_megabyte_text_is_counted_in_chunks(library_count):
    sentence = " It's  déjà vu,\n\n 12 times."
    texts = pa.array(["short", sentence * 400_000, ""])
    assert count_batch(tokenizer_path(BYTE_BPE), texts).to_pylist() == [
        1,
        400_000 * library_count(sentence),
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(table(spark, []), tokenizer_path(BYTE_BPE)).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(table(spark, []), tokenizer_path("word_bpe_49k.json"))


def test_cli_writes_token_counts_for_sample_corpus(
    spark, sample_dir, output_dir, library_count
):
    main(["document_token_counts", "--data-dir", sample_dir, "--output", output_dir])
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [
        (row.doc_id, len(row.text.encode()), library_count(row.text))
        for row in documents
    ]
    assert row_counts(spark.read.parquet(output_dir)) == row_counts(
        (*row, row[2] > 1024) for row in expected
    )
