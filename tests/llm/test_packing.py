import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from noticemart.llm import jobs
from noticemart.llm.packing import (
    OpenWindows,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from noticemart.llm.token_ids import load_encoder
from tests.llm.corpus import generate_text, table, tokenizer_path

WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *"aS'é1.,!   \n\0\x1c\xa0\u0301中",
    "responsibilities",
    "zqxj",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's ^ a^b <|endoftext|>x ΟΔΟΣ e ́e z\x1cy",
    "日本語　🙂 12,5",
    generate_text(0, 9000),
]


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(pieces) -> list[int]:
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == length_by_sequence[piece.sequence_id] and piece.length > 0
        )
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


def run_packer(config: PackingConfig, lengths: list[int]) -> tuple[list, OpenWindows]:
    packer = OpenWindows(config)
    documents = [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    return list(packer.place(documents)), packer


def piece_lengths(windows) -> list[list[int]]:
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(WORD_BPE, True), ("byte_bpe_50k.json", False)]
)
def test_every_token_is_packed_exactly_once(spark, name, word_by_word):
    texts = EDGE_CASE_TEXTS + [
        generate_text(seed, random.Random(seed).randint(1, 60)) for seed in range(200)
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (7, texts[7]),
        (7, "another text under the same id"),
    ]
    config = PackingConfig(capacity=128, open_windows=4, max_padding=3)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    pieces = pack_documents(
        table(spark, rows), tokenizer_path(name), 2, config, word_by_word=word_by_word
    ).collect()

    encoded = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    assert Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    ) == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    _, *all_but_shortest = sorted(sequence_lengths(pieces))
    assert 125 <= min(all_but_shortest) and max(all_but_shortest) == 128


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_word_by_word_encoding_matches_full_text_encoding(texts):
    word_encoder, text_encoder = (
        load_encoder(tokenizer_path(WORD_BPE), word_by_word)
        for word_by_word in (True, False)
    )
    assert list(map(list, word_encoder.encode(pa.array(texts)))) == list(
        map(list, text_encoder.encode(pa.array(texts)))
    )


def test_selects_best_fit_and_evicts_fullest_window():
    emitted, packer = run_packer(
        PackingConfig(10, open_windows=2, max_padding=10), [5, 7, 2, 6]
    )
    assert piece_lengths(emitted) == [[7, 2]] and piece_lengths(packer.windows) == [
        [6],
        [5],
    ]


def test_best_fit_prefers_older_window_on_tie():
    emitted, _ = run_packer(PackingConfig(10, open_windows=2), [6, 6, 4])
    assert [piece.doc_id for piece in emitted[0].pieces] == [0, 2]


def test_splits_document_to_fill_window_exceeding_max_padding():
    emitted, packer = run_packer(
        PackingConfig(10, open_windows=1, max_padding=1), [6, 7]
    )
    assert piece_lengths(emitted) == [[6, 4]] and piece_lengths(packer.windows) == [[3]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40)), st.integers(1, 4), st.integers(0, 16))
def test_respects_window_and_padding_limits_without_losing_tokens(
    lengths, open_windows, max_padding
):
    emitted, packer = run_packer(PackingConfig(16, open_windows, max_padding), lengths)
    assert len(packer.windows) <= open_windows
    window_lengths = sorted(map(sum, piece_lengths([*emitted, *packer.drain()])))
    assert sum(window_lengths) == sum(lengths) and all(
        16 - max_padding <= length <= 16 for length in window_lengths[1:]
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def serialize_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (1, 2, 8, 1, serialize_ids(7)),
        (1, 0, 9, 2, serialize_ids(5, 6)),
        (2, 0, 3, 4, serialize_ids(1, 2, 3, 4)),
    ]
    pieces_df = table(
        spark,
        rows,
        "sequence_id long, offset long, doc_id long, length long, ids binary",
    )
    assert sorted(
        map(tuple, assemble_sequences(pieces_df, pad_id=300, capacity=6).collect())
    ) == [
        (1, 3, [9, 8], [0, 2], serialize_ids(5, 6, 7, 300, 300, 300)),
        (2, 4, [3], [0], serialize_ids(1, 2, 3, 4)),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(table(spark, []), tokenizer_path(WORD_BPE), 2).collect() == []


def test_sample_corpus_is_packed_with_under_one_percent_padding(spark, sample_dir):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    tokens_by_doc = {
        row.doc_id: np.array(encode_with_eos(tokenizer, row.text), "<u4")
        for row in documents
    }
    assert all(
        piece.ids_crc32
        == zlib.crc32(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 4096 * len(lengths)
    )
