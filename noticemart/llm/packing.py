"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open. A document goes into the best-fitting window; if none fits,
the fullest window is emitted to make room (Csirik and Johnson, "Bounded space on-line bin packing: best is better than
first", 2001). Windows still open at the end of each partition are merged in a small second stage.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from noticemart.llm.batches import prepare_for_python_udfs, slice_by_bytes
from noticemart.llm.documents import text_or_empty
from noticemart.llm.token_ids import TOKEN_ID_DTYPE, load_encoder
from noticemart.session import materialize

PARTITIONS_PER_MERGE = 4
_BYTES_PER_SLICE = 1 << 18
_WINDOWS_PER_BATCH = 256
# Pieces in windows left open store their token ids in `open_ids`, so the merge stage does not have to read `ids`.
_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary()), ("open_ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold up to `capacity` tokens, and each partition keeps up to `open_windows` of them open.

    A window with more than `max_padding` free slots is filled with a document's leading tokens before it is emitted.
    With `max_padding=capacity`, only documents longer than a sequence are ever split.
    """

    capacity: int = 4096
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and open_windows must be positive, and max_padding not negative"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    *,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize every document, append `end_id`, and assign each token to exactly one sequence.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `sequence_id`
    (unique, not consecutive), `offset` (in the sequence, contiguous from 0) and `ids` (little-endian unsigned 32-bit).

    `tokenizer_file` is a `tokenizers` file that must be readable by every executor. Set `word_by_word` if the tokenizer
    ignores case, drops whitespace and splits letters from punctuation: each distinct word is then encoded only once.

    Null or empty texts produce only `end_id`. Texts longer than a sequence fill whole sequences first. Every row is
    packed, even with a null or duplicate id. Ties between windows go to the least recently updated one.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = prepare_for_python_udfs(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    tokenize = partial(_tokenize_documents, tokenizer_file, word_by_word, end_id)
    schema = from_arrow_schema(_PIECE_SCHEMA)
    packed = materialize(
        texts.mapInArrow(partial(_pack_partition, tokenize, packing), schema)
    )

    def merge_group(key, open_pieces):
        return _merge_leftovers(packing, key[0].as_py(), open_pieces)

    group_id = F.floor(F.shiftright("sequence_id", 33) / PARTITIONS_PER_MERGE).alias(
        "group"
    )
    merged = (
        packed.drop("ids")
        .where(F.col("open_ids").isNotNull())
        .groupBy(group_id)
        .applyInArrow(merge_group, schema)
    )
    return packed.where(F.col("ids").isNotNull()).unionByName(merged).drop("open_ids")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, the `doc_ids` and `offsets` of its pieces, and padded `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_bytes = (
        padded_length(F.col("n_tokens"), capacity) * TOKEN_ID_DTYPE.itemsize
    ).cast("int")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids, padded_bytes, F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
        ).alias("ids"),
    )


def padded_length(n_tokens: Column, capacity: int) -> Column:
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class SequenceWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece | None:
        """Add as much of `piece` as fits, and return the remainder, if any."""
        head, remainder = (
            piece.cut(self.room) if len(piece.ids) > self.room else (piece, None)
        )
        self.pieces.append(head)
        self.room -= len(head.ids)
        return remainder


class OpenWindows:
    """Best-fit packer that keeps its open windows sorted by remaining capacity, fullest first."""

    def __init__(self, packing: PackingConfig):
        self._packing = packing
        self.windows: list[SequenceWindow] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[SequenceWindow]:
        """Pack pieces in input order, yielding each window as it is closed."""
        for piece in pieces:
            while piece is not None:
                best_idx = bisect_left(
                    self.windows, len(piece.ids), key=attrgetter("room")
                )
                if best_idx < len(self.windows):
                    window = self.windows.pop(best_idx)
                elif (
                    len(self.windows) < self._packing.open_windows
                    or len(piece.ids) >= self._packing.capacity
                ):
                    window = SequenceWindow(self._packing.capacity)
                elif (window := self.windows.pop(0)).room <= self._packing.max_padding:
                    yield window
                    continue
                piece = window.fill(piece)
                if window.room:
                    insort(self.windows, window, key=attrgetter("room"))
                else:
                    yield window

    def drain(self) -> Iterator[SequenceWindow]:
        """Flush all windows, moving pieces from the emptiest to the fullest so at most one exceeds `max_padding`."""
        pending: list[Piece] = []
        while self.windows or pending:
            window = (
                self.windows.pop(0)
                if self.windows
                else SequenceWindow(self._packing.capacity)
            )
            while window.room > self._packing.max_padding and (pending or self.windows):
                pending = pending or self.windows.pop().pieces
                if (remainder := window.fill(pending.pop())) is not None:
                    pending.append(remainder)
            yield window


def _pack_partition(
    tokenize: Callable, packing: PackingConfig, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Pack one partition. The upper 32 bits of a sequence id identify its task: even for partitions, odd for merges."""
    sequence_ids = count(2 * TaskContext.get().partitionId() << 32)
    packer = OpenWindows(packing)
    yield from _to_record_batches(
        packer.place(tokenize(batches)), sequence_ids, left_open=False
    )
    yield from _to_record_batches(packer.windows, sequence_ids, left_open=True)


def _merge_leftovers(
    packing: PackingConfig, group_id: int, open_pieces: pa.Table
) -> pa.Table:
    """Repack the open windows of up to `PARTITIONS_PER_MERGE` partitions, longest piece first."""
    sort_keys = [
        ("length", "descending"),
        ("sequence_id", "ascending"),
        ("offset", "ascending"),
    ]
    pieces = [
        Piece(
            row["doc_id"],
            row["start"],
            row["doc_tokens"],
            np.frombuffer(row["open_ids"], TOKEN_ID_DTYPE),
        )
        for row in open_pieces.sort_by(sort_keys).to_pylist()
    ]
    packer = OpenWindows(
        PackingConfig(packing.capacity, len(pieces), packing.max_padding)
    )
    windows = [*packer.place(pieces), *packer.drain()]
    return pa.Table.from_batches(
        _to_record_batches(windows, count(2 * group_id + 1 << 32), left_open=False),
        _PIECE_SCHEMA,
    )


def _to_record_batches(
    windows: Iterable[SequenceWindow], sequence_ids: Iterator[int], left_open: bool
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(windows, _WINDOWS_PER_BATCH):
        rows = []
        for window, sequence_id in zip(window_batch, sequence_ids):
            offset = 0
            for doc_id, start, doc_tokens, token_ids in window.pieces:
                token_columns = (
                    (None, token_ids.tobytes())
                    if left_open
                    else (token_ids.tobytes(), None)
                )
                rows.append(
                    (
                        doc_id,
                        start,
                        len(token_ids),
                        doc_tokens,
                        sequence_id,
                        offset,
                        *token_columns,
                    )
                )
                offset += len(token_ids)
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)


def _tokenize_documents(
    tokenizer_file: str, word_by_word: bool, end_id: int, batches: Iterator
) -> Iterator[Piece]:
    encoder = load_encoder(tokenizer_file, word_by_word)
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _BYTES_PER_SLICE):
            for doc_id, token_ids in zip(
                batch["doc_id"][rows].to_pylist(), encoder.encode(batch["text"][rows])
            ):
                yield Piece(
                    doc_id,
                    0,
                    len(token_ids) + 1,
                    np.concatenate([token_ids, end_token]),
                )
