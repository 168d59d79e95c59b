"""Detect and remove repeated passages using the LCP (longest common prefix) intervals of an enhanced suffix array.

A corpus-wide suffix array does not fit on one machine, so Spark partitions the suffixes. Each window of `min_bytes`
bytes has an anchor (minimizer): its short substring with the smallest hash. Identical windows have the same anchor, and
adjacent windows usually do too, so a text splits into overlapping pieces, one per anchor. Pieces whose anchor occurs
once are filtered out before any text is shuffled; the rest are deduplicated and partitioned by anchor. A skewed anchor,
with too many distinct pieces, is not sent to a single task: its pieces are split again using longer anchors.

Each task sorts the suffixes of its pieces and traverses the LCP interval tree with a stack. An interval whose suffixes
are not all preceded by the same byte is a maximal repeat, and each of its suffixes is an occurrence (Abouelhoda,
Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from noticemart.llm.batches import (
    prepare_for_python_udfs,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
    struct_array,
    rebatch_by_group,
)
from noticemart.llm.documents import (
    document_key,
    merge_spans,
    total_span_length,
    text_or_empty,
    bind_once,
)
from noticemart.operators.joins import per_key
from noticemart.session import Materializer, materialize, temporary_tables

MIN_BYTES = 200
MAX_PIECES = 1024
_ANCHOR_BYTES = 32
_PIECES_PER_ARRAY = 64
_RECURRING_WINDOWS = 32
_POSITION_MASK = np.uint64(0xFFFF)
_PIECE_BOUNDS_TYPE = "array<struct<anchor long, offset int, length int, hits int>>"
_REPEATS_SCHEMA = (
    "piece struct<anchor long, content long>, cover array<struct<start long, end long>>, "
    "repeats array<struct<group binary, start long, length long, n_occurrences long>>"
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_pieces: int = MAX_PIECES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal removed ranges), `n_removed` and the `kept`
    bytes, which may start or end mid-character. All occurrences are removed, including the first, so no tie-breaking is
    needed. Occurrences may overlap or share a document, but never cross a document boundary. `max_pieces` limits memory
    per task and does not affect the result.

    Null text is treated as empty, and text is never truncated. Rows with a null or duplicate id are processed normally,
    and duplicate rows count as repeats of each other. Other columns are ignored; empty input gives empty output.
    """
    texts = _to_keyed_bytes(docs)
    with temporary_tables(docs.sparkSession) as store:
        piece_spans = _find_repeats(texts, min_bytes, max_pieces, store).select(
            "key", "offset", F.inline("cover")
        )
        doc_spans = piece_spans.withColumns(
            {name: F.col("offset") + F.col(name) for name in ("start", "end")}
        )
        removed_spans = materialize(merge_spans(doc_spans))
    spans = F.coalesce("spans", F.array())
    return texts.join(removed_spans, "key", "left").select(
        "key.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        total_span_length(spans).alias("n_removed"),
        bind_once(F.col("data"), lambda data: _remove_byte_spans(data, spans)).alias(
            "kept"
        ),
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_pieces: int = MAX_PIECES
) -> DataFrame:
    """Return one row per repeat occurrence: `group_id`, `length`, `n_occurrences`, `doc_id` and byte offset `start`.

    Repeats in adjacent pieces are merged when they have the same occurrences. A long passage therefore forms one
    group, unless a more frequent passage interrupts it. Nulls and duplicates are handled as in `remove_repeats`.
    """
    with temporary_tables(docs.sparkSession) as store:
        repeats = _find_repeats(
            _to_keyed_bytes(docs), min_bytes, max_pieces, store
        ).select("key", "offset", F.inline("repeats"))
        positions = store(repeats.withColumn("start", F.col("offset") + F.col("start")))
        first_starts = per_key(
            positions,
            ["group"],
            F.min(F.struct("key", "start"))["start"].alias("first"),
        )
        shifts = store(
            positions.join(first_starts, "group").withColumn(
                "shift", F.col("start") - F.col("first")
            )
        )
        # Groups have the same occurrences when their documents and offsets relative to the first occurrence match.
        fingerprint = F.sum(F.xxhash64("key", "shift").cast("decimal(38, 0)"))
        segments = shifts.groupBy("group", F.col("first").alias("start"), "length").agg(
            fingerprint.alias("key")
        )
        passages = merge_spans(
            segments.withColumn("end", F.col("start") + F.col("length"))
        )
        leading_groups = segments.groupBy("key", "start").agg(
            F.min("group").alias("group")
        )
        passage_groups = passages.select("key", F.inline("spans")).join(
            leading_groups, ["key", "start"]
        )
        lengths = passage_groups.select(
            "group", (F.col("end") - F.col("start")).alias("length")
        )
        occurrences = (
            shifts.drop("length")
            .join(lengths, "group")
            .withColumn("group_id", F.lower(F.hex("group")))
        )
        return materialize(
            occurrences.select(
                "group_id", "length", "n_occurrences", "key.doc_id", "start"
            )
        )


def _to_keyed_bytes(docs: DataFrame) -> DataFrame:
    texts = prepare_for_python_udfs(docs.select("doc_id", "text"))
    return texts.select(
        document_key(),
        text_or_empty().cast("binary").alias("data"),
        F.lit(1).alias("copies"),
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _find_repeats(
    strings: DataFrame,
    window: int,
    max_pieces: int,
    store: Materializer,
    anchor_sizes: Sequence[int] = (),
) -> DataFrame:
    """Return the `repeats` and their `cover` per piece of `strings`, with the source `key` and the piece's `offset`.

    The longest anchor is the whole window. Pieces sharing such an anchor are all alike, so no skew remains.
    """
    if not 8 <= window <= 4096:
        raise ValueError("min_bytes must lie between 8 and 4096")
    size, *larger_sizes = anchor_sizes or sorted(
        {min(_ANCHOR_BYTES, max(8, window // 2)), window - window // 12, window}
    )
    occurrences = store(_find_shared_anchor_pieces(strings, window, size, store))
    pieces = store(
        occurrences.groupBy("piece", "data")
        .agg(F.sum("copies").alias("copies"))
        .select("*", "piece.anchor")
    )
    piece_counts = per_key(pieces, ["anchor"], F.count("*").alias("n_pieces"))
    skewed_anchors = store(
        piece_counts.where(F.lit(bool(larger_sizes)) & (F.col("n_pieces") > max_pieces))
    )

    partitioned = (
        pieces.join(skewed_anchors, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeats = partitioned.mapInArrow(
        partial(_scan_pieces, window), _REPEATS_SCHEMA
    ).withColumn("inner", F.lit(0))
    if not skewed_anchors.isEmpty():
        skewed_pieces = store(
            pieces.join(skewed_anchors, "anchor", "left_semi").withColumnRenamed(
                "piece", "key"
            )
        )
        nested_repeats = _find_repeats(
            skewed_pieces, window, max_pieces, store, larger_sizes
        )
        repeats = repeats.unionByName(
            nested_repeats.withColumnsRenamed({"key": "piece", "offset": "inner"})
        )
    located_repeats = occurrences.select("key", "offset", "piece").join(
        repeats, "piece"
    )
    return located_repeats.select(
        "key", (F.col("offset") + F.col("inner")).alias("offset"), "cover", "repeats"
    )


def _find_shared_anchor_pieces(
    strings: DataFrame, window: int, anchor_size: int, store: Materializer
) -> DataFrame:
    """Return each piece whose anchor occurs more than once, with its id (`piece`), `data` and source location."""
    splitter = partial(_split_batch_into_pieces, window, anchor_size)
    bounds = store(
        strings.select(
            "key",
            "copies",
            F.inline(map_texts(F.col("data"), splitter, _PIECE_BOUNDS_TYPE)),
        )
    )
    shared = per_key(
        bounds, ["anchor"], F.sum(F.col("hits") * F.col("copies")).alias("total")
    ).where("total > 1")
    bounds_agg = F.collect_set(F.struct("anchor", "offset", "length")).alias("cuts")
    bounds_by_key = store(
        bounds.join(shared, "anchor", "left_semi").groupBy("key").agg(bounds_agg)
    )

    def extract_pieces(data: Column) -> Column:
        return F.transform(
            "cuts",
            lambda piece: piece.withField(
                "data", F.substr(data, piece.offset + 1, piece.length)
            ),
        )

    pieces = strings.join(bounds_by_key, "key").select(
        "key", "copies", F.inline(bind_once(F.col("data"), extract_pieces))
    )
    piece_id = F.struct("anchor", F.xxhash64("data").alias("content"))
    return pieces.select("key", "offset", "copies", "data", piece_id.alias("piece"))


def _split_batch_into_pieces(
    window: int, anchor_size: int, strings: pa.Array
) -> pa.Array:
    """Return each string's piece bounds. Long strings are processed in blocks so that positions fit in 16 bits."""
    step = int(_POSITION_MASK) - window
    blocks = [np.empty((4, 0), np.int64)]
    counts = np.zeros(len(strings), np.int64)
    for row, data in enumerate(strings.to_pylist()):
        for start in range(0, len(data) - window + 1, step):
            blocks.append(
                _split_block_into_pieces(
                    data[start : start + step + window - 1], start, window, anchor_size
                )
            )
            counts[row] += blocks[-1].shape[1]
    bounds = np.concatenate(blocks, axis=1)
    offset, length, hits = bounds[1:].astype(np.int32)
    return list_array(
        struct_array(anchor=bounds[0], offset=offset, length=length, hits=hits), counts
    )


def _split_block_into_pieces(
    data: bytes, start: int, window: int, anchor_size: int
) -> np.ndarray:
    """Return each piece's anchor, offset and length, and the number of its positions selected as that anchor."""
    byte_8grams = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = mix_hash64(
        _widen_windows(
            byte_8grams, 8, anchor_size, lambda left, right: mix_hash64(left) + right
        )
    )
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_windows(packed_hashes, 1, window - anchor_size + 1, np.minimum)
    run_starts = np.flatnonzero(_run_start_mask(minimizers))
    anchors = hashes[minimizers[run_starts] & _POSITION_MASK].view(np.int64)
    # In periodic text, consecutive runs have the same anchor. Merge their windows into one piece, up to a size limit.
    first_runs = np.flatnonzero(
        _run_start_mask(anchors) | _run_start_mask(run_starts // _RECURRING_WINDOWS)
    )
    lengths = np.diff(run_starts[first_runs], append=len(minimizers)) + window - 1
    return np.array(
        [
            anchors[first_runs],
            start + run_starts[first_runs],
            lengths,
            np.diff(first_runs, append=len(run_starts)),
        ]
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _scan_pieces(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeats in a partition. Several anchors can use one suffix array, as their suffixes never share a window."""
    for batch, bounds in rebatch_by_group(batches, ["anchor"]):
        splits = [
            *bounds[:-1][_run_start_mask(bounds[:-1] // _PIECES_PER_ARRAY)],
            bounds[-1],
        ]
        yield pa.concat_batches(
            [
                _find_repeats_in_batch(batch[start:stop], window)
                for start, stop in pairwise(splits)
            ]
        )


def _find_repeats_in_batch(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    pieces = batch["data"].to_pylist()
    piece, start, weight, prev_byte, lcp = _build_enhanced_suffix_array(
        pieces, batch["copies"].to_numpy(), window
    )
    lengths, lows, highs = _find_maximal_intervals(lcp, prev_byte, window)
    group_ids = [
        xxh3_128_digest(pieces[piece[low]][start[low] :][:length])
        for low, length in zip(lows, lengths)
    ]
    cumulative_weights = lengths_to_offsets(weight)

    groups = np.repeat(np.arange(len(lows)), highs - lows)
    members = concat_ranges(lows, highs - lows)
    order = np.lexsort((start[members], piece[members]))
    order = order[weight[members[order]] > 0]
    groups = groups[order]
    piece_indices = piece[members[order]]
    starts = start[members[order]]
    repeats = struct_array(
        group=pa.array(group_ids, pa.binary()).take(groups),
        start=starts,
        length=lengths[groups],
        n_occurrences=(cumulative_weights[highs] - cumulative_weights[lows])[groups],
    )
    counts = np.bincount(piece_indices, minlength=len(pieces))
    cover = _find_covering_spans(
        piece_indices, starts, starts + lengths[groups], len(pieces)
    )
    result = pa.record_batch(
        {
            "piece": batch["piece"],
            "cover": cover,
            "repeats": list_array(repeats, counts),
        }
    )
    return result.filter(counts > 0)


def _build_enhanced_suffix_array(
    pieces: list[bytes], copies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes of at least `window` bytes and return their piece, start, weight, preceding byte and LCP.

    Each suffix of a duplicated piece is listed twice; the second entry carries the weight of all the copies.
    """
    lengths = np.fromiter(map(len, pieces), np.int64)
    width = int(lengths.max()) + 1
    counts = lengths - window + 1
    padded = np.array(pieces, f"S{2 * width}").view(np.uint8).reshape(len(pieces), -1)
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = concat_ranges(np.zeros_like(counts), counts)
    size = lengths[piece] - start
    suffixes = sliding_window_view(padded, width, axis=1)[piece, start]
    # Padding is indistinguishable from zero bytes in the text, so ties must sort the shorter suffix first.
    by_size = np.argsort(size.astype(np.int16), kind="stable")
    order = by_size[
        np.argsort(suffixes.view(f"V{width}").ravel()[by_size], kind="stable")
    ]
    piece = piece[order]
    start = start[order]
    size = size[order]
    suffixes = suffixes[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.concatenate(
        [[0], np.minimum(mismatches.argmax(axis=1), np.minimum(size[1:], size[:-1]))]
    )
    prev_byte = np.where(start > 0, padded[piece, start - 1].astype(np.int16), -1)

    entry = np.repeat(np.arange(len(order)), np.minimum(copies[piece], 2))
    is_first = _run_start_mask(entry)
    weight = np.where(np.roll(is_first, -1), copies[piece[entry]], 0)
    return (
        piece[entry],
        start[entry],
        weight,
        prev_byte[entry],
        np.where(is_first, lcp[entry], size[entry]),
    )


def _find_maximal_intervals(
    lcp: np.ndarray, prev_byte: np.ndarray, window: int
) -> np.ndarray:
    """Return the depths, starts and ends of the left-maximal LCP intervals with a depth of at least `window`."""
    left_differs = _run_start_mask(prev_byte) | (prev_byte < 0)
    subtree = np.cumsum(lcp < window)
    # Only subtrees where some adjacent suffixes have different preceding bytes can contain a left-maximal interval.
    is_candidate = np.bincount(subtree, left_differs & (lcp >= window)).astype(bool)[
        subtree
    ]
    ends = np.flatnonzero(is_candidate) + 1
    depths = np.append(np.where(lcp < window, 0, lcp), 0)[ends]
    intervals, stack = [], [(0, 0)]
    for end, depth in zip(ends.tolist(), depths.tolist()):
        low = end - 1
        while depth < stack[-1][0]:
            closed_depth, low = stack.pop()
            intervals.append((closed_depth, low, end))
        if depth > stack[-1][0]:
            stack.append((depth, low))
    candidates = np.array(intervals, np.int64).reshape(-1, 3)
    divergences = np.cumsum(left_differs)
    return candidates[
        divergences[candidates[:, 2] - 1] > divergences[candidates[:, 1]]
    ].T


def _find_covering_spans(
    piece_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_pieces: int
) -> pa.Array:
    """Return each piece's spans that end after all its earlier spans. Input must be sorted by piece and start."""
    running_max_end = np.maximum.accumulate(piece_indices << 32 | ends)
    extends_cover = np.diff(running_max_end, prepend=-1) > 0
    counts = np.bincount(piece_indices[extends_cover], minlength=n_pieces)
    return list_array(
        struct_array(start=starts[extends_cover], end=ends[extends_cover]), counts
    )
