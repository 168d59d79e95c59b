"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.operators.joins import estimated_bytes
from noticemart.session import create_scratch_dir
from noticemart.sources.folders import Folder

SLICE_BYTES = 4 * 1024 * 1024
_MIN_SPLIT_BYTES = 2 * 1024 * 1024
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-modules.zip"


def prepare_for_python_udfs(df: DataFrame) -> DataFrame:
    """Ship this package to the executors, and repartition `df` across all cores if it is too small to be split."""
    spark = df.sparkSession
    ship_package(spark)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    scratch_dir = create_scratch_dir(spark)
    Folder(spark, scratch_dir).create_file(_ARCHIVE_NAME, zip_buffer.getvalue())
    sc.addPyFile(f"{scratch_dir}/{_ARCHIVE_NAME}")


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to a non-null string or binary column, in slices of a few megabytes."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in slice_by_bytes(batch)]
        )

    return F.arrow_udf(process_batch, return_type)(texts)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each smaller than `max_bytes` excluding its last value."""
    _, offsets = to_bytes_and_offsets(texts)
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches sorted by integer `keys` to group boundaries, yielding each batch with its group offsets."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        key_columns = [combined[key].to_numpy() for key in keys]
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in key_columns], axis=0)
            )
            + 1
        )
        group_offsets = np.concatenate([[0], boundaries])
        if boundaries.size:
            yield combined[: group_offsets[-1]], group_offsets
        pending = combined[group_offsets[-1] :]
    if pending:
        yield pending, np.array([0, len(pending)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | Sequence[int]
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values: multiply by 2^64 / golden ratio, then xor-shift."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))


class CodePointLookup:
    """Memoized lookup table from code points to positive numbers. Calls `char_fn` once per distinct character."""

    def __init__(self, char_fn: Callable[[str], int], dtype: type):
        self._describe = char_fn
        self._known = np.zeros(0x110000, dtype)

    def __call__(self, char_codes: np.ndarray) -> np.ndarray:
        values = self._known.take(char_codes)
        if values.all():
            return values
        for char_code in np.unique(char_codes[values == 0]).tolist():
            self._known[char_code] = self._describe(chr(char_code))
        return self._known.take(char_codes)
