"""Run streaming queries with the `availableNow` trigger, for scheduled incremental processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from noticemart.runs import Run
from noticemart.sources.marts import StoredTable
from noticemart.sources.schemas import SCHEMAS

_LAST_BATCH_KEY = "last_batch"


def read_source_stream(
    run: Run, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table's Parquet files as a stream, oldest first."""
    if table_name not in run.sources.files:
        raise ValueError(f"{table_name} can only be streamed from Parquet files")
    folder, _, name = run.sources.files[table_name].rstrip("/").rpartition("/")
    reader = run.spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files over a week older than the newest, which could skip copies with preserved mtimes.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}}}")


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `write_fn` on each new micro-batch since the checkpoint in `checkpoint_dir`, then stop.

    The in-flight batch is replayed after a failure, so `write_fn` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(write_fn).trigger(availableNow=True).start().awaitTermination()


def apply_batch_once(
    table: StoredTable, batch_id: int, write_fn: Callable[[dict], None]
) -> None:
    """Apply a non-idempotent write, skipping it if the table has already committed this batch.

    `write_fn` must pass its argument to the table as `notes`, so the batch id is committed atomically with the rows.
    """
    last_batch_id = table.current().notes.get(_LAST_BATCH_KEY, -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id} but the stream at {batch_id}: its progress folder was lost"
        )
    if last_batch_id < batch_id:
        write_fn({_LAST_BATCH_KEY: batch_id})
