"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from noticemart.sources.folders import Folder

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs, so their large amount of generated code can be compiled once and shared.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cap partition discovery parallelism to avoid one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.ui.enabled": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for these jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("noticemart").config(
        map={**SESSION_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="noticemart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory in shared storage that lasts until the application ends."""
    shared_dir = get_shared_dir(spark)
    return f"{shared_dir}/{Folder(spark, shared_dir).new_temporary_folder()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in shared storage, so they can be reused without recomputation and survive executor loss.

    The rows are written as Parquet. Unlike `checkpoint()`, this gives later steps column pruning and accurate size
    statistics, whereas an inherited size estimate would compound with every iteration.
    """
    return write_and_reread(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in shared storage and delete it on exit."""
    shared_dir = get_shared_dir(spark)
    with Folder(spark, shared_dir).temporary_folder() as name:
        yield f"{shared_dir}/{name}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted on exit."""
    table_ids = count()
    with temporary_folder(spark) as temp_dir:
        yield lambda rows: write_and_reread(rows, f"{temp_dir}/{next(table_ids)}")


def write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back."""
    with freeing_shuffle_files(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
