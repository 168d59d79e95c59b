"""Load monitoring payloads, preserving their nested and repeated fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.numbers import null_as_zero
from noticemart.operators.joins import fan_out
from noticemart.plans.loads.files import FileLoad
from noticemart.plans.operations.fleet import PAYLOAD_SCHEMA
from noticemart.runs import Run
from noticemart.session import materialize
from noticemart.sources.documents import with_validated_document
from noticemart.sources.inbox import LandingFiles

PAYLOAD_KIND = "cpu_payload"
PAYLOADS = FileLoad.named("monitoring_series")


def load_payloads(run: Run, landing: LandingFiles, replace: bool) -> None:
    """Write one record per series, with `samples` as an array. If validation fails, the whole file is quarantined."""

    def parse_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_rejected = F.col("reject_reason").isNotNull()
        validated = with_validated_document(
            landing.whole(files), "body", PAYLOAD_SCHEMA
        )
        parsed = materialize(
            validated.withColumn("raw_text", F.when(is_rejected, F.col("body"))).drop(
                "body"
            )
        )
        series = parsed.select(
            "file_path",
            "file_day",
            F.posexplode("document").alias("position", "series"),
        ).select(
            "file_path",
            "file_day",
            (F.col("position") + 1).alias("series_no"),
            "series.endpoint",
            "series.counter",
            F.col("series.Values").alias("samples"),
        )
        return series, parsed.where(is_rejected).drop("document")

    PAYLOADS.execute(run, landing, parse_files, replace)


def read_samples(run: Run) -> DataFrame:
    """Return one row per stored sample, plus a placeholder at position 0 for an empty series or a file with none."""
    rejected = (
        run.read(PAYLOADS.quarantine)
        .select("file_path", F.lit(False).alias("accepted"))
        .distinct()
    )
    files = (
        run.read(PAYLOADS.manifest)
        .join(rejected, "file_path", "left")
        .fillna({"accepted": True})
    )
    series = fan_out(files, run.read(PAYLOADS.loaded), ["file_path"])
    series_with_counts = series.withColumn("sample_count", F.array_size("samples"))
    return series_with_counts.select(
        "*", F.posexplode_outer("samples").alias("position", "sample")
    ).select(
        "file_path",
        null_as_zero("series_no").alias("series_no"),
        null_as_zero(F.col("position") + 1).alias("sample_no"),
        "accepted",
        "endpoint",
        "counter",
        "sample_count",
        F.col("sample.timestamp").alias("epoch_seconds"),
        "sample.value",
    )
