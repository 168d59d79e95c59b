"""Resumable backfill of the P2P sighting history, checkpointed by id range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import business_day
from noticemart.operators.windows import latest_per_key
from noticemart.runs import Mart
from noticemart.session import materialize, temporary_tables
from noticemart.sources.marts import BY_MONTH, StoredTable

HISTORY = Mart("p2p_history", "report_day", BY_MONTH)
MANIFEST = Mart("p2p_history_manifest")

IDS_PER_RANGE = 1_000_000
STEPS = 8


class VerificationError(RuntimeError):
    """Raised when an id range's row count in the history table differs from its distinct id count in the source."""


def copy_history(
    sightings: DataFrame,
    history: StoredTable,
    manifest: StoredTable,
    hour_offset: int,
    max_batches: int,
) -> None:
    """Copy every id range that is missing from the manifest or whose source row count has changed.

    The sources are scanned once and deduplicated into a staging table sorted by id. Pending ranges are then written in
    up to `max_batches` equal batches. Each batch reads only its own ids, and is read back and verified before its
    ranges are recorded in the manifest. Only new ids are appended, so an interrupted batch is safe to retry.
    """
    with temporary_tables(sightings.sparkSession) as write_temp_table:
        staged = write_temp_table(
            latest_per_key(
                sightings, ["id"], [], copies=F.count("*")
            ).sortWithinPartitions("id")
        )
        range_counts = staged.groupBy(_range_start_expr()).agg(
            F.sum("copies").alias("source_rows"), F.count("*").alias("source_ids")
        )
        if manifest.exists():
            range_counts = range_counts.join(
                manifest.read(), ["range_start", "source_rows"], "left_anti"
            )
        pending_ranges = write_temp_table(range_counts)
        for first_id, last_id in _plan_batches(pending_ranges, max_batches):
            ranges = pending_ranges.where(
                F.col("range_start").between(first_id, last_id)
            )
            in_batch = F.col("id").between(first_id, last_id)
            staged_rows = staged.where(in_batch).join(
                ranges, _range_start_expr() == ranges["range_start"], "left_semi"
            )
            batch = staged_rows.drop("copies").withColumn(
                "report_day", business_day("created_at", hour_offset)
            )
            history.append(
                batch.join(history.read().where(in_batch), "id", "left_anti")
                if history.exists()
                else batch
            )
            manifest.upsert(
                _verify_ranges(ranges, history.read().where(in_batch)), ["range_start"]
            )


def _range_start_expr() -> Column:
    return (F.col("id") - F.pmod("id", F.lit(IDS_PER_RANGE))).alias("range_start")


def _plan_batches(pending_ranges: DataFrame, max_batches: int) -> list[tuple[int, int]]:
    """Return the first and last id of each batch. Empty input still yields one batch, so the tables get created."""
    quantiles = [(i + 1) / max_batches for i in range(max_batches)]
    min_id, last_ranges = pending_ranges.agg(
        F.min("range_start"), F.percentile_approx("range_start", quantiles)
    ).first()
    if min_id is None:
        return [(0, -1)]
    last_ids = [start + IDS_PER_RANGE - 1 for start in sorted(set(last_ranges))]
    return list(
        zip([min_id, *(last_id + 1 for last_id in last_ids)], last_ids, strict=False)
    )


def _verify_ranges(ranges: DataFrame, stored: DataFrame) -> DataFrame:
    stored_stats = stored.groupBy(_range_start_expr()).agg(
        F.count("*").alias("stored_rows"),
        F.count("first_notice_send_time").alias("noticed_rows"),
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
    )
    comparison = materialize(ranges.join(stored_stats, "range_start", "left"))
    mismatch = comparison.where(
        ~F.col("stored_rows").eqNullSafe(F.col("source_ids"))
    ).first()
    if mismatch:
        raise VerificationError(
            f"range {mismatch.range_start} has {mismatch.source_ids} ids but {mismatch.stored_rows} stored rows"
        )
    return comparison.drop("source_ids")
