"""Entry points for the streaming jobs. Each processes the data that arrived since its last run, stops, and returns
its output table. The table is empty if no data has arrived yet.

The jobs avoid watermarks, which would drop late rows depending on batch boundaries. Without a watermark, Spark could
never evict its own state, so state is kept in stored tables instead, and each batch reads only part of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noticemart.functions.text import normalize_name_or_unknown
from noticemart.operators.joins import broadcast_if_small
from noticemart.operators.reshape import align_measures, empty_dataframe
from noticemart.operators.windows import latest_per_key
from noticemart.periods import Period
from noticemart.plans.dashboard.hosted import build_view_aggs
from noticemart.plans.loads.extracts import EXTRACT_KIND, parse_match_extracts
from noticemart.plans.loads.mirror import STATE_FIELDS, STATE_ORDER
from noticemart.plans.scope import with_report_dates
from noticemart.runs import Mart, Run, daily_mart
from noticemart.session import materialize
from noticemart.settings import DEFAULT_SETTINGS
from noticemart.sources.delimited import split_rejects
from noticemart.sources.inbox import InboxFiles
from noticemart.sources.marts import BY_ID_RANGE, StoredTable
from noticemart.sources.schemas import SCHEMAS
from noticemart.sources.tables import Sources
from noticemart.streaming.catch_up import (
    read_source_stream,
    process_available_batches,
    apply_batch_once,
)

# Partitioned by id range, so the keys in a batch determine which partitions to read.
MATCH_STATES = Mart("match_states", "id", BY_ID_RANGE)
REJECTED_STATES = Mart("match_states_rejected")
LATEST_VIEWS = Mart("latest_daily_views", "report_at")
SITE_VIEWS = daily_mart("site_views_daily")
SEEN_SIGHTINGS = daily_mart("seen_sightings")
PEER_COUNTS = daily_mart("peer_counts_daily")

# Among deliveries for the same match and day, keep the one that sorts highest by these columns.
DELIVERY_ORDER_COLUMNS = (
    "loaded_at",
    "view_count",
    "hide_flag",
    "company_id",
    "title_id",
    "site_id",
)

MAX_DAYS_LATE = 10


def stream_match_mirror(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the latest extracted state of each match, with its source file and the number of states delivered.

    A late-arriving older state never overwrites a newer one. Malformed lines are quarantined.
    """
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    states = run.table(MATCH_STATES)
    quarantine = run.table(REJECTED_STATES)

    def parse(files: DataFrame) -> DataFrame:
        return parse_match_extracts(InboxFiles(files, EXTRACT_KIND).lines())

    def to_states(valid_df: DataFrame) -> DataFrame:
        return valid_df.select(
            "id",
            *STATE_FIELDS,
            "file_path",
            "line_no",
            F.lit(1).cast("bigint").alias("versions"),
        )

    def write_batch(files: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_rejects(materialize(parse(files)))
        upsert = _make_upsert_merge(["id"], STATE_ORDER, versions=F.sum("versions"))
        apply_batch_once(
            quarantine,
            batch_id,
            lambda metadata: quarantine.append(rejected_df, metadata),
        )
        apply_batch_once(
            states,
            batch_id,
            lambda metadata: states.merge(
                to_states(valid_df), ["id"], upsert, metadata
            ),
        )

    files = read_source_stream(run, "inbox_files", files_per_batch)
    process_available_batches(files, _checkpoint_dir(run, MATCH_STATES), write_batch)
    states_df = states.read_or_empty(
        to_states(parse(empty_dataframe(spark, files.schema))).schema
    )
    return states_df.drop("title_id", "site_id", "created_at", "line_no")


def stream_view_ingest(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the latest delivered view count per match and day, no matter how late a redelivery arrives."""
    return ingest_views(
        Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS), files_per_batch
    )


def ingest_views(run: Run, files_per_batch: int | None = None) -> DataFrame:
    """Upsert the run's view deliveries into `LATEST_VIEWS`, as a stream for file sources or else as a single batch."""
    table = run.table(LATEST_VIEWS)
    keys = ["match_id", "report_at"]

    def select_match_views(deliveries: DataFrame) -> DataFrame:
        columns = [
            *keys,
            "company_id",
            "title_id",
            "site_id",
            "hide_flag",
            "view_count",
            "loaded_at",
        ]
        return deliveries.where(F.col("match_id").isNotNull()).select(*columns)

    def write_batch(deliveries: DataFrame, _: int = 0) -> None:
        table.merge(
            select_match_views(deliveries),
            keys,
            _make_upsert_merge(keys, DELIVERY_ORDER_COLUMNS),
        )

    if "daily_views" in run.sources.files:
        process_available_batches(
            read_source_stream(run, "daily_views", files_per_batch),
            _checkpoint_dir(run, LATEST_VIEWS),
            write_batch,
        )
    else:
        write_batch(run.sources.daily_views)
    return table.read_or_empty(
        select_match_views(
            empty_dataframe(run.spark, StructType.fromDDL(SCHEMAS["daily_views"]))
        ).schema
    )


def stream_views_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return running view totals per site and day for deliveries loaded at most ten days late.

    Each batch is aggregated and then added to the stored daily totals exactly once.
    """
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    table = run.table(SITE_VIEWS)
    keys = ["company_id", "site_id", "report_day"]

    def aggregate_views(deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy(*keys).agg(
            F.count("*").alias("deliveries"), *build_view_aggs()
        )

    on_time_df = (
        read_source_stream(run, "daily_views", files_per_batch)
        .where(F.col("match_id").isNotNull() & F.col("site_id").isNotNull())
        .where(
            F.datediff(F.col("loaded_at").cast("date"), "report_at") <= MAX_DAYS_LATE
        )
        .select(
            "company_id",
            "site_id",
            F.col("report_at").alias("report_day"),
            "hide_flag",
            "view_count",
        )
    )
    process_available_batches(
        on_time_df,
        _checkpoint_dir(run, SITE_VIEWS),
        lambda batch_df, batch_id: _accumulate_sums(
            table, aggregate_views(batch_df), keys, batch_id
        ),
    )
    return table.read_or_empty(aggregate_views(on_time_df).schema)


def stream_peer_counts(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    hour_offset: int = DEFAULT_SETTINGS.hour_offset,
) -> DataFrame:
    """Count distinct peer sightings, and those with a notice sent, per day and country. Redeliveries are deduplicated.

    Each batch adds the counts of its new sightings to the mart exactly once, then records those sightings in a
    deduplication table. Duplicates share a report day, so the lookup only scans the days present in the batch.
    """
    run = Run.start(
        spark, data_dir, output_dir, DEFAULT_SETTINGS.at_offset(hour_offset)
    )
    dedup_table = run.table(SEEN_SIGHTINGS)
    counts_table = run.table(PEER_COUNTS)
    keys = ["company_id", "report_day", "country"]

    def count_sightings(sightings: DataFrame) -> DataFrame:
        return sightings.groupBy(*keys).agg(
            F.count("*").alias("sightings"), F.count_if("noticed").alias("noticed")
        )

    def write_batch(sightings: DataFrame, batch_id: int) -> None:
        unseen_df = sightings.distinct()
        if dedup_table.exists() and (
            days := [
                day for (day,) in sightings.select("report_day").distinct().collect()
            ]
        ):
            seen_df = dedup_table.read(Period.days(min(days), max(days))).where(
                F.col("report_day").isin(days)
            )
            unseen_df = unseen_df.join(seen_df, ["id", "report_day"], "left_anti")
        unseen_df = materialize(unseen_df)
        _accumulate_sums(counts_table, count_sightings(unseen_df), keys, batch_id)
        dedup_table.append(unseen_df.select("id", "report_day"))

    sightings = with_report_dates(
        read_source_stream(run, "p2p_sightings", files_per_batch),
        "created_at",
        run.settings,
    ).select(
        "id",
        "company_id",
        "report_day",
        normalize_name_or_unknown("country_name").alias("country"),
        F.col("first_notice_send_time").isNotNull().alias("noticed"),
    )
    process_available_batches(sightings, _checkpoint_dir(run, PEER_COUNTS), write_batch)
    return counts_table.read_or_empty(count_sightings(sightings).schema)


def _make_upsert_merge(
    keys: list[str], order_by: Sequence[str], **aggs: Column
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a merge function that keeps the latest row for each incoming key and leaves other stored rows unchanged."""

    def upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        incoming_keys = broadcast_if_small(incoming_df.select(*keys))
        latest_df = latest_per_key(
            existing_df.join(incoming_keys, keys, "left_semi").unionByName(incoming_df),
            keys,
            order_by,
            **aggs,
        )
        return existing_df.join(incoming_keys, keys, "left_anti").unionByName(latest_df)

    return upsert


def _accumulate_sums(
    table: StoredTable, sums: DataFrame, keys: list[str], batch_id: int
) -> None:
    """Add a batch's sums to the stored totals exactly once."""

    def merge_sums(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return align_measures([existing_df, incoming_df], keys)

    apply_batch_once(
        table, batch_id, lambda metadata: table.merge(sums, keys, merge_sums, metadata)
    )


def _checkpoint_dir(run: Run, mart: Mart) -> str:
    return f"{run.output_dir}/progress/{mart.name}"
