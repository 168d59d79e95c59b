"""Entry points for the load and export jobs. Jobs that read landing files use `folder` if it is given."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.operators.reshape import union_by_name
from noticemart.periods import Period
from noticemart.plans.loads import (
    dimensions,
    estimates,
    extracts,
    history,
    mirror,
    payloads,
    ranks,
    tickets,
)
from noticemart.plans.loads.files import get_landing_source, list_new_files
from noticemart.runs import Mart, Run, daily_mart, monthly_mart
from noticemart.session import materialize
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.sources import delimited
from noticemart.sources.schemas import SCHEMAS
from noticemart.sources.tables import Sources


def match_extract_load(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    folder: str | None = None,
    field_list: str = extracts.EXTRACT_FIELDS,
    replace: bool = False,
) -> DataFrame:
    """Load match extracts into a typed table and quarantine lines that violate the name:type schema in `field_list`.

    Each file is appended only once. If `replace` is set, the table is overwritten instead.
    Returns every stored line with an `accepted` flag.
    """
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    extracts.load_extracts(
        run, get_landing_source(run, extracts.EXTRACT_KIND, folder), field_list, replace
    )
    tables = {True: extracts.EXTRACTS.loaded, False: extracts.EXTRACTS.quarantine}
    stored = union_by_name(
        run.read(mart).withColumn("accepted", F.lit(accepted))
        for accepted, mart in tables.items()
    )
    return stored.select(
        "file_path", "line_no", "accepted", *delimited.parse_field_list(field_list)
    )


def match_mirror_sync(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally sync the match table mirror and return each match with the action applied to it.

    If the mirror does not exist, it is bootstrapped from the latest state of each match in the extracts.
    """
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    accepted, _ = delimited.split_rejects(
        extracts.parse_match_extracts(
            get_landing_source(run, extracts.EXTRACT_KIND).lines()
        )
    )
    return mirror.synchronize(
        run.table(mirror.MIRROR),
        accepted,
        run.sources.matched_videos,
        settings.history_start,
    )


def extract_to_json(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Convert match extracts to JSON Lines with all values as strings, then read the output back and report on it."""
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    extracts.convert_to_json(
        run, get_landing_source(run, extracts.EXTRACT_KIND, folder).lines()
    )
    return extracts.read_converted_lines(run)


def nested_payload_load(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    folder: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load JSON monitoring payloads into a table of nested records and quarantine files that fail validation.

    Each file is appended only once. If `replace` is set, the table is overwritten instead.
    Returns every stored sample with its file's `accepted` flag.
    """
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    payloads.load_payloads(
        run, get_landing_source(run, payloads.PAYLOAD_KIND, folder), replace
    )
    return payloads.read_samples(run)


def estimate_documents_load(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the period's view estimates with the delivered documents and build the daily and monthly rollups.

    Rejected lines are quarantined and their count is recorded in the run log. Returns the daily rollup.
    """
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    parsed = materialize(
        estimates.parse_documents(
            get_landing_source(run, "estimate_documents", folder).lines()
        )
    )
    valid, rejected = delimited.split_rejects(parsed)

    def quarantine_rejects(_: Run) -> DataFrame:
        run.table(Mart("view_estimates_rejected")).insert_missing(
            rejected, ["file_path"]
        )
        return rejected

    run.execute("estimate_documents_load", {"quarantine": quarantine_rejects})
    documents = run.publish(daily_mart("view_estimates"), valid)
    daily_totals_mart = daily_mart("view_estimates_daily")
    daily_totals = run.publish(
        daily_totals_mart, estimates.aggregate_daily_totals(documents)
    )
    whole_months = run.during(settings.period.whole_months()).read(daily_totals_mart)
    run.publish(
        monthly_mart("view_estimates_file_hosts_monthly"),
        estimates.aggregate_monthly_file_host_totals(whole_months),
    )
    return daily_totals


def warehouse_daily_export(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export each UTC day's created and updated matches as sanitised extracts, along with their schema.

    Reads the export back and returns each line's id and the fields most affected by sanitising.
    """
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    matches = run.sources.matched_videos.drop("torrent_urls")
    export = run.export("matches_daily")
    exported = extracts.export_daily_partitions(export, matches, settings.period)
    run.export("matches_daily_schema").write_lines(
        spark.range(0, 1, 1, 1).select(F.lit(delimited.format_field_list(matches)))
    )
    return exported.select(
        "basis",
        F.col("id").cast("bigint"),
        "export_day",
        "clip_title",
        "notes",
        "view_count",
        "takeoff_time",
    )


def dimension_sync(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the site, title and country dimensions. Rows deleted at the source are kept with their old timestamp."""
    return dimensions.synchronize(
        Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    )


def p2p_history_backfill(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    more_stores: Sequence[str] = (),
    steps: int = history.STEPS,
) -> DataFrame:
    """Backfill deduplicated P2P sightings into a history table partitioned by month and return the id range manifest.

    `more_stores` lists the Parquet paths of additional shards or archives; duplicate paths are read only once.
    The ranges are split into up to `steps` equal batches, each checkpointed so that an interrupted backfill can resume.
    """
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    extra_paths = sorted(
        {path.rstrip("/") for path in more_stores}
        - {run.sources.files.get("p2p_sightings")}
    )
    extra_sightings = (
        spark.read.schema(SCHEMAS["p2p_sightings"]).parquet(path)
        for path in extra_paths
    )
    sightings = union_by_name([run.sources.p2p_sightings, *extra_sightings])
    manifest = run.table(history.MANIFEST)
    history.copy_history(
        sightings, run.table(history.HISTORY), manifest, settings.hour_offset, steps
    )
    return manifest.read()


def site_rank_extract(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse the traffic rank and countries from each new rank page and append them to the rank snapshot table."""
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    table = run.table(Mart("site_rank_snapshots", "file_day"))
    pages = get_landing_source(run, "rank_page", folder)
    table.append(ranks.parse_rank_pages(pages.whole(list_new_files(pages, table))))
    return table.read()


def site_rank_backfill(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    last_day: date = date(2016, 5, 24),
) -> DataFrame:
    """Backfill missing (site, day) rows in the rank history through `last_day` from each site's latest snapshot."""
    period = settings.period.intersect(Period.days(settings.history_start, last_day))
    run = Run.start(
        spark, data_dir, output_dir, settings.for_all_tenants().during(period)
    )
    mart = daily_mart("site_rank_history")
    run.table(mart).insert_missing(
        ranks.expand_latest_ranks_by_day(run.sources, period), ["site_id", "report_day"]
    )
    return run.read(mart)


def ticket_stats_load(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load new, valid ticket statistics files into the metric table and raise an alert for malformed ones."""
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    parsed = materialize(
        tickets.parse_ticket_files(
            get_landing_source(run, "ticket_stats", folder).whole()
        )
    )
    is_valid = F.col("status") == tickets.STATUS_OK
    run.table(tickets.TICKETS).insert_missing(
        parsed.where(is_valid).drop("status"), ["file_path"]
    )
    rejected = parsed.where(~is_valid).select("file_path", "report_day", "status")
    message = F.format_string("%s is %s", "file_path", "status")
    run.alert_about(tickets.TICKETS, parsed.select("file_path"), rejected, message)
    return parsed
