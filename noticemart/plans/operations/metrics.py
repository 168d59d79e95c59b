"""Daily metrics across all tenants and the metric sheet export. Each feed returns one row per day in a period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.functions.dates import business_day, epoch_seconds, seconds_between
from noticemart.functions.domain import (
    FILE_HOST,
    HOSTING_CHANNELS,
    HYBRID,
    STREAMING_CHANNELS,
    UGC,
    is_enforced,
    is_infringing,
    is_noticed,
    is_removed,
    site_channel,
)
from noticemart.functions.formats import BLANK, format_percentage, format_thousands
from noticemart.functions.numbers import (
    rounded_ratio,
    total,
    sum_columns,
    widen_integer,
)
from noticemart.functions.text import map_lookup, single_line
from noticemart.operators.reshape import (
    DAY_COLUMNS,
    align_measures,
    pivot_by_day,
    union_by_name,
    aggregate_events,
)
from noticemart.operators.spines import build_date_spine, explode_day_windows
from noticemart.periods import Period
from noticemart.plans.dimensions import filter_by_channels, with_site
from noticemart.plans.units import aggregate_file_sets
from noticemart.sources.tables import SourceTables

WINDOW_DAYS = 7
LOW_COMPLIANCE_PERCENT = 80

VOLUME_METRICS = (
    "ugc_matches",
    "hybrid_matches",
    "file_matches",
    "hosting_matches",
    "link_matches",
    "search_matches",
    "p2p_ips",
    "focus_infringing",
    "ugc_notices",
    "hybrid_notices",
    "file_notices",
    "hosting_notices",
    "link_notices",
    "search_notices",
    "p2p_notices",
)


def daily_volumes(sources: SourceTables, days: Period) -> DataFrame:
    """Count new matches and first notices per day for every channel."""

    def aggregate_daily(
        df: DataFrame, measures_by_time: Mapping[str, Mapping[str, Column]]
    ) -> DataFrame:
        in_period = F.lit(False)
        for time_column in measures_by_time:
            in_period |= days.holds_time(F.col(time_column))
        events = [
            (business_day(time_column), measures)
            for time_column, measures in measures_by_time.items()
        ]
        return aggregate_events(df.where(in_period), [], "report_day", events)

    def count_matches_and_notices(df: DataFrame, prefix: str) -> DataFrame:
        notices = {f"{prefix}_notices": is_noticed()}
        return aggregate_daily(
            df,
            {
                "created_at": {f"{prefix}_matches": F.lit(1)},
                "first_send_notice_date": notices,
            },
        )

    matches = sources.matched_videos
    channel = F.col("channel")
    site_measures = {
        "created_at": {
            "ugc_matches": channel == UGC,
            "hybrid_matches": channel == HYBRID,
            "focus_infringing": F.col("is_focus") & is_infringing(),
        },
        "first_send_notice_date": {
            "ugc_notices": is_noticed() & (channel == UGC),
            "hybrid_notices": is_noticed() & (channel == HYBRID),
            "file_notices": is_noticed() & (channel == FILE_HOST),
        },
    }
    discovered = matches.where(days.holds_time(F.col("created_at"))).withColumn(
        "report_day", business_day("created_at")
    )
    per_file_set = (
        discovered.groupBy("report_day", "file_id")
        .count()
        .join(aggregate_file_sets(sources.file_items), "file_id")
    )
    match_keys = matches.select(F.col("id").alias("match_id"), "company_id")
    p2p_measures = {
        "created_at": {"p2p_ips": F.lit(1)},
        "first_notice_send_time": {"p2p_notices": F.lit(1)},
    }
    measure_dfs = [
        build_date_spine(matches.sparkSession, days),
        aggregate_daily(
            with_site(matches, sources.sites, "is_focus", channel=site_channel()),
            site_measures,
        ),
        per_file_set.select(
            "report_day", (F.col("count") * F.col("files")).alias("file_matches")
        ),
        count_matches_and_notices(
            sources.link_urls.join(match_keys, ["match_id", "company_id"], "left_semi"),
            "link",
        ),
        count_matches_and_notices(sources.search_hits, "search"),
        aggregate_daily(sources.p2p_sightings, p2p_measures),
    ]
    hosting_totals = {
        f"hosting_{measure}": F.col(f"ugc_{measure}")
        + F.col(f"hybrid_{measure}")
        + F.col(f"file_{measure}")
        for measure in ("matches", "notices")
    }
    volumes = align_measures(measure_dfs, ["report_day"]).where(
        days.holds_day(F.col("report_day"))
    )
    return volumes.withColumns(hosting_totals).select("report_day", *VOLUME_METRICS)


def low_compliance_sites(sources: SourceTables, days: Period) -> DataFrame:
    """Count sites that have removed at most 80% of the infringements noticed in the week before each report day."""
    cohort_days = days.with_days_before(WINDOW_DAYS)
    notice_cohorts = (
        sources.matched_videos.where(
            is_enforced() & cohort_days.holds_time(F.col("first_send_notice_date"))
        )
        .groupBy("site_id", business_day("first_send_notice_date").alias("notice_day"))
        .agg(F.count("*").alias("noticed"), F.count_if(is_removed()).alias("removed"))
    )
    is_low_compliance = (
        F.col("removed") * 100 <= F.col("noticed") * LOW_COMPLIANCE_PERCENT
    )
    sites = (
        explode_day_windows(
            notice_cohorts, "notice_day", range(1, WINDOW_DAYS + 1), days
        )
        .groupBy("report_day", "site_id")
        .agg(*sum_columns("noticed", "removed"))
        .select(
            "report_day",
            F.lit(1).alias("site_count"),
            is_low_compliance.cast("int").alias("low_sites"),
        )
    )
    daily_counts = align_measures(
        [build_date_spine(sites.sparkSession, days), sites], ["report_day"]
    )
    return daily_counts.withColumn(
        "low_percent", F.try_divide(100.0 * F.col("low_sites"), "site_count")
    )


def rolling_compliance(sources: SourceTables, days: Period) -> DataFrame:
    """Compute four exact totals per hosting channel over a rolling seven-day window ending on each report day.

    `<channel>_units` counts units that started in the window, and `_removed` counts those also removed within it.
    `_seconds` sums their time from notice to removal. `_averaged` is the denominator for the mean removal time:
    all units except those removed without a notice timestamp.
    """
    cohorts = union_by_name(
        [_build_clip_cohorts(sources, days), _build_file_cohorts(sources, days)]
    )
    windows = explode_day_windows(cohorts, "start_day", range(WINDOW_DAYS), days)
    removed_in_window = null_as_false(
        F.datediff("report_day", "removal_day").between(0, WINDOW_DAYS - 1)
    )
    measures = {
        "units": F.col("units"),
        "removed": F.when(removed_in_window, F.col("units")),
        "averaged": F.when(removed_in_window, F.col("noticed_units")).otherwise(
            F.col("units")
        ),
        "seconds": F.when(removed_in_window, F.col("seconds")),
    }
    channel_measures = (
        F.when(F.col("channel") == channel, value).alias(f"{channel}_{name}")
        for channel in HOSTING_CHANNELS
        for name, value in measures.items()
    )
    return align_measures(
        [
            build_date_spine(cohorts.sparkSession, days),
            windows.select("report_day", *channel_measures),
        ],
        ["report_day"],
    )


def compute_compliance_rates(metrics: DataFrame) -> DataFrame:
    """Convert the `rolling_compliance` totals to rates, unpivoted to one row per day and channel."""
    rates = (
        F.struct(
            F.lit(channel).alias("channel"),
            F.col(f"{channel}_units").alias("units"),
            F.try_divide(f"{channel}_removed", f"{channel}_units").alias(
                "removed_share"
            ),
            F.try_divide(
                F.col(f"{channel}_seconds").cast("double"), f"{channel}_averaged"
            ).alias("mean_seconds"),
        )
        for channel in HOSTING_CHANNELS
    )
    return metrics.select("report_day", F.inline(F.array(*rates)))


def build_metric_sheets(metrics: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Pivot the formatted metrics for the 31 days before each run date into day columns, oldest first."""
    exploded = metrics.withColumn(
        "run_date", F.explode(F.lit(list(run_dates)).cast("array<date>"))
    )
    day_number = len(DAY_COLUMNS) + 1 - F.datediff("run_date", "report_day")
    return pivot_by_day(
        exploded.where(day_number.between(1, len(DAY_COLUMNS))),
        ["run_date"],
        day_number,
        _build_sheet_columns(),
        BLANK,
    )


def format_sheets_as_tsv(
    sheets: DataFrame, targets: Mapping[str, str] | None = None
) -> DataFrame:
    """Format each sheet as TSV lines with a date header and a `position` column for ordering.

    If `targets` is provided, append a column containing the target for each listed metric.
    """
    dates = (
        F.date_sub("run_date", offset).cast("string")
        for offset in range(len(DAY_COLUMNS), 0, -1)
    )
    header = [F.lit("metric"), *dates]
    cells = ["metric", *DAY_COLUMNS]
    if targets:
        header.append(F.lit("target"))
        cells.append(
            F.coalesce(single_line(map_lookup("metric", targets)), F.lit(BLANK))
        )
    position = F.array_position(F.lit(list(_build_sheet_columns())), F.col("metric"))
    header_rows = sheets.where(position == 1).withColumns(
        {"position": F.lit(0), "line": F.concat_ws("\t", *header)}
    )
    data_rows = sheets.withColumns(
        {"position": position, "line": F.concat_ws("\t", *cells)}
    )
    return header_rows.unionByName(data_rows).select("run_date", "position", "line")


def _build_sheet_columns() -> dict[str, Column]:
    cells = {name: format_thousands(name) for name in (*VOLUME_METRICS, "low_sites")}
    cells["low_percent"] = format_percentage("low_sites", "site_count")
    for channel in HOSTING_CHANNELS:
        cells[f"{channel}_compliance"] = format_percentage(
            f"{channel}_removed", f"{channel}_units"
        )
        cells[f"{channel}_minutes"] = format_thousands(
            rounded_ratio(
                f"{channel}_seconds", widen_integer(f"{channel}_averaged") * 60
            )
        )
    return cells


def _build_clip_cohorts(sources: SourceTables, days: Period) -> DataFrame:
    """Aggregate streaming-site clips into cohorts by channel, first notice date and removal date."""
    in_lookback = days.with_days_before(WINDOW_DAYS - 1).holds_time(
        F.col("first_send_notice_date")
    )
    start_day = business_day("first_send_notice_date")
    removal_day = business_day("takeoff_time")
    return (
        filter_by_channels(
            sources.matched_videos.where(in_lookback), sources.sites, STREAMING_CHANNELS
        )
        .groupBy(
            "channel", start_day.alias("start_day"), removal_day.alias("removal_day")
        )
        .agg(
            F.count("*").alias("units"),
            F.count("*").alias("noticed_units"),
            total(
                widen_integer(seconds_between("first_send_notice_date", "takeoff_time"))
            ).alias("seconds"),
        )
    )


def _build_file_cohorts(sources: SourceTables, days: Period) -> DataFrame:
    """Aggregate match-file pairs into cohorts by match discovery date and file removal date.

    Both sides are pre-aggregated per file set and day to avoid materializing every pair. The sum of
    (removal - notice) over all pairs is derived from each side's count and sum of timestamps.
    """
    in_lookback = days.with_days_before(WINDOW_DAYS - 1).holds_time(F.col("created_at"))
    match_totals = (
        sources.matched_videos.where(in_lookback)
        .groupBy("file_id", business_day("created_at").alias("start_day"))
        .agg(
            F.count("*").alias("matches"),
            F.count("first_send_notice_date").alias("noticed"),
            total(widen_integer(epoch_seconds("first_send_notice_date"))).alias(
                "notice_times"
            ),
        )
    )
    file_totals = sources.file_items.groupBy(
        "file_id", business_day("takeoff_time").alias("removal_day")
    ).agg(
        F.count("*").alias("files"),
        F.sum(widen_integer(epoch_seconds("takeoff_time"))).alias("removal_times"),
    )
    return (
        match_totals.join(file_totals, "file_id")
        .groupBy(F.lit(FILE_HOST).alias("channel"), "start_day", "removal_day")
        .agg(
            total(F.col("matches") * F.col("files")).alias("units"),
            total(F.col("noticed") * F.col("files")).alias("noticed_units"),
            total(
                F.col("noticed") * F.col("removal_times")
                - F.col("files") * F.col("notice_times")
            ).alias("seconds"),
        )
    )
