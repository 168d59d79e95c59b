"""Daily pipeline from landing files to the dashboard. Each stage reads the stored output of upstream stages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.operators.reshape import union_by_name
from noticemart.plans.dashboard import marts
from noticemart.plans.loads import dimensions, extracts, mirror
from noticemart.plans.loads.files import get_landing_source
from noticemart.runs import Run
from noticemart.sources.tables import SourceTables
from noticemart.streaming.jobs import LATEST_VIEWS, ingest_views

SOURCES = (
    "inbox_files",
    "matched_videos",
    "file_items",
    "sites",
    "titles",
    "daily_views",
    "p2p_sightings",
)


def get_dashboard_sources(run: Run) -> SourceTables:
    """Return the run's sources, overridden with the mirror, the stored dimensions and the latest views.

    Claims have no match id to deduplicate on, so they are passed through unchanged.
    """
    claims = run.sources.daily_views.where(F.col("match_id").isNull())
    return run.sources.with_tables(
        matched_videos=run.table(mirror.MIRROR).read(),
        sites=run.table(dimensions.get_dimension_mart("site")).read(),
        titles=run.table(dimensions.get_dimension_mart("title")).read(),
        daily_views=union_by_name(
            [run.table(LATEST_VIEWS).read_or_empty(claims.schema), claims]
        ),
    )


def _load_extracts(run: Run) -> DataFrame:
    return extracts.load_extracts(run, get_landing_source(run, extracts.EXTRACT_KIND))


def _sync_mirror(run: Run) -> DataFrame:
    table = run.table(mirror.MIRROR)
    loaded_extracts = run.table(extracts.EXTRACTS.loaded).read()
    mirror.synchronize(
        table, loaded_extracts, run.sources.matched_videos, run.settings.history_start
    )
    return table.read()


def _with_dashboard_sources(
    refresh: Callable[[Run], DataFrame],
) -> Callable[[Run], DataFrame]:
    return lambda run: refresh(replace(run, sources=get_dashboard_sources(run)))


STAGES = {
    "match_extract_load": _load_extracts,
    "match_mirror_sync": _sync_mirror,
    "dimension_sync": dimensions.synchronize,
    "stream_view_ingest": ingest_views,
    marts.MATCHES.name: _with_dashboard_sources(marts.refresh_matches),
    marts.REMOVALS.name: _with_dashboard_sources(marts.refresh_removals),
    marts.TITLES.name: _with_dashboard_sources(marts.refresh_titles),
    marts.SITES.name: _with_dashboard_sources(marts.refresh_sites),
    marts.VIOLATIONS.name: _with_dashboard_sources(marts.check_removal_rates),
}
