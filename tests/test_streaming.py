"""Streaming results must be independent of micro-batch boundaries, arrival order and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from noticemart.plans.statements import load_statement
from noticemart.runs import Mart, Run
from noticemart.settings import DEFAULT_SETTINGS
from noticemart.sources.marts import StoredTable
from noticemart.streaming import jobs
from noticemart.streaming.catch_up import apply_batch_once
from tests.comparison import assert_matches_sql
from tests.hostile_tables import EdgeCaseTables
from tests.tables import make_match_extract, make_inbox_rows, collect_sorted_rows

# Maps each streaming job to its source table and output marts, in write order.
STREAMS = {
    "stream_match_mirror": ("inbox_files", [jobs.REJECTED_STATES, jobs.MATCH_STATES]),
    "stream_view_ingest": ("daily_views", [jobs.LATEST_VIEWS]),
    "stream_views_daily": ("daily_views", [jobs.SITE_VIEWS]),
    "stream_peer_counts": ("p2p_sightings", [jobs.PEER_COUNTS, jobs.SEEN_SIGHTINGS]),
}


def crash_after_publish(mart: Mart):
    original_publish = StoredTable._publish

    def publish_and_crash(table, *args):
        original_publish(table, *args)
        if table.path.endswith(mart.name):
            raise ConnectionError("cluster lost")

    return publish_and_crash


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_despite_out_of_order_data_and_crashes(
    spark, tables, tmp_path, output_dir, monkeypatch, name
):
    source, output_marts = STREAMS[name]
    job = getattr(jobs, name)
    table_dir = f"{source}.parquet"
    rows = pq.read_table(f"{EdgeCaseTables(seed=3).write(tables)}/{table_dir}")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    landing_dir = tmp_path / "landing"
    (landing_dir / table_dir).mkdir(parents=True)

    def write_input_file(part: int) -> None:
        pq.write_table(
            rows.take(shuffled_indices[part::3]),
            landing_dir / table_dir / f"{part}.parquet",
        )

    write_input_file(0)
    for mart in output_marts:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="cluster lost"
        ):
            patch.setattr(StoredTable, "_publish", crash_after_publish(mart))
            job(spark, str(landing_dir), output_dir)
    write_input_file(1)
    write_input_file(2)
    assert_matches_sql(
        job(spark, str(landing_dir), output_dir, files_per_batch=1),
        load_statement(name),
        tables.path,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_first_run_without_input_returns_empty_table(spark, tables, tmp_path, name):
    (tmp_path / "landing").mkdir()
    assert (
        assert_matches_sql(
            getattr(jobs, name)(spark, str(tmp_path / "landing")),
            load_statement(name),
            tables.path,
        )
        == 0
    )


def test_run_without_new_files_commits_no_new_version(spark, tables, output_dir):
    run = Run.start(spark, tables.path, output_dir, DEFAULT_SETTINGS)
    jobs.stream_match_mirror(
        spark,
        tables.set(
            inbox_files=make_inbox_rows(
                "match_extract", a=make_match_extract((1, "2016-03-09"))
            )
        ),
        output_dir,
    )
    tables.add(
        inbox_files=make_inbox_rows(
            "match_extract",
            late=make_match_extract((1, "2016-03-02")) + "\na made-up broken line",
        )
    )
    for _ in range(2):
        states_df = jobs.stream_match_mirror(spark, tables.path, output_dir)
    assert collect_sorted_rows(states_df, "file_path", "updated_at", "versions") == [
        ("a", "2016-03-09 00:00:00", 2)
    ]
    assert collect_sorted_rows(
        run.read(jobs.REJECTED_STATES), "file_path", "line_no"
    ) == [("late", 3)]
    assert run.table(jobs.MATCH_STATES).current().number == 2


def test_lost_checkpoint_raises(spark, tables, output_dir):
    table = Run.start(spark, tables.path, output_dir, DEFAULT_SETTINGS).table(
        Mart("counted")
    )
    apply_batch_once(table, 5, lambda metadata: table.append(spark.range(1), metadata))
    with pytest.raises(RuntimeError, match="progress folder was lost"):
        apply_batch_once(
            table, 0, lambda metadata: table.append(spark.range(1), metadata)
        )
