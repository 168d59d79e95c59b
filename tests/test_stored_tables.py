from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from noticemart import Period
from noticemart.sources.folders import ConcurrentWriteError, Folder, Journal
from noticemart.sources.marts import (
    BY_DAY,
    BY_ID_RANGE,
    MAX_FOLDERS,
    MissingTableError,
    StoredTable,
)
from tests.tables import make_df, collect_sorted_rows

DDL = "day date, k int, v string"
STORED_ROWS = [
    (None, 0, "old"),
    ("2016-01-31", 1, "old"),
    ("2016-02-01", 2, "old"),
    ("2016-02-20", 3, "old"),
]


@pytest.fixture
def table(spark, output_dir) -> StoredTable:
    table = StoredTable(spark, output_dir, "day")
    table.overwrite(make_df(spark, DDL, *STORED_ROWS))
    return table


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(MissingTableError):
        StoredTable(spark, output_dir).read()


def test_read_prunes_partitions_outside_period(table):
    january_df = table.read(Period.months("2016-01"))
    assert collect_sorted_rows(january_df) == STORED_ROWS[1:2]
    assert all("part=2016-01" in path for path in january_df.inputFiles())


def test_replace_date_range_preserves_rest_of_month_and_other_partitions(spark, table):
    january_paths = table.locations(["part=2016-01"])
    table.replace(
        make_df(spark, DDL, ("2016-02-19", 9, "new")),
        Period.days(date(2016, 2, 2), date(2016, 2, 20)),
    )
    assert collect_sorted_rows(table.read()) == [
        *STORED_ROWS[:3],
        ("2016-02-19", 9, "new"),
    ]
    assert table.locations(["part=2016-01"]) == january_paths


def test_empty_input_clears_replaced_period_or_table(spark, table):
    table.replace(make_df(spark, DDL), Period.months("2016-02"))
    assert collect_sorted_rows(table.read()) == STORED_ROWS[:2]
    table.overwrite(make_df(spark, DDL))
    assert table.read().columns == ["day", "k", "v"] and table.read().isEmpty()


def test_replace_affects_only_rows_matching_predicate(spark, table):
    table.replace(
        make_df(
            spark, DDL, ("2016-02-02", 2, "new"), ("2016-02-02", 8, "out of scope")
        ),
        where=F.col("k") == 2,
    )
    assert collect_sorted_rows(table.read(), "k", "v") == [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (3, "old"),
    ]


def test_daily_partitions_are_replaced_independently(spark, output_dir):
    table = StoredTable(spark, output_dir, "day", BY_DAY)
    table.overwrite(make_df(spark, DDL, *STORED_ROWS))
    table.replace(make_df(spark, DDL), Period.days(date(2016, 2, 20)))
    assert sorted(table.current().partitions) == [
        "part=2016-01-31",
        "part=2016-02-01",
        "part=undated",
    ]


def test_upsert_moves_rows_between_partitions(spark, table):
    table.upsert(
        make_df(spark, DDL, ("2016-03-01", 0, "dated now"), (None, 1, "undated now")),
        ["k"],
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 1, "undated now"),
        *STORED_ROWS[2:],
        ("2016-03-01", 0, "dated now"),
    ]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.upsert(
        make_df(spark, "day date, k int, extra int", ("2016-01-31", 1, 5)), ["day", "k"]
    )
    assert collect_sorted_rows(table.read(), "k", "v", "extra") == [
        (0, "old", None),
        (1, "old", 5),
        (2, "old", None),
        (3, "old", None),
    ]
    with pytest.raises(TypeError, match="extra"):
        table.append(make_df(spark, "day date, extra string", ("2016-01-01", "text")))


def test_insert_missing_skips_existing_keys(spark, table):
    for _ in range(2):
        table.insert_missing(
            make_df(spark, DDL, ("2016-02-01", 2, "new"), ("2016-02-01", 4, "new")),
            ["day", "k"],
        )
    table.insert_missing(make_df(spark, DDL), ["day", "k"])
    assert collect_sorted_rows(table.read().where("v = 'new'")) == [
        ("2016-02-01", 4, "new")
    ]


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="executor lost"):
        table.overwrite(
            table.read().withColumn(
                "v",
                F.when(F.col("k") == 3, F.raise_error("executor lost")).otherwise(
                    "new"
                ),
            )
        )
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_superseded_snapshot_remains_readable_until_expired(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_df(spark, DDL, ("2016-05-01", 9, "new")))
    assert collect_sorted_rows(snapshot_df) == STORED_ROWS
    [superseded_dir] = table.superseded_writes()
    assert Path(superseded_dir).is_dir() and all(
        superseded_dir in path for path in snapshot_df.inputFiles()
    )


def test_second_concurrent_writer_fails(spark, table):
    def combine_with_concurrent_write(existing_df, new_df):
        table.append(make_df(spark, DDL, ("2016-02-01", 7, "first")))
        return existing_df.unionByName(new_df)

    with pytest.raises(ConcurrentWriteError):
        table.merge(
            make_df(spark, DDL, ("2016-02-01", 8, "second")),
            ["day", "k"],
            combine_with_concurrent_write,
        )
    assert collect_sorted_rows(table.read().where("k > 3"), "v") == [("first",)]


def test_repeated_appends_trigger_compaction(spark, table):
    new_df = make_df(spark, DDL, ("2016-02-01", 9, "new"))
    for _ in range(MAX_FOLDERS + 2):
        table.append(new_df)
    assert (
        len(table.locations(["part=2016-02"])) == 3
        and table.read().count() == len(STORED_ROWS) + MAX_FOLDERS + 2
    )


def test_journal_finds_latest_record_without_directory_listing(
    spark, output_dir, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    for version in range(1, 20):
        Journal(spark, output_dir).add(version, {"n": version})
        assert Journal(spark, output_dir).latest() == (version, {"n": version})


def test_merge_prunes_id_range_partitions(spark, output_dir):
    table = StoredTable(spark, output_dir, "k", BY_ID_RANGE)
    scanned_files = []
    table.overwrite(
        make_df(
            spark,
            DDL,
            (None, 1, "old"),
            (None, 20_000_001, "old"),
            (None, 20_000_002, "old"),
        )
    )

    def combine(existing_df, new_df):
        scanned_files.extend(existing_df.inputFiles())
        return existing_df.join(new_df, "k", "left_anti").unionByName(new_df)

    table.merge(make_df(spark, DDL, (None, 20_000_001, "new")), ["k"], combine)
    assert scanned_files and all("part=2/" in path for path in scanned_files)
    assert collect_sorted_rows(table.read(), "k", "v") == [
        (1, "old"),
        (20_000_001, "new"),
        (20_000_002, "old"),
    ]
