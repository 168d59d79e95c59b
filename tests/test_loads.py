"""Tests for the data that load jobs persist across runs. The malformed input files are synthetic."""

import gzip
import json
import os
from datetime import date
from decimal import Decimal

import pytest

from noticemart import Period, Settings
from noticemart.plans.loads import extracts, history, jobs, mirror, payloads
from noticemart.runs import Mart, daily_mart, monthly_mart
from noticemart.sources.marts import StoredTable
from tests.exported import read_exported_files, read_exported_records
from tests.tables import (
    TableFolder,
    make_match_extract,
    make_inbox_rows,
    collect_sorted_rows,
)


def test_extract_load_skips_loaded_files_unless_replacing(
    spark, tables, output_dir, run
):
    first_batch = make_inbox_rows(
        "match_extract",
        a=make_match_extract((1, "2016-03-01")) + "\ncut off",
        only_bad="header\ncut off",
    )
    jobs.match_extract_load(spark, tables.set(inbox_files=first_batch), output_dir)
    second_batch = make_inbox_rows(
        "match_extract", b=make_match_extract((2, "2016-03-02"))
    )
    loaded_df = jobs.match_extract_load(
        spark, tables.set(inbox_files=first_batch + second_batch), output_dir
    )
    assert collect_sorted_rows(loaded_df, "file_path", "line_no", "id") == [
        ("a", 2, 1),
        ("a", 3, None),
        ("b", 2, 2),
        ("only_bad", 2, None),
    ]
    assert (
        collect_sorted_rows(
            run.read(extracts.EXTRACTS.quarantine), "raw_line", "reject_reason"
        )
        == [("cut off", "1 fields instead of 14")] * 2
    )
    replaced_df = jobs.match_extract_load(
        spark, tables.set(inbox_files=second_batch), output_dir, replace=True
    )
    assert collect_sorted_rows(replaced_df, "file_path") == [("b",)]


def test_extract_load_from_folder_does_not_reread_loaded_files(
    spark, tables, tmp_path, output_dir
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    old_file = landing_dir / "a.tsv.gz"
    compressed = gzip.compress(make_match_extract((1, "2016-03-01")).encode())
    for content, new_ids in ((compressed, []), (b"unreadable", [2]), (b"?", [])):
        old_file.write_bytes(content)
        os.utime(old_file, (0, 1_456_790_400))
        for match_id in new_ids:
            (landing_dir / f"{match_id}.tsv").write_text(
                make_match_extract((match_id, "2016-03-01"))
            )
        loaded_df = jobs.match_extract_load(
            spark, tables.path, output_dir, folder=str(landing_dir)
        )
    assert collect_sorted_rows(loaded_df, "accepted", "line_no", "id") == [
        (True, 2, 1),
        (True, 2, 2),
    ]


def test_extract_to_json_uses_each_files_header_as_keys(spark, tables, output_dir, run):
    tables.set(
        inbox_files=make_inbox_rows(
            "match_extract", a="id\tclip_title\n\n1\té\n2", b="id\n3\tx\ty", c="id"
        )
    )
    converted_df = jobs.extract_to_json(spark, tables.path, output_dir)
    assert collect_sorted_rows(
        converted_df, "file_path", "line_no", "id", "missing_fields", "extra_fields"
    ) == [("a", 3, "1", 0, 0), ("a", 4, "2", 1, 0), ("b", 2, "3", 0, 2)]
    assert sorted(read_exported_files(run.export(extracts.JSON_EXPORT))) == [
        ['{"id":"1","clip_title":"é"}', '{"id":"2","clip_title":null}'],
        ['{"id":"3","null":["x","y"]}'],
    ]


class TestPayloads:
    GOOD = """[
        {"endpoint": "h", "counter": "c", "extra": [1],
         "Values": [{"timestamp": "5", "value": "1.5"}, null, {"value": 2}]},
        null, {"endpoint": null, "Values": []}
    ]"""
    UNFIT = [
        *("", "null", "{}", "[1]", "[{}", "[{}] x", '[],"x":1'),
        *('[{"endpoint": 1}]', '[{"Values": {}}]', '[{"Values": ""}]'),
        *(
            f'[{{"Values": [{sample}]}}]'
            for sample in (
                "3",
                '{"value": "x"}',
                '{"value": true}',
                '{"timestamp": 1.5}',
            )
        ),
        '[{"Values": [{"timestamp": 9223372036854775808}]}]',
    ]

    def test_stores_nested_data_or_quarantines_whole_file_idempotently(
        self, spark, tables, output_dir, run
    ):
        invalid_files = {
            f"bad{index:02d}": body for index, body in enumerate(self.UNFIT)
        }
        tables.set(
            inbox_files=make_inbox_rows(
                "cpu_payload", good=self.GOOD, none="[]", **invalid_files
            )
        )
        for _ in range(2):
            samples_df = jobs.nested_payload_load(spark, tables.path, output_dir)
        assert collect_sorted_rows(samples_df) == [
            *(
                (name, 0, 0, False, None, None, None, None, None)
                for name in invalid_files
            ),
            ("good", 1, 1, True, "h", "c", 3, 5, 1.5),
            ("good", 1, 2, True, "h", "c", 3, None, None),
            ("good", 1, 3, True, "h", "c", 3, None, 2.0),
            ("good", 2, 0, True, None, None, None, None, None),
            ("good", 3, 0, True, None, None, 0, None, None),
            ("none", 0, 0, True, None, None, None, None, None),
        ]
        assert ("samples", "array<struct<timestamp:bigint,value:double>>") in run.read(
            payloads.PAYLOADS.loaded
        ).dtypes
        assert collect_sorted_rows(
            run.read(payloads.PAYLOADS.quarantine), "raw_text"
        ) == sorted(zip(self.UNFIT))

    def test_folder_load_with_replace_overwrites_table(
        self, spark, tables, tmp_path, output_dir
    ):
        jobs.nested_payload_load(
            spark,
            tables.set(inbox_files=make_inbox_rows("cpu_payload", a=self.GOOD, b="?")),
            output_dir,
        )
        (tmp_path / "landing").mkdir()
        (tmp_path / "landing" / "a.json").write_text('[\n{"endpoint": "new"}\n]')
        (tmp_path / "landing" / "empty.json").touch()
        samples_df = jobs.nested_payload_load(
            spark, tables.path, output_dir, str(tmp_path / "landing"), replace=True
        )
        assert collect_sorted_rows(samples_df, "accepted", "endpoint") == [
            (False, None),
            (True, "new"),
        ]


def test_mirror_sync_applies_inserts_updates_and_deletes(
    spark, tables, output_dir, run
):
    initial_extract = make_match_extract(
        *((match_id, "2016-03-02") for match_id in (1, 2, 3, 4))
    )
    old_timestamps = {"created_at": "2016-03-01", "updated_at": "2016-03-02"}
    new_timestamps = {"created_at": "2016-04-01", "updated_at": "2016-04-02"}
    matches = [
        {"id": 1, **old_timestamps},
        {"id": 2, **new_timestamps},
        {"id": 3, **new_timestamps, "is_archived": True},
        {"id": 5, **new_timestamps},
    ]
    tables.set(
        inbox_files=make_inbox_rows("match_extract", a=initial_extract),
        matched_videos=matches,
    )
    actions_df = jobs.match_mirror_sync(spark, tables.path, output_dir)
    assert collect_sorted_rows(actions_df, "id", "action") == [
        (1, "kept"),
        (2, "updated"),
        (3, "kept"),
        (4, "deleted"),
        (5, "inserted"),
    ]
    assert collect_sorted_rows(
        run.read(mirror.MIRROR).where("id = 2"), "created_at", "view_count"
    ) == [("2016-04-01 00:00:00", None)]
    rerun_df = jobs.match_mirror_sync(spark, tables.path, output_dir)
    assert collect_sorted_rows(rerun_df, "id", "action") == [
        (match_id, "kept") for match_id in (1, 2, 3, 5)
    ]


def test_mirror_sync_rewrites_only_changed_partitions(spark, tables, output_dir, run):
    matches = [
        {"id": month, "created_at": f"2016-0{month}-01", "updated_at": "2016-05-01"}
        for month in (1, 2, 3)
    ]
    jobs.match_mirror_sync(spark, tables.set(matched_videos=matches), output_dir)
    before = run.table(mirror.MIRROR).current().partitions
    tables.set(matched_videos=[matches[0], {**matches[1], "updated_at": "2016-05-02"}])
    jobs.match_mirror_sync(spark, tables.path, output_dir)
    after = run.table(mirror.MIRROR).current().partitions
    assert {name: after[name] == before[name] for name in after} == {
        "part=2016-01": True,
        "part=2016-02": False,
    }


def test_estimate_load_overwrites_only_requested_period(spark, tables, output_dir, run):
    def make_document(day: str) -> str:
        ids = {"match_id": 1, "title_id": "1", "site_id": 1}
        return json.dumps(
            {
                **ids,
                "website_type": "Cyberlocker",
                "report_at": day,
                "estimated_viewcount": 0.000000005,
            }
        )

    body = "\n".join(
        [
            make_document("2016-03-01"),
            make_document("2016-03-01"),
            "{broken",
            " ",
            make_document("2016-03-02"),
        ]
    )
    for _ in range(2):
        daily_df = jobs.estimate_documents_load(
            spark,
            tables.set(inbox_files=make_inbox_rows("estimate_documents", a=body)),
            output_dir,
        )
    assert collect_sorted_rows(daily_df, "report_day", "estimated") == [
        ("2016-03-01", Decimal("2e-8")),
        ("2016-03-02", Decimal("1e-8")),
    ]
    assert collect_sorted_rows(
        run.read(Mart("view_estimates_rejected")), "raw_line"
    ) == [("{broken",)]
    assert collect_sorted_rows(
        run.run_log().where("state = 'finished'"), "row_count"
    ) == [(1,), (1,)]

    jobs.estimate_documents_load(
        spark,
        tables.set(inbox_files=[]),
        output_dir,
        Settings(period=Period.days(date(2016, 3, 1))),
    )
    assert collect_sorted_rows(
        run.read(daily_mart("view_estimates")), "report_day"
    ) == [("2016-03-02",)]
    assert collect_sorted_rows(
        run.read(monthly_mart("view_estimates_file_hosts_monthly")), "ym", "documents"
    ) == [("2016-03", 1)]


def test_daily_export_rerun_overwrites_only_requested_day(
    spark, tables, output_dir, run
):
    matches = [
        {"id": 1, "created_at": "2016-03-01", "notes": "it's\ta\r\nnote"},
        {"id": 2, "created_at": "2016-03-02"},
    ]
    jobs.warehouse_daily_export(spark, tables.set(matched_videos=matches), output_dir)
    tables.set(
        matched_videos=[
            {"id": 3, "created_at": "2016-03-02", "updated_at": "2016-03-09"}
        ]
    )
    jobs.warehouse_daily_export(
        spark, tables.path, output_dir, Settings(period=Period.days(date(2016, 3, 2)))
    )
    export = run.export("matches_daily")
    [retained_record] = read_exported_records(
        export, "basis=created/export_day=2016-03-01"
    )
    assert (
        retained_record["notes"],
        retained_record["poster"],
        retained_record["updated_at"],
    ) == ('it"s a  note', "NULL", "0000-00-00 00:00:00")
    assert [
        record["id"]
        for record in read_exported_records(export, "export_day=2016-03-02")
    ] == ["3"]
    csv_df = spark.read.csv(
        f"{output_dir}/exports/matches_daily", sep="\t", header=True
    )
    assert collect_sorted_rows(csv_df, "basis", "id") == [
        ("created", "1"),
        ("created", "3"),
        ("updated", "1"),
        ("updated", "2"),
    ]
    [[field_list]] = read_exported_files(run.export("matches_daily_schema"))
    assert [field.split(":")[0] for field in field_list.split(",")] == list(
        retained_record
    )


def test_daily_export_round_trips_duplicate_undated_and_empty_input(
    spark, tables, output_dir
):
    def export_and_collect(matches: list[dict], **settings) -> list[tuple]:
        export_dir = f"{output_dir}/run 1/basis=other"
        exported_df = jobs.warehouse_daily_export(
            spark, tables.set(matched_videos=matches), export_dir, Settings(**settings)
        )
        assert exported_df.dtypes[:3] == [
            ("basis", "string"),
            ("id", "bigint"),
            ("export_day", "string"),
        ]
        return collect_sorted_rows(exported_df, "id", "basis", "export_day", "notes")

    duplicates = [
        {"id": 1, "created_at": "2016-03-01", "updated_at": "2016-03-02", "notes": ""}
    ] * 2
    created_rows = [(1, "created", "2016-03-01", "")] * 2
    updated_rows = [(1, "updated", "2016-03-02", "")] * 2
    undated_rows = [(2, basis, "undated", "NULL") for basis in ("created", "updated")]
    assert export_and_collect([]) == []
    assert export_and_collect(duplicates) == created_rows + updated_rows
    assert (
        export_and_collect([*duplicates, {"id": 2}])
        == created_rows + updated_rows + undated_rows
    )
    assert (
        export_and_collect(duplicates, period=Period.days(date(2016, 3, 2)))
        == updated_rows
    )
    assert export_and_collect(duplicates, period=Period.days(date(2016, 3, 9))) == []
    assert export_and_collect([]) == []


def test_dimension_sync_retains_rows_deleted_from_source(
    spark, tables, output_dir, run
):
    sites = [
        {"id": site_id, "website_name": "a", "display_name": "Old"}
        for site_id in (1, 2)
    ]
    jobs.dimension_sync(
        spark, tables.set(sites=sites), output_dir, Settings(as_of=date(2016, 1, 1))
    )
    jobs.dimension_sync(
        spark,
        tables.set(sites=[{"id": 2, "website_name": "a"}]),
        output_dir,
        Settings(as_of=date(2016, 1, 2)),
    )
    assert collect_sorted_rows(
        run.read(Mart("site_dimension")), "entry", "label", "refreshed_at"
    ) == [
        ("1", "Old", "2016-01-01 12:00:00"),
        ("2", "-", "2016-01-02 12:00:00"),
    ]


class TestHistoryBackfill:
    SIGHTINGS = [
        {"id": sighting_id, "created_at": "2016-03-01 07:00"}
        for sighting_id in (-1, 5, 5, 6, 2_000_000)
    ]
    MANIFEST = [(-1_000_000, 1, 1), (0, 3, 2), (2_000_000, 1, 1)]

    def test_resumes_after_failure_and_skips_completed_ranges(
        self, spark, tables, output_dir, run, monkeypatch
    ):
        original_upsert = StoredTable.upsert

        def fail_after_first_upsert(table, *args):
            if table.exists():
                raise ConnectionError("cluster lost")
            original_upsert(table, *args)

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(StoredTable, "upsert", fail_after_first_upsert)
            jobs.p2p_history_backfill(
                spark, tables.set(p2p_sightings=self.SIGHTINGS), output_dir
            )
        assert collect_sorted_rows(run.read(history.MANIFEST), "range_start") == [
            (-1_000_000,)
        ]

        tables.set(p2p_sightings=[{"id": -2}, *self.SIGHTINGS[1:]])
        manifest_df = jobs.p2p_history_backfill(spark, tables.path, output_dir)
        assert (
            collect_sorted_rows(
                manifest_df, "range_start", "source_rows", "stored_rows"
            )
            == self.MANIFEST
        )
        assert collect_sorted_rows(run.read(history.HISTORY), "id") == [
            (-1,),
            (5,),
            (6,),
            (2_000_000,),
        ]
        assert list(run.table(history.HISTORY).current().partitions) == ["part=2016-02"]

    def test_deduplicates_source_paths(self, spark, tables, tmp_path):
        archive_path = (
            TableFolder(tmp_path / "archive").set(p2p_sightings=self.SIGHTINGS[2:])
            + "/p2p_sightings.parquet"
        )
        live_dir = tables.set(p2p_sightings=self.SIGHTINGS[:2])
        manifest_df = jobs.p2p_history_backfill(
            spark, live_dir, more_stores=[archive_path, f"{archive_path}/"]
        )
        assert (
            collect_sorted_rows(
                manifest_df, "range_start", "source_rows", "stored_rows"
            )
            == self.MANIFEST
        )

    def test_row_count_mismatch_fails_verification(
        self, spark, tables, output_dir, run
    ):
        jobs.p2p_history_backfill(
            spark, tables.set(p2p_sightings=[{"id": 1}, {"id": 2}]), output_dir
        )
        with pytest.raises(history.VerificationError, match="1 ids but 2 stored rows"):
            jobs.p2p_history_backfill(
                spark, tables.set(p2p_sightings=[{"id": 1}]), output_dir
            )


def test_site_rank_extract_is_idempotent(spark, tables, output_dir, tmp_path):
    page_path = tmp_path / "pages" / "2016-02-29.html"
    page_path.parent.mkdir()
    page_path.write_text(
        '<h1> WWW.Mu.test</h1><strong class="rank">\n1,204</strong>{title:"côte d\'OR: 5%"}',
        encoding="utf-8",
    )
    for _ in range(2):
        snapshots_df = jobs.site_rank_extract(
            spark, tables.path, output_dir, folder=str(page_path.parent)
        )
    assert collect_sorted_rows(snapshots_df.drop("file_path")) == [
        ("2016-02-29", "www.mu.test", "mu.test", 1204, "Côte Dor", "", True)
    ]


def test_site_rank_backfill_preserves_existing_ranks(spark, tables, output_dir):
    for rank, last_day in ((10, date(2015, 3, 1)), (20, date(2015, 3, 2))):
        site = {
            "id": 1,
            "website_name": "a",
            "ranks": [{"create_date": date(2016, 5, 31), "site_rank": rank}],
        }
        ranks_df = jobs.site_rank_backfill(
            spark,
            tables.set(sites=[site], matched_videos=[{}]),
            output_dir,
            last_day=last_day,
        )
    assert collect_sorted_rows(ranks_df, "report_day", "site_rank") == [
        ("2015-03-01", 10),
        ("2015-03-02", 20),
    ]


def test_ticket_stats_load_stores_only_valid_files(spark, tables, output_dir, run):
    files = make_inbox_rows(
        "ticket_stats",
        good="caption\r\n\n" + "7 ,checked\n" * 12,
        short="caption\n1",
        bad="caption\n" + "x\n" * 12,
    )
    for _ in range(2):
        jobs.ticket_stats_load(spark, tables.set(inbox_files=files), output_dir)
    assert collect_sorted_rows(
        run.read(Mart("ticket_stats")), "file_path", "v01", "v04"
    ) == [("good", 7, "7")]
    assert collect_sorted_rows(run.alerts(Mart("ticket_stats")), "alert") == [
        ("bad is invalid",),
        ("short is short",),
    ]
    tables.set(
        inbox_files=make_inbox_rows(
            "ticket_stats", later="", short="caption\n" + "1\n" * 12
        )
    )
    jobs.ticket_stats_load(spark, tables.path, output_dir)
    assert collect_sorted_rows(run.alerts(Mart("ticket_stats")), "alert") == [
        ("bad is invalid",),
        ("later is empty",),
    ]
