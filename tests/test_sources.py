"""Tests for source readers and exports. The malformed lines and database credentials are synthetic."""

import json
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from noticemart.session import materialize, get_shared_dir
from noticemart.sources import delimited, documents, inbox
from noticemart.sources.databases import Database
from noticemart.sources.exports import Export
from noticemart.sources.tables import SchemaError, SourceTables, check_schemas
from tests.exported import read_exported_files, read_exported_records
from tests.tables import make_df, collect_sorted_rows


def make_file_lines(spark, body: str):
    return inbox.lines(
        make_df(
            spark,
            "file_path string, file_day date, body string",
            ("f", "2016-03-01", body),
        )
    )


def test_schema_check_reports_all_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"match_id": ["1"], "company_id": [1], "extra": [1]}),
        tmp_path / "view_history.parquet",
    )
    with pytest.raises(SchemaError) as exc_info:
        check_schemas(spark, str(tmp_path), "view_history", "sites")
    for expected_message in (
        "match_id should be bigint but is string",
        "view_count should be bigint but is missing",
        "sites cannot",
    ):
        assert expected_message in str(exc_info.value)
    assert "extra" not in str(exc_info.value)


def test_narrower_integers_and_tz_aware_timestamps_pass_schema_check_and_load(
    spark, tmp_path
):
    int32_columns = dict.fromkeys(
        ["match_id", "company_id", "view_count"], pa.array([1], pa.int32())
    )
    tz_timestamps = pa.array([datetime.fromisoformat("2016-03-01 09:00+09:00")])
    pq.write_table(
        pa.table({**int32_columns, "created_at": tz_timestamps}),
        tmp_path / "view_history.parquet",
    )
    check_schemas(spark, str(tmp_path), "view_history")
    assert collect_sorted_rows(SourceTables.of(spark, str(tmp_path)).view_history) == [
        (1, 1, "2016-03-01 00:00:00", 1)
    ]


def test_materialize_writes_to_configured_shared_dir(spark):
    assert all(
        get_shared_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_files_are_read_in_inbox_format(spark, tmp_path):
    (tmp_path / "2016-02-29").mkdir()
    (tmp_path / "2016-02-29" / "a.txt").write_bytes("é\r\n\nlast".encode())
    (tmp_path / "2016-03-01.txt").touch()
    files = inbox.FolderFiles(spark, str(tmp_path))
    assert collect_sorted_rows(files.whole(), "file_day", "body") == [
        ("2016-02-29", "é\r\n\nlast"),
        ("2016-03-01", ""),
    ]
    assert collect_sorted_rows(files.lines().drop("file_path")) == [
        ("2016-02-29", 1, "é\r"),
        ("2016-02-29", 3, "last"),
    ]


def test_large_file_is_split_across_tasks_and_preserves_line_numbers(
    spark, configure, tmp_path
):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)]
    for name in ("a.txt", "with space.txt"):
        (tmp_path / name).write_text("\n".join(lines))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines_df = inbox.FolderFiles(spark, str(tmp_path)).lines()
    assert len(lines_df.inputFiles()) > 10
    assert collect_sorted_rows(lines_df, "line_no", "line") == sorted(
        [row for row in enumerate(lines, 1) if row[1]] * 2
    )


def test_malformed_lines_are_rejected_with_raw_text_and_reason(spark):
    lines = [
        "header",
        '1\t "a\\\t0000-00-00 00:00:00',
        "2\t\t2016-02-29 01:02:03",
        "NULL\tx\tNULL",
        "x\tx\tNULL",
        "3\tx\t",
        "4",
    ]
    parsed_df = delimited.parse_extracts(
        make_file_lines(spark, "\n".join(lines)),
        "id:integer,name:string,at:timestamp",
        ["id"],
    )
    valid_df, rejected_df = delimited.split_rejects(parsed_df)
    assert collect_sorted_rows(valid_df, "id", "name", "at") == [
        (1, ' "a\\', None),
        (2, "", "2016-02-29 01:02:03"),
    ]
    assert collect_sorted_rows(rejected_df, "line_no", "raw_line", "reject_reason") == [
        (4, lines[3], "id is null"),
        (5, lines[4], "id is no integer"),
        (6, lines[5], "at is no timestamp"),
        (7, lines[6], "1 fields instead of 3"),
    ]


@pytest.mark.parametrize(
    "field_list", ["id", "id:money", "id:integer,id:string", ":integer"]
)
def test_invalid_field_list_raises(field_list):
    with pytest.raises(ValueError):
        delimited.parse_field_list(field_list)


def test_exported_extract_round_trips(spark, output_dir):
    df = make_df(
        spark,
        "id bigint, name string, ok boolean, share double, day date, at timestamp_ntz",
        (2**40, ' "星" \\ ', True, 0.25, "2016-02-29", datetime(2016, 2, 29, 1, 2, 3)),
        (-1, "", None, None, None, None),
    )
    export = Export(spark, output_dir)
    export.write_delimited(delimited.format_extract_columns(df, df.columns))
    [export_dir] = export.locations()
    loaded_df = delimited.parse_extracts(
        inbox.FolderFiles(spark, export_dir).lines(), delimited.format_field_list(df)
    )
    assert collect_sorted_rows(loaded_df, *df.columns) == collect_sorted_rows(df)


def test_json_conversion_preserves_missing_and_extra_fields(spark):
    json_df = delimited.extracts_to_json(
        make_file_lines(spark, 'a\tb\ta\n1\tNULL\t"é😀\n\n2\n3\t\tz\tx\t')
    )
    assert [
        (line_no, json.loads(text))
        for line_no, text in collect_sorted_rows(json_df, "line_no", "json")
    ] == [
        (2, {"a\t1": "1", "a": '"é😀', "b": "NULL"}),
        (4, {"a\t1": "2", "a": None, "b": None}),
        (5, {"a\t1": "3", "a": "z", "b": "", "null": ["x", ""]}),
    ]


def test_only_well_formed_json_objects_are_parsed(spark):
    invalid = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        "{'a':1}",
        "[]",
        "",
        '{"a":1},"extra":{"a":1}',
        '{"a":1}],"x":[1',
    ]
    text_df = make_df(
        spark,
        "text string",
        *((text,) for text in ['{"a":1} ', *invalid, '{"a":1},"complete":true}']),
    )
    parsed_df = documents.with_document(text_df, "text", "struct<a: int>")
    assert collect_sorted_rows(
        parsed_df.where("document IS NOT NULL"), "text", "document.a"
    ) == [('{"a":1} ', 1)]


def test_json_reader_loads_nested_records_and_rejects_invalid_lines(spark, tmp_path):
    lines = [
        '{"id":1,"places":[{"name":"Mu","years":[1,2]}],"unknown":0}',
        "",
        '{"id":"x"}',
        '{"id":2',
    ]
    (tmp_path / "people.json").write_text("\n".join(lines))
    valid_df, rejected_df = documents.read_json_lines(
        spark,
        str(tmp_path),
        "id int, places array<struct<name: string, years: array<int>>>",
    )
    assert collect_sorted_rows(valid_df, "id", F.col("places")[0]["years"]) == [
        (1, [1, 2])
    ]
    assert collect_sorted_rows(rejected_df) == [(lines[2],), (lines[3],)]


def test_export_preserves_sort_order_across_files(spark, configure, output_dir):
    df = spark.range(2000).selectExpr(
        "if(id % 10 = 0, 'small', 'large') AS owner",
        "xxhash64(id) AS x",
        "'a\tb\r\nc' AS note",
    )
    export = Export(spark, output_dir)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export.write_delimited(df, ["owner"], ["x"])
    records = read_exported_records(export, "owner=large")
    assert len(read_exported_files(export, "owner=large")) > 1
    assert [(int(record["x"]),) for record in records] == collect_sorted_rows(
        df.where("owner = 'large'"), "x"
    )
    assert {record["note"] for record in records} == {"a b  c"}


def test_exported_text_is_never_quoted(spark, output_dir):
    texts = ["#first", '"quoted"', " padded ", "back\\slash", "a,b", "\0nul"]
    export = Export(spark, output_dir)
    export.write_delimited(
        make_df(spark, "text string, n int", *((text, 1) for text in texts)),
        order_by=["text"],
    )
    assert [record["text"] for record in read_exported_records(export)] == sorted(texts)


def test_jdbc_range_partition_count_is_capped():
    database = Database(
        "jdbc:mysql://db.test/matches",
        {"user": "reader", "password": "not-a-real-one"},
        max_connections=16,
    )
    assert (
        database.options("sites").items()
        >= {"dbtable": "sites", "user": "reader", "preferTimestampNTZ": "true"}.items()
    )
    assert database.range_options("id", 5, 2_500_000)["numPartitions"] == "3"
    assert database.range_options("id", 0, 10**12)["numPartitions"] == "16"
    assert database.range_options("id", None, None) == {}
    assert "not-a-real-one" not in repr(database)
