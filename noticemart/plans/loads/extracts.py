"""Load, convert and export tab-separated match extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noticemart.functions.dates import business_day
from noticemart.functions.numbers import null_as_zero
from noticemart.periods import ALL_TIME, Period
from noticemart.plans.loads.files import FileLoad
from noticemart.runs import Mart, Run
from noticemart.session import materialize
from noticemart.sources import delimited
from noticemart.sources.exports import Export
from noticemart.sources.inbox import FolderFiles, LandingFiles

EXTRACT_KIND = "match_extract"
EXTRACT_FIELDS = (
    "id:integer,company_id:integer,title_id:integer,site_id:integer,view_count:integer,count_send_notice:integer,"
    "first_send_notice_date:timestamp,takeoff_time:timestamp,hide_flag:integer,clip_duration:integer,file_id:integer,"
    "clip_title:string,created_at:timestamp,updated_at:timestamp"
)

EXTRACTS = FileLoad.named("match_extracts")

JSON_EXPORT = "match_extracts_json"
# Maps each exported record's `part` and `position` to its source `file_path` and `line_no`.
JSON_LINEAGE = Mart("match_extracts_json_origins")
LINES_PER_PART = 1_000_000

# Timestamp column that determines a match's partition date for each `basis` of the daily export.
EXPORT_DATE_COLUMNS = {"created": "created_at", "updated": "updated_at"}
UNDATED = "undated"


def parse_match_extracts(
    lines: DataFrame, field_list: str = EXTRACT_FIELDS
) -> DataFrame:
    return delimited.parse_extracts(lines, field_list, required=["id", "company_id"])


def load_extracts(
    run: Run,
    landing: LandingFiles,
    field_list: str = EXTRACT_FIELDS,
    replace: bool = False,
) -> DataFrame:
    """Load valid lines and quarantine the rest. Return all valid rows stored so far."""

    def parse(files: DataFrame) -> tuple[DataFrame, DataFrame]:
        return delimited.split_rejects(
            materialize(parse_match_extracts(landing.lines(files), field_list))
        )

    EXTRACTS.execute(run, landing, parse, replace)
    return run.table(EXTRACTS.loaded).read()


def convert_to_json(run: Run, lines: DataFrame) -> None:
    """Export each file's records as JSON in line order, splitting large files into parts, and store their lineage."""
    part = F.concat_ws(
        "-", F.md5("file_path"), F.floor(F.col("line_no") / LINES_PER_PART)
    )
    records = materialize(delimited.extracts_to_json(lines).withColumn("part", part))
    run.export(JSON_EXPORT).write_pages(
        records, "part", "line_no", "json", keep_others=False
    )
    position = (
        F.row_number()
        .over(Window.partitionBy("part").orderBy("line_no"))
        .alias("position")
    )
    run.publish(JSON_LINEAGE, records.select("part", position, "file_path", "line_no"))


def read_converted_lines(run: Run) -> DataFrame:
    """Read back the JSON export: lineage, `id`, `clip_title`, `updated_at`, and missing and extra field counts."""
    record = F.col("record")
    records = (
        FolderFiles(run.spark, run.export(JSON_EXPORT).path)
        .lines()
        .select(
            F.regexp_extract("file_path", ".*/part=([^/]+)/", 1).alias("part"),
            F.col("line_no").alias("position"),
            F.from_json("line", "map<string, string>").alias("record"),
        )
    )
    return records.join(run.read(JSON_LINEAGE), ["part", "position"]).select(
        "file_path",
        "line_no",
        *(record[name].alias(name) for name in ("id", "clip_title", "updated_at")),
        F.size(F.filter(F.map_values(record), lambda value: value.isNull())).alias(
            "missing_fields"
        ),
        null_as_zero(F.json_array_length(record[delimited.EXTRA_FIELDS_KEY])).alias(
            "extra_fields"
        ),
    )


def export_daily_partitions(
    export: Export, matches: DataFrame, period: Period
) -> DataFrame:
    """Write each match to two daily partitions: one by UTC creation date and one by UTC last update date.

    Only partitions within the period are overwritten; undated matches are exported when the period is `ALL_TIME`.
    Return the data rows read back from those partitions, with every field as a string.
    """
    columns = matches.columns
    date_exprs = {
        basis: business_day(column) for basis, column in EXPORT_DATE_COLUMNS.items()
    }
    if period != ALL_TIME:
        matches = matches.where(
            period.holds_time(F.col("created_at"))
            | period.holds_time(F.col("updated_at"))
        )
    formatted = delimited.format_extract_columns(
        matches.withColumns(date_exprs), columns
    )
    unpivoted = formatted.unpivot(columns, list(date_exprs), "basis", "export_day")
    if period != ALL_TIME:
        unpivoted = unpivoted.where(period.holds_day(F.col("export_day")))
    export_rows = unpivoted.withColumn(
        "export_day", F.coalesce(F.col("export_day").cast("string"), F.lit(UNDATED))
    )

    def is_in_period(partition) -> bool:
        export_day = partition["export_day"]
        return export_day != UNDATED and period.covers(
            Period.days(date.fromisoformat(export_day))
        )

    partition_filter = None if period == ALL_TIME else is_in_period
    partition_columns = ["basis", "export_day"]
    export.write_extracts(export_rows, partition_columns, replacing=partition_filter)
    lines = export.read_lines(partition_filter, partition_columns).where(
        F.col("line") != "\t".join(columns)
    )
    return lines.withColumn("fields", F.split("line", "\t")).select(
        *partition_columns,
        *(
            F.col("fields")[position].alias(name)
            for position, name in enumerate(columns)
        ),
    )
