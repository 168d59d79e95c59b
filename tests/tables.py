"""Helpers for building small source tables in tests. All names and values are synthetic."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from noticemart.sources.schemas import SCHEMAS

VIDEO_SITE, HYBRID_SITE, FILE_HOST_SITE, TORRENT_SITE, LINK_SITE, ENGINE_SITE = range(
    1, 7
)
SITES = [
    {
        "id": site_id,
        "website_name": f"{kind}.test",
        "website_type": kind,
        "country_name": "ATLANTIS",
    }
    for site_id, kind in enumerate(
        ["UGC", "hybrid", "Cyberlocker", "p2p", "linkingsite", "searchEngine"], start=1
    )
]
TITLES = [
    {
        "id": 1,
        "meta_title": "Moon Harbour",
        "meta_type": "TV",
        "priority_type": "Tier 1",
        "tracking_setting_id": 5,
    }
]

# Defaults for columns a row omits, applied only if they are in the table's schema. Other columns default to null.
DEFAULT_VALUES = {
    "company_id": 7,
    "title_id": 1,
    "site_id": VIDEO_SITE,
    "file_id": 0,
    "hide_flag": 2,
    "count_send_notice": 1,
    "is_archived": False,
    "is_poster_whitelist_filtered": "false",
    "hit_store": "live",
    "file_day": "2016-03-01",
    "loaded_at": "2016-03-02",
}

_TEXT_PARSERS = {
    pa.timestamp("us"): datetime.fromisoformat,
    pa.date32(): date.fromisoformat,
    pa.decimal128(28, 8): Decimal,
}


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_arrow_table(ddl: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Timestamps, dates and decimals may be passed as strings."""
    schema, rows = _arrow_schema(ddl), list(rows)

    def get_column_values(field: pa.Field) -> list:
        name = field.name
        parse = _TEXT_PARSERS.get(field.type, str)
        return [
            parse(value) if isinstance(value := row.get(name), str) else value
            for row in rows
        ]

    return pa.Table.from_pydict(
        {field.name: get_column_values(field) for field in schema}, schema
    )


def make_df(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    columns = _arrow_schema(ddl).names
    return spark.createDataFrame(
        make_arrow_table(ddl, (dict(zip(columns, row, strict=True)) for row in rows)),
        ddl,
    )


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect all or selected columns as tuples, sorted nulls first, with dates and timestamps as strings."""
    rows = (df.select(*columns) if columns else df).collect()
    normalised_rows = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    ]
    return sorted(
        normalised_rows, key=lambda row: [(value is not None, value) for value in row]
    )


class TableFolder:
    """A test data directory with one subdirectory of Parquet files per source table."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._ids = itertools.count(1000)
        self._files = itertools.count(1)
        for name in SCHEMAS:
            (path / f"{name}.parquet").mkdir(parents=True)
        self.set(**dict.fromkeys(SCHEMAS, ()))

    def set(self, **tables: Iterable[Mapping]) -> str:
        """Overwrite the first part file of each given table and return the data directory path."""
        return self._write(0, tables)

    def add(self, **tables: Iterable[Mapping]) -> str:
        """Append a part file to each given table and return the data directory path."""
        return self._write(next(self._files), tables)

    def set_with_dimensions(self, **tables: Iterable[Mapping]) -> str:
        """Call `set` with default dimension tables (one site per channel and one title) unless overridden."""
        return self.set(**{"sites": SITES, "titles": TITLES, **tables})

    def _write(self, part_number: int, tables: Mapping[str, Iterable[Mapping]]) -> str:
        for name, rows in tables.items():
            rows_with_defaults = [
                {**DEFAULT_VALUES, "id": next(self._ids), **row} for row in rows
            ]
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows_with_defaults),
                f"{self.path}/{name}.parquet/part-{part_number}.parquet",
            )
        return self.path


def make_inbox_rows(kind: str, **bodies: str) -> list[dict]:
    """Build inbox rows of the given file kind from file names and their contents."""
    return [
        {"file_path": name, "file_kind": kind, "body": body}
        for name, body in bodies.items()
    ]


def make_match_extract(*records: tuple[int, str]) -> str:
    """Build a tab-separated match extract with one line per (match ID, last modified date) pair."""
    constant_fields = (
        "7\t1\t1\t50\t1\tNULL\t0000-00-00 00:00:00\t2\t60\t0\tclip\t2016-03-01 00:00:00"
    )
    return "\n".join(
        [
            "header",
            *(
                f"{match_id}\t{constant_fields}\t{day} 00:00:00"
                for match_id, day in records
            ),
        ]
    )
