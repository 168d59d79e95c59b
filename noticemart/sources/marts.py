"""Versioned Parquet tables that support overwrite by period, upsert and append."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from noticemart.functions import null_as_false
from noticemart.operators.joins import anti_join, restrict_to
from noticemart.operators.merge import upsert
from noticemart.operators.reshape import empty_dataframe, union_by_name
from noticemart.periods import ALL_TIME, Period
from noticemart.session import materialize
from noticemart.sources.versions import Version, VersionedFolder

# Length of the ISO date prefix used as the partition value.
BY_MONTH = len("yyyy-MM")
BY_DAY = len("yyyy-MM-dd")

# Partition by id range instead of by date. Ranges wrap around to bound the partition count even for sparse ids.
BY_ID_RANGE = 0
_IDS_PER_RANGE, _ID_RANGES = 10_000_000, 4096

# A partition is compacted into one folder once appends have fragmented it across more than this many.
MAX_FOLDERS = 16

_PARTITION_COLUMN = "part"
_UNDATED_PARTITION = "undated"


class MissingTableError(LookupError):
    """Raised when reading a table that has never been written."""


class StoredTable(VersionedFolder):
    """A table whose writes are atomic and rewrite only the affected partitions.

    `dated_by` names the date, timestamp or yyyy-MM column used to partition by month (or day, with `grain=BY_DAY`).
    An existing table keeps the partitioning it was created with. Only dates and partition names are collected to the
    driver, and their number is bounded by the date range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: str | None = None,
        grain: int = BY_MONTH,
    ):
        super().__init__(spark, path)
        self.dated_by, self.grain = self.current().notes.get(
            "layout", (dated_by, grain)
        )

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the current version's rows in `period`, pruning partitions outside it."""
        version = self.current()
        if not version.number:
            raise MissingTableError(f"nothing has been stored in {self.path}")
        df = self._read(version, self._overlapping(version, period))
        return df if period == ALL_TIME else df.where(self._in_period(df, period))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the current version, or return an empty DataFrame with `schema` if the table does not exist."""
        return self.read() if self.exists() else empty_dataframe(self.spark, schema)

    def overwrite(self, df: DataFrame) -> None:
        self.replace(df)

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        self._write(df, self.current(), (), notes)

    def replace(
        self,
        df: DataFrame,
        period: Period = ALL_TIME,
        where: Column | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the rows matching `period` and the optional `where` with the rows of `df` that also match.

        Existing matching rows are deleted even for parts of the period that have no new rows.
        """
        base = self.current()
        affected_partitions = self._overlapping(base, period)
        if where is not None or period != ALL_TIME:
            in_scope = (
                self._in_period(df, period)
                if where is None
                else self._in_period(df, period) & where
            )
            partial_partitions = [
                name
                for name in affected_partitions
                if where is not None or self._is_cut(name, period)
            ]
            retained_dfs = (
                [self._read(base, partial_partitions).where(~null_as_false(in_scope))]
                if partial_partitions
                else []
            )
            df = union_by_name([df.where(in_scope), *retained_dfs])
        self._write(df, base, affected_partitions, notes)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        defaults: Mapping[str, object] | None = None,
    ) -> None:
        """Insert new keys and, for existing keys, update the columns present in `df`. Duplicate keys are rejected."""
        self.merge(
            df,
            keys,
            lambda existing_df, updates_df: upsert(
                existing_df, updates_df, keys, defaults
            ),
        )

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table, leaving existing rows and files unchanged."""
        base = self.current()
        if base.partitions and self.dated_by in keys:
            df = materialize(df)
            lower, upper = df.agg(F.min(self.dated_by), F.max(self.dated_by)).first()
            existing_df = self._read(base, self._partitions_of(df)).where(
                F.col(self.dated_by).between(lower, upper)
            )
            df = df.join(
                existing_df.select(*keys).distinct(), list(keys), "left_anti"
            ).select(*df.columns)
        elif base.partitions:
            df = anti_join(df, self._read(base, base.partitions), keys)
        self._write(df, base, ())

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Rewrite the partitions that contain or will receive a key of `df` with `merge_fn(existing_df, df)`."""
        base = self.current()
        affected_partitions = set(base.partitions)
        if self.dated_by and affected_partitions:
            df = materialize(df)
            affected_dfs = [df.select(self.dated_by)]
            if self.dated_by not in keys:
                # An update can move a row between partitions, so include the partition that currently holds its key.
                affected_dfs.append(
                    restrict_to(self._read(base, affected_partitions), df, keys).select(
                        self.dated_by
                    )
                )
            affected_partitions = self._partitions_of(union_by_name(affected_dfs))
        existing_df = (
            self._read(base, affected_partitions)
            if base.number
            else empty_dataframe(self.spark, df.schema)
        )
        self._write(merge_fn(existing_df, df), base, affected_partitions, notes)

    def rewrite(
        self, affected_df: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that `affected_df` maps to by applying `transform_fn` to their existing rows."""
        base = self.current()
        affected_partitions = (
            self._partitions_of(affected_df) if self.dated_by else set(base.partitions)
        )
        if affected_partitions:
            self._write(
                transform_fn(self._read(base, affected_partitions)),
                base,
                affected_partitions,
            )

    def _read(self, version: Version, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        folders = self.locations(partitions, version)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_dataframe(self.spark, schema)
        )

    def _write(
        self,
        df: DataFrame,
        base: Version,
        replaced: Iterable[str],
        notes: dict | None = None,
    ) -> None:
        replaced = set(replaced)
        schema = df.schema
        if base.partitions.keys() - replaced:
            schema = _merge_schemas(StructType.fromJson(base.notes["schema"]), schema)
        partition_by = []
        if self.dated_by:
            partition_by = [_PARTITION_COLUMN]
            # Rebalance to split large partitions across tasks and coalesce small ones. Sort by date so that
            # single-day reads can skip data using Parquet min/max statistics.
            df = df.withColumn(_PARTITION_COLUMN, self._partition_value()).hint(
                "rebalance", _PARTITION_COLUMN
            )
            df = df.sortWithinPartitions(_PARTITION_COLUMN, self.dated_by)
        notes = {
            **(notes or {}),
            "schema": schema.toNullable().jsonValue(),
            "layout": (self.dated_by, self.grain),
        }
        version = self._publish(
            df.write.format("parquet"), partition_by, base, replaced, notes
        )
        if to_compact := [
            name
            for name, write_ids in version.partitions.items()
            if len(write_ids) > MAX_FOLDERS
        ]:
            self._write(self._read(version, to_compact), version, to_compact)

    def _partition_value(self) -> Column:
        source_col = F.col(self.dated_by)
        if self.grain == BY_ID_RANGE:
            value = F.pmod(
                F.call_function("div", source_col, F.lit(_IDS_PER_RANGE)),
                F.lit(_ID_RANGES),
            ).cast("string")
        else:
            value = F.substring(source_col.cast("string"), 1, self.grain)
        return F.coalesce(value, F.lit(_UNDATED_PARTITION))

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in df.select(self._partition_value()).distinct().collect()
        }

    def _partition_on(self, day: date) -> str:
        return f"{_PARTITION_COLUMN}={day.isoformat()[: self.grain]}"

    def _overlapping(self, version: Version, period: Period) -> list[str]:
        if period == ALL_TIME:
            return list(version.partitions)
        return [
            name
            for name in version.partitions
            if not (period.is_empty or name.endswith(_UNDATED_PARTITION))
            and (period.start is None or name >= self._partition_on(period.start))
            and (period.end is None or name <= self._partition_on(period.last_day))
        ]

    def _is_cut(self, partition: str, period: Period) -> bool:
        """Return whether the period starts or ends partway through the partition."""
        mid_month_bounds = [
            day for day in (period.start, period.end) if day and day.day != 1
        ]
        return self.grain == BY_MONTH and partition in map(
            self._partition_on, mid_month_bounds
        )

    def _in_period(self, df: DataFrame, period: Period) -> Column:
        if period == ALL_TIME:
            return F.lit(True)
        if self.dated_by is None:
            raise ValueError(f"{self.path} is not divided by date")
        date_col = F.col(self.dated_by)
        if df.schema[self.dated_by].dataType == StringType():
            return period.whole_months().holds_day(date_col.try_cast("date"))
        return period.holds_day(date_col.cast("date"))


def _merge_schemas(stored: StructType, new: StructType) -> StructType:
    """Append new columns to the stored schema. Type changes are rejected because existing files must stay readable."""
    for field in new:
        if (
            field.name in stored.names
            and stored[field.name].dataType.simpleString()
            != field.dataType.simpleString()
        ):
            raise TypeError(
                f"column {field.name} is stored as {stored[field.name].dataType.simpleString()}"
            )
    return StructType(
        [*stored, *(field for field in new if field.name not in stored.names)]
    )
