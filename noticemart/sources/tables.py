"""Load the source tables as DataFrames and validate their schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from noticemart.sources.marts import StoredTable
from noticemart.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


class SourceTables:
    """Expose the tables in `SCHEMAS` as lazily loaded attributes.

    `loader` maps a table name to a DataFrame, so `SourceTables(spark.table)` reads from a catalog. `files` holds the
    path of each plain Parquet table. `origin` identifies the input, so that an interrupted run is not resumed against
    a different one.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame],
        origin: str = "",
        files: Mapping[str, str] | None = None,
    ):
        self._load = cache(loader)
        self.origin = origin
        self.files = dict(files or {})

    @classmethod
    def of(cls, spark: SparkSession, data_dir: Sources) -> SourceTables:
        """Create sources from `<data_dir>/<name>.parquet` files or folders. A `SourceTables` is returned as is."""
        if isinstance(data_dir, SourceTables):
            return data_dir
        paths = {name: table_path(data_dir, name) for name in SCHEMAS}
        return cls(
            lambda name: _read_parquet(spark, name, paths[name]),
            str(data_dir).rstrip("/"),
            paths,
        )

    def with_tables(self, **overrides: DataFrame) -> SourceTables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"no source table is named {min(unknown)}")
        paths = {
            name: path for name, path in self.files.items() if name not in overrides
        }
        return SourceTables(
            lambda name: overrides[name] if name in overrides else self._load(name),
            self.origin,
            paths,
        )

    def relocated(self, spark: SparkSession, paths: Mapping[str, str]) -> SourceTables:
        """Return a copy that reads the named tables from `paths`, each either plain Parquet or a `StoredTable`."""
        stored_dfs = {
            name: table.read()
            for name, path in paths.items()
            if (table := StoredTable(spark, path)).exists()
        }
        parquet_paths = {
            name: path for name, path in paths.items() if name not in stored_dfs
        }
        sources = self.with_tables(
            **stored_dfs,
            **{
                name: _read_parquet(spark, name, path)
                for name, path in parquet_paths.items()
            },
        )
        return SourceTables(
            sources._load,
            f"{self.origin} {sorted(paths.items())}",
            sources.files | parquet_paths,
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no source table is named {name}")
        return self._load(name)


# Type of every job's `data_dir` argument: the path to the source tables, or a `SourceTables` instance.
Sources = str | SourceTables


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def check_schemas(spark: SparkSession, data_dir: Sources, *table_names: str) -> None:
    """Raise a SchemaError listing every missing table, missing column and type mismatch. Extra columns are allowed."""
    sources = SourceTables.of(spark, data_dir)
    errors = []
    for name in table_names:
        path = sources.files.get(name)
        try:
            dtypes = dict(
                (spark.read.parquet(path) if path else getattr(sources, name)).dtypes
            )
        except AnalysisException as error:
            errors.append(f"{name} cannot be read ({error.getCondition()})")
            continue
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected = field.dataType.simpleString()
            if not _is_compatible_type(dtypes.get(field.name, ""), expected):
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {dtypes.get(field.name, 'missing')}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


def _read_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _is_compatible_type(actual: str, expected: str) -> bool:
    """Return whether `actual` is readable as `expected`. Zoned timestamps read as UTC, and int widens to bigint."""
    return actual.replace("_ntz", "") == expected.replace("_ntz", "") or (
        actual,
        expected,
    ) == ("int", "bigint")
