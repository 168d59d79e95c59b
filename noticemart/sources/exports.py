"""Text file exports for end users and downstream warehouses."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from noticemart.functions.dates import time_text
from noticemart.functions.text import single_line
from noticemart.operators.reshape import empty_dataframe
from noticemart.sources.folders import Folder

# Plain UTF-8 TSV with a header in each file and no quoting, escaping or trimming.
_TSV_WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    # The writer quotes values that start with the quote or comment character, so use characters no value contains.
    "quote": "\r",
    "comment": "\n",
    "escapeQuotes": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

FolderFilter = Callable[[Mapping[str, str]], bool]


class Export:
    """Text files published under a stable path, for consumers that do not use this library.

    New files are written to a staging folder and renamed into place, either all at once or one partition at a time, so
    readers never see duplicated rows or partial files. Replaced files are archived under `_history` next to the export.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def locations(self, partition_filter: FolderFilter | None = None) -> list[str]:
        """Return the paths of the data folders, optionally filtered by partition values."""
        return [
            f"{self.path}/{folder}".rstrip("/")
            for folder in self._folders(partition_filter)
        ]

    def write_delimited(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        replacing: FolderFilter | None = None,
    ) -> None:
        """Write TSV files, replacing tabs and line breaks in values with spaces so that each row is one line.

        Args:
            partition_by: partition columns, whose values appear in folder names instead of in the files.
            order_by: sort order within a partition when its files are read in name order. A large partition is
                split across multiple files and tasks.
            replacing: predicate on partition values that selects the partitions to overwrite; defaults to all.
                A selected partition with no new rows is removed.
        """
        if order_by:
            df = df.orderBy(*partition_by, *order_by)
        data_cols = [name for name in df.columns if name not in partition_by]
        formatters = {"string": single_line, "timestamp_ntz": time_text}
        dtypes = dict(df.dtypes)
        text_df = df.select(
            *partition_by,
            *(
                formatters.get(dtypes[name], F.col)(name).alias(name)
                for name in data_cols
            ),
        )
        self._replace(
            text_df.write.format("csv").options(**_TSV_WRITE_OPTIONS),
            partition_by,
            replacing,
        )

    def write_extracts(
        self, df: DataFrame, partition_by: Sequence[str], replacing: FolderFilter | None
    ) -> None:
        """Write bulk TSV like `write_delimited`, but unsorted. Values must already be free of tabs and line breaks."""
        rebalanced_df = df.hint("rebalance", *partition_by)
        self._replace(
            rebalanced_df.write.format("csv").options(**_TSV_WRITE_OPTIONS),
            partition_by,
            replacing,
        )

    def write_lines(self, df: DataFrame) -> None:
        """Overwrite the export with the values of a single string column, one per line."""
        self._replace(df.write.format("text").option("lineSep", "\n"), (), None)

    def write_pages(
        self,
        df: DataFrame,
        page_col: str,
        sort_col: str,
        text_col: str,
        keep_others: bool = True,
    ) -> None:
        """Write each page to its own partition as a single file sorted by `sort_col`. Page size must be bounded."""
        sorted_df = (
            df.repartition(page_col)
            .sortWithinPartitions(page_col, sort_col)
            .select(page_col, text_col)
        )
        replacing = (lambda _: False) if keep_others else None
        self._replace(
            sorted_df.write.format("text").option("lineSep", "\n"),
            [page_col],
            replacing,
        )

    def read_lines(
        self,
        partition_filter: FolderFilter | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read each exported `line`, including headers, with the `partition_by` columns as strings.

        Spark lists the leaf folders in one pass and parses the partition values once per folder.
        """
        schema = StructType(
            [StructField(name, StringType()) for name in ("line", *partition_by)]
        )
        folders = self.locations(partition_filter)
        if not folders:
            return empty_dataframe(self.spark, schema)
        lines_df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .text(folders, lineSep="\n")
        )
        return lines_df.select(*schema.names)

    def _replace(
        self,
        writer: DataFrameWriter,
        partition_by: Sequence[str],
        replacing: FolderFilter | None,
    ) -> None:
        parent_uri, _, name = Folder(self.spark, self.path).address.rpartition("/")
        parent = Folder(self.spark, f"{parent_uri}/")
        staging = f"_history/{name}/{uuid.uuid4().hex}"
        writer.partitionBy(*partition_by).save(f"{parent_uri}/{staging}/new")
        folders = {""}
        if replacing and parent.has(name):
            folders = {
                *self._folders(replacing),
                *Folder(self.spark, f"{parent_uri}/{staging}/new").subfolders(
                    len(partition_by)
                ),
            }
        for folder in sorted(folders):
            for source, target in (
                (name, f"{staging}/replaced"),
                (f"{staging}/new", name),
            ):
                if parent.has(f"{source}/{folder}"):
                    parent.move(f"{source}/{folder}", f"{target}/{folder}")

    def _folders(self, predicate: FolderFilter | None) -> list[str]:
        """List the leaf folders. All are at the same depth, so the first folder with files determines that depth."""
        root = Folder(self.spark, self.path)
        for depth in count():
            folders = root.subfolders(depth)
            entries = (
                name
                for folder in folders
                for name in Folder(self.spark, f"{self.path}/{folder}").names()
            )
            entry = next(entries, "")
            if "=" not in entry:
                return [
                    folder
                    for folder in folders
                    if entry
                    and (
                        predicate is None or predicate(_parse_partition_values(folder))
                    )
                ]


def _parse_partition_values(partition_path: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in partition_path.split("/"))
