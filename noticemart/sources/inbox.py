"""Read landing text files from the inbox table or from a folder.

Both sources expose the same three methods: `listing` lists the files without reading their content, `whole` returns one
row per file, and `lines` returns numbered lines. The last two can be filtered to a subset of the listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticemart.functions.dates import date_from_epoch_seconds, parse_date
from noticemart.operators.joins import broadcast_if_small
from noticemart.session import materialize


class InboxFiles:
    """Reader for the files of one `file_kind` in the inbox table."""

    def __init__(self, inbox_df: DataFrame, kind: str):
        self._files = filter_by_kind(inbox_df, kind).select(
            "file_path", "file_day", "body"
        )

    def listing(self) -> DataFrame:
        return self._files.select("file_path")

    def whole(self, listing_df: DataFrame | None = None) -> DataFrame:
        return _filter_to_files(self._files, listing_df)

    def lines(self, listing_df: DataFrame | None = None) -> DataFrame:
        return lines(self.whole(listing_df))


class FolderFiles:
    """Recursive reader for the files under a folder.

    `file_day` is the last yyyy-MM-dd in a file's path, falling back to its UTC modification date. Spark reports no
    modification time for zero-byte files, so their fallback is null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def listing(self) -> DataFrame:
        """List all files, including empty ones so that they can be reported.

        Spark's readers skip zero-byte files, so the paths come from its file index.
        """
        spark = self._spark
        files_df = self._spark.read.load(
            self._folder, "binaryFile", recursiveFileLookup=True
        )
        input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            files_df._jdf.inputFiles()
        )
        jdf = spark._jsparkSession.createDataset(
            input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF()
        paths_df = DataFrame(jdf, spark).select(
            F.regexp_replace("value", r"\A(\w+):///", "$1:/").alias("file_path")
        )
        return paths_df.join(
            files_df.select(
                "_metadata.file_path", _file_modified_at().alias("changed_at")
            ),
            "file_path",
            "left",
        )

    def whole(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Return one row per file. Intended for files that contain a single small document."""
        empty_files_df = (self.listing() if listing_df is None else listing_df).where(
            F.col("changed_at").isNull()
        )
        content_df = self._text(listing_df, wholetext=True).select(
            "_metadata.file_path", _file_modified_at(), "value"
        )
        files_df = empty_files_df.withColumn("body", F.lit("")).union(
            _filter_to_files(content_df, listing_df)
        )
        return files_df.select("file_path", _file_day(), "body")

    def lines(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Return numbered lines like the module-level `lines`, for files of any size.

        Each input split is read once, by its own task. A line's number is its position within its split plus the line
        count of the preceding splits.
        """
        split_keys = ["file_path", "file_block_start"]
        lines_df = self._text(listing_df, lineSep="\n").select(
            *(f"_metadata.{name}" for name in split_keys),
            _file_modified_at().alias("changed_at"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
        lines_df = materialize(_filter_to_files(lines_df, listing_df))
        splits_df = lines_df.groupBy(*split_keys, "changed_at").agg(
            F.count("*").alias("lines"), F.min("serial").alias("first")
        )
        prior_lines = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("file_block_start")
        ) - F.col("lines")
        offsets_df = materialize(
            splits_df.select(
                *split_keys,
                _file_day(),
                (prior_lines + 1 - F.col("first")).alias("shift"),
            )
        )
        joined_df = lines_df.where(F.col("line") != "").join(
            broadcast_if_small(offsets_df), split_keys
        )
        line_no = (F.col("serial") + F.col("shift")).cast("int").alias("line_no")
        return joined_df.select("file_path", "file_day", line_no, "line")

    def _text(self, listing_df: DataFrame | None, **options) -> DataFrame:
        """Read the folder as text, without opening files older than the oldest one in `listing_df`."""
        text_df = self._spark.read.text(
            self._folder, recursiveFileLookup=True, **options
        )
        if listing_df is None:
            return text_df
        (min_changed_at,) = listing_df.agg(F.min("changed_at")).first()
        cutoff = F.timestamp_seconds(F.lit(min_changed_at).cast("bigint"))
        return text_df.where(F.col("_metadata.file_modification_time") >= cutoff)


LandingFiles = InboxFiles | FolderFiles


def filter_by_kind(inbox_df: DataFrame, kind: str) -> DataFrame:
    return inbox_df.where(F.col("file_kind") == kind)


def lines(files_df: DataFrame) -> DataFrame:
    """Explode each `body` into one row per non-empty `line`, with a 1-based `line_no`. Splits on line feeds only."""
    other_cols = [name for name in files_df.columns if name != "body"]
    lines_df = files_df.select(
        *other_cols, F.posexplode(F.split("body", "\n")).alias("line_no", "line")
    )
    return lines_df.withColumn("line_no", F.col("line_no") + 1).where(
        F.col("line") != ""
    )


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop each file's header line and rebalance so that large files are parsed in parallel."""
    return lines_df.where(F.col("line_no") > 1).hint("rebalance")


def parse_tsv_records(files_df: DataFrame, *columns: str) -> DataFrame:
    """Parse tab-separated lines into the given string columns, dropping lines with the wrong number of fields."""
    split_df = (
        lines(files_df)
        .withColumn("_fields", F.split("line", "\t"))
        .where(F.size("_fields") == len(columns))
    )
    fields = {name: F.get("_fields", position) for position, name in enumerate(columns)}
    return split_df.withColumns(fields).drop("_fields", "line")


def _filter_to_files(df: DataFrame, listing_df: DataFrame | None) -> DataFrame:
    if listing_df is None:
        return df
    return df.join(
        broadcast_if_small(listing_df.select("file_path")), "file_path", "left_semi"
    )


def _file_modified_at() -> Column:
    return F.unix_seconds("_metadata.file_modification_time")


def _file_day() -> Column:
    path_date = parse_date(
        F.regexp_extract("file_path", r".*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    )
    return F.coalesce(path_date, date_from_epoch_seconds("changed_at")).alias(
        "file_day"
    )
