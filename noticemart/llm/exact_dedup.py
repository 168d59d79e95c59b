"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame functions.

The leading bits of a text's hash select a directory slot, which points to a bucket covering a range of hashes. While
a bucket holds too many distinct hashes, the directory doubles and that bucket splits on one more bit (Fagin,
Nievergelt, Pippenger and Strong, "Extendible hashing", 1979). The task that processes a bucket chains texts with the
same hash and compares their bytes, so a hash collision never merges different texts.

Splitting cannot separate duplicates of the same text. A bucket skewed by duplicates gets overflow pages, which are
processed independently, and only one copy from each page is compared across pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticemart.llm.documents import text_or_empty
from noticemart.operators.joins import per_key
from noticemart.session import create_scratch_dir, temporary_tables, write_and_reread
from noticemart.sources.folders import Folder

# The directory is broadcast, so it is capped at 2^20 slots. Buckets still over capacity then get overflow pages.
MAX_DEPTH = 20
_BUCKETS_PER_TASK = 8
_HEADER_FILE = "index.json"
_CHAIN_LINK_KEYS = ["hash", "page", "link"]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Index `docs` in shared scratch storage and return `HashIndex.classes`, valid until the application ends."""
    return HashIndex.build(
        docs, f"{create_scratch_dir(docs.sparkSession)}/index"
    ).classes()


class HashIndex:
    """A persisted index made up of a slot `directory`, bucket `pages`, and a header that is written last.

    A bucket id is a 1 bit followed by the bucket's hash prefix. The prefix length is the bucket's local depth.
    """

    def __init__(self, spark: SparkSession, path: str):
        header = Folder(spark, path).read_json(_HEADER_FILE)
        self.depth = header["depth"]
        self._hash_bits = header["hash_bits"]
        self.directory = spark.read.parquet(f"{path}/directory")
        self.pages = spark.read.parquet(f"{path}/pages")

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        bucket_capacity: int | None = None,
        hash_bits: int = 62,
    ) -> HashIndex:
        """Index every row of `docs` in the new folder `path`.

        A bucket splits when it exceeds `bucket_capacity` distinct hashes, and a page holds about that many rows. The
        default gives each shuffle partition a few buckets. Neither `bucket_capacity` nor `hash_bits` affects which
        texts are considered duplicates.
        """
        if not 1 <= hash_bits <= 62 or (
            bucket_capacity is not None and bucket_capacity < 1
        ):
            raise ValueError(
                "hash_bits must lie between 1 and 62, and bucket_capacity must be positive"
            )
        spark = docs.sparkSession
        hashed_docs = _hash_documents(docs, hash_bits)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        capacity = bucket_capacity or max(
            16, docs.count() // (n_partitions * _BUCKETS_PER_TASK)
        )
        depth, directory = _grow_directory(
            hashed_docs, hash_bits, capacity, f"{path}/directory"
        )
        bucketed_docs = _assign_buckets(hashed_docs, directory, hash_bits - depth)
        # Salt with the input partition id: it spreads duplicates with equal or null ids and is stable across retries.
        page = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), "n_pages")
        write_and_reread(
            _build_collision_chains(bucketed_docs.withColumn("page", page)),
            f"{path}/pages",
        )
        Folder(spark, path).create_json(
            _HEADER_FILE, {"depth": depth, "hash_bits": hash_bits}
        )
        return cls(spark, path)

    def classes(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every indexed row.

        Texts of any length are compared byte for byte, with null treated as empty. Exactly one row per duplicate group
        is kept: the one with the largest id, where null sorts lowest. Identical rows are each counted and returned, but
        at most one of them is kept. Other columns are ignored, and empty input produces an empty index.
        """
        single_page_rows = self.pages.where("n_pages = 1").withColumn(
            "keep_page", F.col("page")
        )
        overflow_rows = self.pages.where("n_pages > 1")
        cross_page_totals = self._entries(overflow_rows).select(
            *_CHAIN_LINK_KEYS, "keep_id", "keep_page", "group_size"
        )
        rows = single_page_rows.unionByName(
            overflow_rows.drop("keep_id", "group_size").join(
                cross_page_totals, _CHAIN_LINK_KEYS
            )
        )
        is_kept = F.col("is_head") & (F.col("page") == F.col("keep_page"))
        return rows.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def distinct_texts(self) -> DataFrame:
        """Return the deduplicated corpus: `doc_id`, `text` and `group_size` for each kept row."""
        return self._distinct_entries().select(
            F.col("keep_id").alias("doc_id"), "text", "group_size"
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` with the `keep_id` and `group_size` of its text, or null and 0 if not indexed."""
        probes = _assign_buckets(
            _hash_documents(docs, self._hash_bits),
            self.directory,
            self._hash_bits - self.depth,
        )
        entries = self._distinct_entries().join(
            F.broadcast(probes.select("bucket").distinct()), "bucket", "left_semi"
        )
        joined = probes.join(entries, ["bucket", "hash", "text"], "left")
        return joined.select(
            "doc_id", "keep_id", F.coalesce("group_size", F.lit(0)).alias("group_size")
        )

    def _distinct_entries(self) -> DataFrame:
        overflow_entries = (
            self._entries(self.pages.where("n_pages > 1"))
            .where("page = keep_page")
            .drop("keep_page")
        )
        return (
            self.pages.where("n_pages = 1 AND is_head")
            .unionByName(overflow_entries)
            .drop("doc_id")
        )

    @staticmethod
    def _entries(pages: DataFrame) -> DataFrame:
        """Return the head row of each chain entry, with its text's cross-page totals and the page of the kept row."""
        text_window = Window.partitionBy("hash", "text")
        totals = {
            "keep_id": F.max("doc_id").over(text_window),
            "keep_page": F.max(F.struct("doc_id", "page")).over(text_window)["page"],
            "group_size": F.sum("group_size").over(text_window),
        }
        return pages.where("is_head").withColumns(totals)


def _hash_documents(docs: DataFrame, hash_bits: int) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64("text"), 64 - hash_bits)
    )


def _assign_buckets(
    hashed_docs: DataFrame, directory: DataFrame, unused_bits: int
) -> DataFrame:
    return (
        hashed_docs.withColumn("slot", F.shiftright("hash", unused_bits))
        .join(F.broadcast(directory), "slot")
        .drop("slot")
    )


def _grow_directory(
    hashed_docs: DataFrame, hash_bits: int, capacity: int, path: str
) -> tuple[int, DataFrame]:
    """Write the directory (`slot`, `bucket` and the bucket's `n_pages`), and return the global depth and directory.

    A single histogram at the maximum depth gives the size of every possible bucket.
    """
    spark = hashed_docs.sparkSession
    max_depth = min(MAX_DEPTH, hash_bits)
    with temporary_tables(spark) as store:
        hash_counts = per_key(hashed_docs, ["hash"], F.count("*").alias("n_rows"))
        by_prefix = hash_counts.groupBy(
            F.shiftright("hash", hash_bits - max_depth).alias("cell")
        )
        histogram = store(
            by_prefix.agg(
                F.count("*").alias("n_hashes"), F.sum("n_rows").alias("n_rows")
            )
        )
        enclosing_buckets = [
            F.shiftright(F.col("cell") + (1 << max_depth), max_depth - depth)
            for depth in range(max_depth + 1)
        ]
        by_bucket = histogram.withColumn(
            "bucket", F.explode(F.array(*enclosing_buckets))
        ).groupBy("bucket")
        bucket_sizes = by_bucket.agg(
            F.sum("n_hashes").alias("n_hashes"), F.sum("n_rows").alias("n_rows")
        )
        oversized_buckets = store(bucket_sizes.where(F.col("n_rows") > capacity))

        needs_split = (F.col("n_hashes") > capacity) & (
            F.col("bucket") < 1 << max_depth
        )
        depth = (
            oversized_buckets.where(needs_split).agg(F.max("bucket")).first()[0] or 0
        ).bit_length()
        directory = spark.range(0, 1, 1, 1).select(
            F.col("id").alias("slot"), (F.col("id") + 1).alias("bucket")
        )
        for _ in range(depth):
            directory = _double_directory(
                directory, oversized_buckets.where(needs_split)
            )
        n_pages = F.coalesce(F.ceil(F.col("n_rows") / capacity), F.lit(1)).alias(
            "n_pages"
        )
        with_page_counts = directory.join(
            F.broadcast(oversized_buckets), "bucket", "left"
        ).select("slot", "bucket", n_pages)
        return depth, write_and_reread(with_page_counts, path)


def _double_directory(directory: DataFrame, buckets_to_split: DataFrame) -> DataFrame:
    """Split every slot in two. Both point to the original bucket, or to one half each if that bucket is being split."""
    flagged_slots = directory.join(
        F.broadcast(buckets_to_split.select("bucket", F.lit(True).alias("splits"))),
        "bucket",
        "left",
    )
    bit, bucket = F.col("bit"), F.col("bucket")
    return flagged_slots.withColumn("bit", F.explode(F.lit([0, 1]))).select(
        (2 * F.col("slot") + bit).alias("slot"),
        F.when(F.col("splits"), 2 * bucket + bit).otherwise(bucket).alias("bucket"),
    )


def _build_collision_chains(bucketed_docs: DataFrame) -> DataFrame:
    """Build a chain per page and hash, with one entry (`link`) per distinct text. Only head rows retain the text."""
    chain_window = Window.partitionBy("bucket", "page", "hash").orderBy("text")
    entry_window = Window.partitionBy("bucket", "page", "hash", "text").orderBy(
        F.desc_nulls_last("doc_id")
    )
    full_entry_window = entry_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grouped = bucketed_docs.repartition("bucket", "page").withColumns(
        {
            "is_head": F.row_number().over(entry_window) == 1,
            "keep_id": F.max("doc_id").over(full_entry_window),
            "group_size": F.count("*").over(full_entry_window),
        }
    )
    chained = grouped.withColumns(
        {"link": F.dense_rank().over(chain_window), "text_sha256": F.sha2("text", 256)}
    )
    return chained.withColumn("text", F.when(F.col("is_head"), F.col("text")))
