"""Deduplicate repeated runs of lines with a suffix array over line ids, using only DataFrame functions.

Each line that occurs more than once gets an id. Unique lines cannot be part of a repeat, so the ids form short
contiguous segments, and only their suffixes are sorted. Prefix doubling (Manber and Myers, "Suffix arrays", 1993) ranks
them by their first 1, 2, 4, ... lines, dropping each segment once the prefix length covers it. Suffixes with a shared
prefix then form an interval of the array, and the longest common prefix of its first and last suffix is the repeated run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticemart.llm.documents import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    merge_spans,
    total_span_length,
    bind_once,
)
from noticemart.operators.joins import per_key
from noticemart.operators.reshape import union_by_name
from noticemart.session import Materializer, materialize, temporary_tables

_SENTINEL_RANK = -1
_LEVELS_PER_PASS = 4


@dataclass(frozen=True)
class RepeatThresholds:
    """A repeat qualifies with `min_lines` consecutive lines, or one line of `long_line` characters or `min_words` words.

    Words are split on whitespace. By default, only a short single-word line, such as "And.", is treated as coincidental.
    """

    min_lines: int = 2
    long_line: int = 32
    min_words: int = 2

    def __post_init__(self):
        if self.min_lines < 1:
            raise ValueError("min_lines must be positive")


def find_repeated_runs(
    docs: DataFrame, thresholds: RepeatThresholds = RepeatThresholds()
) -> DataFrame:
    """Return every occurrence of a repeated run: `key` (see `document_key`), `start`, `end`, `n_copies` and `original`.

    Lines are split on line feeds and compared byte for byte. `start` and `end` (exclusive) are zero-based indices over
    non-blank lines. `original` holds the `key` and `start` of the first occurrence, ordered by id and then by line. A
    run extends in both directions while all its occurrences match, excluding leading lines that start a more frequent run.
    """
    with temporary_tables(docs.sparkSession) as materializer:
        levels = _rank_by_prefix_doubling(
            _build_suffixes(docs, thresholds, materializer), materializer
        )
        # Comparing the per-level ranks lexicographically gives the suffix array order.
        suffixes = union_by_name(
            level.where(F.col("extent") <= 1 << step)
            for step, level in enumerate(levels)
        )
        prefixes = suffixes.withColumn("opening", F.explode("openings"))
        runs = _with_common_prefix_length(_find_repeat_intervals(prefixes), levels)
        original_end = (F.col("original.start") + F.col("length")).alias("end")
        longest_run = F.max(F.struct("length", "opening", "original")).alias("run")
        maximal_runs = (
            runs.groupBy("original.key", original_end, "n_copies")
            .agg(longest_run)
            .select("run.*", "n_copies")
        )
        occurrences = prefixes.join(maximal_runs, "opening").withColumn(
            "end", F.col("start") + F.col("length")
        )
        return materialize(
            occurrences.select("key", "start", "end", "n_copies", "original")
        )


def deduplicate_lines(
    docs: DataFrame, thresholds: RepeatThresholds = RepeatThresholds()
) -> DataFrame:
    """Remove all but the first occurrence of each run from `find_repeated_runs`.

    Returns `doc_id`, the deduplicated `text`, and the non-blank line counts `n_lines` and `n_removed`.

    The first occurrence of a line is always kept, and repeats within a document count too. Blank lines are removed only
    inside a removed run. Null and empty texts are unchanged, and long texts are never truncated. Null ids sort first,
    and texts with the same id are ordered by hash. Rows with the same id and text are treated as one document, and each
    receives its result. Other columns are ignored, and empty input produces empty output.
    """
    deduplicated = _with_deduplicated_text(docs.select("doc_id", "text"), thresholds)
    return deduplicated.select("row.doc_id", "text", "n_lines", "n_removed")


def remove_repeated_lines(
    docs: DataFrame, thresholds: RepeatThresholds = RepeatThresholds()
) -> DataFrame:
    """Deduplicate `text` as in `deduplicate_lines`, keeping all columns and dropping documents that lose every line."""
    retained = _with_deduplicated_text(docs, thresholds).where(
        F.col("spans").isNull() | (F.col("n_removed") < F.col("n_lines"))
    )
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(docs: DataFrame, thresholds: RepeatThresholds) -> DataFrame:
    duplicate_runs = find_repeated_runs(docs, thresholds).where(
        F.struct("key", "start") != F.col("original")
    )
    text, spans = F.col("row.text"), F.col("spans")
    columns = {
        "text": F.when(spans.isNull(), text).otherwise(
            bind_once(
                _split_lines(text), lambda lines: _remove_line_spans(lines, spans)
            )
        ),
        "n_lines": F.coalesce(
            F.array_size(F.filter(_split_lines(text), _is_non_blank)), F.lit(0)
        ).cast("long"),
        "n_removed": F.coalesce(total_span_length(spans), F.lit(0)),
    }
    return (
        to_keyed_rows(docs)
        .join(merge_spans(duplicate_runs), "key", "left")
        .withColumns(columns)
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    non_blank_indices = F.array_compact(
        F.transform(lines, lambda line, idx: F.when(_is_non_blank(line), idx))
    )
    removed_ranges = bind_once(
        non_blank_indices,
        lambda indices: F.transform(
            spans, lambda span: F.sequence(indices[span.start], indices[span.end - 1])
        ),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.flatten(removed_ranges)
    )
    return F.array_join(F.transform(retained_indices, lambda idx: lines[idx]), "\n")


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


def _build_suffixes(
    docs: DataFrame, thresholds: RepeatThresholds, materializer: Materializer
) -> DataFrame:
    """Return one row per suffix with its first line id (`rank`), length (`remaining`) and segment length (`extent`).

    `before` is the id of the preceding line, and `openings` lists the shortest prefixes that would qualify as a repeat.
    """

    def fingerprint_line(line: Column) -> Column:
        digest = F.unhex(F.left(F.sha2(line, 256), F.lit(32)))
        meets_threshold = (F.length(line) >= thresholds.long_line) | (
            F.regexp_count(line, F.lit(WORD_PATTERN)) >= thresholds.min_words
        )
        return F.struct(digest.alias("digest"), meets_threshold.alias("counts_alone"))

    digests = F.transform(
        F.filter(_split_lines(F.col("text")), _is_non_blank), fingerprint_line
    )
    distinct_docs = docs.select(document_key(), digests.alias("lines")).distinct()
    lines = materializer(
        distinct_docs.select("key", F.posexplode("lines").alias("start", "line"))
    )
    repeated_digests = (
        lines.groupBy("line.digest").count().where(F.col("count") > 1).drop("count")
    )
    ranked_lines = lines.select("key", "start", "line.*").join(
        _with_sparse_rank(repeated_digests), "digest"
    )

    start = F.col("start")
    segmented_lines = ranked_lines.withColumn(
        "stretch", start - F.row_number().over(Window.partitionBy("key").orderBy(start))
    )
    segment_window = Window.partitionBy("key", "stretch")
    lead_ranks = [
        F.lead("rank", offset).over(segment_window.orderBy(start))
        for offset in range(thresholds.min_lines)
    ]
    prefixes = F.array(
        F.when(lead_ranks[-1].isNotNull(), F.array(*lead_ranks)),
        F.when(F.col("counts_alone"), F.array("rank")),
    )
    return segmented_lines.select(
        "key",
        "start",
        "rank",
        F.array("rank").alias("ranks"),
        (F.max(start).over(segment_window) - start + 1).alias("remaining"),
        F.count("*").over(segment_window).alias("extent"),
        F.lag("rank", 1, _SENTINEL_RANK)
        .over(segment_window.orderBy(start))
        .alias("before"),
        prefixes.alias("openings"),
    ).withColumn("openings", F.array_distinct(F.array_compact("openings")))


def _with_sparse_rank(distinct_rows: DataFrame) -> DataFrame:
    """Add a `rank` that increases in sort order. Ranks have gaps, so no task needs other partitions' row counts."""
    return distinct_rows.orderBy(*distinct_rows.columns).withColumn(
        "rank", F.monotonically_increasing_id()
    )


def _rank_by_prefix_doubling(
    suffixes: DataFrame, materializer: Materializer
) -> list[DataFrame]:
    """Return one DataFrame per level k, ranking suffixes by their first 2^k lines in segments not covered at k - 1."""

    def materialize_level(level: DataFrame, prefix_length: int) -> DataFrame:
        next_rank = F.lead("rank", prefix_length).over(
            Window.partitionBy("key").orderBy("start")
        )
        return materializer(
            level.withColumn(
                "second_half",
                F.when(F.col("remaining") > prefix_length, next_rank).otherwise(
                    _SENTINEL_RANK
                ),
            )
        )

    levels = [materialize_level(suffixes, 1)]
    rank_cols = ["first_half", "second_half"]
    max_segment_length = levels[0].agg(F.max("extent")).first()[0] or 1
    for step in range((max_segment_length - 1).bit_length()):
        unsorted = (
            levels[-1]
            .where(F.col("extent") > 1 << step)
            .withColumnRenamed("rank", "first_half")
        )
        reranked = unsorted.join(
            _with_sparse_rank(unsorted.select(*rank_cols).distinct()), rank_cols
        ).drop(*rank_cols)
        levels.append(
            materialize_level(
                reranked.withColumn("ranks", F.array_append("ranks", F.col("rank"))),
                2 << step,
            )
        )
    return levels


def _find_repeat_intervals(prefixes: DataFrame) -> DataFrame:
    """Return the suffix array interval of each repeated prefix: `first` and `last` suffix, `n_copies` and `original`.

    Intervals that only continue another are dropped, i.e. when exactly the same occurrences also match one line earlier.
    """
    suffix = F.struct("ranks", "key", "start", "remaining")
    same_previous_line = (F.min("before") == F.max("before")) & (
        F.min("before") != _SENTINEL_RANK
    )
    intervals = per_key(
        prefixes,
        ["opening"],
        F.min(suffix).dropFields("ranks").alias("first"),
        F.max(suffix).dropFields("ranks").alias("last"),
        F.count("*").alias("n_copies"),
        F.min(F.struct("key", "start")).alias("original"),
        same_previous_line.alias("same_before"),
    ).where("n_copies > 1")
    window = Window.partitionBy("original.key", F.size("opening")).orderBy(
        "original.start"
    )
    start = F.col("original.start")
    n_copies = F.col("n_copies")
    is_continuation = (
        F.col("same_before")
        & (F.lag(start).over(window) == start - 1)
        & (F.lag(n_copies).over(window) == n_copies)
    )
    return (
        intervals.withColumn("continues", is_continuation)
        .where("continues IS NOT TRUE")
        .drop("continues", "same_before")
    )


def _with_common_prefix_length(
    intervals: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    """Add the `length` of the longest common prefix of `first` and `last`.

    Starting with the largest blocks, each pass compares ranks and narrows the search to the first mismatching block.
    """
    runs = intervals.withColumn("length", F.lit(0))
    length = F.col("length")
    max_length = F.least("first.remaining", "last.remaining")
    for step in reversed(range(0, len(levels), _LEVELS_PER_PASS)):
        block_offsets = F.sequence(
            length,
            F.least(length + (1 << step + _LEVELS_PER_PASS), max_length),
            F.lit(1 << step),
        )
        probes = runs.withColumn("offset", F.explode(block_offsets))
        for side in ("first", "last"):
            ranks = levels[step].select(
                "key", "start", F.col("rank").alias(f"{side}_rank")
            )
            join_keys = {
                "key": F.col(f"{side}.key"),
                "start": F.col(f"{side}.start") + F.col("offset"),
            }
            probes = probes.withColumns(join_keys).join(ranks, list(join_keys), "left")
        length_bound = F.when(
            F.col("first_rank") == F.col("last_rank"), max_length
        ).otherwise(F.col("offset"))
        runs = probes.groupBy(*intervals.columns).agg(
            F.min(length_bound).alias("length")
        )
    return runs
