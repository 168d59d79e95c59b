"""Mix sources to target weights, meeting each source's budget with a subset sum over whole documents.

Each source is repeated in full as many times as its target allows. For the remaining budget, documents are counted by
exact size, a bounded knapsack determines how many of each size to sample, and a seeded ordering selects which ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticemart.llm.batches import ship_package
from noticemart.llm.documents import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    text_or_empty,
    duplicate_tiebreaker,
)
from noticemart.operators.joins import broadcast_if_small
from noticemart.operators.ranking import with_row_number
from noticemart.operators.reshape import union_by_name
from noticemart.session import materialize

KNAPSACK_BUDGET = 1 << 16
_DUPLICATES_PER_BLOCK = 1 << 12


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each row's `key`, `source` and `size`. The size is the word count, or a token count passed as `size`.

    Null texts and null or negative sizes count as 0.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    return materialize(
        docs.select(document_key("source"), "source", size.cast("long").alias("size"))
    )


def assign_cyclic_weights(df: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` by cycling through `pattern`, in code point order with nulls last."""
    sources = df.select(F.lit(0).alias("corpus"), "source").distinct()
    numbered = with_row_number(
        sources, ["corpus"], [F.asc_nulls_last("source")], "place"
    )
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        ((F.col("place") - 1) % len(pattern)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each row from `measure_documents` to include in the mix.

    The total budget, `share` times the corpus size, is split across sources by `weights` (`source`, `weight`). Targets
    are capped at `max_copies` times the source size, and the excess is redistributed to the other sources by weight.
    Each source then contributes whole documents whose total size is closest to its target; see `fit_budget`.

    Returns `key`, `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for each row, even for null or
    duplicate ids. Null is treated as a regular source. Sources without a positive weight and documents of size 0 are
    never sampled. Documents of equal size are selected by a hash of `seed`, id and text, so the result is deterministic
    regardless of partitioning. Empty input produces an empty plan.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative, and max_copies must be positive")
    ship_package(doc_sizes.sparkSession)
    rows = doc_sizes.withColumn("source", _null_safe_source_key())
    histogram = materialize(
        rows.groupBy("source", "size").agg(F.count("*").alias("available"))
    )
    targets = _compute_source_targets(histogram, weights, share, max_copies)
    quotas = materialize(
        _compute_quotas(histogram.join(broadcast_if_small(targets), "source"), seed)
    )
    sampled = _sample_by_quota(
        _group_duplicates_into_blocks(rows).join(
            broadcast_if_small(quotas), ["source", "size"]
        ),
        seed,
    )
    copies = F.when(
        F.col("size") > 0, F.col("passes") + F.col("drawn").cast("long")
    ).otherwise(0)
    return sampled.select(
        "key",
        "key.doc_id",
        "source.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs`, with all its columns, as many times as the plan from `plan_mix` specifies.

    Copies of a document are placed in different partitions, so they are not adjacent during training.
    """
    totals = materialize(
        plan.groupBy("key")
        .agg(F.sum("copies").alias("total"), F.count("*").alias("twins"))
        .where("total > 0")
    )
    total_copies = F.col("total")
    n_duplicates = F.col("twins")
    has_remainder = total_copies % n_duplicates > 0
    n_passes, any_remainder = totals.agg(
        F.max(F.ceil(total_copies / n_duplicates)), F.bool_or(has_remainder)
    ).first()

    def join_totals(condition: Column) -> DataFrame:
        # The totals grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
        return to_keyed_rows(docs, "source").join(
            totals.where(condition).hint("shuffle_hash"), "key"
        )

    rows = join_totals(~has_remainder).withColumn("turn", F.lit(1))
    if any_remainder:
        # Duplicate rows share a key. When its copies do not divide evenly among them, assign the copies round-robin.
        duplicates = materialize(
            join_totals(has_remainder).withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        rows = rows.unionByName(
            with_row_number(
                duplicates, ["key"], [duplicate_tiebreaker(), "serial"], "turn"
            ).drop("serial")
        )
    return union_by_name(
        rows.where(F.col("turn") + pass_idx * n_duplicates <= total_copies)
        for pass_idx in range(n_passes or 1)
    ).select("row.*")


def fit_budget(
    sizes: np.ndarray, available: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents to select for each of the distinct `sizes`, so that the total is closest to `budget`.

    All but about `KNAPSACK_BUDGET` is allocated proportionally across sizes, which preserves the source's length
    distribution and bounds the knapsack table. The remainder is matched exactly if possible; ties between equally close
    sums go to the lower one.
    """
    rng = np.random.default_rng(seed)
    quotas = _allocate_proportionally(
        sizes, available, max(0, budget - KNAPSACK_BUDGET)
    )
    return quotas + _nearest_subset_sum(
        sizes, available - quotas, budget - int(quotas @ sizes), rng
    )


def _allocate_proportionally(
    sizes: np.ndarray, available: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of every size, largest first, carrying the rounding remainder to the next size."""
    quotas = np.zeros_like(available)
    total_size = int(sizes @ available)
    cumulative_size = allocated_size = 0
    for idx in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        size, count = int(sizes[idx]), int(available[idx])
        cumulative_size += size * count
        quotas[idx] = min(
            count, (cumulative_size * budget // total_size - allocated_size) // size
        )
        allocated_size += size * int(quotas[idx])
    return quotas


def _nearest_subset_sum(
    sizes: np.ndarray, available: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack as a 0/1 knapsack over bundles of 1, 2, 4, ... documents of the same size."""
    limit = target + min(target, int(sizes.max()))
    bundles = [
        (size_idx, count)
        for size_idx in np.flatnonzero(sizes)
        for count in _bundle_counts(
            int(min(available[size_idx], limit // sizes[size_idx]))
        )
    ]
    rng.shuffle(bundles)
    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for bundle_idx, (size_idx, count) in enumerate(bundles):
        if reachable[target]:
            break
        weight = sizes[size_idx] * count
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx
    sums = np.flatnonzero(reachable)
    quotas = np.zeros_like(available)
    remaining = sums[np.abs(sums - target).argmin()]
    while remaining:
        size_idx, count = bundles[backpointers[remaining]]
        quotas[size_idx] += count
        remaining -= sizes[size_idx] * count
    return quotas


def _bundle_counts(n_docs: int) -> list[int]:
    """Split `n_docs` into powers of two plus a remainder, whose subset sums cover every count from 0 to `n_docs`."""
    powers = [1 << bit for bit in range((n_docs + 1).bit_length() - 1)]
    return [count for count in (*powers, n_docs - sum(powers)) if count]


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct so that null sources match in joins."""
    return F.struct("source").alias("source")


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise the rate per unit of weight until uncapped sources absorb the excess."""
    size = F.col("source_size")
    weight = F.col("weight")
    source_sizes = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("available")).alias("source_size")
    )
    source_weights = (
        weights.where(weight > 0)
        .groupBy(_null_safe_source_key())
        .agg(F.sum(weight).cast("double").alias("weight"))
    )
    sources = materialize(
        source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})
    )
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * rate > size * max_copies
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                size,
                F.least(weight * rate, size * max_copies).alias("target"),
            )
        rate = (share * total_size - max_copies * capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Add each source's number of full `passes`, and the `quota` of documents of each size that get an extra copy.

    Each pandas group has one row per distinct size, which is at most sqrt(2n) + 1 rows for a source of n words.
    """

    def fit_source(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("size")
        passes, remainder = divmod(
            round(counts["target"].iloc[0]), max(1, int(counts["source_size"].iloc[0]))
        )
        quotas = fit_budget(
            counts["size"].to_numpy(), counts["available"].to_numpy(), remainder, seed
        )
        return counts.assign(passes=passes, quota=quotas)

    flattened = histogram.withColumn("source", F.col("source.source"))
    fitted = flattened.groupBy("source").applyInPandas(
        fit_source, f"{flattened.schema.toDDL()}, passes long, quota long"
    )
    return fitted.withColumn("source", _null_safe_source_key())


def _group_duplicates_into_blocks(df: DataFrame) -> DataFrame:
    """Collapse duplicates into bounded blocks of `twins` rows. Unlike identical rows, blocks can hash to different shards."""
    count = F.col("count")
    block_size = F.lit(_DUPLICATES_PER_BLOCK)
    duplicate_counts = df.groupBy("key", "source", "size").count()
    blocks = duplicate_counts.withColumn(
        "block", F.explode(F.sequence(F.lit(0), count - 1, block_size))
    )
    return blocks.withColumn("twins", F.least(count - F.col("block"), block_size)).drop(
        "count"
    )


def _sample_by_quota(blocks: DataFrame, seed: int) -> DataFrame:
    """Expand blocks into rows and flag the first `quota` of each source and size, in seeded hash order, as `drawn`.

    The n rows of each size are ranked in sqrt(n) shards, which keeps both the shard size and the shard count small.
    """
    sample_hash = F.xxhash64(F.lit(seed), "key", "block")
    shard_keys = ["source", "size", "shard"]
    sharded = materialize(
        blocks.withColumn("shard", F.pmod(sample_hash, F.ceil(F.sqrt("available"))))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy(*shard_keys)
        .agg(F.sum("twins").alias("count"))
        .select(*shard_keys, preceding_count.alias("earlier"))
    )
    last_rank = F.col("earlier") + F.sum("twins").over(
        Window.partitionBy(*shard_keys).orderBy(sample_hash, "key", "block")
    )
    rank = F.explode(F.sequence(F.col("last") - F.col("twins") + 1, "last"))
    ranked = (
        sharded.join(shard_offsets, shard_keys)
        .withColumn("last", last_rank)
        .withColumn("place", rank)
    )
    return ranked.withColumn("drawn", F.col("place") <= F.col("quota"))
