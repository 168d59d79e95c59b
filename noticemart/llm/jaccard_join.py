"""Exact Jaccard similarity self-join of shingle sets using vertical partitioning.

The global shingle ordering is partitioned into fragments, which splits every set into segments. The overlap of two sets
is computed independently in each fragment, and the partial counts are summed per pair (Rong et al., "Fast and scalable
distributed set similarity joins for big data analytics", 2017). Four lossless optimizations are applied first:

- Identical sets are deduplicated into one node.
- Sets with too many shingles found in no other set are pruned. Checking part of the hash range is usually enough.
- Shingles are ordered by ascending frequency. Those that occur in exactly the same sets merge into one weighted run.
- Prefix and positional filtering: a pair must share a prefix run, with enough of both sets left to meet the threshold.

A shingle is represented by a 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from noticemart.llm.batches import (
    prepare_for_python_udfs,
    list_array,
    map_texts,
    lengths_to_offsets,
    mix_hash64,
    struct_array,
)
from noticemart.llm.documents import (
    document_key,
    to_keyed_rows,
    text_or_empty,
    duplicate_tiebreaker,
)
from noticemart.operators.graphs import connected_components
from noticemart.operators.joins import per_key
from noticemart.operators.ranking import top_k
from noticemart.session import Materializer, materialize, temporary_tables

_SHINGLE_SET_KEYS = ["digest", "size"]


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length (`words`) and the minimum Jaccard similarity (`percent`) at which two texts are linked."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def within_reach(self, max_overlap: Column, size: Column) -> Column:
        return 100 * max_overlap >= self.percent * size


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `key`, `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` for every row.

    Texts are split into words on ASCII whitespace, with ASCII letters lowercased. A text shorter than the shingle
    length produces one shingle. A null or blank text has no shingles and no links. Texts are never truncated, and the
    threshold is inclusive. The document with the smallest id in each connected component is `kept`; null ids sort last,
    and ties are broken by a hash of the text. Rows with the same id and text get the same result. Other columns are
    ignored, and empty input produces empty output.

    Sets already known to be connected are not compared, so a large cluster of near-duplicates takes linear work.
    """
    with temporary_tables(docs.sparkSession) as store:
        join = _VerticalJoin(docs, similarity, store)
        set_components = join.nodes.join(join.components(), "node").select(
            *_SHINGLE_SET_KEYS, "component"
        )
        # Each set without links forms its own group, as does each document without shingles.
        unlinked_key = F.struct(
            *_SHINGLE_SET_KEYS, F.when(F.col("size") == 0, F.col("key")).alias("key")
        )
        group_key = F.struct(
            "component",
            F.when(F.col("component").isNull(), unlinked_key).alias("unlinked"),
        )
        doc_groups = store(
            join.documents.join(set_components, _SHINGLE_SET_KEYS, "left").select(
                "key", "size", group_key.alias("group")
            )
        )
        canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
        result = doc_groups.join(
            per_key(doc_groups, ["group"], canonical_key.alias("first")), "group"
        ).select(
            "key",
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            (F.col("key") == F.col("first")).alias("kept"),
        )
        return materialize(result)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all their columns, deduplicated by id and text.

    Rows with the same id and text are reduced to one per task before the shuffle, and the join reuses that shuffle.
    """
    kept_keys = (
        find_near_duplicates(docs, similarity).where("kept").select("key").distinct()
    )
    # A materialized key has nullable fields. Cast up front, as an implicit cast in the join would add a second shuffle.
    keyed_rows = to_keyed_rows(docs).withColumn(
        "key", F.col("key").cast(kept_keys.schema["key"].dataType)
    )
    return (
        top_k(keyed_rows, ["key"], [duplicate_tiebreaker()], 1)
        .join(kept_keys, "key")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping from documents to sets.

    The links have `a_id`, `b_id` (the greater), `overlap` and `jaccard`; the mapping has `doc_id` and `set_id`. A set's
    id is its smallest document id. Unlike `find_near_duplicates`, this lists every link in a near-duplicate cluster.
    """
    with temporary_tables(docs.sparkSession) as store:
        join = _VerticalJoin(docs, similarity, store)
        links = join.links_across(join.prefixes.withColumn("component", F.col("node")))
        for side in ("a", "b"):
            links = links.join(
                join.nodes.select(
                    F.col("node").alias(side), F.col("set_id").alias(f"{side}_id")
                ),
                side,
            )
        ordered_ids = {
            "a_id": F.least("a_id", "b_id"),
            "b_id": F.greatest("a_id", "b_id"),
        }
        nonempty_docs = join.documents.where("size > 0").select(
            "key.doc_id", *_SHINGLE_SET_KEYS
        )
        members = nonempty_docs.join(
            per_key(nonempty_docs, _SHINGLE_SET_KEYS, F.min("doc_id").alias("set_id")),
            _SHINGLE_SET_KEYS,
        ).drop(*_SHINGLE_SET_KEYS)
        return materialize(
            links.withColumns(ordered_ids).select(*ordered_ids, "overlap", "jaccard")
        ), materialize(members)


class _VerticalJoin:
    """The materialized intermediate tables of a vertically partitioned similarity join.

    `documents` maps each row to its shingle set, `nodes` assigns ids to the candidate sets, and `segments` holds their
    runs per fragment. `prefixes` lists the runs where enough of the set `remains` to meet the threshold.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, store: Materializer
    ):
        self._similarity, self._store = similarity, store
        texts = prepare_for_python_udfs(docs.select("doc_id", "text")).select(
            document_key(), text_or_empty().alias("text")
        )
        # Sample enough of the hash range that a set with no overlap exceeds its limit of unshared shingles in the sample.
        sampled_sets = store(
            self._shingled(
                texts, "key", share=1.5 * (100 - similarity.percent) / 100 + 0.02
            )
        )
        self.documents = sampled_sets.drop("shingles")
        self.nodes = store(
            self._contenders(sampled_sets).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        # Nodes and runs grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the larger side.
        candidate_keys = self.nodes.select("key", "node", "twins").hint("shuffle_hash")
        full_sets = store(
            self._shingled(texts.join(candidate_keys, "key"), "node", "twins")
        )
        distinct_sets = full_sets.where("twins = 1").unionByName(
            full_sets.where("twins > 1").dropDuplicates(["node"])
        )
        runs = store(
            _build_shingle_runs(
                distinct_sets.select(
                    "node", "size", F.explode("shingles").alias("shingle")
                )
            )
        )
        self.prefixes = runs.where(
            similarity.within_reach(F.col("remains"), F.col("size"))
        )
        segment = F.collect_list(F.struct("shingle", "weight")).alias("runs")
        self.segments = store(runs.groupBy("node", "size", "fragment").agg(segment))

    def components(self) -> DataFrame:
        """Return `node` and `component` for every node that has links.

        Each set is first compared with one hub set per prefix run, which connects most of a cluster. A second pass
        compares all candidate pairs that are still in different components.
        """
        hub_order = F.struct(
            (1 - F.col("remains") / F.col("size")).alias("passed"),
            _member_struct().alias("member"),
        )
        hubs = per_key(
            self.prefixes, ["shingle"], F.min(hub_order)["member"].alias("right")
        )
        hub_pairs = self.prefixes.select(
            "shingle", _member_struct().alias("left")
        ).join(hubs, "shingle")
        initial_components = self._store(
            connected_components(self._links(hub_pairs), self._store)
        )

        component_or_node = F.coalesce("component", "node")
        labelled_prefixes = self._store(
            self.prefixes.join(initial_components, "node", "left").withColumn(
                "component", component_or_node
            )
        )
        cross_links = self._store(self.links_across(labelled_prefixes).select("a", "b"))
        return (
            initial_components
            if cross_links.isEmpty()
            else connected_components(
                cross_links.union(initial_components.toDF("a", "b")), self._store
            )
        )

    def links_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all links between nodes whose `component` differs.

        One node of each such pair is outside the largest component on their shared run. It is only a candidate if it
        could meet the threshold against the smallest set on that run.
        """
        component_stats = prefixes.groupBy("shingle", "component").agg(
            F.count("*").alias("n"), F.min("size").alias("size")
        )
        largest_component = F.max(F.struct("n", "component"))["component"].alias(
            "largest"
        )
        run_stats = per_key(
            component_stats,
            ["shingle"],
            largest_component,
            F.min("size").alias("smallest"),
            F.count("*").alias("n"),
        )
        can_meet_threshold = self._similarity.reached(
            F.col("remains"), F.col("size"), F.col("smallest")
        )
        outside_largest = prefixes.join(run_stats.where("n > 1"), "shingle").where(
            F.col("component") != F.col("largest")
        )
        left = self._store(
            outside_largest.where(can_meet_threshold).select(
                "shingle", _member_struct("component").alias("left")
            )
        )
        pairs = left.join(
            prefixes.select("shingle", _member_struct("component").alias("right")),
            "shingle",
        )
        return self._links(
            pairs.where(F.col("left.component") != F.col("right.component"))
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Return `a`, `b`, `overlap` and `jaccard` for the candidate pairs (`left`, `right`) that meet the threshold."""
        left, right = F.col("left"), F.col("right")
        can_meet_threshold = self._similarity.reached(
            F.least(left.remains, right.remains), left["size"], right["size"]
        )
        endpoints = F.least(left.node, right.node).alias("a"), F.greatest(
            left.node, right.node
        ).alias("b")
        pairs = (
            candidates.where((left.node != right.node) & can_meet_threshold)
            .select(*endpoints)
            .distinct()
        )
        segment_pairs = pairs.join(
            self.segments.toDF("a", "a_size", "fragment", "a_runs"), "a"
        )
        segment_pairs = segment_pairs.join(
            self.segments.toDF("b", "b_size", "fragment", "b_runs"), ["b", "fragment"]
        )
        partial_overlaps = segment_pairs.withColumn(
            "overlap", _overlap_weight(F.col("a_runs"), F.col("b_runs"))
        )
        total_overlaps = partial_overlaps.groupBy("a", "b", "a_size", "b_size").agg(
            F.sum("overlap").alias("overlap")
        )
        overlap = F.col("overlap")
        a_size = F.col("a_size")
        b_size = F.col("b_size")
        similar_pairs = total_overlaps.where(
            self._similarity.reached(overlap, a_size, b_size)
        )
        return similar_pairs.select(
            "a",
            "b",
            "overlap",
            (overlap / (a_size + b_size - overlap)).alias("jaccard"),
        )

    def _shingled(
        self, texts: DataFrame, *passthrough_cols: str, share: float = 1.0
    ) -> DataFrame:
        build_sets = partial(_build_shingle_sets, self._similarity.words, share)
        shingle_set = map_texts(
            F.col("text"), build_sets, "digest long, size long, shingles array<long>"
        )
        return texts.select(*passthrough_cols, shingle_set.alias("set")).select(
            *passthrough_cols, "set.*"
        )

    def _contenders(self, sampled_sets: DataFrame) -> DataFrame:
        """Return the distinct sets not pruned by their unshared shingles, each with a representative document `key`."""
        postings = sampled_sets.select("digest", F.explode("shingles").alias("shingle"))
        digest_bounds = postings.groupBy("shingle").agg(
            F.min("digest").alias("digest"), F.max("digest").alias("other")
        )
        unshared_counts = (
            digest_bounds.where("digest = other").groupBy("digest").count()
        )
        key_counts = (
            sampled_sets.where("size > 0")
            .groupBy(*_SHINGLE_SET_KEYS, "key")
            .agg(F.count("*").alias("twins"))
        )
        representative = F.min(F.struct("key", "twins")).alias("example")
        distinct_sets = key_counts.groupBy(*_SHINGLE_SET_KEYS).agg(
            representative, F.min("key.doc_id").alias("set_id")
        )
        max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
        candidates = distinct_sets.join(unshared_counts, "digest", "left").where(
            self._similarity.within_reach(max_overlap, F.col("size"))
        )
        return candidates.select(*_SHINGLE_SET_KEYS, "set_id", "example.*")


def _member_struct(*extra_cols: str) -> Column:
    return F.struct("node", "size", "remains", *extra_cols)


def _build_shingle_runs(postings: DataFrame) -> DataFrame:
    """Return each node's runs of shared shingles, with their smallest `shingle`, `weight`, `fragment` and `remains`.

    `remains` is the total weight of this run and all later ones. A new fragment starts each time the frequency doubles.
    """
    run_keys = {
        "n_holders": F.count("*"),
        "first": F.min("node"),
        "signature": F.bit_xor(F.xxhash64("node")),
    }
    shingle_stats = postings.groupBy("shingle").agg(
        *(expr.alias(name) for name, expr in run_keys.items())
    )
    shared_shingles = shingle_stats.where("n_holders > 1")
    runs = shared_shingles.groupBy(*run_keys).agg(
        F.min("shingle").alias("shingle"), F.count("*").alias("weight")
    )
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy(F.desc("n_holders"), F.desc("shingle"))
    )
    fragment = F.floor(F.log2("n_holders")).alias("fragment")
    node_runs = postings.join(runs.hint("shuffle_hash"), "shingle")
    return node_runs.select(
        "node", "size", "shingle", "weight", fragment, suffix_weight.alias("remains")
    )


def _overlap_weight(runs: Column, other_runs: Column) -> Column:
    """Sum the weights of the runs common to both segments, found as adjacent duplicates after merging and sorting."""

    def accumulate(acc: Column, run: Column) -> Column:
        weight = acc.weight + F.when(run.shingle == acc.shingle, run.weight).otherwise(
            0
        )
        return F.struct(run.shingle.alias("shingle"), weight.alias("weight"))

    initial_value = F.struct(
        F.lit(None).cast("long").alias("shingle"), F.lit(0).cast("long").alias("weight")
    )
    return F.aggregate(
        F.sort_array(F.concat(runs, other_runs)), initial_value, accumulate
    ).weight


def _build_shingle_sets(n_words: int, share: float, texts: pa.Array) -> pa.Array:
    """Return the `digest` and `size` of each text's set, and its `shingles` in the lowest `share` of the hash range."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    bounds = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded_words = np.insert(
        word_hashes[encoded.indices.to_numpy()[is_word]],
        np.repeat(bounds[1:], n_words),
        0,
    )
    hashes = np.zeros(len(padded_words) - n_words + 1, np.uint64)
    for offset in range(n_words):
        hashes = mix_hash64(hashes + padded_words[offset : offset + len(hashes)])

    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    digests, sizes, samples = [], [], []
    for row, (start, count) in enumerate(
        zip(bounds.tolist(), np.diff(bounds).tolist())
    ):
        shingles = np.sort(
            hashes[start + row * n_words :][: min(count, max(1, count - n_words + 1))]
        )
        shingles = np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
        digests.append(xxh3_64_intdigest(shingles))
        sizes.append(len(shingles))
        samples.append(shingles[: shingles.searchsorted(max_hash, "right")])
    return struct_array(
        digest=np.array(digests, np.uint64).view(np.int64),
        size=np.array(sizes),
        shingles=list_array(
            np.concatenate(samples).view(np.int64), [len(sample) for sample in samples]
        ),
    )
