"""Near-duplicate detection for embeddings using locality-sensitive filtering with spherical caps.

A filter is a direction that matches the vectors in a spherical cap around it. The directions are the codewords of a
random product code, so list decoding finds all of a vector's filters without testing each one (Becker, Ducas, Gama and
Laarhoven, "New directions in nearest neighbor searching with applications to lattice sieving", 2016). Vectors are
joined on their filters, and candidates are verified by exact cosine similarity.

Pairs are never materialized as rows. A filter's vectors are compared in tiles of bounded size, each pair is counted
only under its first shared filter, and each tile emits only link counts and a spanning forest. Identical vectors are
deduplicated into one node. In an oversized filter, the vectors within half the threshold angle of the centroid form a
clique, so they need no pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.llm.batches import list_array, ship_package, rebatch_by_group
from noticemart.operators.graphs import connected_components
from noticemart.operators.joins import per_key
from noticemart.session import materialize, temporary_tables

MIN_COSINE = 0.98
BLOCK_SIZE = 512
_FILTER_KEYS = ["space", "filter"]
_TILE_KEYS = [*_FILTER_KEYS, "low", "high"]
_NO_CLIQUE = -1
_SCORES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class ProductCode:
    """A code of `words ** parts` filter directions, each using one of `words` random codewords per rotated subspace.

    The caps are sized so that a vector matches `filters` filters on average. A vector that matches fewer is assigned
    its top `filters` by score instead, so every vector is covered.
    """

    words: int
    parts: int = 3
    filters: int = 16
    seed: int = 0

    @classmethod
    def fitted(cls, n_vectors: int, min_cosine: float, seed: int = 0) -> ProductCode:
        """Size the code and its caps so that unrelated vectors rarely share a filter, but pairs at the threshold do."""
        code_size = 128 * max(n_vectors, 256)
        parts = 3 if code_size < 2**30 else 4
        # Probability that a filter matching one vector also matches another at the threshold angle.
        collision_prob = 2 * NormalDist().cdf(
            NormalDist().inv_cdf(16 / code_size) * math.tan(math.acos(min_cosine) / 2)
        )
        return cls(
            math.ceil(code_size ** (1 / parts)),
            parts,
            min(512, math.ceil(0.8 * (parts / collision_prob) ** 2)),
            seed,
        )

    def decode(self, vectors: pa.Array) -> pa.Array:
        """Return the ids of the filters that each vector matches, in ascending order."""
        lengths = vectors.value_lengths().to_numpy()
        rows = []
        filter_ids = []
        for dimensions in np.unique(lengths):
            indices = np.flatnonzero(lengths == dimensions)
            width = max(self.words, self.filters**2 // 8, dimensions)
            for chunk in np.array_split(
                indices,
                min(len(indices), math.ceil(len(indices) * width / _SCORES_PER_BATCH)),
            ):
                chunk_rows, chunk_filter_ids = self._list_decode(
                    _normalize_to_matrix(vectors.take(chunk))
                )
                rows.append(chunk[chunk_rows])
                filter_ids.append(chunk_filter_ids)
        rows = np.concatenate(rows)
        filter_ids = np.concatenate(filter_ids)
        return list_array(
            filter_ids[np.argsort(rows, kind="stable")], np.bincount(rows)
        )

    def part_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return scores indexed by (part, vector, codeword).

        A filter's score is the sum over its codewords and is approximately standard normal.
        """
        return unit_vectors @ _build_codebooks(self, unit_vectors.shape[1])

    def thresholds(self, scores: np.ndarray) -> np.ndarray:
        top_scores = np.sort(scores, axis=2)[:, :, -self.filters :]
        top_sums = top_scores[0]
        for part in top_scores[1:]:
            top_sums = np.sort(
                (top_sums[:, :, None] + part[:, None, :]).reshape(len(top_sums), -1)
            )[:, -self.filters :]
        cap_threshold = -NormalDist().inv_cdf(
            min(0.5, self.filters / self.words**self.parts)
        )
        return np.minimum(cap_threshold, top_sums[:, 0] - 1e-9)

    def _list_decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Extend codewords one part at a time, pruning prefixes that can no longer reach the threshold."""
        scores = self.part_scores(unit_vectors)
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        slack = scores.max(axis=2).sum(axis=0) - self.thresholds(scores)
        for part in scores:
            next_slack = slack[:, None] - (part.max(axis=1, keepdims=True) - part)[rows]
            prefixes, words = np.nonzero(next_slack >= 0)
            rows = rows[prefixes]
            filter_ids = filter_ids[prefixes] * self.words + words
            slack = next_slack[prefixes, words]
        return rows, filter_ids


@lru_cache(maxsize=8)
def _build_codebooks(code: ProductCode, dimensions: int) -> np.ndarray:
    """Build random normalized codewords, indexed by (part, dimension, codeword).

    The codewords are mapped back to the input space through a random rotation of the padded space.
    """
    rng = np.random.default_rng([code.seed, dimensions])
    width = max(16, math.ceil(dimensions / code.parts))
    rotation, _ = np.linalg.qr(rng.standard_normal((code.parts * width, dimensions)))
    codewords = rng.standard_normal((code.parts, width, code.words))
    codewords *= math.sqrt(width) / np.linalg.norm(codewords, axis=1, keepdims=True)
    return (
        rotation.reshape(code.parts, width, dimensions).transpose(0, 2, 1) @ codewords
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    code: ProductCode | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the smallest id in the connected component) and `kept` for every row.

    Two rows are linked when they have the same `label` and the cosine similarity of their `embedding`, in double
    precision, is at least `min_cosine`. There are no false positives; a qualifying pair is missed only if it shares no
    filter, which is rare.

    A row has no links if its label is null or its vector is null, empty, all zeros or has a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. A row is `kept` when its
    id equals its `component_id`, which is null only if the component has no non-null id. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    ship_package(embeddings.sparkSession)
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector")
    )
    with temporary_tables(embeddings.sparkSession) as store:
        valid_rows = rows.where(
            F.col("label").isNotNull() & _is_finite_nonzero_vector(F.col("vector"))
        )
        by_vector = valid_rows.groupBy("label", "vector")
        distinct_vectors = by_vector.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        decode_udf = F.arrow_udf(
            (code or ProductCode.fitted(rows.count(), min_cosine)).decode, "array<long>"
        )
        id_columns = {
            "node": F.monotonically_increasing_id(),
            "space": F.xxhash64("label", F.size("vector")),
        }
        nodes = store(
            distinct_vectors.withColumn("filters", decode_udf("vector")).withColumns(
                id_columns
            )
        )

        node_filters = nodes.select(
            "node", "space", F.explode("filters").alias("filter")
        )
        members = store(
            node_filters.join(
                per_key(node_filters, _FILTER_KEYS, F.count("*").alias("load")).where(
                    "load > 1"
                ),
                _FILTER_KEYS,
            )
        )
        cliques = store(
            _find_cliques(
                store(_get_oversized_filter_nodes(members, nodes, block_size)),
                min_cosine,
            )
        )
        tiles = _assign_tiles(
            members.join(cliques.select("node", "clique"), "node", "left"), block_size
        )
        tile_vectors = tiles.join(
            nodes.select("node", "vector", "filters", "copies"), "node"
        )
        verify = partial(_verify_tiles, min_cosine)
        sorted_tiles = tile_vectors.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS
        )
        verified = sorted_tiles.mapInArrow(verify, "node long, root long, links long")
        edges = store(verified.union(cliques.select("node", "clique", "links")))

        components = connected_components(edges.toDF("a", "b", "links"), store)
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        linked_nodes = store(
            nodes.select("node", "first_id")
            .join(degrees, "node")
            .join(components, "node")
        )
        with_min_id = linked_nodes.join(
            per_key(linked_nodes, ["component"], F.min("first_id").alias("least_id")),
            "component",
        )
        node_results = nodes.join(
            with_min_id.select("node", "links", "least_id"), "node", "left"
        )
        component_id = F.coalesce("least_id", "first_id", "vec_id")
        result = rows.join(node_results, ["label", "vector"], "left").select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
        return materialize(result)


def _is_finite_nonzero_vector(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _get_oversized_filter_nodes(
    members: DataFrame, nodes: DataFrame, block_size: int
) -> DataFrame:
    """Return the nodes in filters larger than `block_size`, each with its largest filter and its `unit` vector."""
    largest_filter = F.max(F.struct("load", "filter"))["filter"].alias("filter")
    assignments = (
        members.where(F.col("load") > block_size).groupBy("node").agg(largest_filter)
    )
    normalize_udf = F.arrow_udf(_normalize_to_list_array, "array<double>")
    return assignments.join(nodes, "node").select(
        "node", *_FILTER_KEYS, "copies", normalize_udf("vector").alias("unit")
    )


def _find_cliques(filter_nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Find the nodes within half the threshold angle of their filter's centroid.

    Each node is returned with its `clique` id and its number of `links` within that clique.
    """
    dimension_sums = (
        filter_nodes.select(*_FILTER_KEYS, F.posexplode("unit"))
        .groupBy(*_FILTER_KEYS, "pos")
        .agg(F.sum("col").alias("total"))
    )
    direction = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
        "centre"
    )
    centroids = per_key(
        dimension_sums,
        _FILTER_KEYS,
        direction,
        F.sqrt(F.sum(F.col("total") ** 2)).alias("norm"),
    )
    dot_product = F.aggregate(
        F.zip_with("unit", "centre", lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    clique_nodes = materialize(
        filter_nodes.join(centroids, _FILTER_KEYS)
        .where(dot_product > half_angle_cosine * F.col("norm"))
        .drop("unit", "centre")
    )
    totals = per_key(
        clique_nodes,
        _FILTER_KEYS,
        F.min("node").alias("clique"),
        F.sum("copies").alias("in_all"),
    )
    return clique_nodes.join(totals, _FILTER_KEYS).select(
        "node", "clique", (F.col("in_all") - F.col("copies")).alias("links")
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Hash each filter's nodes into blocks, and replicate each node to every tile (`low`, `high`) that uses its block.

    The filter's largest clique gets dedicated blocks, which are paired only with the blocks of the remaining nodes.
    """
    clique = F.col("clique")
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    largest_clique = F.max(F.when(clique.isNotNull(), F.struct("count", "clique")))
    largest_size = F.coalesce(largest_clique["count"], F.lit(0))
    layouts = per_key(
        members.groupBy(*_FILTER_KEYS, "clique").count(),
        _FILTER_KEYS,
        largest_clique["clique"].alias("largest"),
        F.ceil((F.sum("count") - largest_size) / block_size).alias("outer_blocks"),
        F.ceil(largest_size / block_size).alias("inner_blocks"),
    )
    in_largest = clique == F.col("largest")
    node_hash = F.xxhash64("node")
    block_pairs = members.join(layouts.where(n_outer > 0), _FILTER_KEYS).select(
        *_FILTER_KEYS,
        "node",
        F.coalesce(clique, F.lit(_NO_CLIQUE)).alias("clique"),
        F.when(in_largest, n_outer + F.pmod(node_hash, n_inner))
        .otherwise(F.pmod(node_hash, n_outer))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
            )
        ).alias("other"),
    )
    return block_pairs.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def _verify_tiles(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node's component `root` and link count (including duplicate rows) within each tile."""
    for batch, bounds in rebatch_by_group(batches, _TILE_KEYS):
        node, clique, block, copies = (
            batch[name].to_numpy() for name in ("node", "clique", "block", "copies")
        )
        # Diagonal tiles compare a block with itself, so exclude only self-pairs rather than all same-block pairs.
        join_side = np.where(
            batch["low"].to_numpy() == batch["high"].to_numpy(), node, block
        )
        clique_or_node = np.where(clique == _NO_CLIQUE, node, clique)
        vectors = batch["vector"]
        filters = batch["filters"]
        filter_ids = batch["filter"].to_numpy()
        results = []
        for start, stop in pairwise(bounds.tolist()):
            tile = slice(start, stop)
            unit_vectors = _normalize_to_matrix(vectors[start:stop])
            adjacency = unit_vectors @ unit_vectors.T >= min_cosine
            adjacency &= (join_side[tile, None] != join_side[tile]) & (
                clique_or_node[tile, None] != clique_or_node[tile]
            )
            if adjacency.any():
                adjacency &= ~_shares_earlier_filter(filters[tile], filter_ids[start])
            if adjacency.any():
                rows = np.array(
                    [
                        node[tile],
                        _find_component_roots(adjacency, node[tile]),
                        adjacency @ copies[tile],
                    ]
                )
                results.append(rows[:, adjacency.any(axis=1)])
        if results:
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), names=["node", "root", "links"]
            )


def _shares_earlier_filter(filters: pa.Array, current_filter: int) -> np.ndarray:
    """Return a boolean matrix marking the vector pairs that share a filter with an id below `current_filter`."""
    filter_ids = filters.flatten().to_numpy()
    rows = np.repeat(np.arange(len(filters)), np.diff(filters.offsets.to_numpy()))
    earlier_ids, columns = np.unique(
        filter_ids[filter_ids < current_filter], return_inverse=True
    )
    membership = np.zeros((len(filters), len(earlier_ids)), np.float32)
    membership[rows[filter_ids < current_filter], columns] = 1
    return membership @ membership.T > 0


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = nodes
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots


def _normalize_to_matrix(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension into a matrix, rescaling first to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_to_list_array(vectors: pa.Array) -> pa.Array:
    return pa.array(
        [
            _normalize_to_matrix(vectors[row : row + 1])[0]
            for row in range(len(vectors))
        ],
        pa.list_(pa.float64()),
    )
