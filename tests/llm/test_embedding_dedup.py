import math

import numpy as np
import pyarrow as pa
import pytest

from noticemart.llm import jobs
from noticemart.llm.embedding_dedup import ProductCode, find_embedding_duplicates
from tests.llm.corpus import connected_component_labels, table, row_counts

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(rng, vectors: np.ndarray, cosine) -> np.ndarray:
    """Generate unit vectors with exactly the given cosine similarity to `vectors`."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = connected_component_labels(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, n, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, n in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


def test_list_decoding_finds_every_filter_above_the_threshold():
    code = ProductCode(words=20)
    vectors = normalize_vectors(np.random.default_rng(1).standard_normal((50, 24)))
    scores = code.part_scores(vectors)
    filter_scores = np.array(
        [sum(np.ix_(*scores[:, row])).ravel() for row in range(len(vectors))]
    )
    expected = [
        np.flatnonzero(mask).tolist()
        for mask in filter_scores >= code.thresholds(scores)[:, None]
    ]
    assert (
        code.decode(pa.array(vectors.tolist())).to_pylist() == expected
        and min(map(len, expected)) >= code.filters
    )


@pytest.mark.parametrize("n_vectors", [500, 10**6, 10**10])
def test_recall_at_threshold_across_code_sizes(n_vectors):
    rng = np.random.default_rng(2)
    code = ProductCode.fitted(n_vectors, 0.98)
    vectors = normalize_vectors(rng.standard_normal((600, 64)))
    filters, neighbor_filters = (
        code.decode(pa.array(batch.tolist())).to_pylist()
        for batch in (vectors, vectors_at_cosine(rng, vectors, 0.98))
    )
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(filters, neighbor_filters)])
        >= 0.98
    )
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(filters, neighbor_filters[1:])])
        <= 0.02
    )


@pytest.mark.parametrize("block_size", [512, 16])
def test_edges_are_counted_once_in_dense_and_sparse_clusters(spark, block_size):
    rng = np.random.default_rng(3)
    centres = normalize_vectors(rng.standard_normal((150, 32)))
    dense_cluster = vectors_at_cosine(
        rng, centres[[0] * 150], rng.uniform(0.985, 1, (150, 1))
    )
    neighbors = vectors_at_cosine(
        rng, centres[:100], rng.uniform(0.975, 0.995, (100, 1))
    )
    vectors = np.concatenate(
        [centres, dense_cluster, 7 * neighbors, dense_cluster[:20], dense_cluster[:5]]
    )
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    result = find_embedding_duplicates(
        table(spark, rows, VECTORS_SCHEMA), block_size=block_size
    )
    assert row_counts(result) == row_counts(brute_force(rows))


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (50, [1.0, 2.0], 1),
        (50, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (51, [1e-300, 2e-300], 1),
    ]
    result = find_embedding_duplicates(
        table(
            spark,
            [(vec_id, *row) for vec_id, row in enumerate(singletons)] + duplicates,
            VECTORS_SCHEMA,
        )
    )
    assert row_counts(result) == row_counts(
        [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
        + [(row[0], 3, 50, row[0] == 50) for row in duplicates]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], VECTORS_SCHEMA)).collect() == []


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert row_counts(
        jobs.embedding_duplicate_classes(spark, sample_dir)
    ) == row_counts(brute_force(rows))
