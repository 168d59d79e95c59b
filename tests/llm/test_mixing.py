from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from noticemart.llm import jobs
from noticemart.llm.mixing import apply_mix, fit_budget, measure_documents, plan_mix
from tests.llm.corpus import make_skewed_documents, generate_text, table, row_counts

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=5),
    st.floats(0, 0.999),
)
def test_fit_budget_finds_closest_achievable_sum(histogram, budget_fraction):
    sizes = np.array(list(histogram))
    available = np.array(list(histogram.values()))
    budget = int(budget_fraction * (sizes @ available))
    achievable_sums = {
        int(sizes @ counts)
        for counts in product(*(range(count + 1) for count in available))
    }
    selected_counts = fit_budget(sizes, available, budget)
    assert selected_counts @ sizes == min(
        achievable_sums, key=lambda total: (abs(total - budget), total)
    )
    assert all(0 <= selected_counts) and all(selected_counts <= available)


def test_fit_budget_meets_large_budget_exactly_and_proportionally():
    sizes = np.arange(3, 3000, 3)
    available = 10**12 // sizes**2
    budget = int(sizes @ available) // 9 * 3
    selected_counts = fit_budget(sizes, available, budget)
    assert selected_counts @ sizes == budget and np.allclose(
        selected_counts / available, 1 / 3, atol=0.001
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where sources a, b, c and null have weights 5, 2, 1, 5 and word counts 100, 400, 1000, 500."""
    sizes = {
        "a": [60, 40],
        "b": [400],
        "c": [10] * 90 + [7] * 10 + [3] * 9,
        None: [100] * 5,
    }
    rows = [
        (generate_text((source, n), size), source)
        for source in sizes
        for n, size in enumerate(sizes[source])
    ]
    edge_cases = [
        (None, "one", "c"),
        (900, "two", "c"),
        (900, "two", "c"),
        (901, None, "c"),
        (902, " \t\x0b", "a"),
    ]
    return table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)] + edge_cases,
        SOURCE_DOCUMENTS_SCHEMA,
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(corpus):
    plan_df = jobs.plan_training_mix(corpus)
    rows, sampled_words = plan_df.collect(), Counter()
    for row in rows:
        sampled_words[row.source] += row.size * row.copies
    assert (
        {row.source: row.target for row in rows}
        == sampled_words
        == {"a": 200, "b": 800, "c": 1000, None: 1000}
    )
    assert len(rows) == corpus.count() and {
        row.copies for row in rows if row.size == 0
    } == {0}

    mixed_df = apply_mix(corpus, plan_df)
    expected = [
        row
        for row in corpus.collect()
        if (row.text or "").split()
        for _ in range(1 + (row.source != "c"))
    ]
    assert mixed_df.columns == corpus.columns and row_counts(mixed_df) == row_counts(
        expected
    )


def test_partial_epoch_sampling_depends_on_seed_but_not_partitioning(spark, corpus):
    weights_df = table(spark, [("c", 1.0), ("b", 0.0)], "source string, weight double")

    def sample_documents(docs_df, seed):
        plan_df = plan_mix(
            measure_documents(docs_df),
            weights_df,
            share=0.2345,
            max_copies=1,
            seed=seed,
        )
        return row_counts(
            plan_df.where("copies > 0").select("doc_id", "source", "size")
        )

    baseline = sample_documents(corpus, seed=1)
    assert sum(size for *_, size in baseline.elements()) == 469 and {
        source for _, source, _ in baseline
    } == {"c"}
    assert (
        baseline
        == sample_documents(corpus.repartition(5), seed=1)
        != sample_documents(corpus, seed=2)
    )


def test_copies_are_distributed_across_duplicate_rows_and_long_text_is_not_split(spark):
    docs_df = table(
        spark,
        [(1, "x y", "s")] * 4 + [(2, generate_text(2, 50_000), "t")],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    weights_df = table(spark, [("s", 1.0)], "source string, weight double")
    sizes_df = measure_documents(docs_df)
    assert sizes_df.agg(F.max("size")).first()[0] == 50_000
    assert (
        apply_mix(
            docs_df, plan_mix(sizes_df, weights_df, share=10 / 50_008, max_copies=2)
        ).count()
        == 5
    )


def test_skewed_key_is_sampled_and_replicated_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    docs_df = make_skewed_documents(spark, 150_000)
    weights_df = table(spark, [("s", 1.0)], "source string, weight double")
    plan_df = plan_mix(measure_documents(docs_df), weights_df, share=1.5, max_copies=2)
    mixed_df = apply_mix(docs_df, plan_df)
    assert tuple(
        plan_df.agg(F.count("*"), F.sum("copies"), F.max("copies")).first()
    ) == (150_000, 225_000, 2)
    assert mixed_df.count() == 225_000
    for df in (plan_df, mixed_df):
        rows_per_partition = row_counts(
            df.withColumn("task", F.spark_partition_id())
            .where("doc_id IS NULL")
            .select("task")
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, [], SOURCE_DOCUMENTS_SCHEMA)
    assert apply_mix(docs_df, jobs.plan_training_mix(docs_df)).collect() == []


def test_sample_corpus_sources_meet_targets_within_tolerance(spark, sample_dir):
    rows = jobs.source_mix(spark, sample_dir).collect()
    sampled_words = defaultdict(int)
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(word_count - target) <= 0.002 * target
        for (_, target), word_count in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
