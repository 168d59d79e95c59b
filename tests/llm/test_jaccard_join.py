import random
import re
from itertools import combinations

import pytest

from noticemart.llm import jobs
from noticemart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    connected_component_labels,
    make_skewed_documents,
    generate_text,
    table,
    row_counts,
    words,
)


def shingles(text: str | None, n: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1)) if tokens
    )


def all_links(shingle_sets: dict, threshold_percent: int) -> list[tuple]:
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, n)
        for a, b, n in pairs
        if n
        and 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def brute_force(rows, similarity: SimilarityConfig = SimilarityConfig()) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, similarity.words) for doc_id, text in rows}
    component_ids = connected_component_labels(
        shingle_sets, (edge[:2] for edge in all_links(shingle_sets, similarity.percent))
    )
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts derived from one another by small edits, so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        words((seed, cluster_id), 60) + words("shared", 30) for cluster_id in range(4)
    ]
    for _ in range(150):
        tokens = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(tokens))
            tokens[start : start + rng.randint(0, 2)] = rng.choices(
                "vwxyz", k=rng.randint(0, 2)
            )
        texts.append(tokens)
    return list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=92)]
)
def test_components_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(similarity.words)
    result = find_near_duplicates(table(spark, rows), similarity).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert row_counts(result) == row_counts(brute_force(rows, similarity))


def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_near_duplicates(9)
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    canonical_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets.items())
    }
    pairs, members = find_similar_pairs(table(spark, rows))
    assert row_counts(members) == row_counts(
        (doc_id, canonical_ids[shingle_set])
        for doc_id, shingle_set in shingle_sets.items()
    )
    assert row_counts(pairs.drop("jaccard")) == row_counts(
        all_links(
            {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}, 80
        )
    )


def test_handles_threshold_boundary_and_short_or_blank_texts(spark):
    base = words(1, 104)
    long_text = generate_text(2, 60_000)
    texts = [
        " ".join(base),
        " ".join(base[:84]),
        " ".join(base[21:]),
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO ",
    ]
    texts += [
        "É",
        "é",
        "a b",
        "a b",
        "x " * 5,
        "x " * 50,
        long_text,
        f"{generate_text(3, 3000)} {long_text}",
    ]
    rows = list(enumerate(texts))
    result = row_counts(
        find_near_duplicates(table(spark, rows)).select(
            "doc_id", "n_shingles", "component_id"
        )
    )
    assert (
        result == row_counts(brute_force(rows))
        and {(1, 80, 0), (2, 79, 2)} <= result.keys()
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a = generate_text(1, 80)
    b = generate_text(2, 80)
    c = generate_text(3, 80)
    expected = [(4, a), (4, b), (None, c), (7, None), (8, "")]
    duplicates = [
        (4, a),
        (None, a),
        (5, f"{a} more"),
        (5, f"{a} more"),
        (9, b.replace("a", "A")),
        (7, None),
    ]
    docs = table(spark, expected + duplicates)
    assert row_counts(drop_near_duplicates(docs)) == row_counts(table(spark, expected))


def test_duplicate_rows_are_reduced_before_text_shuffle(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_skewed_documents(spark, 900)
    deduped_df = drop_near_duplicates(docs)
    deduped_df.explain()
    plan_nodes = re.findall("Exchange|Partial|Range", capsys.readouterr().out)
    assert plan_nodes[:3] == ["Exchange", "Partial", "Range"] and row_counts(
        deduped_df
    ) == row_counts(docs.distinct())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    documents = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert row_counts(jobs.near_duplicate_classes(spark, sample_dir)) == row_counts(
        brute_force(documents)
    )
