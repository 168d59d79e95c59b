import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import compress

import pytest

from noticemart.llm import jobs
from noticemart.llm.passage_dedup import remove_repeats, find_repeat_groups
from tests.llm.corpus import generate_text, table, row_counts


def brute_force(rows, window: int):
    encoded_texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(data[start : start + window])
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - window + 1):
            if hash_counts[hash(data[start : start + window])] > 1:
                keep_mask[start : start + window] = bytes(window)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(data), spans, keep_mask.count(0), bytes(
            compress(data, keep_mask)
        )


def to_comparable_rows(df):
    return row_counts(
        (*row[:2], tuple(map(tuple, row.spans)), row.n_removed, bytes(row.kept))
        for row in df.collect()
    )


@pytest.mark.parametrize(("window", "max_pieces"), [(12, 1024), (24, 2)])
def test_dense_repeats_match_brute_force_with_and_without_skewed_anchors(
    spark, window, max_pieces
):
    rng = random.Random(window)
    base_text = "".join(rng.choices("ab\0é", k=400))

    def make_variant():
        chars = list(base_text[rng.randrange(200) :][: rng.randrange(200)])
        return "".join(
            rng.choice("ab\0") if rng.random() < 0.04 else char for char in chars
        )

    rows = list(
        enumerate(
            [
                *(make_variant() for _ in range(60)),
                *("".join(rng.choices("a\0", k=90)) for _ in range(9)),
            ]
        )
    )
    assert to_comparable_rows(
        remove_repeats(table(spark, rows), window, max_pieces)
    ) == row_counts(brute_force(rows, window))


def test_boundaries_overlaps_and_edge_cases_match_brute_force(spark):
    exact_text, short_text, split_text, long_text = (
        generate_text(seed, 40_000).replace("é", "q") for seed in range(4)
    )
    texts = [
        *[
            None,
            "",
            "tiny",
            "tiny",
            f"<{exact_text[:200]}>",
            f"[{exact_text[:200]}]",
            f"<{short_text[:199]}>",
            f"[{short_text[:199]}]",
        ],
        *[
            split_text[:150],
            split_text[150:300],
            split_text[:300],
            "a" * 200,
            "b" * 201,
            f"({'xyz' * 3000})",
        ],
        *[f"é{exact_text[500:800]}é", f"©{exact_text[500:800]}è"],
        *[long_text + long_text[65_000:66_000], long_text[130_600:130_900]],
    ]
    rows = [
        *enumerate(texts),
        (None, short_text[1000:1300]),
        (None, f"{short_text[1000:1300]}!"),
        *[(50, short_text[2000:2300])] * 2,
    ]
    rows.append((50, short_text[3000:3300]))
    assert to_comparable_rows(remove_repeats(table(spark, rows))) == row_counts(
        brute_force(rows, 200)
    )


def test_repeat_groups_are_maximal_and_include_all_occurrences(spark):
    passage = generate_text(1, 400).replace("é", "q")[:1500]
    other_passage = generate_text(2, 400).replace("é", "q")[:250]
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D{other_passage}E{other_passage}"),
        (3, passage),
        (3, passage),
        (4, generate_text(4, 99)),
    ]
    groups = defaultdict(list)
    for row in find_repeat_groups(table(spark, rows)).collect():
        groups[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert sorted(
        (*group_key[1:], sorted(occurrences))
        for group_key, occurrences in groups.items()
    ) == [
        (250, 2, [(2, 1503), (2, 1754)]),
        (1500, 4, [(1, 1), (2, 2), (3, 0), (3, 0)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    documents = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(retained_bytes).hexdigest())
        for doc_id, n_bytes, spans, n_removed, retained_bytes in brute_force(
            documents, 200
        )
    ]
    assert row_counts(jobs.repeated_passage_report(spark, sample_dir)) == row_counts(
        expected
    )
