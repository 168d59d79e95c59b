import random

import pytest

from noticemart.llm import jobs
from noticemart.llm.line_dedup import (
    RepeatThresholds,
    deduplicate_lines,
    find_repeated_runs,
    remove_repeated_lines,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text, table, row_counts


def brute_force(rows, thresholds: RepeatThresholds):
    """Deduplicate lines in doc_id order as a reference implementation. Assumes texts have no blank lines."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start, line in enumerate(lines):
            meets_line_threshold = (
                len(line) >= thresholds.long_line
                or len(line.encode().split()) >= thresholds.min_words
            )
            for length in {thresholds.min_lines, *[1] * meets_line_threshold}:
                run = tuple(lines[start : start + length])
                if len(run) == length:
                    removed_indices.update(
                        range(start, start + length) if run in seen else ()
                    )
                    seen.add(run)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(removed_indices)


@pytest.mark.parametrize(
    "rule",
    [
        RepeatThresholds(2, 6),
        RepeatThresholds(5, 99),
        RepeatThresholds(2, 6, 99),
        RepeatThresholds(5, 99, 99),
    ],
)
def test_nested_and_overlapping_repeats_match_brute_force(spark, rule):
    rng = random.Random(rule.min_lines)
    line_pool = [*"abcdefghijklmnop"[: 32 // rule.min_lines], "a long line"]
    texts = [rng.choices(line_pool, k=rng.randint(1, 14)) for _ in range(40)]
    texts += [
        [*rng.choice(texts)[n % 4 :], f"only {n}", *rng.choice(texts)[:7]]
        for n in range(30)
    ]
    rows = [
        (doc_id, "\n".join(lines))
        for doc_id, lines in enumerate(rng.sample(texts, len(texts)))
    ]
    rows += [(100, "\n".join("z" * 13)), (101, "\n".join("xy" * 6))]
    assert row_counts(deduplicate_lines(table(spark, rows), rule)) == row_counts(
        brute_force(rows, rule)
    )


def test_removes_short_footers_between_unique_lines_and_keeps_single_words(spark):
    # The pages and footers are synthetic test data.
    def make_page(n, *footers):
        return "\n".join(
            [
                f"first {n}",
                "And.",
                f"second {n}",
                " To.\t\r",
                f"third {n}",
                *footers,
                f"last {n}",
            ]
        )

    footers = ["All rights reserved.", "Privacy policy"]
    rows = [(n, make_page(n, footers[n % 2])) for n in range(60)]
    expected = [(*row, 7, 0) for row in rows[:2]] + [
        (n, make_page(n), 7, 1) for n in range(2, 60)
    ]
    assert row_counts(deduplicate_lines(table(spark, rows))) == row_counts(expected)


def test_repeated_runs_are_maximal_and_include_all_occurrences(spark):
    rows = [
        (1, "p\na\nb\nc\nd\ne\nq"),
        (2, "a\nb\nc\nd\ne"),
        (3, "r\ns\n\na\nb\nc\nd\ne\nt"),
        (4, "a\nu\nb"),
    ]
    runs_df = find_repeated_runs(table(spark, rows)).select(
        "key.doc_id", "start", "end", "n_copies", "original.key.doc_id"
    )
    assert row_counts(runs_df) == row_counts(
        [(1, 1, 6, 3, 1), (2, 0, 5, 3, 1), (3, 2, 7, 3, 1)]
    )


def test_long_runs_end_exactly_where_duplicates_diverge(spark):
    rows, lengths = [], (15, 16, 17, 32, 255, 256, 257)
    for length in lengths:
        run = [f"{length}.{index}" for index in range(length)]
        rows += [
            (2 * length + copy_index, "\n".join([*run, "ab"[copy_index]]))
            for copy_index in (0, 1)
        ]
    runs_df = find_repeated_runs(table(spark, rows)).select(
        "key.doc_id", "start", "end"
    )
    assert row_counts(runs_df) == row_counts(
        (doc_id, 0, doc_id // 2) for doc_id, _ in rows
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {index}" for index in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n\n"),
        (4, "\n \n\n"),
        (5, "x\n\na\n \nb\n\ny"),
        (None, "a\nb"),
    ]
    rows += [
        (6, "c\nd"),
        (6, "c\nd"),
        (6, "e\na\nb"),
        (7, "a\nb"),
        (8, f"{long_text}\nc\nd"),
    ]
    assert row_counts(deduplicate_lines(table(spark, rows))) == row_counts(
        [
            *[
                (1, None, 0, 0),
                (2, "", 0, 0),
                (3, "\n \n\n", 0, 0),
                (4, "\n \n\n", 0, 0),
                (5, "x\n\n\ny", 4, 2),
            ],
            *[
                (None, "a\nb", 2, 0),
                (6, "c\nd", 2, 0),
                (6, "c\nd", 2, 0),
                (6, "e", 3, 2),
                (7, "", 2, 2),
            ],
            (8, long_text, 30_002, 2),
        ]
    )


def test_preserves_other_columns_and_drops_documents_emptied_by_dedup(spark):
    passage = generate_text(1, 60)
    docs_df = table(
        spark, [(1, passage), (2, passage), (3, f"own\n{passage}"), (4, None), (5, "")]
    )
    cleaned_df = remove_repeated_lines(docs_df)
    passthrough_values = ["theirs"] * len(CONFLICTING_COLUMN_NAMES)
    assert cleaned_df.columns == docs_df.columns
    assert row_counts(cleaned_df) == row_counts(
        (*row, *passthrough_values)
        for row in [(1, passage), (3, "own"), (4, None), (5, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    def drop_blank_lines(text):
        return "\n".join(
            line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")
        )

    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    cleaned_rows = jobs.documents_without_repeated_lines(spark, sample_dir).collect()
    expected = brute_force(
        [(row.doc_id, drop_blank_lines(row.text)) for row in documents],
        RepeatThresholds(),
    )
    assert row_counts(
        (row.doc_id, drop_blank_lines(row.text), *row[2:]) for row in cleaned_rows
    ) == row_counts(expected)
