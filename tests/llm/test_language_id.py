import zlib
from collections import Counter
from itertools import groupby

import pytest

from noticemart.llm import jobs
from noticemart.llm.language_id import (
    LanguageProfiles,
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from tests.llm.corpus import generate_text, table, row_counts

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ENGLISH = "The weather there is rather thin, and then the other."
RUSSIAN = "Погода там довольно тонкая, а потом другая."


def reference_ngram_profile(texts: list[str], size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        for word in (
            "".join(chars)
            for is_word, chars in groupby(text.lower(), str.isalpha)
            if is_word
        ):
            counts.update(
                f" {word} "[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(word) + 3 - n)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_profiles_contain_most_frequent_ngrams_of_all_labelled_rows(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, "zzz 9", "en"),
        (3, RUSSIAN, "ru"),
        (4, long_text, "xx"),
    ]
    invalid_rows = [
        (5, "qqq qqq", None),
        (6, None, "de"),
        (7, "", "fr"),
        (8, "123", "es"),
    ]
    assert learn_profiles(
        table(spark, rows + invalid_rows, LABELLED_SCHEMA), size=60
    ).ranked == {
        "en": reference_ngram_profile([ENGLISH, ENGLISH, "zzz"], 60),
        "ru": reference_ngram_profile([RUSSIAN], 60),
        "xx": reference_ngram_profile([long_text], 60),
    }


def test_score_uses_out_of_place_distance():
    english_profile = reference_ngram_profile([ENGLISH], 30)
    doc_profile = reference_ngram_profile(["another thought"], 30)
    distance = sum(
        abs(english_profile.index(ngram) - rank) if ngram in english_profile else 30
        for rank, ngram in enumerate(doc_profile)
    )
    profiles = LanguageProfiles(
        {"en": english_profile, "ru": reference_ngram_profile([RUSSIAN], 30)}, 30
    )
    assert profiles.closest("Another thought") == (
        "en",
        pytest.approx(1 - distance / 900),
    )


def test_ties_are_broken_alphabetically_by_language():
    assert LanguageProfiles({"nb": ["a"], "da": ["a"]}).closest("a")[0] == "da"


def test_handles_edge_case_rows_and_scores_full_text(spark):
    profiles = LanguageProfiles(
        {
            "en": reference_ngram_profile([ENGLISH], 60),
            "ru": reference_ngram_profile([RUSSIAN], 60),
        },
        60,
    )
    mostly_russian = ENGLISH * 2000 + RUSSIAN * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3́"),
        (4, "the other"),
        (4, "the other"),
        (None, "потом"),
        (6, mostly_russian),
    ]
    docs = table(spark, [*rows, (7, "中文")])
    predictions = identify_languages(docs, profiles).collect()
    assert row_counts(row[:2] for row in predictions) == row_counts(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (4, "en"),
            (4, "en"),
            (None, "ru"),
            (6, "ru"),
            (7, "en"),
        ]
    )
    assert all(
        row.score == 0 if row.doc_id in (1, 2, 3, 7) else 0 < row.score <= 1
        for row in predictions
    )
    assert row_counts(filter_by_language(docs, profiles, 0.1, ["en"])) == row_counts(
        docs.where("doc_id = 4")
    )


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    profiles = learn_profiles(table(spark, [], LABELLED_SCHEMA))
    docs = table(spark, [(1, "word"), (2, "42"), (3, None)])
    assert {row.lang_pred for row in identify_languages(docs, profiles).collect()} == {
        "und"
    }
    assert [
        row.doc_id for row in filter_by_language(docs, profiles, 0.1).collect()
    ] == [1]
    assert identify_languages(table(spark, []), profiles).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)
