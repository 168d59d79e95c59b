"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased words, with a space marking each word
boundary. A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.llm.batches import (
    CodePointLookup,
    code_points,
    prepare_for_python_udfs,
    map_texts,
    slice_by_bytes,
)
from noticemart.llm.documents import text_or_empty
from noticemart.operators.ranking import top_k

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 1000
_CHARACTER_BITS = 21
_CHARACTERS_PER_CHUNK = 1 << 16
_WORD_SEPARATOR = ord(" ")
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


class LanguageProfiles:
    """The top `size` n-grams of each language, in descending order of frequency. `ranked` is JSON-serializable."""

    def __init__(self, ranked: Mapping[str, Sequence[str]], size: int = PROFILE_SIZE):
        self.ranked = {
            language: list(ranked[language][:size])
            for language in sorted(ranked)
            if ranked[language]
        }
        self.size = size
        self._languages = list(self.ranked)
        packed = [
            [_pack_ngram(ngram) for ngram in ngrams] for ngrams in self.ranked.values()
        ]
        self._grams = np.unique(
            [np.iinfo(np.int64).max, *(ngram for ngrams in packed for ngram in ngrams)]
        )
        # Missing n-grams default to rank 2 * size, so they incur the maximum penalty regardless of their rank in a text.
        self._ranks = np.full(
            (len(self._grams), len(packed)), 2 * size, np.min_scalar_type(2 * size)
        )
        for language_idx, ngrams in enumerate(packed):
            self._ranks[np.searchsorted(self._grams, ngrams), language_idx] = np.arange(
                len(ngrams)
            )

    def closest(self, text: str) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, 1 - distance / maximum distance."""
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        indices = np.searchsorted(self._grams, profile)
        ranks = self._ranks[np.where(self._grams[indices] == profile, indices, -1)]
        distances = np.minimum(
            np.abs(ranks.T - np.arange(len(profile))), self.size
        ).sum(axis=1)
        best_idx = distances.argmin()
        return self._languages[best_idx], 1 - float(distances[best_idx]) / (
            self.size * len(profile)
        )

    def prediction(self, text: Column) -> Column:
        """Apply `closest` to a non-null text column, returning a struct of `lang_pred` and `score`."""

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.closest(text) for text in texts.to_pylist()], _PREDICTION_TYPE
            )

        return map_texts(text, predict, "lang_pred string, score double")


def learn_profiles(
    labelled_docs: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams for each `lang`, counted over the full `text` of its rows.

    Rows with a null label or text are ignored, and duplicate rows are all counted. Frequency ties are broken by code
    point. Only the profiles are collected to the driver. Raises ValueError for more than `MAX_LANGUAGES` labels.
    """
    texts = prepare_for_python_udfs(
        labelled_docs.select(F.col("lang").cast("string"), "text").dropna()
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams_per_language, "lang string, gram long, occurrences long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )
    top_ngrams = top_k(counts, ["lang"], [F.desc("occurrences"), F.asc("gram")], size)
    profiles = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"]
    )
    rows = profiles.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        {
            language: [_unpack_ngram(ngram) for ngram in ngrams]
            for language, ngrams in rows
        },
        size,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its full text alone, returning `doc_id`, `lang_pred` and `score` (0 to 1).

    Null texts and texts without letters get `und` with score 0, as do all texts if `profiles` is empty. Ties between
    languages are broken by code point order. Returns one row per input row, even for null or duplicate ids. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = prepare_for_python_udfs(docs.select("doc_id", "text"))
    return texts.withColumn("prediction", profiles.prediction(text_or_empty())).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float,
    allowlist: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in `allowlist` (default: all learned) with a score of at least `min_score`.

    Rows are returned unchanged. Texts without letters are always dropped. If `profiles` is empty, all others are kept.
    """
    if not profiles.ranked:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = F.inline(F.array(profiles.prediction(text_or_empty())))
    predicted = prepare_for_python_udfs(docs).select(
        F.struct("*").alias("row"), prediction
    )
    languages = [
        name
        for name in (profiles.ranked if allowlist is None else allowlist)
        if name != UNDETERMINED
    ]
    return predicted.where(
        F.col("lang_pred").isin(languages) & (F.col("score") >= min_score)
    ).select("row.*")


def _count_ngrams_per_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _merge_ngram_counts(
                [
                    _count_ngrams(" ".join(texts[rows].to_pylist()))
                    for rows in slice_by_bytes(texts)
                ]
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "occurrences": counts,
                }
            )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed n-grams of a text in ascending order, along with their counts."""
    padded, chunk_counts = f"  {text.lower()} ", []
    for start in range(0, len(padded) - 2, _CHARACTERS_PER_CHUNK):
        char_codes = _NORMALIZED_CHARACTER_LOOKUP(
            code_points(padded[start : start + _CHARACTERS_PER_CHUNK + 2])
        )
        prev_codes = char_codes[:-2]
        curr_codes = char_codes[1:-1]
        next_codes = char_codes[2:]
        in_word = curr_codes != _WORD_SEPARATOR
        pairs = curr_codes << _CHARACTER_BITS | next_codes
        unigrams = curr_codes[in_word] << 2 * _CHARACTER_BITS
        bigrams = pairs[in_word | (next_codes != _WORD_SEPARATOR)] << _CHARACTER_BITS
        trigrams = (prev_codes << 2 * _CHARACTER_BITS | pairs)[in_word]
        chunk_counts.append(
            np.unique(np.concatenate([unigrams, bigrams, trigrams]), return_counts=True)
        )
    return _merge_ngram_counts(chunk_counts)


def _merge_ngram_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _pack_ngram(ngram: str) -> int:
    """Pack up to three characters into one integer, preserving lexicographic order."""
    return sum(
        ord(character) << (2 - position) * _CHARACTER_BITS
        for position, character in enumerate(ngram)
    )


def _unpack_ngram(packed: int) -> str:
    char_codes = (
        packed >> position * _CHARACTER_BITS & (1 << _CHARACTER_BITS) - 1
        for position in (2, 1, 0)
    )
    return "".join(chr(code) for code in char_codes if code)


def _normalize_character(character: str) -> int:
    """Return the code point of a letter or combining mark, or the word separator for any other character."""
    return (
        ord(character)
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


_NORMALIZED_CHARACTER_LOOKUP = CodePointLookup(_normalize_character, np.int64)
