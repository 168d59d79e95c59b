"""Count byte-level BPE tokens with vectorized, rank-ordered merges.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges the lowest-ranked
pair of every pre-token at once and drops the pre-tokens that have no merges left. A text's token count is the number
of symbols remaining in its pre-tokens; its token ids are never materialized.
"""

from __future__ import annotations

import json
import re
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from noticemart.llm.batches import (
    SLICE_BYTES,
    CodePointLookup,
    binary_array,
    code_points,
    prepare_for_python_udfs,
    map_texts,
    lengths_to_offsets,
    to_bytes_and_offsets,
    slice_by_bytes,
)
from noticemart.llm.documents import text_or_empty

# English contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WORD_END_PATTERN = re.compile(rb"(?<=[!-~])[ \n]")
_LETTER, _NUMBER, _OTHER, _SPACE = 1, 2, 3, 4
_NO_MERGE = np.iinfo(np.int32).max
# Symbols 0 to 255 are bytes, 256 terminates a pre-token, and higher symbols are produced by merges.
_END_MARKER = 256


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, matching `tokenizers` without added special tokens.

    `tokenizer_file` must be readable by every executor and define a plain byte-level BPE; other tokenizer types raise
    ValueError. A special token that appears in a text counts as one token, as it does in `tokenizers`.

    Null or empty text has 0 bytes and 0 tokens, and text is never truncated. Overlapping occurrences of a pair merge
    left to right. Each input row produces one output row, even if its id is null or duplicated. Other columns are
    ignored, and empty input gives empty output.
    """
    load_merges(tokenizer_file)
    texts = prepare_for_python_udfs(
        docs.select("doc_id", text_or_empty().alias("text"))
    )
    return texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        map_texts(F.col("text"), partial(count_batch, tokenizer_file), "long").alias(
            "n_tokens"
        ),
    )


def count_batch(tokenizer_file: str, texts: pa.Array) -> pa.Array:
    merges = load_merges(tokenizer_file)
    return pa.array(_count_with_special_tokens(merges.special_strings, texts, merges))


class BpeMerges:
    """Array-backed table of the merge ranks of a byte-level BPE."""

    def __init__(self, config: dict):
        _validate_byte_level_bpe(config)
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        symbols = {
            character: byte for byte, character in enumerate(_byte_level_alphabet())
        }
        keys = []
        for rank, (left, right) in enumerate(pairs):
            if left + right in symbols or left not in symbols or right not in symbols:
                raise ValueError(
                    "every token must come from one merge, ranked before the merges that use it"
                )
            keys.append(symbols[left] << 32 | symbols[right])
            symbols[left + right] = _END_MARKER + 1 + rank
        keys = np.array([*keys, np.iinfo(np.int64).max])
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        self._first_ranks = self._rank(*np.indices((_END_MARKER + 1, _END_MARKER + 1)))

    def surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each byte sequence in a ragged array."""
        symbols = np.insert(data.astype(np.int32), offsets[1:], _END_MARKER)
        ranks = self._first_ranks[symbols, np.roll(symbols, -1)]
        counts = np.diff(offsets)
        active = np.arange(len(counts))
        while active.size:
            lengths = counts[active] + 1
            starts = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, starts[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            merge_positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            counts[active] -= np.diff(np.searchsorted(merge_positions, starts))
            active = active[min_ranks != _NO_MERGE]

            symbols[merge_positions] = _END_MARKER + 1 + ranks[merge_positions]
            ranks[merge_positions] = -1
            keep_mask[merge_positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged = np.flatnonzero(ranks < 0)
            for changed in (merged - 1, merged):
                ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)


@cache
def load_merges(tokenizer_file: str) -> BpeMerges:
    return BpeMerges(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))


def _count_with_special_tokens(
    special_tokens: list[str], texts: pa.Array, merges: BpeMerges
) -> np.ndarray:
    """Count each special token as one token, and count the segments between them separately.

    Very long texts are also counted in segments, split at a word boundary every few megabytes.
    """
    if special_tokens:
        parts = pc.split_pattern(texts, special_tokens[0])
        totals = lengths_to_offsets(
            _count_with_special_tokens(special_tokens[1:], parts.flatten(), merges) + 1
        )
        return np.diff(totals[parts.offsets.to_numpy()]) - 1
    data, offsets = to_bytes_and_offsets(texts)
    word_ends = (
        _WORD_END_PATTERN.search(data, start, start + SLICE_BYTES)
        for start in range(0, len(data), SLICE_BYTES)
    )
    split_offsets = np.union1d(
        offsets, [0, *(match.start() for match in word_ends if match)]
    )
    parts = binary_array(data, split_offsets)
    totals = lengths_to_offsets(
        np.concatenate(
            [_count_plain_tokens(parts[rows], merges) for rows in slice_by_bytes(parts)]
        )
    )
    return np.diff(totals[np.searchsorted(split_offsets, offsets)])


def _count_plain_tokens(texts: pa.Array, merges: BpeMerges) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(texts)
    bounds = _pre_token_bounds(data, offsets)
    pre_tokens = binary_array(data, bounds).dictionary_encode()
    counts = merges.surviving_symbols(*to_bytes_and_offsets(pre_tokens.dictionary))
    return np.diff(
        lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])[
            np.searchsorted(bounds, offsets)
        ]
    )


def _pre_token_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start byte offset of each pre-token in ragged UTF-8 texts, followed by the final end offset.

    A pre-token is a contraction or a run of letters, numbers, whitespace or other characters. The last whitespace
    character before a run is split from any preceding whitespace, and is attached to the run if it is a plain space.
    """
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_codes = code_points(data.tobytes().decode())
    classes = _CHARACTER_CLASS_LOOKUP(char_codes)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces + 1] = char_codes[last_spaces] != ord(" ")
    apostrophes = np.flatnonzero(is_boundary[:-1] & (char_codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + distance]]
            matches = matches[char_codes[matches + distance] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return char_offsets[is_boundary]


def _classify_character(character: str) -> int:
    """Classify a character by probing the `tokenizers` pre-tokenizer, so that both use the same Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


_CHARACTER_CLASS_LOOKUP = CodePointLookup(_classify_character, np.uint8)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) != 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 bytes map to themselves, the rest above U+00FF."""
    alphabet = sorted(ByteLevel.alphabet())
    substitutes = (character for character in alphabet if ord(character) > 255)
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "only a byte-level BPE without a normalizer, affixes or a prefix space can be counted"
        )
