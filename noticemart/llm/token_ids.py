"""Encode batches of texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from noticemart.llm.batches import (
    binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
    mix_hash64,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_BATCH = 256
_SLOT_BITS, _SLOT_BYTES, _SLOT_IDS = 21, 16, 7


class TextEncoder:
    """Encode whole texts with `tokenizers`. Parallelism is disabled by default because each task has one core."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterable[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        return (self._encode_each([text])[0] for text in texts.to_pylist())

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.concatenate(ids).astype(TOKEN_ID_DTYPE), np.fromiter(
            map(len, ids), np.int64
        )


class CachedWordEncoder(TextEncoder):
    """Encode texts with a per-word cache, several times faster than `TextEncoder`.

    The ids are identical provided the tokenizer discards whitespace and splits letters from punctuation.
    Only cache misses are passed to the tokenizer. The cache is a fixed-size hash table in which each slot stores the
    bytes, token count and token ids of the last short word that hashed to it.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._spellings = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self._entries = np.zeros(
            (1 << _SLOT_BITS, 1 + _SLOT_IDS), np.min_scalar_type(len(self._ends_word))
        )

    def encode(self, texts: pa.Array) -> Iterable[np.ndarray]:
        words = pc.ascii_split_whitespace(_separate_punctuation(texts))
        ids, counts = self._look_up(words.flatten())
        return np.split(ids, lengths_to_offsets(counts)[words.offsets.to_numpy()[1:-1]])

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys, slots, is_short = _compute_cache_keys(words)
        key_diffs = self._spellings.take(slots, axis=0) ^ keys
        entries = self._entries.take(slots, axis=0)
        misses = np.flatnonzero(
            (key_diffs[:, 0] | key_diffs[:, 1]).astype(bool) | ~is_short
        )
        new_words = words.take(misses).dictionary_encode()
        new_ids, new_counts = self._learn(new_words.dictionary)

        starts = np.arange(1, entries.size, entries.shape[1])
        counts = entries[:, 0].astype(np.int64)
        indices = new_words.indices.to_numpy()
        starts[misses], counts[misses] = (
            entries.size + lengths_to_offsets(new_counts)[indices],
            new_counts[indices],
        )
        id_buffer = np.concatenate([entries.ravel(), new_ids.astype(entries.dtype)])
        return (
            id_buffer.take(concat_ranges(starts, counts)).astype(TOKEN_ID_DTYPE),
            counts,
        )

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words like `_encode_each` and cache those that fit in a slot."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        texts = words.to_numpy(zero_copy_only=False)
        parts = [(np.empty(0, TOKEN_ID_DTYPE), np.empty(0, np.int64))]
        for mask, encode in (
            (~is_alpha, self._encode_each),
            (is_alpha, self._encode_plain),
        ):
            parts += map(encode, batched(texts[mask], _WORDS_PER_BATCH))
        ids, counts = map(np.concatenate, zip(*parts))
        inverse_order = np.argsort(np.argsort(is_alpha, kind="stable"))
        starts = lengths_to_offsets(counts)[inverse_order]
        counts = counts[inverse_order]

        keys, slots, is_short = _compute_cache_keys(words)
        cacheable = np.flatnonzero(is_short & (counts <= _SLOT_IDS))
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        leading_ids = np.pad(ids, (0, _SLOT_IDS))[
            starts[to_cache, None] + np.arange(_SLOT_IDS)
        ]
        self._spellings[target_slots] = keys[to_cache]
        self._entries[target_slots] = np.column_stack([counts[to_cache], leading_ids])
        return ids[concat_ranges(starts, counts)], counts

    def _encode_plain(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as a single text, then split the result after each end-of-word token."""
        ids, _ = self._encode_each([" ".join(words)])
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._encode_each(words)
        )


@cache
def load_encoder(tokenizer_file: str, word_by_word: bool) -> TextEncoder:
    """Load the encoder once per worker."""
    return (
        CachedWordEncoder(tokenizer_file)
        if word_by_word
        else TextEncoder(tokenizer_file)
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following full stop or comma, greatly reducing word cardinality."""
    data, offsets = to_bytes_and_offsets(texts)
    punctuation_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[punctuation_positions - 1] | 0x20
    positions = punctuation_positions[
        (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    ]
    spaced = binary_array(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )
    return spaced.view(pa.large_string())


def _compute_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's key (its first 16 bytes as two integers), its slot, and whether the whole word fits the key.

    Spaces are encoded as zero and used as padding, since a word cannot contain one.
    """
    data, offsets = to_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    padded = np.pad(data ^ ord(" "), (0, _SLOT_BYTES))
    windows = np.ndarray(len(data) + 1, f"V{_SLOT_BYTES}", padded, strides=(1,))
    masks = (np.tri(_SLOT_BYTES + 1, _SLOT_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2) & masks.take(
        lengths, axis=0, mode="clip"
    )
    slots = mix_hash64(mix_hash64(keys[:, 0]) + keys[:, 1]) >> np.uint64(
        64 - _SLOT_BITS
    )
    return keys, slots.view(np.int64), lengths <= _SLOT_BYTES
