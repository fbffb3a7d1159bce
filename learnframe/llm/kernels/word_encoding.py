"""Batch tokenization with a word cache, so that repeated words are tokenized only once."""

from __future__ import annotations

from itertools import chain, repeat
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from learnframe.llm.kernels.arrays import (
    binary_column,
    flatten_binary_column,
    counts_to_offsets,
    ranges,
)

if TYPE_CHECKING:
    import tokenizers

# The word cache is cleared once it holds more than this many token ids.
REMEMBERED_IDS = 3_000_000
WORD_BATCH_SIZE = 256


def splits_before_whitespace(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which always splits where whitespace starts."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        (type(pre_tokenizer).__name__, type(model).__name__) == ("ByteLevel", "BPE")
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space or tokenizer.normalizer or model.dropout
        )
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class WordEncoder:
    """Caching encoder that exactly matches any tokenizer satisfying :func:`splits_before_whitespace`.

    A word spans from the start of one whitespace run to the start of the next.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._ends_white_space = _whitespace_suffix_table()
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into concatenated token ids and ``len(texts) + 1`` offsets."""
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        data, text_offsets = flatten_binary_column(texts)
        word_offsets = self._word_bounds(data, text_offsets)
        dict_array = binary_column(data, word_offsets).dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = self._numbers_of(distinct_words)[dict_array.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - starts
        token_offsets = counts_to_offsets(counts)[
            word_offsets.searchsorted(text_offsets)
        ]
        return self._ids[ranges(starts, counts)], token_offsets

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _numbers_of(self, words: np.ndarray) -> np.ndarray:
        cache_indices = np.fromiter(
            map(self._numbers.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._numbers) + np.arange(len(misses))
        self._numbers.update(zip(words[misses], cache_indices[misses].tolist()))
        self._learn(words[misses].tolist())
        return cache_indices

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize new words and append their token ids to the cache.

        Pre-tokenized words are never merged, so byte lengths identify which tokens belong to each.
        """
        texts = [word.decode() for word in words]
        batches = (
            [texts[start : start + WORD_BATCH_SIZE]]
            for start in range(0, len(texts), WORD_BATCH_SIZE)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, True, False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        ends = counts_to_offsets(self._token_bytes[ids]).searchsorted(
            np.cumsum(list(map(len, words)))
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word offsets: text boundaries plus each space or newline not preceded by whitespace."""
        separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        preceding_bytes = (
            data.take(separators - distance, mode="clip") for distance in (2, 1)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[separators] = ~self._ends_white_space[*preceding_bytes]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 text with trailing whitespace."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(1 << 16))):
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table
