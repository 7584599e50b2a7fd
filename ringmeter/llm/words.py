"""Dictionary-encode texts by word, so each distinct word is processed once rather than per occurrence."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word occurrence belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one integer per distinct word) over the words of each text."""
        prefix_sums = np.append(0, np.cumsum(word_values[self.codes], dtype=np.int64))
        return np.diff(prefix_sums[self.bounds])

    def joined(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate ``word_lists`` (one list per distinct word) over the words of each text."""
        lists = word_lists.take(self.codes)
        return pa.ListArray.from_arrays(lists.offsets.take(self.bounds), lists.values)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text yields no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = pc.dictionary_encode(lists.values)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lists.offsets.to_numpy().astype(np.int64),
    )


def spaced_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts before each space that follows a visible ASCII character, preserving all characters."""
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    content = np.frombuffer(data, np.int8, text_offsets[-1])
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (content[1:] == ord(" ")) & (content[:-1] > ord(" "))
    is_boundary[text_offsets] = True
    splits = np.flatnonzero(is_boundary).astype(np.int32)
    encoded = pc.dictionary_encode(
        pa.Array.from_buffers(
            pa.string(), len(splits) - 1, [None, pa.py_buffer(splits), data]
        )
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(splits, text_offsets),
    )


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase alphanumeric words."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(
            texts.cast(pa.string()), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    validity, offsets, data = lowered.buffers()
    normalised = pa.py_buffer(data.to_pybytes().translate(_ASCII_SEPARATORS_TO_SPACES))
    return split_words(
        pa.Array.from_buffers(
            pa.string(), len(lowered), [validity, offsets, normalised]
        )
    )


class WordCache:
    """Caches ``compute`` results per word. Evicts all but the current batch when it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 64 * 2**20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the result for each of ``distinct_words``, computing only the cache misses."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_results = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, new_results])

        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = distinct_words, results
        return results
