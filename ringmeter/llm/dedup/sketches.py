"""Column functions for near-duplicate detection: shingling, MinHash LSH, bitmap filtering and exact verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from ringmeter.llm.batches import list_array, struct_array, make_text_udf
from ringmeter.llm.words import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARITY_BITS_PER_SHINGLE = 4
_MAX_BAND_WIDTH = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``.
    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer words forms a single shingle.
    The band width is the largest for which a pair exactly at the threshold has a false negative probability of
    at most ``miss_chance``. That probability drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )
        if not self.band_width:
            raise ValueError(
                f"{self.bands} bands are too few to find pairs at {self.percent} percent"
            )

    @property
    def band_width(self) -> int:
        """The number of signature bins per LSH band."""
        miss_probs = [
            (1 - (self.percent / 100) ** width) ** self.bands
            for width in range(1, _MAX_BAND_WIDTH + 1)
        ]
        return sum(prob <= self.miss_chance for prob in miss_probs)


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    padding = shingle_size - 1
    # Zero-pad each text so that a short text still yields one full shingle.
    padded_hashes = np.zeros(
        len(words.codes) + padding * (len(word_counts) + 1), np.uint64
    )
    padded_hashes[np.arange(len(words.codes)) + padding * words.owners()] = (
        words.hashes()[words.codes]
    )

    hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
    for offset in range(shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded_hashes[offset : offset + len(hashes)]
    hashes = _splitmix64_finalise(hashes)

    starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    return [
        _deduplicate_sorted(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def minhash_signatures(hash_sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Compute one-permutation MinHash signatures of sorted, non-empty sets, one row of ``bins`` values per set.

    The hash range is split into bins, and each bin keeps its minimum. An empty bin probes the others in its own
    pseudorandom order, identical across sets, and copies the first non-empty one (Shrivastava,
    "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    hashes = np.concatenate([np.empty(0, np.uint64), *hash_sets])
    flat_idx = np.repeat(
        np.arange(len(hash_sets)) * bins, [len(hash_set) for hash_set in hash_sets]
    )
    flat_idx += (((hashes >> 32) * np.uint64(bins)) >> 32).astype(np.int64)
    min_idx = np.flatnonzero(np.diff(flat_idx, prepend=-1))
    signatures = np.zeros((len(hash_sets), bins), np.uint64)
    filled = np.zeros((len(hash_sets), bins), bool)
    signatures.flat[flat_idx[min_idx]], filled.flat[flat_idx[min_idx]] = (
        hashes[min_idx],
        True,
    )

    sort_keys = _splitmix64_finalise(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * _HASH_MULTIPLIER
    ).reshape(bins, bins)
    rows, empty_bins = np.nonzero(~filled)
    for probes in np.argsort(sort_keys, axis=0):
        found = filled[rows, probes[empty_bins]]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probes[empty_bins[found]]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signatures


def band_keys(hash_sets: list[np.ndarray], bands: int, band_width: int) -> pa.ListArray:
    """Return one LSH key per signature band for each set. Empty sets get no keys."""
    signatures = minhash_signatures(
        [hash_set for hash_set in hash_sets if len(hash_set)], bands * band_width
    )
    keys = np.arange(bands, dtype=np.uint64)
    for offset in range(band_width):
        keys = _splitmix64_finalise(
            keys * _HASH_MULTIPLIER + signatures[:, offset::band_width]
        )
    return list_array(
        keys.view(np.int64).ravel(),
        np.array([bands if len(hash_set) else 0 for hash_set in hash_sets]),
    )


def minhash_sketch(text: Column, settings: SimilaritySettings) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set, and the LSH keys in ``bands``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(texts, settings.shingle_words)
        return struct_array(
            n_shingles=pa.array(map(len, hash_sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary()),
            bands=band_keys(hash_sets, settings.bands, settings.band_width),
        )

    return make_text_udf(
        compute_sketches, "n_shingles long, digest binary, bands array<long>"
    )(text)


def shingle_hashes(text: Column, settings: SimilaritySettings) -> Column:
    """Return the hashes of a text's distinct shingles."""

    def compute_hashes(texts: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(texts, settings.shingle_words)
        return pa.array(
            [hash_set.view(np.int64) for hash_set in hash_sets], pa.list_(pa.int64())
        )

    return make_text_udf(compute_hashes, "array<long>")(text)


def _pack_parity_bits(shingles: np.ndarray) -> bytes:
    num_bits = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
    counts = np.bincount(
        (shingles % np.uint64(num_bits)).astype(np.int64), minlength=num_bits
    )
    return np.packbits(counts % 2, bitorder="little").tobytes()


def parity_bitmap(text: Column, settings: SimilaritySettings) -> Column:
    """Return a struct of ``n_shingles`` and ``parities``, a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference,
    so pairs can be pruned without false negatives (Sandes et al., "Bitmap Filter", 2020). Bitmap sizes are
    powers of two; XORing the two halves gives the bitmap of the next smaller size.
    """

    def compute_bitmaps(texts: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(texts, settings.shingle_words)
        sizes = pa.array(map(len, hash_sets), pa.int64())
        return struct_array(
            n_shingles=sizes,
            parities=pa.array(map(_pack_parity_bits, hash_sets), pa.binary()),
        )

    return make_text_udf(compute_bitmaps, "n_shingles long, parities binary")(text)


def is_near_duplicate(
    left: Column, right: Column, settings: SimilaritySettings
) -> Column:
    """Check whether two texts meet the Jaccard threshold, computed exactly on their full, unhashed shingle sets."""

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(settings.shingle_words, len(words)))
                )
            )
        )

    def meets_threshold(left_set: set, right_set: set) -> bool:
        overlap = len(left_set & right_set)
        return overlap > 0 and 100 * overlap >= settings.percent * (
            len(left_set) + len(right_set) - overlap
        )

    def verify_pairs(*text_arrays: pa.Array) -> pa.Array:
        sets = [
            map(extract_shingles, texts.cast(pa.binary()).to_pylist())
            for texts in text_arrays
        ]
        return pa.array(map(meets_threshold, *sets), pa.bool_())

    return make_text_udf(verify_pairs, "boolean")(left, right)
