"""Word shingle sets and fast similarity sketches.

Text is tokenized on ASCII whitespace and A-Z is lowercased. A text with fewer words than the shingle width yields
one shingle, and a text with no words yields none.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundlake.llm.batches import (
    Ragged,
    hash_words,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)

EMPTY_BIN = np.uint64(2**64 - 1)

# Hash bits per coordinate. The round index is stored in the higher bits, so earlier rounds always compare lower.
VALUE_BITS = 48


def _build_shingle_sets(
    words: Ragged, width: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Ragged:
    """Encode each sliding window of word codes as one integer and deduplicate. Short texts are zero-padded first."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    codes = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    padded_sizes = words.sizes + pad_sizes
    windows = codes
    for shift in range(1, width):
        windows = combine(windows[:-1], codes[shift:])
    counts = np.maximum(padded_sizes - width + 1, 0)
    return Ragged(
        windows[concat_ranges(sizes_to_offsets(padded_sizes)[:-1], counts)],
        sizes_to_offsets(counts),
    ).distinct()


def hashed_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return each text's shingle set as sorted 64-bit hashes that are consistent across tasks."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    hashes = Ragged(hash_words(vocabulary)[words.values], words.offsets)
    return _build_shingle_sets(hashes, width, lambda window, word: mix64(window) + word)


def numbered_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return each text's shingle set as sorted integer ids, which are collision-free but local to this batch."""
    words, vocabulary = split_words(pc.ascii_lower(texts))

    def encode_pairs(window: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (
            pa.array(window.astype(np.int64) * (len(vocabulary) + 1) + word)
            .dictionary_encode()
            .indices.to_numpy()
        )

    return _build_shingle_sets(
        Ragged(words.values + 1, words.offsets), width, encode_pairs
    )


def compute_fast_sketches(sets: Ragged, length: int, seed: int) -> np.ndarray:
    """Compute one sketch per set. Two sketches match at a coordinate with probability equal to the Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup ("Fast Similarity Sketching", 2017). In each of the first ``length``
    rounds, every element is hashed to one bin, which keeps its minimum value. Each later round assigns all elements
    to one fixed bin, guaranteeing that every bin is filled. A set is finished once it has no empty bins, which takes
    O(size + length log length) hashes. The fraction of matching coordinates satisfies Chernoff bounds.
    """
    sketches = np.full((len(sets.sizes), length), EMPTY_BIN)
    keys = np.random.default_rng(seed).integers(0, 2**64, 2 * length, np.uint64)
    elements = sets.values
    bin_offsets = sets.owners() * length
    active_sets = np.flatnonzero(sets.sizes)
    for round_idx, key in enumerate(keys):
        hashes = mix64(elements ^ key)
        bins = (
            ((hashes & 0xFFFFFFFF) * length >> 32).view(np.int64)
            if round_idx < length
            else round_idx - length
        )
        np.minimum.at(
            sketches.ravel(),
            bin_offsets + bins,
            (hashes >> (64 - VALUE_BITS)) | (round_idx << VALUE_BITS),
        )
        has_empty_bin = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.any():
            break
        if not has_empty_bin.all():
            mask = np.repeat(has_empty_bin, sets.sizes[active_sets])
            elements = elements[mask]
            bin_offsets = bin_offsets[mask]
            active_sets = active_sets[has_empty_bin]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per sketch and band by hashing the band number and its coordinates."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(keys + coordinates)
    return keys.view(np.int64)
