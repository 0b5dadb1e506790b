"""Word shingling and Jaccard similarity thresholds."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillstream.llm.arrays import (
    distinct_per_row,
    factorize_windows,
    concat_ranges,
    splitmix64,
)
from tillstream.llm.texts import split_words


class JaccardConfig(NamedTuple):
    """Two sets of `words`-word shingles match if 100 * intersection >= `percent` * union."""

    words: int = 5
    percent: int = 80

    def links(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def largest_partner(self, size):
        return 100 * size // self.percent

    def most_differences(self, size, other_size):
        """Return the maximum size of the symmetric difference between two matching sets."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)


class ShingleSets(NamedTuple):
    """Shingle sets in CSR layout: set i is `members[offsets[i]:offsets[i + 1]]`.

    Members are collision-free shingle ids local to this batch. `hashes[member]` is stable across batches.
    """

    members: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray

    def members_of(self, set_ids: np.ndarray) -> np.ndarray:
        return self.members[concat_ranges(self.offsets[set_ids], self.sizes[set_ids])]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct `width`-word shingles. Shorter texts yield one, or none if they have no words."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that short texts still form a full-width shingle.
    padded = np.zeros(len(words.codes) + (width - 1) * len(texts), np.int32)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded[concat_ranges(starts, word_counts)] = words.codes + 1
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    unique_shingles, shingle_ids = factorize_windows(
        padded, concat_ranges(starts, shingle_counts), width
    )

    word_hashes = np.array(
        [0, *map(xxhash.xxh3_64_intdigest, words.spellings())], np.uint64
    )
    hashes = np.zeros(len(unique_shingles), np.uint64)
    for column in unique_shingles.T:
        hashes = hashes * np.uint64(0x100000001B3) + word_hashes[column]

    set_ids, members, _ = distinct_per_row(
        np.repeat(np.arange(len(texts)), shingle_counts), shingle_ids
    )
    offsets = np.searchsorted(set_ids, np.arange(len(texts) + 1))
    return ShingleSets(members, offsets, np.diff(offsets), splitmix64(hashes))
