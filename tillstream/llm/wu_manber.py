"""Wu-Manber (1994) multi-pattern matching over sequences of word ids."""

import numpy as np

from tillstream.llm.arrays import concat_ranges, splitmix64

# The text is scanned in segments of this length, with one cursor per segment advancing in lockstep.
_SEGMENT_LENGTH = 256
_PREFIX_BITS = np.uint64(32)


class WuManberMatcher:
    """Finds all occurrences of the patterns `words[start:start + length]`, including overlapping matches."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._words = words
        self._starts = starts
        self._block = min(length, 3 if length > 5 else 2)
        max_shift = length - self._block + 1
        self._table_bits = min(max((16 * len(starts)).bit_length(), 10), 24)
        # Shift table: how far the window can safely advance, indexed by the hash of its suffix block.
        self._shifts = np.full(
            2**self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(words, starts + length - 1 - shift)] = shift
        keys = self._bucket_key(words, starts + length - 1)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in `text` and the pattern index of every match."""
        ends = self.possible_ends(text)
        keys = self._bucket_key(text, ends)
        bucket_starts = self._keys.searchsorted(keys)
        counts = self._keys.searchsorted(keys, "right") - bucket_starts
        starts = np.repeat(ends - self.length + 1, counts)
        patterns = self._by_key[concat_ranges(bucket_starts, counts)]
        for position in range(self.length):
            is_match = (
                text[starts + position]
                == self._words[self._starts[patterns] + position]
            )
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(text), _SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SEGMENT_LENGTH, len(text))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hash(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _block_hash(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash(words, ends, self._block) >> np.uint64(64 - self._table_bits)

    def _bucket_key(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build a composite key: the suffix block hash selects the bucket, and the prefix hash sorts within it."""
        prefix_hash = _hash(words, ends - self._block, self.length - self._block)
        return (
            self._block_hash(words, ends) << _PREFIX_BITS | prefix_hash >> _PREFIX_BITS
        )


def _hash(words: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.int64)
    for offset in range(width):
        hashes = hashes * 0x100000001B3 + words[ends - offset]
    return splitmix64(hashes)
