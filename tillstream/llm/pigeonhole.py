"""The partition filter for exact Jaccard joins of Deng, Li, Wen and Feng (PVLDB 9(4), 2015).

Shingles are hash-partitioned into segments. By the pigeonhole principle, if two sets differ in at most
H shingles and H + 1 probes are allocated to the segments, some segment has fewer differences than probes.
One probe finds the sets that match on a segment; a second also finds those that differ there by one shingle.

Band b covers set sizes in (2**(b - 1), 2**b] and has its own number of segments. A pair is found in
the band of its larger set, so each set is also indexed in the bands of its possible larger matches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from tillstream.llm.shingles import ShingleSets, JaccardConfig


class Band(NamedTuple):
    """The sets in one size band, with a subset signature for each set and segment."""

    number: int
    sets: np.ndarray
    probes: np.ndarray
    subsets: np.ndarray
    # Set i's shingles are at `offsets[i]:offsets[i + 1]`. Each has a segment and a one-deletion signature.
    offsets: np.ndarray
    segments: np.ndarray
    deletions: np.ndarray


def iter_bands(sets: ShingleSets, similarity: JaccardConfig) -> Iterator[Band]:
    max_match_sizes = similarity.largest_partner(sets.sizes)
    for band_id in range(int(max_match_sizes.max(initial=0)).bit_length() + 1):
        max_size = 2**band_id
        set_ids = np.flatnonzero(
            (sets.sizes <= max_size) & (max_match_sizes > max_size // 2)
        )
        if not len(set_ids):
            continue
        # Use more segments than any set needs probes, so each set can skip its least selective segments.
        num_segments = 5 * similarity.most_differences(max_size, max_size) // 4 + 4
        sizes = sets.sizes[set_ids]
        hashes = sets.hashes[sets.members_of(set_ids)]
        segments = (hashes % np.uint64(num_segments)).astype(np.int64)
        subset_indices = (
            np.repeat(np.arange(len(set_ids)) * num_segments, sizes) + segments
        )
        subsets = np.tile(
            splitmix64(np.arange(num_segments) + (band_id << 48)), len(set_ids)
        )
        np.add.at(subsets, subset_indices, hashes)
        probes = (
            similarity.most_differences(
                sizes, np.minimum(max_match_sizes[set_ids], max_size)
            )
            + 1
        )
        deletions = subsets[subset_indices] - hashes
        yield Band(
            band_id,
            set_ids,
            probes,
            subsets.reshape(-1, num_segments),
            lengths_to_offsets(sizes),
            segments,
            deletions,
        )


class _InvertedLists:
    def __init__(self, signatures: np.ndarray, set_ids: np.ndarray):
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._owners = set_ids[order]

    def lengths(self, signatures: np.ndarray) -> np.ndarray:
        return self._signatures.searchsorted(
            signatures, "right"
        ) - self._signatures.searchsorted(signatures)

    def owners(self, signatures: np.ndarray) -> np.ndarray:
        return self._owners[
            concat_ranges(
                self._signatures.searchsorted(signatures), self.lengths(signatures)
            )
        ]


class BandIndex:
    """Inverted index over a band's subsets and their one-deletion neighbourhoods."""

    def __init__(self, band: Band):
        self.band = band
        self._subsets = _InvertedLists(
            band.subsets.ravel(), np.repeat(band.sets, band.subsets.shape[1])
        )
        self._deletions = _InvertedLists(
            band.deletions, np.repeat(band.sets, np.diff(band.offsets))
        )

    def candidates(self, row: int) -> np.ndarray:
        """Return all candidate matches for `band.sets[row]`, probing the shortest posting lists."""
        band = self.band
        row_slice = slice(*self.band.offsets[row : row + 2])
        subsets = band.subsets[row]
        deletions = band.deletions[row_slice]
        segments = band.segments[row_slice]
        first_cost = self._subsets.lengths(subsets) - 1
        deletion_hits = np.bincount(
            segments, self._subsets.lengths(deletions), len(subsets)
        )
        # Ensure a segment's second probe is never allocated before its first.
        second_cost = np.maximum(
            self._deletions.lengths(subsets) + deletion_hits, first_cost
        )
        cheapest = np.argsort(np.concatenate([first_cost, second_cost]), kind="stable")[
            : band.probes[row]
        ]
        allocation = np.bincount(cheapest % len(subsets), minlength=len(subsets))
        equal_or_smaller = self._subsets.owners(
            np.concatenate(
                [subsets[allocation > 0], deletions[allocation[segments] > 1]]
            )
        )
        return np.flatnonzero(
            np.bincount(
                np.append(
                    equal_or_smaller, self._deletions.owners(subsets[allocation > 1])
                )
            )
        )


def merge_components(
    sets: ShingleSets,
    similarity: JaccardConfig,
    labels: np.ndarray,
    max_overlap: np.ndarray,
) -> np.ndarray:
    """Merge `labels` so that each connected component of similar sets gets its minimum label.

    Candidates are pruned by `max_overlap`, an upper bound on each set's overlap with any other, then
    verified on their exact shingles. Sets with equal labels are never compared. Sets already merged
    with set 0 are skipped as queries, since their matches will find them. A large cluster of near
    duplicates therefore costs little more than one query if its most representative member comes first.
    """
    labels = labels.copy()
    in_query = np.zeros(len(sets.hashes), bool)
    for band in iter_bands(sets, similarity):
        if (labels[band.sets] == labels[band.sets[0]]).all():
            continue
        index = BandIndex(band)
        for row, query_id in enumerate(band.sets):
            if query_id and labels[query_id] == labels[0]:
                continue
            size = sets.sizes[query_id]
            candidates = index.candidates(row)
            can_match = similarity.links(
                np.minimum(max_overlap[query_id], max_overlap[candidates]),
                size,
                sets.sizes[candidates],
            )
            candidates = candidates[
                can_match & (labels[candidates] != labels[query_id])
            ]
            if not len(candidates):
                continue
            query_shingles = sets.members[
                sets.offsets[query_id] : sets.offsets[query_id + 1]
            ]
            in_query[query_shingles] = True
            overlap = np.add.reduceat(
                in_query[sets.members_of(candidates)],
                lengths_to_offsets(sets.sizes[candidates])[:-1],
                dtype=int,
            )
            in_query[query_shingles] = False
            matched_labels = labels[
                np.append(
                    candidates[similarity.links(overlap, size, sets.sizes[candidates])],
                    query_id,
                )
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
