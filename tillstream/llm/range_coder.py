"""An adaptive context-mixing range coder for one block of token ids.

A block is split into equal-length lanes processed in lockstep, so numpy can vectorize across lanes.
Each lane has its own 64-bit range coder. All lanes share one model, which is reset for every block
and updated after every step, identically in the encoder and decoder.

Layout, little-endian: the header; each lane's number of code words (16 bits); the code words (32 bits).
"""

import math
import struct
import zlib

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets

# Magic bytes, number of ids, alphabet size, number of lanes, CRC-32 of the ids, CRC-32 of all other bytes.
_HEADER_FORMAT = "<4sIIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"TRC1"

_MAX_LANES = 2**16
_WEIGHT_BITS, _FREQUENCY_BITS = 8, 20
_TOTAL_BITS = np.uint64(_WEIGHT_BITS + _FREQUENCY_BITS)
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(2**32 - 1)

_CONTEXT_BITS = 18
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1


class CorruptBlock(ValueError):
    """Raised when a block is truncated, corrupted or in an unrecognized format."""


class _ContextPredictor:
    """Predicts the next id for each context by streaming majority vote, with the margin as confidence."""

    def __init__(self, num_contexts: int):
        self._entries = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._found = contexts, self._entries.take(contexts)
        self.guess, self.confidence = (
            self._found >> _CONFIDENCE_BITS,
            self._found & _MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray, correct: np.ndarray) -> None:
        updated = (
            self._found + (correct & (self.confidence < _MAX_CONFIDENCE)) - ~correct
        )
        should_replace = ~correct & (self.confidence <= 1)
        # When lanes share a context, numpy keeps the last lane's entry.
        self._entries[self._contexts] = updated + should_replace * (
            (ids << _CONFIDENCE_BITS | 1) - updated
        )


class _MixtureModel:
    """P(id) = w0 * order-0 frequency + w1 * [id == order-1 prediction] + w2 * [id == order-2 prediction].

    The weights are each predictor's observed hit rate at the current confidence levels. All
    arithmetic is integer, so encoded blocks are portable across machines.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._last = self._second_last = np.zeros(num_lanes, np.int64)
        self._orders = _ContextPredictor(alphabet_size), _ContextPredictor(
            2**_CONTEXT_BITS
        )
        self._counts = np.zeros(alphabet_size, np.int64)
        # Per mixer context: how often neither predictor, only order 1, only order 2, or both were correct.
        self._outcomes = np.zeros((2 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        # Prior for unseen mixer contexts: weight the order-2 prediction by its confidence.
        self._outcomes[:, 2] = np.arange(len(self._outcomes)) >> 1 & _MAX_CONFIDENCE
        self._recent_ids = []
        self._recent_outcomes = []
        self._steps = 0
        self._next_refresh = 1
        self._refresh()

    def predict(self) -> None:
        order1, order2 = self._orders
        order1.look_up(self._last)
        order2.look_up(
            (self._second_last * 0x9E3779B1 + self._last) & (2**_CONTEXT_BITS - 1)
        )
        mixer_context = (
            order1.confidence << _CONFIDENCE_BITS | order2.confidence
        ) << 1 | (order1.guess == order2.guess)
        self._situation = mixer_context.astype(np.int64)
        weights = [table.take(self._situation) for table in self._weights]
        self._base_weight = 2**_WEIGHT_BITS - weights[0] - weights[1]
        self._spikes = [weight << _FREQUENCY_BITS for weight in weights]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's cumulative frequency interval."""
        index = ids.astype(np.int64)
        start = self._base_weight * self._begins.take(index)
        width = self._base_weight * self._widths.take(index)
        for predictor, mass in zip(self._orders, self._spikes, strict=True):
            start += mass * (predictor.guess < ids)
            width += mass * (predictor.guess == ids)
        return start.astype(np.uint64), width.astype(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `targets`: subtract the point masses, then read the order-0 table."""
        if self._id_at is None:
            ids = np.arange(
                len(self._widths), dtype=np.min_scalar_type(len(self._widths))
            )
            self._id_at = np.repeat(ids, self._widths)
        (order1, order2), (order1_mass, order2_mass) = self._orders, self._spikes
        order1_start = self._base_weight * self._begins.take(
            order1.guess
        ) + order2_mass * (order2.guess < order1.guess)
        order2_start = self._base_weight * self._begins.take(
            order2.guess
        ) + order1_mass * (order1.guess <= order2.guess)
        residual = targets
        for start, mass in ((order1_start, order1_mass), (order2_start, order2_mass)):
            residual = residual - np.minimum(np.maximum(targets - start, 0), mass)
        return self._id_at.take(residual // self._base_weight, mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        outcome = self._situation << 2
        for bit, predictor in enumerate(self._orders):
            correct = predictor.guess == ids
            predictor.learn(ids, correct)
            outcome |= correct << bit
        self._second_last, self._last = self._last, ids.astype(np.int64)
        self._recent_ids.append(self._last)
        self._recent_outcomes.append(outcome)
        self._steps += 1
        if self._steps == self._next_refresh:
            self._next_refresh += self._steps // 2 + 1
            self._refresh()

    def _refresh(self) -> None:
        """Rebuild the frequencies and weights. Called at increasing intervals as they converge."""
        for counts, recent in (
            (self._counts, self._recent_ids),
            (self._outcomes.reshape(-1), self._recent_outcomes),
        ):
            if recent:
                counts += np.bincount(np.concatenate(recent), minlength=len(counts))
                recent.clear()
        smoothed = 64 * self._counts + 1
        widths = 1 + smoothed * (2**_FREQUENCY_BITS - len(smoothed)) // smoothed.sum()
        self._widths, self._begins, self._id_at = (
            widths.astype(np.int32),
            lengths_to_offsets(widths).astype(np.int32),
            None,
        )
        _, order1_only, order2_only, both = self._outcomes.T
        totals = self._outcomes.sum(axis=1) + 1
        self._weights = [
            ((hits << _WEIGHT_BITS) // totals).astype(np.int32)
            for hits in (order1_only, order2_only + both)
        ]


def encode_block(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Encode fewer than 2**31 `ids`, all below `alphabet_size`, as a self-contained block."""
    if not 0 < alphabet_size <= 2 ** (_FREQUENCY_BITS - 1) or (
        len(ids) and not 0 <= ids.min() <= ids.max() < alphabet_size
    ):
        raise ValueError(
            f"ids must lie in an alphabet of at most {2 ** (_FREQUENCY_BITS - 1)}"
        )
    num_lanes = min(_MAX_LANES, 4 * math.isqrt(len(ids)) + 1, len(ids) // 128 + 1)
    padded = np.zeros((num_lanes, -(-len(ids) // num_lanes)), np.int32)
    padded.reshape(-1)[: len(ids)] = ids

    model = _MixtureModel(alphabet_size, num_lanes)
    word_lanes = []
    words = []
    low, size, carry = (
        np.zeros(num_lanes, np.uint64),
        np.full(num_lanes, 2**64 - 1, np.uint64),
        np.zeros(num_lanes, bool),
    )

    def shift_out(lane_ids: np.ndarray) -> None:
        word_lanes.append(lane_ids.astype(np.uint16))
        words.append(
            (low[lane_ids] >> _WORD_BITS)
            + (carry[lane_ids].astype(np.uint64) << _WORD_BITS)
        )
        low[lane_ids] <<= _WORD_BITS
        size[lane_ids] <<= _WORD_BITS
        carry[lane_ids] = False

    for step_ids in np.ascontiguousarray(padded.T):
        model.predict()
        start, width = model.interval(step_ids)
        scale = size >> _TOTAL_BITS
        start *= scale
        low += start
        carry |= low < start
        np.multiply(scale, width, out=size)
        shift_out(np.flatnonzero(size <= _WORD_MASK))
        model.learn(step_ids)
    # Each final interval contains a value whose low word is 0, so that word need not be stored.
    low += _WORD_MASK
    carry |= low < _WORD_MASK
    shift_out(np.arange(num_lanes))

    lane_of_word = np.concatenate(word_lanes)
    code = _propagate_carries(
        np.concatenate(words)[np.argsort(lane_of_word, kind="stable")]
    )
    body = (
        np.bincount(lane_of_word).astype("<u2").tobytes() + code.astype("<u4").tobytes()
    )
    fields = _MAGIC, len(ids), alphabet_size, num_lanes, zlib.crc32(ids.astype("<u4"))
    return struct.pack(_HEADER_FORMAT, *fields, _checksum(fields, body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block written by `encode_block`. Raises `CorruptBlock` if either checksum fails."""
    if len(block) < _HEADER_BYTES:
        raise CorruptBlock("the block is shorter than its header")
    (*fields, checksum), body = (
        struct.unpack_from(_HEADER_FORMAT, block),
        block[_HEADER_BYTES:],
    )
    magic, num_ids, alphabet_size, num_lanes, ids_checksum = fields
    if magic != _MAGIC or checksum != _checksum(fields, body):
        raise CorruptBlock("the block's bytes don't match their checksum")

    lane_offsets = lengths_to_offsets(
        np.frombuffer(body, "<u2", num_lanes).astype(np.int64)
    )
    code = np.insert(
        np.frombuffer(body, "<u4", offset=2 * num_lanes), lane_offsets[1:], 0
    ).astype(np.uint64)
    position = lane_offsets[:-1] + np.arange(num_lanes) + 2
    value = code[position - 2] << _WORD_BITS | code[position - 1]
    size = np.full(num_lanes, 2**64 - 1, np.uint64)
    model = _MixtureModel(alphabet_size, num_lanes)
    decoded = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_ids in decoded:
        model.predict()
        scale = size >> _TOTAL_BITS
        step_ids[:] = model.find((value // scale).astype(np.int32))
        start, width = model.interval(step_ids)
        value -= scale * start
        size = scale * width
        lane_ids = np.flatnonzero(size <= _WORD_MASK)
        value[lane_ids] = value[lane_ids] << _WORD_BITS | code.take(
            position[lane_ids], mode="clip"
        )
        size[lane_ids] <<= _WORD_BITS
        position[lane_ids] += 1
        model.learn(step_ids)

    ids = decoded.T.reshape(-1)[:num_ids].astype("<u4")
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlock("the decoded ids don't match their checksum")
    return ids


def _propagate_carries(words: np.ndarray) -> np.ndarray:
    """Add each word's carry (its 33rd bit) to the previous word. A lane's first word never has a carry."""
    while len(overflowing := np.flatnonzero(words > _WORD_MASK)):
        words[overflowing] -= _WORD_MASK + np.uint64(1)
        words[overflowing - 1] += np.uint64(1)
    return words


def _checksum(fields, body: bytes) -> int:
    return zlib.crc32(body, zlib.crc32(struct.pack(_HEADER_FORMAT, *fields, 0)))
