"""Packing tokenized documents into training sequences by minimum bin slack.

Documents are split only when necessary, into full-length chunks and one remainder. The packing is
planned on the histogram of chunk lengths, which has at most one entry per length regardless of
corpus size. Each chunk is then assigned a position from its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from tillstream.llm.prefix_sums import PrefixSums, bisect
from tillstream.llm.tables import select_id_and_utf8_text, write_intermediate_table
from tillstream.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_encoder
from tillstream.operators.frames import array_literal

SEQUENCE_LENGTH = 2048

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents into (`doc_id`, `start`, `length`, `doc_tokens`, `ids`) chunks of at most `capacity` tokens.

    `end_id` is appended to every document, so a null or empty text yields one single-token chunk.
    `ids` holds little-endian unsigned 32-bit integers. Rows with duplicate or null ids are chunked
    too. Invalid UTF-8 bytes are replaced with U+FFFD. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in get_encoder().encode(batches, end_id):
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            columns = [
                doc_ids.take(doc_indices),
                starts,
                lengths,
                token_counts[doc_indices],
                to_binary(token_ids, lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_id_and_utf8_text(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each `chunk_documents` row a `sequence_id` and an `offset` in that sequence, both contiguous from 0.

    Only `doc_id`, `start` and `length` are required; other columns are preserved and shuffled once.
    The result is independent of input partitioning, and duplicate chunks get distinct positions.
    """
    chunks = write_intermediate_table(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = dict(chunks.groupBy("length").count().collect())
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must hold 1 to {capacity} ids")

    # Rank chunks by length, breaking ties by hash so that a common length is spread over many tasks.
    sort_key = F.shiftleft(F.col("length").cast("long"), 32) + F.pmod(
        F.xxhash64("doc_id", "start"), F.lit(2**32)
    )
    ranked = PrefixSums.of(chunks, sort_key, F.lit(1)).number(
        chunks, F.col("doc_id"), F.col("start")
    )
    runs = _plan_to_runs(minimum_bin_slack(histogram, capacity))
    with_run = ranked.withColumn(
        "run", bisect(runs["first_rank"], F.col("rows_before")) - 1
    )
    run = {name: F.get(array_literal(values), "run") for name, values in runs.items()}
    rank_in_run = F.col("rows_before") - run["first_rank"]
    sequence_id = run["first_sequence"] + F.call_function(
        "div", rank_in_run, run["per_sequence"]
    )
    offset = run["first_offset"] + rank_in_run % run["per_sequence"] * F.col(
        "row.length"
    )
    return with_run.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return (`sequence_id`, `ids`, `doc_ids`, `lengths`), with chunks in offset order and `ids` padded to `capacity`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", padded_ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def minimum_bin_slack(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (one sequence's chunk counts by length, number of such sequences) until all chunks are packed.

    Each pattern starts with the longest remaining chunk and fills the rest as tightly as possible. It
    stays optimal until one of its lengths is exhausted, so all its repeats are emitted in one step.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter({longest: 1}) + solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths from `length_counts` with the largest sum not exceeding `capacity`.

    Bit s of `reachable` is set if some multiset sums to s. Each length's count is split into groups
    of 1, 2, 4 and so on (binary splitting). Backtracking selects a group only if the sum is
    unreachable without it, so lengths listed first are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _plan_to_runs(plan: Iterator[tuple[Counter, int]]) -> dict[str, list[int]]:
    """Convert the plan to runs of consecutively ranked chunks, with one run per length in each pattern."""
    runs, sequence_id = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            runs.append((length, sequence_id, offset, count, count * repeats))
            offset += length * count
        sequence_id += repeats
    _, sequence_ids, offsets, counts, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    columns = {
        "first_rank": lengths_to_offsets(run_sizes)[:-1],
        "first_sequence": sequence_ids,
        "first_offset": offsets,
        "per_sequence": counts,
    }
    return {name: values.tolist() for name, values in columns.items()}
