import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_rows,
    reference_token_ids,
    unpack_ids,
)
from tillstream.llm import plans
from tillstream.llm.packing import (
    assemble_sequences,
    chunk_documents,
    solve_subset_sum,
    minimum_bin_slack,
    pack_chunks,
)


def total_length(length_counts) -> int:
    return sum(length * count for length, count in length_counts.items())


def sequence_lengths(chunks) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    totals = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        totals.append(sum(lengths))
    return totals


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = reference_token_ids(text, 1)
        yield from (
            (doc_id, start, len(ids), ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )


@pytest.mark.parametrize("seed", range(20))
def test_subset_sum_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    available = {length: rng.randint(0, 5) for length in rng.sample(range(3, 40), 4)}
    capacity = rng.randint(0, 90)
    combinations = product(*(range(count + 1) for count in available.values()))
    sums = {
        total_length(dict(zip(available, counts, strict=True)))
        for counts in combinations
    }
    subset = solve_subset_sum(available, capacity)
    assert total_length(subset) == max(total for total in sums if total <= capacity)
    assert subset <= Counter(available)


def test_packing_plan_uses_each_chunk_once_and_stays_small_for_billions_of_chunks():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(1, 10**9) // length + 1 for length in range(1, 513)
    }
    plan = list(minimum_bin_slack(histogram, 512))
    used_counts = Counter()
    for pattern, repeats in plan:
        assert total_length(pattern) <= 512
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == histogram and len(plan) < 2000
    assert 512 * sum(repeats for _, repeats in plan) < 1.001 * total_length(histogram)


def test_minimum_bin_slack_finds_optimal_packing_missed_by_first_fit():
    assert list(minimum_bin_slack({4: 100, 3: 200}, 10)) == [({4: 1, 3: 2}, 100)]


def test_edge_case_rows_round_trip_through_sequences(odd_docs, fixed_partitions):
    packed_df = pack_chunks(
        chunk_documents(odd_docs, end_id=1, capacity=64), capacity=64
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=50_256, capacity=64).collect()
    }
    assert max(sequence_lengths(chunks)) == 64
    actual = [
        (
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            ids[chunk.offset : chunk.offset + chunk.length],
        )
        for chunk in chunks
        for ids in [unpack_ids(sequences[chunk.sequence_id].ids)]
    ]
    assert_same_rows(actual, expected_pieces(EDGE_CASE_ROWS, 64))
    for row in sequences.values():
        assert unpack_ids(row.ids)[sum(row.lengths) :] == [50_256] * (
            64 - sum(row.lengths)
        )


def test_packing_of_equal_length_chunks_is_independent_of_partitioning(spark):
    rows = [
        (i, "all the same" if i % 3 else generate_text(i % 30, i)) for i in range(900)
    ]
    single_partition, multi_partition = (
        pack_chunks(
            chunk_documents(make_docs_df(spark, rows, n), 1, 100), 100
        ).collect()
        for n in (1, 5)
    )
    assert sorted(single_partition) == sorted(multi_partition)
    assert sorted(sequence_lengths(single_partition))[1] >= 97


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 4 ids"):
        pack_chunks(
            chunk_documents(make_docs_df(spark, [(1, generate_text(20, 0))]), end_id=1),
            capacity=4,
        )


def test_empty_input_returns_no_sequences(no_docs):
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(no_docs, end_id=1)), pad_id=0
        ).collect()
        == []
    )


def test_plan_packs_all_tokens_with_little_padding(spark, corpus_dir):
    chunks = plans.packed_sequences(spark, corpus_dir).collect()
    expected = expected_pieces(
        read_rows(corpus_dir, "documents", "doc_id", "text"), 2048
    )
    digests = [
        (i, start, len(ids), zlib.crc32(np.array(ids, "<u4")), total)
        for i, start, total, ids in expected
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], digests)
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)
