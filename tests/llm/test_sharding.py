import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    SKEWED_ID_ROWS,
    EDGE_CASE_ROWS,
    make_docs_df,
    sort_by_id,
    generate_text,
    read_rows,
)
from tillstream.llm import plans
from tillstream.llm.sharding import assign_shards, write_shards


def expected_shards(rows, num_shards):
    doc_sizes = [
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in sort_by_id(rows)
    ]
    total_size = sum(size for _, size in doc_sizes)
    offset = 0
    next_slot = Counter()
    for doc_id, size in doc_sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield doc_id, size, shard, next_slot[shard]
        next_slot[shard] += 1
        offset += size


@pytest.mark.parametrize("shards", [1, 16])
def test_edge_case_shard_assignment_matches_sequential_prefix_sum(odd_docs, shards):
    sharded_df = assign_shards(odd_docs, shards)
    assert_same_rows(
        sharded_df.select("doc_id", "size", "shard", "slot"),
        expected_shards(EDGE_CASE_ROWS, shards),
    )
    assert_same_rows(
        sharded_df.select("doc_id", "text", "row"),
        [(*row, "extra") for row in EDGE_CASE_ROWS],
    )


def test_duplicate_and_null_ids_do_not_skew_partitions(spark, fixed_partitions):
    sharded_df = assign_shards(make_docs_df(spark, SKEWED_ID_ROWS), 16)
    actual = sharded_df.select(
        "doc_id", "size", "shard", "slot", F.spark_partition_id().alias("task")
    ).collect()
    assert_same_rows([row[:4] for row in actual], expected_shards(SKEWED_ID_ROWS, 16))
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


def test_plan_balances_shard_sizes_to_within_one_document(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    result_df = plans.balanced_shards(spark, corpus_dir)
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in rows}
    assignments = list(expected_shards(rows, 16))
    assert_same_rows(
        result_df,
        [
            (i, size, checksums[i], "bytes", shard, slot, None)
            for i, size, shard, slot in assignments
        ],
    )
    totals = [
        sum(size for _, size, shard, _ in assignments if shard == shard_id)
        for shard_id in range(16)
    ]
    assert max(abs(total - sum(totals) / 16) for total in totals) <= max(
        size for _, size, _, _ in assignments
    )


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(i * i, generate_text(i % 40, i)) for i in range(300)]
    write_shards(make_docs_df(spark, rows), str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert [
        tuple(row)
        for row in written_df.orderBy("shard", "slot")
        .select("doc_id", "text")
        .collect()
    ] == rows
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, 16).collect() == []


def test_rejects_zero_shards(no_docs):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(no_docs, 0)
