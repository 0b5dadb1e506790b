import random
from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.corpus import make_docs_df
from tillstream.llm.prefix_sums import PrefixSums
from tillstream.llm.tables import sample_by_hash


def test_prefix_sums_are_exact_and_partitions_balanced_with_skewed_keys(
    spark, fixed_partitions
):
    rng = random.Random(0)
    rows = sorted(
        (rng.choice((-1, 1)) * int(2 ** rng.uniform(3, 62)), "x" * rng.randrange(9))
        for _ in range(4000)
    )
    docs = make_docs_df(spark, rng.sample(rows, len(rows)))
    numbered_df = PrefixSums.of(docs, F.col("doc_id"), F.length("text")).number(docs)
    actual = sorted(
        numbered_df.select(
            "rows_before", "size_before", "row.*", F.spark_partition_id()
        ).collect()
    )
    expected_offsets = accumulate((len(text) for _, text in rows[:-1]), initial=0)
    assert [row[:4] for row in actual] == [
        (n, offset, *rows[n]) for n, offset in enumerate(expected_offsets)
    ]
    assert (
        max(sum(row[4] == partition_id for row in actual) for partition_id in range(8))
        < len(rows) / 4
    )


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        sample_by_hash(spark.range(5000, numPartitions=n), "id", 100).collect()
        for n in (1, 7)
    )
    assert len(single_partition) == 100 and single_partition == multi_partition
    assert sample_by_hash(spark.range(100), "id", 100).count() == 100
