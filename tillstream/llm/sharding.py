"""Split documents into contiguous, size-balanced shards using a global prefix sum of their sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.prefix_sums import PrefixSums, bisect
from tillstream.llm.tables import text_or_empty
from tillstream.operators.frames import array_literal

_SHARD_COLUMNS = ("size", "shard", "slot")


def stored_size_bytes() -> Column:
    """Return the text's UTF-8 byte length plus one for its separator, so empty documents count too."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add each document's `size`, `shard` and `slot` (its consecutive, zero-based index in the shard).

    Documents are ordered by `doc_id` and their total bytes split into `num_shards` equal ranges.
    Each document goes to the range containing its midpoint, so every shard is a contiguous id range
    and deviates from its target size by at most the size of the largest document. A document larger
    than the target size can leave a shard empty.

    Every row, including duplicates, gets its own slot; null ids sort first. Rows with the same id are
    ordered by the CRC-32 of their text to distribute them across tasks. Existing columns are kept
    unless they share a name with the three added ones. The texts are shuffled once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    prefix_sums = PrefixSums.of(
        docs, F.col("doc_id"), stored_size_bytes(), F.crc32(text_or_empty())
    )
    # Measured in half bytes so that document midpoints are integers.
    boundaries = [
        -(-2 * prefix_sums.total_size * shard // num_shards)
        for shard in range(1, num_shards)
    ]

    def compute_assignments(*tiebreakers: Column) -> DataFrame:
        offsets_df = prefix_sums.number(
            docs.drop(*_SHARD_COLUMNS).withColumn("size", stored_size_bytes()),
            *tiebreakers
        )
        return offsets_df.withColumn(
            "shard", bisect(boundaries, 2 * F.col("size_before") + F.col("row.size"))
        )

    # This pass shuffles only ids, checksums and sizes.
    shard_starts = dict(
        compute_assignments().groupBy("shard").agg(F.min("rows_before")).collect()
    )
    first_row = F.get(
        array_literal([shard_starts.get(shard, 0) for shard in range(num_shards)]),
        "shard",
    )
    return compute_assignments(F.xxhash64("text")).select(
        "row.*", "shard", (F.col("rows_before") - first_row).alias("slot")
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write the documents to `shard=<n>` under a new `output_dir`. Large shards are written by multiple tasks."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)
