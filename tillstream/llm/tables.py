"""Helpers for reading corpus tables and persisting intermediate results so they survive executor loss."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import quoted_col
from tillstream.sources.datasets import location
from tillstream.sources.files import Folder
from tillstream.sources.workspace import new_workspace

_BYTES_PER_TASK = 1 << 20

# Writers buffer a whole row group in memory, and a single row here can be several megabytes.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning if it is a single file with too few row groups to use all cores."""
    df = spark.read.parquet(location(data_dir, name))
    file = Folder(spark, location(data_dir, name))
    if not file.is_file():
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, file.total_bytes() // _BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 2 * file.row_groups()
        else df
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid name collisions with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_id_and_utf8_text(docs: DataFrame) -> DataFrame:
    """Like `select_id_and_text`, but replace invalid bytes with U+FFFD for libraries that require valid UTF-8."""
    return select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct so they pass through an operator without name collisions."""
    return F.struct(*map(quoted_col, df.columns)).alias("row")


def assign_fold(num_folds: int) -> Column:
    """Return a deterministic fold: the CRC-32 of `doc_id` as a string, modulo `num_folds`. Null ids get fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(0))


def write_intermediate_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as compressed Parquet in the shared workspace, so readers can prune columns."""
    path = new_workspace(df.sparkSession, label).location
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_or_compute_table(
    spark: SparkSession, path: str, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table stored in `path` under `label`, calling `compute` only if no run has completed it.

    Each attempt writes to a new directory and then a commit marker, so partial output is never read.
    """
    work_dir = Folder(spark, path)
    if not work_dir.exists(f"finished/{label}"):
        attempt = f"{label}-{uuid4().hex}"
        _write(compute(), work_dir / attempt)
        work_dir.write_once(f"finished/{label}", attempt)
    return spark.read.parquet(work_dir / work_dir.read_note(f"finished/{label}"))


def _write(df: DataFrame, path: str) -> None:
    df.write.options(compression="zstd", **PARQUET_OPTIONS).parquet(path)


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows with the smallest `key` hashes, or all rows if there are at most `limit`."""
    normalized_hash = F.pmod(F.xxhash64(key), F.lit(2**40)) / 2**40
    # Without this prefilter, every partition would send `limit` rows to the final top-k task.
    candidates_df = df.filter(normalized_hash < (2 * limit + 50) / max(df.count(), 1))
    return candidates_df.orderBy(normalized_hash, key).limit(limit)
