"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Hashes are counted first, and texts are compared only for duplicate hashes. The comparison is an
aggregation, so each task emits one text per group regardless of how many duplicates it holds.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tables import select_id_and_text, row_as_struct, text_or_empty
from tillstream.operators.frames import materialize
from tillstream.operators.joins import join_dimension

HashFunction = Callable[[Column], Column]

# Matches any whitespace run except a single space, which is already normalized.
_WHITE_SPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
_DEDUP_KEYS = ["hash", "content"]


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame, hash_fn: HashFunction = md5_bytes
) -> DataFrame:
    """Return (`doc_id`, `keep_id`, `group_size`, `kept`, `content`) for every row.

    `content` is the text with each whitespace run collapsed to one space. Rows with equal content form
    a duplicate group, and `keep_id` is its smallest ID. Null and empty texts are equal. Identical rows
    are counted separately and get the same result. A row with a null ID is kept only if all IDs in its
    group are null. Other columns are ignored. Collisions in `hash_fn` do not affect the result.
    """
    unique_df, candidates_df = _split_by_hash(select_id_and_text(docs), hash_fn)
    groups_df = candidates_df.groupBy(_DEDUP_KEYS).agg(
        F.min("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    joined_df = join_dimension(
        candidates_df.select("row.doc_id", *_DEDUP_KEYS), groups_df, _DEDUP_KEYS
    )
    singletons_df = unique_df.select("row.doc_id", *_DEDUP_KEYS).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return joined_df.unionByName(singletons_df).select(
        "doc_id", "keep_id", "group_size", is_kept, "content"
    )


def drop_exact_duplicates(
    docs: DataFrame, hash_fn: HashFunction = md5_bytes
) -> DataFrame:
    """Keep exactly one unchanged row per `find_exact_duplicates` group, choosing the smallest ID."""
    unique_df, candidates_df = _split_by_hash(docs, hash_fn)
    sort_key = F.struct(F.isnull("row.doc_id"), "row.doc_id")
    deduplicated_df = candidates_df.groupBy(_DEDUP_KEYS).agg(
        F.min_by("row", sort_key).alias("row")
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def _split_by_hash(
    docs: DataFrame, hash_fn: HashFunction
) -> tuple[DataFrame, DataFrame]:
    """Split documents into rows with a unique hash and duplicate candidates, both as (`row`, `content`, `hash`)."""
    content = F.regexp_replace(text_or_empty(), _WHITE_SPACE_RUN, " ")
    hashed_df = docs.select(row_as_struct(docs), hash_fn(content).alias("hash"))
    duplicate_hashes_df = (
        hashed_df.groupBy("hash")
        .agg((F.count("*") > 1).alias("repeats"))
        .filter("repeats")
    )
    flagged_df = materialize(
        join_dimension(hashed_df, duplicate_hashes_df, "hash", "left")
    )
    flagged_df = flagged_df.withColumn("text", F.col("row.text")).select(
        "row", content.alias("content"), "hash", "repeats"
    )
    return flagged_df.filter(F.isnull("repeats")).drop("repeats"), flagged_df.filter(
        "repeats"
    ).drop("repeats")
