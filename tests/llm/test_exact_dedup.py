import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df
from tillstream.llm import plans
from tillstream.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)


def expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    for content, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, content) for doc_id in ids
        )


def colliding_hash(content):
    return F.length(content) % 2


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
def test_groups_match_brute_force_despite_hash_collisions(
    odd_docs, content_hash, either_join
):
    assert_same_rows(
        find_exact_duplicates(odd_docs, content_hash),
        expected_duplicates(EDGE_CASE_ROWS),
    )


def test_surrounding_whitespace_is_collapsed_but_not_trimmed(spark):
    rows = [(1, "a"), (2, " a"), (3, "\r\n a"), (4, "a "), (None, "a")]
    assert_same_rows(
        find_exact_duplicates(make_docs_df(spark, rows)), expected_duplicates(rows)
    )
    assert_same_rows(
        drop_exact_duplicates(make_docs_df(spark, rows)),
        [(1, "a"), (2, " a"), (4, "a ")],
    )


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {row for row in EDGE_CASE_ROWS if row[0] not in (2, 6)},
    )


def test_skewed_duplicate_group_is_spread_across_tasks(
    spark, without_broadcasts, fixed_partitions
):
    rows = [(i, "the same" if i % 2 else f"text {i}") for i in range(4000)]
    duplicates_df = find_exact_duplicates(make_docs_df(spark, rows, partitions=1))
    assert_same_rows(duplicates_df, expected_duplicates(rows))
    task_counts_df = (
        duplicates_df.withColumn("task", F.spark_partition_id())
        .filter("group_size > 1")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) < 900


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )


def test_plan_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(plans.EXACT_DUPLICATES_SQL)
    result_df = plans.exact_copies(spark, corpus_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
