"""Tests for large-cluster behavior: task retries do not affect results, and plans avoid unnecessary shuffles."""

import pytest
from pyspark import TaskContext

from tests.comparison import assert_same_rows
from tests.llm.corpus import make_docs_df, generate_text
from tillstream.llm import plans
from tillstream.llm.near_duplicates import find_near_duplicates
from tillstream.llm.packing import chunk_documents, pack_chunks
from tillstream.llm.sharding import assign_shards
from tillstream.llm.token_files import read_tokens, write_tokens
from tillstream.sources.workspace import new_workspace


def pack_docs(docs):
    return pack_chunks(chunk_documents(docs, end_id=1, capacity=128), capacity=128)


def shard_docs(docs):
    return assign_shards(docs, 4)


def round_trip_tokens(docs):
    path = new_workspace(docs.sparkSession, "tokens").location
    write_tokens(docs, path, end_id=0, block_ids=500)
    return read_tokens(docs.sparkSession, path)


@pytest.mark.parametrize(
    "job", [pack_docs, shard_docs, round_trip_tokens, find_near_duplicates]
)
def test_results_are_unchanged_by_task_retries_and_row_order(spark, job):
    def fail_then_reverse_on_retry(batches):
        for batch in batches:
            if not TaskContext.get().attemptNumber():
                yield batch[: len(batch) // 2]
                raise OSError("lost for the test")
            yield batch[::-1]

    docs = make_docs_df(
        spark,
        [(i, generate_text(60 + i % 3, i % 40)) for i in range(150)],
        partitions=2,
    )
    assert_same_rows(
        job(docs.mapInArrow(fail_then_reverse_on_retry, docs.schema)), job(docs)
    )


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (plans.quality_scores, 0),
        (plans.benchmark_overlap, 0),
        (plans.balanced_shards, 1),
    ],
)
def test_plan_scans_once_and_avoids_unnecessary_shuffles(
    spark, corpus_dir, capsys, plan, shuffles
):
    plan(spark, corpus_dir).explain()
    physical_plan = capsys.readouterr().out
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (
        1,
        shuffles,
    )
    assert (
        physical_plan.count("ArrowEvalPython") <= 1
        and "struct<doc_id:bigint,text:string>" in physical_plan
    )
