"""Tests for the pipeline on a synthetic corpus with known documents for each filtering stage to drop."""

import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    generate_text,
    reference_token_ids,
    unpack_ids,
    with_conflicting_columns,
    words,
)
from tillstream.llm.tables import read_table, write_intermediate_table

CLEAN_DOCS = {i: generate_text(60 + 7 * i, i) for i in range(60)}
LOW_QUALITY_DOCS = {100 + i: "!!! ".join(words(80, 100 + i)).upper() for i in range(20)}
BENCHMARK_ITEM = generate_text(25, 500)

# The documents that each stage must drop.
EXPECTED_DROPS_BY_STAGE = {
    "quality": LOW_QUALITY_DOCS,
    "exact_dedup": {200: CLEAN_DOCS[3], 201: CLEAN_DOCS[4].replace(" ", "\n", 1)},
    "near_dedup": {
        300: CLEAN_DOCS[30] + " and more",
        301: CLEAN_DOCS[31].capitalize()[:-1],
    },
    "decontamination": {
        400: f"{generate_text(90, 400)} {BENCHMARK_ITEM} {generate_text(90, 401)}"
    },
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    texts = dict(CLEAN_DOCS)
    for expected_drops in EXPECTED_DROPS_BY_STAGE.values():
        texts |= expected_drops
    labelled_ids = [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2]
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": pa.nulls(len(texts), pa.string()),
        },
        "labels": {
            "doc_id": labelled_ids,
            "quality": [int(doc_id in CLEAN_DOCS) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, planted_dir):
    docs = with_conflicting_columns(read_table(spark, planted_dir, "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = write_intermediate_table(stage(spark, docs, planted_dir), name)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(filtered_df.collect()) == sorted(
            row
            for row in docs.collect()
            if row.doc_id not in EXPECTED_DROPS_BY_STAGE[name]
        )
        docs = filtered_df


def test_main_writes_sequences_of_exactly_the_clean_documents(
    spark, planted_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        sys, "argv", ["corpus_pipeline.py", planted_dir, str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == CLEAN_DOCS.keys()
    assert {len(unpack_ids(row.ids)) for row in sequences} == {2048}
    packed_tokens = [
        token for row in sequences for token in unpack_ids(row.ids)[: sum(row.lengths)]
    ]
    assert sorted(packed_tokens) == sorted(
        token for text in CLEAN_DOCS.values() for token in reference_token_ids(text, 1)
    )


def test_failed_run_resumes_from_last_checkpoint(
    spark, planted_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        def run_stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, run_stage

    first_stage = make_stage("first", "doc_id < 10")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "isnull(assert_true(doc_id < 5, 'lost'))")],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_with_checkpoints(spark, planted_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id > 6")]
    )
    for _ in range(2):
        result_df = corpus_pipeline.run_with_checkpoints(
            spark, planted_dir, str(tmp_path)
        )
        assert sorted(row.doc_id for row in result_df.collect()) == [7, 8, 9]
    assert started_stages == ["first", "second", "second"]
