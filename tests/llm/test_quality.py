import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, generate_text, read_rows
from tillstream.llm import plans
from tillstream.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tillstream.llm.rule_ensemble import fit_rule_ensemble
from tillstream.llm.text_statistics import STATISTIC_NAMES, text_statistics


def make_labels_df(spark, rows):
    ids = [doc_id for doc_id, _ in rows]
    values = [value for _, value in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "quality": pa.array(values, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def shouting_is_bad(spark):
    texts = [
        (n, generate_text(5 + n, n) if n % 4 else generate_text(5 + n, n).upper())
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (6, 1),
        (999, 0),
    ]
    return fit_quality_model(
        make_docs_df(spark, texts), make_labels_df(spark, labels), max_training_rows=120
    )


def test_text_statistics_match_known_values(spark):
    docs = make_docs_df(
        spark, [(1, "Go go GO!\nto 42.\nto 42."), (2, None), (3, "")], partitions=1
    )
    stats, null_stats, empty_stats = (
        row[0].asDict() for row in docs.select(text_statistics("text")).collect()
    )
    assert null_stats == empty_stats == dict.fromkeys(STATISTIC_NAMES, 0.0)
    expected = {
        "upper_case_share": 3 / 23,
        "symbol_share": 1 / 23,
        "digit_share": 4 / 23,
        "words": 7,
        "top_word_share": 2 / 7,
        "repeated_pair_share": 1 / 6,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)


def test_sparse_rule_ensemble_learns_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    feature_names = list("abcdef")
    features = rng.random((4000, 6))
    true_labels = ((features[:, 0] > 0.5) & (features[:, 1] < 0.4)) | (
        features[:, 2] > 0.9
    )
    model = fit_rule_ensemble(
        feature_names,
        features[:3000],
        (true_labels ^ (rng.random(4000) < 0.05))[:3000] * 1.0,
        penalty=0.2,
    )
    assert len(model.weights) < 40 and "a > 0." in str(model)
    holdout_df = spark.createDataFrame(
        pa.table(dict(zip(feature_names, features[3000:].T, strict=True)))
    )
    scores = (
        holdout_df.select(model.probability(F.struct(*feature_names)))
        .toArrow()[0]
        .to_numpy()
    )
    assert ((scores >= 0.5) == true_labels[3000:]).mean() > 0.98


def test_edge_case_rows_are_scored_on_text_only(odd_docs, shouting_is_bad):
    scored = score_quality(odd_docs, shouting_is_bad).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    filtered_df = drop_low_quality(odd_docs, shouting_is_bad)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in scored if row.score >= 0.5],
    )


def test_model_generalizes_to_unseen_texts(spark, shouting_is_bad):
    docs = make_docs_df(
        spark, [(1, generate_text(80, 1000)), (2, generate_text(80, 1000).upper())]
    )
    assert [
        row.doc_id for row in drop_low_quality(docs, shouting_is_bad).collect()
    ] == [1]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(4, 1), (5, 1), (8, 1)], 0.8)])
def test_all_documents_pass_without_negative_labels(
    spark, odd_docs, no_docs, labels, score
):
    model = fit_quality_model(odd_docs, make_labels_df(spark, labels))
    assert [
        row.score for row in score_quality(odd_docs, model).collect()
    ] == pytest.approx([score] * len(EDGE_CASE_ROWS))
    assert (
        score_quality(
            no_docs, fit_quality_model(no_docs, make_labels_df(spark, labels))
        ).collect()
        == []
    )


def test_plan_is_accurate_on_held_out_documents(spark, corpus_dir):
    true_labels = dict(read_rows(corpus_dir, "labels", "doc_id", "quality"))
    rows = plans.quality_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9
