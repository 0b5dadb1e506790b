"""A quality classifier: interpretable rules over text statistics, trained on labelled documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tillstream.llm.tables import sample_by_hash, select_id_and_text, row_as_struct
from tillstream.llm.text_statistics import STATISTIC_NAMES, text_statistics

MAX_TRAINING_ROWS = 20_000
MIN_QUALITY_SCORE = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 0.05,
) -> RuleEnsemble:
    """Train a classifier from `labels` (`doc_id`, `quality`), where 1 is good and 0 is bad.

    At most `max_training_rows` labels are sampled by id hash, and only those documents' statistics
    are collected to the driver. Other label values and null ids are ignored, and duplicate rows
    count once. With no labels, every text scores 0.5. A higher `penalty` keeps fewer rules.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.isnotnull("doc_id")
    ).select("doc_id", "quality")
    labelled_df = select_id_and_text(docs).join(
        F.broadcast(sample_by_hash(valid_labels, "doc_id", max_training_rows)), "doc_id"
    )
    features_df = labelled_df.select(
        "doc_id", "quality", text_statistics("text").alias("statistics")
    )
    arrow_table = (
        features_df.select("doc_id", "quality", "statistics.*")
        .distinct()
        .limit(max_training_rows)
        .toArrow()
    )
    train_data = np.column_stack(
        [arrow_table[name].to_numpy() for name in ("quality", *STATISTIC_NAMES)]
    )
    train_data = train_data[np.lexsort(train_data.T)]
    return fit_rule_ensemble(
        STATISTIC_NAMES, train_data[:, 1:], train_data[:, 0], penalty
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace `score`, the probability from 0 to 1 that a row's text is high quality.

    The score depends only on the text; null text is treated as empty.
    """
    return _score_documents(docs.drop("score"), model).select("row.*", "score")


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return (
        _score_documents(docs, model)
        .filter(F.col("score") >= min_score)
        .select("row.*")
    )


def _score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    features_df = docs.select(
        row_as_struct(docs), text_statistics("text").alias("statistics")
    )
    return features_df.select(
        "row", model.probability(F.col("statistics")).alias("score")
    )
