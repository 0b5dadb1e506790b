"""Impute missing categories from the product text and the order amount."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import finite_or_null
from tillstream.operators.frames import materialize_with_metrics
from tillstream.operators.joins import join_dimension

_NUM_HASH_FEATURES = 2**15
_AMOUNT_BINS_PER_DOUBLING = 2
_SMOOTHING = 0.01


def impute_categories(bronze: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the orders that have a null category, with a `predicted_category` and its `confidence`.

    A multinomial naive Bayes model is trained on orders whose category is in `categories`. These are first
    aggregated into weighted distinct examples, so training cost scales with catalog size, not order volume.
    """
    orders = bronze.withColumn("band", _amount_bin())
    valid_categories = categories.select("category")
    train_df = orders.groupBy("category", "product", "band").agg(
        F.count("*").alias("weight")
    )
    train_df, metrics = materialize_with_metrics(
        join_dimension(train_df, valid_categories, "category"), count=F.count("*")
    )
    unlabelled_df = orders.filter(F.col("category").isNull()).select(
        "order_id", "product", "amount", "band"
    )
    if metrics["count"]:
        predictions = _fit_and_predict(train_df, unlabelled_df)
    else:
        fallback_category = valid_categories.agg(F.min("category")).scalar()
        predictions = unlabelled_df.withColumns(
            {"predicted_category": fallback_category, "confidence": F.lit(0.0)}
        )
    return predictions.select(
        "order_id", "product", "amount", "predicted_category", "confidence"
    )


def compare_with_catalog(imputed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each prediction to its catalog category, which is not used in training."""
    joined = join_dimension(
        imputed,
        catalog.withColumnRenamed("category", "catalog_category"),
        "product",
        "left",
    )
    return joined.select(
        "order_id",
        "product",
        "amount",
        "catalog_category",
        "predicted_category",
        "confidence",
    )


def _fit_and_predict(train_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    label_indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="weight", smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    model = Pipeline(stages=stages).fit(
        label_indexer.transform(train_df).withColumn("terms", _feature_terms())
    )
    predictions = model.transform(unlabelled_df.withColumn("terms", _feature_terms()))
    return predictions.withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability")))
    )


def _amount_bin() -> Column:
    """Return the amount's log-scale bin, or null unless the amount is finite and positive."""
    return F.floor(F.log2(finite_or_null("amount")) * _AMOUNT_BINS_PER_DOUBLING)


def _feature_terms() -> Column:
    """Build an array of the product's words, its full text and the amount bin, omitting nulls."""
    text = F.lower(F.trim(F.coalesce("product", F.lit(""))))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}{2,}"), 0)
    prefixed_terms = F.array(
        F.concat(F.lit("text:"), text),
        F.concat(F.lit("band:"), F.col("band").cast("string")),
    )
    return F.concat(words, F.array_compact(prefixed_terms))
