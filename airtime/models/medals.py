"""Predict the medal flag from the words in an asset's other metadata fields."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import timestamp
from airtime.functions.labels import MEDAL, NON_MEDAL, normalize_medal
from airtime.functions.names import fold
from airtime.scratch import materialize

# Number of hashed features. Each asset keeps one word per feature, which bounds the row size.
WORD_FEATURES = 2**16


def predict_medal_probabilities(
    assets: DataFrame, metadata: DataFrame, train_until: datetime
) -> DataFrame:
    """Predict the probability of a medal ceremony for unlabelled and held-out assets.

    Trains a logistic regression on the labelled assets last changed before ``train_until``.
    ``metadata`` holds the assets' field names and values; the medal field is never a feature.
    """
    medal_flag = fold(normalize_medal(F.col("medal_ceremony")))
    label = F.when(medal_flag == MEDAL.lower(), 1).when(
        medal_flag == NON_MEDAL.lower(), 0
    )
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("last_changed_utc") >= timestamp(train_until), "test")
        .otherwise("train")
    )
    examples = (
        assets.select(
            "asset_id", "client_id", split.alias("role"), label.alias("label")
        )
        .join(_extract_word_ids(metadata), "asset_id", "left")
        .withColumn("words", F.coalesce("words", F.array()))
    )
    vectorizer = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_FEATURES
    )
    examples = vectorizer.transform(materialize(examples, "medal-examples"))
    train_df = examples.filter("role = 'train'")
    inference_df = examples.filter("role <> 'train'")

    num_train, num_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positive < num_train:
        estimator = LogisticRegression(regParam=0.02, tol=1e-4)
        probability = F.round(
            _predict_probability(estimator.fit(train_df), F.col("words")), 6
        )
    else:
        probability = F.lit((num_positive + 1) / (num_train + 2))
    scored = inference_df.withColumn("medal_probability", probability)
    return scored.select("asset_id", "client_id", "role", "label", "medal_probability")


def _predict_probability(model: LogisticRegressionModel, word_ids: Column) -> Column:
    """Compute the predicted probability for ``word_ids`` directly from the model coefficients.

    ``model.transform`` also sends the training summary to the tasks. It references the session,
    which can't be serialized once any job has used an ``Observation``.
    """
    weights_json = json.dumps(model.coefficients.toArray().tolist())
    weights = F.from_json(F.lit(weights_json), "array<double>")
    feature_indices = F.sort_array(F.transform(word_ids, _feature_index))
    margin = F.aggregate(
        feature_indices, F.lit(0.0), lambda acc, i: acc + F.get(weights, i)
    )
    return 1 / (1 + F.exp(-(margin + model.intercept)))


def _feature_index(word: Column) -> Column:
    """Return the feature index that HashingTF assigns to a 64-bit word ID."""
    return F.pmod(F.hash(word), WORD_FEATURES)


def _extract_word_ids(metadata: DataFrame) -> DataFrame:
    """Tokenize each asset's metadata into distinct word IDs, hashed from field name and word."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("input_value"), F.lit(r"\p{L}+"), 0)
    )
    return (
        metadata.filter(~F.col("field_name").eqNullSafe("medal_ceremony"))
        .select("asset_id", "field_name", F.explode(words).alias("word"))
        .withColumn("word", F.xxhash64("field_name", "word"))
        .groupBy("asset_id", _feature_index(F.col("word")))
        .agg(F.min("word").alias("word"))
        .groupBy("asset_id")
        .agg(F.collect_list("word").alias("words"))
    )
