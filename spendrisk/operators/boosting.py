"""Supervised risk models: MLlib's gradient-boosted trees on client features."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import SEED
from spendrisk.functions.sql_text import array
from spendrisk.session import materialize

# Use shallow trees with large leaves, because labels are noisy and there are few features.
GBT_PARAMS = {
    "maxIter": 16,
    "maxDepth": 2,
    "stepSize": 0.25,
    "minWeightFractionPerNode": 0.03,
}

_ROWS_PER_TASK = 10_000
_MAX_TASKS = 4096
# Sentinel for null features. Only `geo_cluster` can be null, and its ids start at 0.
_MISSING_VALUE = -1


def fit_classifier(
    labelled_df: DataFrame, inputs: Sequence[str], seed: int = SEED
) -> GBTClassificationModel | None:
    """Fit a classifier on the rows whose `label` is 0 or 1. Return None if a class is missing."""
    examples_df = labelled_df.filter("label IS NOT NULL").select(
        "client_id", "label", *inputs
    )
    n_examples, n_positive = examples_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_positive in (0, n_examples):
        return None
    # MLlib samples split candidates per partition, so fix the partitioning for reproducibility.
    n_partitions = min(_MAX_TASKS, math.ceil(n_examples / _ROWS_PER_TASK))
    train_df = examples_df.repartition(n_partitions, "client_id")
    train_df = materialize(train_df.sortWithinPartitions("client_id"))
    return GBTClassifier(seed=seed, **GBT_PARAMS).fit(
        _with_feature_vector(train_df, inputs)
    )


def with_probability(
    clients: DataFrame, model: GBTClassificationModel | None, inputs: Sequence[str]
) -> DataFrame:
    """Add the predicted `probability` of the positive class, or null if `model` is None."""
    if model is None:
        return clients.selectExpr("*", "double(NULL) AS probability")
    predictions_df = model.transform(_with_feature_vector(clients, inputs))
    positive_probability = vector_to_array("probability")[1]
    return predictions_df.select(
        *clients.columns, positive_probability.alias("probability")
    )


def _with_feature_vector(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    features_sql = array(
        f"coalesce(double({name}), {_MISSING_VALUE})" for name in inputs
    )
    return df.withColumn("features", array_to_vector(F.expr(features_sql)))
