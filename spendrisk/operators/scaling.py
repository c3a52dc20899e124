"""Standardize features using the mean and population standard deviation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import MODEL_FEATURES
from spendrisk.functions.sql_text import array, double, stack, string
from spendrisk.model import FeatureScale


def compute_scaler_stats(features: DataFrame) -> DataFrame:
    """Compute each model feature's position, count, mean and scale in a single aggregation.

    A constant feature gets scale 1, and an all-null feature also gets mean 0. Constant features are
    detected by comparing min and max, because merging partial aggregates leaves floating-point
    noise in the standard deviation.
    """
    moments_df = features.selectExpr(*(f"""struct(
                count({name}) AS n,
                if(min({name}) < max({name}), avg({name}), coalesce(min({name}), 0)) AS mean,
                if(min({name}) < max({name}), stddev_pop({name}), 0) AS deviation
            ) AS {name}""" for name in MODEL_FEATURES))
    stack_rows = ((str(i), string(name), name) for i, name in enumerate(MODEL_FEATURES))
    return moments_df.selectExpr(
        stack(stack_rows, "feature_position", "feature", "moments")
    ).selectExpr(
        "feature_position",
        "feature",
        "moments.n AS n_values",
        "moments.mean AS mean",
        "if(moments.deviation > 0, moments.deviation, 1) AS scale",
    )


def fit_scaler(features: DataFrame) -> tuple[tuple[FeatureScale, ...], int]:
    """Fit a scaler on the 16 model features and return it with the number of clients used."""
    rows = sorted(compute_scaler_stats(features).collect())
    scaler = tuple(
        FeatureScale(r.feature_position, r.feature, r.mean, r.scale) for r in rows
    )
    return scaler, max(row.n_values for row in rows)


def standardize_sql(scaler: Sequence[FeatureScale]) -> dict[str, str]:
    """Return SQL that standardizes each feature, in model order. Nulls are mean-imputed."""
    return {
        s.feature: f"coalesce(({s.feature} - {double(s.mean)}) / {double(s.scale)}, 0D)"
        for s in scaler
    }


def with_point(features: DataFrame, scaler: Sequence[FeatureScale]) -> DataFrame:
    """Assemble the scaled features into the array column `point`."""
    return features.withColumn("point", F.expr(array(standardize_sql(scaler).values())))
