"""Shapley value reports. Each client's sixteen values share one row, so no window is needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import MODEL_FEATURES
from spendrisk.functions.sql_text import array, round_for_comparison, string
from spendrisk.model import AnomalyModel
from spendrisk.operators.scaling import with_point
from spendrisk.operators.shapley import with_shapley_values

_FEATURE_NAMES_SQL = array(map(string, MODEL_FEATURES))

# Sort keys for a client's attributions, as SQL expressions over a single Shapley value `v`.
ORDER_BY_IMPACT = f"-{round_for_comparison('abs(v)')}"
ORDER_BY_RISK = round_for_comparison("v")


def explain(features: DataFrame, model: AnomalyModel, most_rows: int) -> DataFrame:
    """Add `shap_values`, `base_value` and the unscaled `feature_values`, in model feature order."""
    shap_df = with_shapley_values(
        with_point(features, model.scaler), model.forest, most_rows
    )
    unscaled_values = array(f"double({name})" for name in MODEL_FEATURES)
    return shap_df.withColumn("feature_values", F.expr(unscaled_values))


def explode_attributions(shap_df: DataFrame) -> DataFrame:
    """Explode the Shapley values to one row per client and feature."""
    exploded_df = shap_df.selectExpr(
        "*", "posexplode_outer(shap_values) AS (i, shap_value)"
    )
    return exploded_df.selectExpr(
        "client_id", *_feature_name_and_value_sql("i"), "shap_value", "base_value"
    )


def top_feature_sql(sort_key: str) -> str:
    """Return SQL for the name of the feature that ranks first by `sort_key`."""
    return f"{_FEATURE_NAMES_SQL}[array_min({_sortable_structs_sql(sort_key)}).i]"


def build_waterfall(
    shap_df: DataFrame, n_rows: int = 8, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each client's top features and one row for the rest, with cumulative path length."""
    n_top = n_rows - 1
    if not 0 < n_top < len(MODEL_FEATURES):
        raise ValueError(
            f"a waterfall has 2 to {len(MODEL_FEATURES)} rows, got {n_rows}"
        )
    n_other = len(MODEL_FEATURES) - n_top
    ranked_values = [f"ranked[{i}].v" for i in range(len(MODEL_FEATURES))]
    contributions = [*ranked_values[:n_top], f"({' + '.join(ranked_values[n_top:])})"]
    running_totals = array(
        " + ".join(["base_value", *contributions[: i + 1]]) for i in range(n_rows)
    )
    waterfall_df = (
        shap_df.selectExpr(
            "*", f"sort_array({_sortable_structs_sql(ORDER_BY_IMPACT)}) AS ranked"
        )
        .selectExpr("*", f"{running_totals} AS totals")
        .selectExpr("*", f"posexplode({array(contributions)}) AS (place, shap_value)")
    )
    feature_index = f"if(place < {n_top}, ranked[place].i, NULL)"
    return waterfall_df.selectExpr(
        "client_id",
        "place + 1 AS position",
        *_feature_name_and_value_sql(feature_index),
        "shap_value",
        "totals[place] AS running_total",
        *carry,
    ).fillna({"feature": f"{n_other} other features"})


def get_top_risk_features(shap_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the features that increase each client's risk most, with a 1-based `position`."""
    top_risk_expr = f"filter(slice(sort_array({_sortable_structs_sql(ORDER_BY_RISK)}), 1, {top_n}), e -> e.key < 0)"
    exploded_df = shap_df.selectExpr(
        "*", f"posexplode({top_risk_expr}) AS (place, entry)"
    )
    return exploded_df.selectExpr(
        "client_id",
        "place + 1 AS position",
        *_feature_name_and_value_sql("entry.i"),
        "entry.v AS shap_value",
    )


def compute_mean_impact(shap_df: DataFrame) -> DataFrame:
    """Compute each feature's mean absolute Shapley value and `position` by descending impact."""
    mean_abs_expr = array(
        f"avg(abs(shap_values[{i}]))" for i in range(len(MODEL_FEATURES))
    )
    ranked_expr = f"posexplode(sort_array({_sortable_structs_sql(ORDER_BY_IMPACT)})) AS (place, entry)"
    return (
        shap_df.selectExpr("count(*) AS n_explained", f"{mean_abs_expr} AS shap_values")
        .filter("n_explained > 0")
        .selectExpr("n_explained", ranked_expr)
        .selectExpr(
            "place + 1 AS position",
            f"{_FEATURE_NAMES_SQL}[entry.i] AS feature",
            "entry.v AS mean_abs_shap",
            "n_explained",
        )
    )


def get_top_features(shap_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` features by mean absolute Shapley value."""
    return (
        compute_mean_impact(shap_df).filter(f"position <= {top_n}").drop("n_explained")
    )


def _sortable_structs_sql(sort_key: str) -> str:
    """Return SQL wrapping Shapley values in structs that sort by `sort_key`, then feature index."""
    return f"transform(shap_values, (v, i) -> named_struct('key', {sort_key}, 'i', i, 'v', v))"


def _feature_name_and_value_sql(index: str) -> tuple[str, str]:
    return (
        f"get({_FEATURE_NAMES_SQL}, {index}) AS feature",
        f"get(feature_values, {index}) AS feature_value",
    )
