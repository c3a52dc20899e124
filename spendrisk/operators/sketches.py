"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import REPORTED_PERCENTILES
from spendrisk.functions import finance
from spendrisk.functions.sql_text import (
    IS_DISTRESS,
    IS_GAMBLING,
    array,
    round_for_comparison,
    constant_array,
    stack,
    string,
)
from spendrisk.operators.ranges import with_range_id

# Quantile sketches have a rank error of at most 1/2000; HLL distinct counts average 0.8% error.
QUANTILE_ACCURACY = 2000
_HLL_BITS = 14
_SCORE_SUMMARY_SIZE = 1000

SIGNALS = {"any": "true", "distress": IS_DISTRESS, "gambling": IS_GAMBLING}


def estimate_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percentiles: Sequence[int] = REPORTED_PERCENTILES,
) -> DataFrame:
    """Estimate quantiles of `value_col` per key, returning `(<key_col>, percent, n, estimate)`."""
    probabilities = constant_array(percentile / 100 for percentile in percentiles)
    return (
        df.groupBy(key_col)
        .agg(
            F.expr(f"count({value_col}) AS n"),
            F.expr(
                f"percentile_approx({value_col}, {probabilities}, {QUANTILE_ACCURACY}) AS estimates"
            ),
        )
        .selectExpr(key_col, "n", "posexplode(estimates) AS (i, estimate)")
        .selectExpr(key_col, f"{array(percentiles)}[i] AS percent", "n", "estimate")
    )


def estimate_active_clients(transactions_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct client counts for each signal."""
    grouped_by_month = transactions_df.filter("client_id IS NOT NULL").groupBy(
        finance.truncate_to_month("transaction_time").alias("month")
    )
    sketch_aggs = (F.expr(f"""struct(
            count(transaction_time) FILTER (WHERE {condition}) AS n_transactions,
            hll_sketch_agg(client_id, {_HLL_BITS}) FILTER (WHERE {condition}) AS clients
        ) AS `{signal}`""") for signal, condition in SIGNALS.items())
    unpivot_expr = stack(
        ((string(signal), f"`{signal}`") for signal in SIGNALS), "signal", "seen"
    )
    cumulative_sketch = (
        "hll_union_agg(seen.clients) OVER (PARTITION BY signal ORDER BY month)"
    )
    return (
        grouped_by_month.agg(*sketch_aggs)
        .selectExpr("month", unpivot_expr)
        .filter("seen.n_transactions > 0")
        .selectExpr(
            "signal",
            "month",
            "seen.n_transactions",
            "hll_sketch_estimate(seen.clients) AS n_clients",
            f"hll_sketch_estimate({cumulative_sketch}) AS n_clients_to_date",
        )
    )


def summarize_scores(scored_df: DataFrame) -> list[float]:
    """Return 1,000 evenly spaced approximate quantiles of `raw_score`, in ascending order."""
    probabilities = constant_array(
        (i + 0.5) / _SCORE_SUMMARY_SIZE for i in range(_SCORE_SUMMARY_SIZE)
    )
    quantiles_expr = f"percentile_approx({round_for_comparison('raw_score')}, {probabilities}, {QUANTILE_ACCURACY})"
    return scored_df.selectExpr(f"{quantiles_expr} AS points").first().points or []


def with_approximate_base_score(
    scored_df: DataFrame, summary: Sequence[float]
) -> DataFrame:
    """Add `base_score` by ranking `raw_score` against a quantile summary, avoiding a full sort."""
    boundaries, counts = np.unique(summary or [0.0], return_counts=True)
    # Use midranks: a score equal to a boundary ranks above half of the summary points tied there.
    cumulative_fractions = np.cumsum([0, *np.repeat(counts, 2)]) / (2 * counts.sum())
    bucket_scores = constant_array((100 - 100 * cumulative_fractions).tolist())
    bucketed_df = with_range_id(
        scored_df, round_for_comparison("raw_score"), boundaries.tolist()
    )
    return bucketed_df.selectExpr(
        *scored_df.columns, f"{bucket_scores}[_range] AS base_score"
    )
