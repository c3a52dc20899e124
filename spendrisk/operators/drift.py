"""Feature and score drift between cohorts."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import BEHAVIORAL_FEATURES
from spendrisk.functions.sql_text import round_for_comparison, double, stack, string
from spendrisk.operators.cohorts import DEFAULT_COHORT, Cohorts
from spendrisk.operators.joins import join_lookup
from spendrisk.operators.snapshots import sort_snapshot_names
from spendrisk.sources.models import create_small_df

# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty.
_MIN_BIN_SHARE = 1e-4
_ROLE_SCHEMA = "cohort string, comparison string, weight double"


def compute_psi(
    features: Cohorts, baseline: str, comparison: str = DEFAULT_COHORT, n_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) from `baseline` to `comparison`.

    Bin edges are the baseline cohort's exact quantiles (deciles by default), deduplicated.
    """
    value_exprs = {name: round_for_comparison(name) for name in BEHAVIORAL_FEATURES}
    edge_positions = [f"({k} * n - 1) div {n_bins}" for k in range(1, n_bins)]
    edges_df = (
        features.only(baseline)
        .order_statistics(value_exprs, edge_positions)
        .selectExpr("name AS feature", "array_distinct(picked) AS edges")
    )
    unpivot_expr = stack(
        ((string(name), value) for name, value in value_exprs.items()),
        "feature",
        "value",
    )
    bin_index = " + ".join(
        f"if(get(edges, {i}) < value, 1, 0)" for i in range(n_bins - 1)
    )
    bin_counts_df = (
        join_lookup(
            features.select(unpivot_expr).rows,
            edges_df,
            ["feature"],
            "inner",
            len(value_exprs),
        )
        .groupBy(
            "feature",
            F.expr("size(edges) + 1 AS n_bins"),
            F.expr(f"{bin_index} AS bin"),
        )
        .agg(
            F.expr(f"count_if(cohort = {string(baseline)}) AS earlier"),
            F.expr(f"count_if(cohort = {string(comparison)}) AS later"),
        )
    )
    share_exprs = (
        f"greatest({col} / sum({col}) OVER (PARTITION BY feature), {double(_MIN_BIN_SHARE)}) AS {col}"
        for col in ("earlier", "later")
    )
    return (
        bin_counts_df.selectExpr("feature", "n_bins", *share_exprs)
        .groupBy("feature", "n_bins")
        .agg(F.expr("sum((later - earlier) * ln(later / earlier)) AS psi"))
    )


def score_drift(scored: Cohorts) -> DataFrame:
    """Summarise raw scores by cohort, with the Kolmogorov-Smirnov distance from the previous one.

    Cohorts are snapshots ordered by date. Each score has weight 1/n in its own cohort and -1/n in
    the next, so the cumulative weight is the difference between the two empirical CDFs.
    """
    scores = scored.select("raw_score").stored()
    summary_df = scores.rows.groupBy("cohort").agg(
        F.expr("count(*) AS n_clients"),
        F.expr("avg(raw_score) AS mean_raw_score"),
        F.expr("avg(int(raw_score < 0)) AS anomaly_share"),
    )
    cohort_sizes = scores.sizes()
    snapshot_names = sort_snapshot_names(cohort_sizes)
    if len(snapshot_names) < 2:
        return summary_df.selectExpr("*", "double(NULL) AS ks_distance")

    current_weights = [
        (name, name, 1 / cohort_sizes[name]) for name in snapshot_names[1:]
    ]
    previous_weights = [
        (name, next_name, -1 / cohort_sizes[name])
        for name, next_name in pairwise(snapshot_names)
    ]
    weights_df = create_small_df(
        scores.rows.sparkSession, current_weights + previous_weights, _ROLE_SCHEMA
    )
    weighted_df = join_lookup(
        scores.rows, weights_df, ["cohort"], "inner", 2 * len(current_weights)
    )
    weighted_df = weighted_df.selectExpr("comparison AS cohort", "raw_score", "weight")
    comparisons = Cohorts(weighted_df, 2 * scores.n_rows)
    distances_df = (
        comparisons.with_positions({"gap": round_for_comparison("raw_score")}, "weight")
        .rows.groupBy("cohort")
        .agg(F.expr("max(abs(gap.through)) AS ks_distance"))
    )
    return summary_df.join(distances_df, "cohort", "left")
