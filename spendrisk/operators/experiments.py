"""Score evaluation: backtests against later client behaviour and A/B tests between models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_THRESHOLD, SEED
from spendrisk.functions import scoring
from spendrisk.functions.sql_text import IS_DISTRESS, stack, string

ARMS = ("current", "candidate")

# Each A/B test metric is the mean of a binary outcome, which is null where it does not apply.
_METRIC_EXPRS = {
    "approval": "int(decision = 'ACCEPT')",
    "high_risk": "if(decision = 'ACCEPT', label, NULL)",
}


def compute_distress_by_band(
    snapshots: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute next-quarter distress rates for each quarterly snapshot and risk band.

    `lift` is the band's rate relative to its snapshot's overall rate. `onset_rate` covers only
    clients with no prior distress.
    """
    distressed_df = (
        transactions.filter(IS_DISTRESS)
        .selectExpr(
            "client_id",
            "trunc(transaction_time, 'quarter') AS as_of",
            "1 AS distressed",
        )
        .distinct()
    )
    band_counts_df = (
        snapshots.selectExpr(
            "*", "date(cohort) AS as_of", "distress_txn_count = 0 AS clean"
        )
        .join(distressed_df, ["client_id", "as_of"], "left")
        .groupBy("as_of", scoring.risk_band("final_score").alias("risk_band"))
        .agg(
            F.expr("count(*) AS n_clients"),
            F.expr("count(distressed) AS n_distressed"),
            F.expr("count_if(clean) AS n_clean"),
            F.expr("count(distressed) FILTER (WHERE clean) AS n_newly_distressed"),
        )
    )
    snapshot_window = "OVER (PARTITION BY as_of)"
    overall_rate = (
        f"sum(n_distressed) {snapshot_window} / sum(n_clients) {snapshot_window}"
    )
    return band_counts_df.selectExpr(
        "* EXCEPT (n_clean, n_newly_distressed)",
        "n_distressed / n_clients AS distress_rate",
        f"try_divide(n_distressed / n_clients, {overall_rate}) AS lift",
        "n_clean",
        "n_newly_distressed",
        "try_divide(n_newly_distressed, n_clean) AS onset_rate",
    )


def assign_arms(requests: DataFrame, scores: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each scored client with a valid request to an arm and add that model's decision.

    `scores` must have `current_score` and `candidate_score`. The threshold comes from the client's
    first valid request. The arm is based on a hash of the id, so later requests never change it.
    """
    applicants_df = (
        requests.fillna({"threshold": DEFAULT_THRESHOLD})
        .filter("threshold BETWEEN 0 AND 100")
        .groupBy("client_id")
        .agg(F.expr("min_by(threshold, request_id) AS threshold"))
    )
    in_current_arm = f"sha2(concat('{seed}:', client_id), 256) < '8'"
    assigned_df = applicants_df.join(scores, "client_id").selectExpr(
        "client_id",
        f"if({in_current_arm}, {', '.join(map(string, ARMS))}) AS arm",
        "threshold",
        f"if({in_current_arm}, current_score, candidate_score) AS final_score",
    )
    return assigned_df.withColumn(
        "decision", scoring.decision("final_score", "threshold")
    )


def compare_arms(participants: DataFrame) -> DataFrame:
    """Run a two-proportion z-test per metric on rows with `arm`, `decision` and `label`."""

    def build_arm_stats_sql(outcome: str) -> str:
        agg_exprs = (
            f"{agg_fn}({outcome}) FILTER (WHERE arm = '{arm}') AS {prefix}_{arm}"
            for agg_fn, prefix in (("count", "n"), ("avg", "rate"))
            for arm in ARMS
        )
        return f"struct({', '.join(agg_exprs)}, avg({outcome}) AS pooled)"

    standard_error = "sqrt(pooled * (1 - pooled) * (try_divide(1, n_current) + try_divide(1, n_candidate)))"
    metric_aggs = (
        f"{build_arm_stats_sql(outcome)} AS {name}"
        for name, outcome in _METRIC_EXPRS.items()
    )
    return (
        participants.selectExpr(*metric_aggs)
        .selectExpr(
            stack(((string(name), name) for name in _METRIC_EXPRS), "metric", "totals")
        )
        .selectExpr("metric", "totals.*")
        .selectExpr("*", "rate_candidate - rate_current AS difference")
        .selectExpr(
            "* EXCEPT (pooled)", f"try_divide(difference, {standard_error}) AS z_score"
        )
    )
