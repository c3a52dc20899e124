"""Client-level training labels and score evaluation metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.sql_text import stack, string
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.joins import join_lookup


def with_fraud_labels(
    clients: DataFrame, transactions: DataFrame, checks: DataFrame
) -> DataFrame:
    """Add `n_labelled`, `n_fraud` and a `label` that is 1 for a client with any fraud.

    A transaction is fraudulent if any of its checks flags it. The label is null for clients with no
    checked transactions. Duplicate transactions and checks do not affect the result.
    """
    txn_labels = (
        checks.filter("is_fraud IS NOT NULL")
        .groupBy(F.expr("txn_id AS id"))
        .agg(F.expr("max(is_fraud) AS is_fraud"))
    )
    txn_clients = transactions.select("id", "client_id").filter("client_id IS NOT NULL")
    counts = (
        join_lookup(txn_clients, txn_labels, ["id"], "inner")
        .distinct()
        .groupBy("client_id")
        .agg(F.expr("count(*) AS n_labelled"), F.expr("count_if(is_fraud) AS n_fraud"))
        .selectExpr("*", "int(n_fraud > 0) AS label")
    )
    return clients.join(counts, "client_id", "left").fillna(
        0, ["n_labelled", "n_fraud"]
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return a `label` (1 for high risk) from each client's latest review with a non-null outcome.

    Reviews with a null timestamp sort as oldest, and ties are broken by the highest review ID.
    """
    return (
        reviews.filter("client_id IS NOT NULL AND high_risk IS NOT NULL")
        .groupBy("client_id")
        .agg(
            F.expr(
                "int(max(struct(reviewed_at, review_id, high_risk)).high_risk) AS label"
            )
        )
    )


def with_auc_contributions(labelled: Cohorts, scores: Mapping[str, str]) -> DataFrame:
    """For each score, add the fraction of negatives ranked below each positive row (else null).

    Ties count as half. The mean of such a column over a cohort is its ROC AUC.
    """
    contributions = {
        name: F.expr(
            f"if(label = 1, try_divide({name}.below + {name}.through, 2 * {name}.total), NULL)"
        )
        for name in scores
    }
    return (
        labelled.with_positions(scores, "if(label = 0, 1, 0)")
        .with_columns(contributions)
        .rows
    )


def evaluate_scores(labelled: Cohorts, scores: Mapping[str, str]) -> DataFrame:
    """Compute the class balance and the ROC AUC of each named score, per cohort."""
    return (
        with_auc_contributions(labelled, scores)
        .groupBy("cohort")
        .agg(
            F.expr("count(label) AS n_labelled"),
            F.expr("avg(label) AS positive_share"),
            *(F.expr(f"avg({name}) AS {name}") for name in scores),
        )
    )


def compute_classification_metrics(
    labelled: Cohorts, scores: Mapping[str, str], threshold: int
) -> DataFrame:
    """Compute precision, recall and ROC AUC per model over a single cohort.

    `scores` maps each model name to its score column.
    """
    auc_cols = {f"auc_{i}": score for i, score in enumerate(scores.values())}
    metric_exprs = (f"""struct(
            count(label) AS n_labelled,
            count_if(label = 1) AS n_high_risk,
            count_if({score} >= {threshold}) AS n_rejected,
            avg(label) FILTER (WHERE {score} >= {threshold}) AS precision,
            avg(int({score} >= {threshold})) FILTER (WHERE label = 1) AS recall,
            avg({auc_col}) AS auc
        ) AS {auc_col}""" for auc_col, score in auc_cols.items())
    unpivot_expr = stack(zip(map(string, scores), auc_cols), "model_name", "figures")
    metrics = with_auc_contributions(labelled, auc_cols).selectExpr(*metric_exprs)
    return metrics.selectExpr(unpivot_expr).select("model_name", "figures.*")


def compute_calibration(labelled: DataFrame, bin_width: int = 10) -> DataFrame:
    """Compute the positive rate in each final score bin of `bin_width` points."""
    return labelled.groupBy(
        F.expr(f"final_score - final_score % {bin_width} AS score_from")
    ).agg(
        F.expr("count(*) AS n_clients"),
        F.expr("count(label) AS n_labelled"),
        F.expr("avg(label) AS high_risk_share"),
    )
