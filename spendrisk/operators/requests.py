"""Serve client assessment requests from a lookup table with one row per client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_THRESHOLD
from spendrisk.functions import scoring
from spendrisk.operators.joins import join_lookup


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`. Retries are exact duplicates, so any copy can be kept."""
    return requests.dropDuplicates(["request_id"])


def build_client_lookup(users: DataFrame, assessments: DataFrame) -> DataFrame:
    """Left join user IDs to their assessments, which are null for users without transactions."""
    profiles = users.selectExpr("id AS client_id", "true AS has_profile")
    return profiles.join(
        assessments.selectExpr("*", "true AS is_active"), "client_id", "left"
    )


def build_responses(
    requests: DataFrame, client_lookup: DataFrame, lookup_rows: int
) -> DataFrame:
    """Return each request's `status` and, if it is `ok`, the assessment and a `decision`."""
    requests_with_defaults = requests.selectExpr(
        "request_id",
        "client_id",
        f"coalesce(threshold, {DEFAULT_THRESHOLD}) AS threshold",
    )
    status_expr = """
        CASE
            WHEN threshold NOT BETWEEN 0 AND 100 THEN 'bad_threshold'
            WHEN has_profile IS NULL THEN 'unknown_client'
            WHEN is_active IS NULL THEN 'no_transactions'
            ELSE 'ok'
        END"""
    assessment_exprs = (
        f"if(status = 'ok', {name}, NULL) AS {name}"
        for name in client_lookup.columns
        if name not in ("client_id", "has_profile", "is_active")
    )
    return (
        join_lookup(
            requests_with_defaults, client_lookup, ["client_id"], "left", lookup_rows
        )
        .withColumn("status", F.expr(status_expr))
        .selectExpr("request_id", "client_id", "threshold", "status", *assessment_exprs)
        .withColumn("decision", scoring.decision("final_score", "threshold"))
    )
