"""Look up clients in a published assessment."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.operators import explanations, risk
from spendrisk.operators.cleaning import REPORTED_PROFILE_COLUMNS
from spendrisk.operators.joins import maybe_broadcast
from spendrisk.session import materialize_with_metric
from spendrisk.sources.models import create_small_df
from spendrisk.sources.versions import read_published

SCORE_SUMMARY = (
    "base_score",
    "adjusted_score",
    "final_score",
    "decision",
    "risk_band",
    "reasons",
)


class ClientLookupResult(NamedTuple):
    """Eight waterfall rows per matched client in `found`, and the unmatched ids in `missing`."""

    found: DataFrame
    missing: DataFrame


def lookup_clients(
    spark: SparkSession,
    assessment_path: str,
    client_ids: Sequence[int] | DataFrame,
    threshold: int | None = None,
) -> ClientLookupResult:
    """Return the clients' SHAP waterfall rows with their scores, decision, reasons and profile.

    Scores were ranked over the whole cohort at publish time, so nothing is rescored. A list of ids
    becomes a pushdown filter that skips most of the table; for many ids, pass a DataFrame with a
    `client_id` column. If `threshold` is given, decisions are recomputed with it; otherwise the
    published decisions are returned.
    """
    decisions = read_published(spark, assessment_path, "decisions")
    if isinstance(client_ids, DataFrame):
        ids_df, n_ids = materialize_with_metric(
            client_ids.select("client_id").dropna().distinct()
        )
        found_df = decisions.join(maybe_broadcast(ids_df, n_ids), "client_id")
    else:
        ids_df = create_small_df(
            spark, [(client_id,) for client_id in set(client_ids)], "client_id bigint"
        )
        found_df = decisions.filter(F.col("client_id").isin(list(client_ids)))
    if threshold is not None:
        found_df = risk.with_decisions(found_df, threshold)
    return ClientLookupResult(
        explanations.build_waterfall(
            found_df, carry=("base_value", *SCORE_SUMMARY, *REPORTED_PROFILE_COLUMNS)
        ),
        ids_df.join(found_df, "client_id", "left_anti"),
    )


def lookup_feature_importance(
    spark: SparkSession, assessment_path: str, top_n: int = 12
) -> DataFrame:
    """Return the `top_n` features with the largest mean impact on the assessed cohort."""
    return explanations.get_top_features(
        read_published(spark, assessment_path, "decisions"), top_n
    )
