"""Maintain a history of feature snapshots, partitioned by `as_of` date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from spendrisk.config import BEHAVIORAL_FEATURES
from spendrisk.operators.snapshots import (
    build_quarterly_features,
    build_snapshot_features,
)
from spendrisk.sources.mutable_tables import PartitionedTable


def backfill_features(
    transactions: DataFrame,
    profiles: DataFrame,
    output: str,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Rebuild the snapshots for `dates` (default: after each quarter) and return the full history.

    Partitions for other dates are left unchanged.
    """
    if dates:
        features = build_snapshot_features(transactions, profiles, dates)
        snapshot_dates = dates
    else:
        features, snapshot_dates = build_quarterly_features(transactions, profiles)
    history_table = PartitionedTable(transactions.sparkSession, output, "as_of")
    snapshots_df = features.rows.selectExpr(
        "date(cohort) AS as_of", "client_id", *BEHAVIORAL_FEATURES
    )
    history_table.replace(snapshots_df, snapshot_dates)
    return history_table.read()
