"""Point-in-time feature snapshots, all computed from a single scan of the transactions."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from spendrisk.functions.sql_text import array, string
from spendrisk.operators import activity
from spendrisk.operators.cohorts import DEFAULT_COHORT, Cohorts
from spendrisk.operators.features import behavioral_features, client_table
from spendrisk.session import materialize_with_metric


def build_snapshot_features(
    transactions_df: DataFrame,
    profiles_df: DataFrame,
    dates: Sequence[date],
    with_present: bool = False,
    passthrough_cols: Sequence[str] = (),
) -> Cohorts:
    """Build features from the transactions before each date, as one cohort per ISO date.

    Active users, medians, ranks and clip bounds are computed per snapshot. Undated rows are
    excluded from every snapshot. `with_present` adds a cohort covering all transactions.
    """
    if any(as_of.day != 1 for as_of in dates):
        raise ValueError("a snapshot must be taken on the first day of a month")
    snapshot_names = [as_of.isoformat() for as_of in sorted(set(dates))]
    histories_df = _get_histories_as_of(
        _compute_cumulative_histories(transactions_df), snapshot_names, with_present
    )
    return behavioral_features(
        client_table(histories_df, profiles_df, passthrough_cols), passthrough_cols
    )


def build_quarterly_features(
    transactions_df: DataFrame,
    profiles_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
) -> tuple[Cohorts, list[str]]:
    """Return quarter-end snapshots and their names, for quarters with an active known user."""
    quarter_ends_df = (
        _compute_cumulative_histories(transactions_df)
        .filter("month IS NOT NULL")
        .filter("NOT trunc(month, 'quarter') <=> trunc(next_month, 'quarter')")
        .join(profiles_df, "client_id", "left_semi")
    )
    quarter_ends_df, snapshot_names = materialize_with_metric(
        quarter_ends_df, "collect_set(string(add_months(trunc(month, 'quarter'), 3)))"
    )
    snapshot_names = sort_snapshot_names(snapshot_names)
    histories_df = _get_histories_as_of(
        quarter_ends_df, snapshot_names, with_present=False
    )
    return (
        behavioral_features(
            client_table(histories_df, profiles_df, passthrough_cols), passthrough_cols
        ),
        snapshot_names,
    )


def sort_snapshot_names(names: Iterable[str]) -> list[str]:
    """Sort names chronologically. Length comes first, as dates past placeholder year 9999 are longer."""
    return sorted(names, key=lambda name: (len(name), name))


def _compute_cumulative_histories(transactions_df: DataFrame) -> DataFrame:
    volume = activity.estimate_client_volume(transactions_df)
    cumulative_df = activity.transform_monthly_totals(
        transactions_df, activity.running_histories, volume
    )
    return activity.cast_cents_to_double(cumulative_df)


def _get_histories_as_of(
    cumulative_df: DataFrame, dates: Sequence[str], with_present: bool
) -> DataFrame:
    """Explode each cumulative history into one row per snapshot date on which it was current."""
    is_current = (
        "month < date(as_of) AND (next_month IS NULL OR date(as_of) <= next_month)"
    )
    cohorts_expr = f"filter(cast({array(map(string, dates))} AS array<string>), as_of -> {is_current})"
    if with_present:
        cohorts_expr = f"concat({cohorts_expr}, if(is_complete, array({string(DEFAULT_COHORT)}), array()))"
    exploded_df = cumulative_df.selectExpr("*", f"explode({cohorts_expr}) AS cohort")
    return exploded_df.drop("month", "next_month", "is_complete")
