"""Aggregate transactions into totals per day, month and client.

Every total can be merged from partial aggregates, so Spark can combine rows map-side. Even a pooled
account with a third of all transactions then shuffles at most one row per day and input partition.
A typical client has about one transaction per active day. That row is much narrower than the day's
totals, so it is cheaper to shuffle without pre-aggregation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions import finance
from spendrisk.functions.sql_text import (
    IS_DISTRESS,
    IS_GAMBLING,
    IS_DISCRETIONARY,
    cents_to_dollars,
    full_days_between,
)
from spendrisk.operators.joins import (
    KeyVolume,
    estimate_volume,
    repartition_by_row_count,
)

# Output column -> (aggregate function, per-transaction SQL expression).
TOTAL_AGGREGATES = {
    "txn_count": ("sum", "1"),
    "net_cents": ("sum", "cents"),
    "max_cents": ("max", "cents"),
    "distress_txn_count": ("sum", f"if({IS_DISTRESS}, 1, 0)"),
    "gambling_cents": ("sum", f"if({IS_GAMBLING}, cents, 0)"),
    "wants_cents": ("sum", f"if({IS_DISCRETIONARY}, cents, NULL)"),
    "first_txn_time": ("min", "transaction_time"),
    "last_txn_time": ("max", "transaction_time"),
}
TOTAL_AGGREGATES_WITH_LOAD_TIME = {
    **TOTAL_AGGREGATES,
    "last_loaded_at": ("max", "loaded_at"),
}

_MERGE_FUNCTIONS = {
    name: agg_func for name, (agg_func, _) in TOTAL_AGGREGATES_WITH_LOAD_TIME.items()
} | {"gap_days": "sum"}

# Aggregates over a client's monthly totals. Undated transactions (null month) are excluded.
_CROSS_MONTH_AGGREGATES = {
    "months": "collect_list(month)",
    "dated_count": "sum(if(month IS NULL, NULL, txn_count))",
    "dated_cents": "sum(if(month IS NULL, NULL, net_cents))",
    "monthly_variance": f"var_pop(if(month IS NULL, NULL, {cents_to_dollars('net_cents')}))",
}

_GAP_SALT_BUCKETS = 1024
# Half the range of a bigint, which leaves headroom for rounding error in a sum of doubles.
_MAX_LONG_CENTS = 2**62


def downcast_cents_if_safe(transactions: DataFrame) -> DataFrame:
    """Cast `cents` to bigint unless a sum over the column could overflow.

    Bigint totals are as exact as decimal ones, and cheaper to shuffle and add. The overflow check
    scans `cents` once, so the input should be materialized.
    """
    gross_cents = transactions.selectExpr(
        "coalesce(sum(abs(double(cents))), 0)"
    ).first()[0]
    if gross_cents > _MAX_LONG_CENTS:
        return transactions
    return transactions.withColumn("cents", F.expr("bigint(cents)"))


def aggregate_transactions(
    transactions: DataFrame,
    *keys: str,
    totals: Mapping[str, tuple[str, str]] = TOTAL_AGGREGATES,
) -> DataFrame:
    """Aggregate cleaned transactions by client and any additional grouping `keys`."""
    agg_exprs = (
        F.expr(f"{agg_func}({value}) AS {name}")
        for name, (agg_func, value) in totals.items()
    )
    return (
        transactions.filter("client_id IS NOT NULL")
        .groupBy("client_id", *keys)
        .agg(*agg_exprs)
    )


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial totals into one row per client and combination of `keys`."""
    return _aggregate_by_client(totals, keys, _build_merge_exprs(totals))


def aggregate_daily(
    transactions: DataFrame, totals: Mapping = TOTAL_AGGREGATES
) -> DataFrame:
    """Aggregate by client and `day`. Undated transactions are grouped under a null day."""
    with_day = transactions.withColumn("day", F.expr("date(transaction_time)"))
    return aggregate_transactions(with_day, "day", totals=totals)


def aggregate_monthly(
    transactions: DataFrame, totals: Mapping = TOTAL_AGGREGATES
) -> DataFrame:
    """Aggregate by client and `month`. Undated transactions are grouped under a null month."""
    with_month = transactions.withColumn(
        "month", finance.truncate_to_month("transaction_time")
    )
    return aggregate_transactions(with_month, "month", totals=totals)


def filter_dated_totals(totals: DataFrame) -> DataFrame:
    """Filter out the totals of undated transactions.

    Filtering on an aggregate rather than the grouping key prevents predicate pushdown to the scan,
    where Spark would parse every date a second time.
    """
    return totals.filter("first_txn_time IS NOT NULL")


def roll_up_months_with_gaps(days: DataFrame) -> DataFrame:
    """Roll daily totals up to months, adding `gap_days`: the summed full days between transactions.

    Transactions on the same calendar day are less than a day apart, so only gaps between a client's
    active days count, and the window runs over days rather than transactions. A gap is attributed
    to the month in which it ends. Existing non-null `gap_days` values are preserved.
    """
    previous_time = "lag(last_txn_time) OVER (PARTITION BY client_id ORDER BY day)"
    gap = full_days_between(previous_time, "first_txn_time")
    columns = {
        "gap_days": F.expr(
            f"coalesce(gap_days, {gap})" if "gap_days" in days.columns else gap
        ),
        "month": finance.truncate_to_month("day"),
    }
    return roll_up(days.withColumns(columns), "month")


def estimate_client_volume(df: DataFrame) -> KeyVolume:
    """Estimate the row count and key skew across clients, reading only `client_id`."""
    return estimate_volume(df.filter("client_id IS NOT NULL"), ["client_id"])


def transform_monthly_totals(
    transactions: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    volume: KeyVolume | None = None,
    totals: Mapping = TOTAL_AGGREGATES,
) -> DataFrame:
    """Apply `transform`, which must treat clients independently, to monthly totals with `gap_days`.

    Clients that fit in one task according to `volume` need a single shuffle. Hot clients, or all
    clients if `volume` is None, are pre-aggregated by day and need two.
    """

    def transform_preaggregated(df: DataFrame) -> DataFrame:
        return transform(roll_up_months_with_gaps(aggregate_daily(df, totals)))

    def transform_single_shuffle(df: DataFrame) -> DataFrame:
        previous_time = "lag(transaction_time) OVER (PARTITION BY client_id ORDER BY transaction_time)"
        df = repartition_by_row_count(
            df.filter("client_id IS NOT NULL"), volume.n_rows, "client_id"
        )
        df = df.withColumn(
            "gap_days", F.expr(full_days_between(previous_time, "transaction_time"))
        )
        return transform(
            aggregate_monthly(df, {**totals, "gap_days": ("sum", "gap_days")})
        )

    if volume is None:
        return transform_preaggregated(transactions)
    if volume.hot is None:
        return transform_single_shuffle(transactions)
    non_hot_df = transform_single_shuffle(
        transactions.filter(f"NOT {volume.hot.condition}")
    )
    return non_hot_df.unionByName(
        transform_preaggregated(transactions.filter(volume.hot.condition))
    )


def histories(months: DataFrame, **further: str) -> DataFrame:
    """Aggregate monthly totals into a row of feature inputs per client, plus `further` columns."""
    return _aggregate_by_client(
        months, (), _build_merge_exprs(months) | _CROSS_MONTH_AGGREGATES | further
    )


def client_histories(
    transactions: DataFrame, volume: KeyVolume | None = None
) -> DataFrame:
    """Build each client's full history. Passing `volume` saves a shuffle for non-hot clients."""
    return transform_monthly_totals(transactions, histories, volume)


def cast_cents_to_double(totals: DataFrame) -> DataFrame:
    """Cast `*_cents` columns to the doubles that formulas expect. Use only on final totals."""
    return totals.withColumns(
        {
            name: F.expr(f"double({name})")
            for name in totals.columns
            if name.endswith("_cents")
        }
    )


def running_histories(months: DataFrame) -> DataFrame:
    """Compute each client's cumulative history as of the end of each active month.

    A row is valid from the end of `month` to the end of `next_month`. Undated transactions sort
    last, and `is_complete` marks the row that covers the full history.
    """
    window_spec = "PARTITION BY client_id ORDER BY month NULLS LAST"
    aggregates = _build_merge_exprs(months) | _CROSS_MONTH_AGGREGATES
    return months.selectExpr(
        "client_id",
        "month",
        f"lead(month) OVER ({window_spec}) AS next_month",
        f"lead(client_id) OVER ({window_spec}) IS NULL AS is_complete",
        *(
            f"{agg} OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def compute_transaction_gaps(transactions: DataFrame) -> DataFrame:
    """Return dated transactions with `gap_days`, the full days since the client's previous one.

    Most clients need one shuffle and one window. Only hot clients, which have too many rows for one
    task, are split into salted slices. The task count scales with the input, not the task size.
    """
    df = transactions.filter("client_id IS NOT NULL").select(
        "id", "client_id", "transaction_time"
    )
    n_rows, hot_keys = estimate_client_volume(df)
    if hot_keys is None:
        return _compute_gaps_single_window(df, n_rows)
    non_hot_df = _compute_gaps_single_window(
        df.filter(f"NOT {hot_keys.condition}"), n_rows
    )
    return non_hot_df.union(_compute_gaps_sliced(df.filter(hot_keys.condition), n_rows))


def _compute_gaps_single_window(df: DataFrame, n_rows: int) -> DataFrame:
    """Compute gaps with one window per client.

    Undated rows sort first and are filtered out after the window, so dates are parsed only once.
    """
    previous_time = "lag(transaction_time) OVER (PARTITION BY client_id ORDER BY transaction_time, id)"
    partitioned_df = repartition_by_row_count(df, n_rows, "client_id")
    gaps_df = partitioned_df.selectExpr(
        "*", f"{full_days_between(previous_time, 'transaction_time')} AS gap_days"
    )
    return gaps_df.filter("transaction_time IS NOT NULL")


def _compute_gaps_sliced(df: DataFrame, n_rows: int) -> DataFrame:
    """Compute gaps for hot clients without sorting all of a client's rows in one task.

    Each client-day is split into slices, salted by input partition. Every row except the earliest
    in its slice has a gap of 0. Only those earliest rows enter the per-client window, each with the
    latest timestamp of its slice.
    """
    slice_window = "PARTITION BY client_id, slice ORDER BY transaction_time, id"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    epoch_day = "bigint(unix_date(date(transaction_time)))"
    sliced_df = df.selectExpr(
        "id",
        "client_id",
        "transaction_time",
        f"{epoch_day} * {_GAP_SALT_BUCKETS} + spark_partition_id() % {_GAP_SALT_BUCKETS} AS slice",
    )
    sliced_df = repartition_by_row_count(
        sliced_df.filter("slice IS NOT NULL"), n_rows, "client_id", "slice"
    )
    # Set `slice` to null on each slice's earliest row, so these rows share one window per client.
    regrouped_df = sliced_df.selectExpr(
        "id",
        "client_id",
        "transaction_time",
        f"max(transaction_time) OVER ({slice_window} {full_frame}) AS slice_end",
        f"if(row_number() OVER ({slice_window}) = 1, NULL, slice) AS slice",
    )
    gap = full_days_between(
        f"max(slice_end) OVER ({slice_window} {preceding_frame})", "transaction_time"
    )
    return repartition_by_row_count(
        regrouped_df, n_rows, "client_id", "slice"
    ).selectExpr(
        "id",
        "client_id",
        "transaction_time",
        f"if(slice IS NULL, {gap}, 0) AS gap_days",
    )


def _build_merge_exprs(totals: DataFrame) -> dict[str, str]:
    return {
        name: f"{_MERGE_FUNCTIONS[name]}({name})"
        for name in totals.columns
        if name in _MERGE_FUNCTIONS
    }


def _aggregate_by_client(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    agg_exprs = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return df.groupBy("client_id", *keys).agg(*agg_exprs)
