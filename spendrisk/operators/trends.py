"""Per-client spending trends and category breakdowns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.sql_text import round_for_comparison, cents_to_dollars, string
from spendrisk.operators.activity import aggregate_transactions
from spendrisk.session import materialize, materialize_with_metric

_MONTH_INDEX_SQL = "(12 * year(month) + month(month))"


def pivot_monthly_spend(monthly_df: DataFrame) -> tuple[DataFrame, Sequence[str]]:
    """Pivot dated monthly totals to one zero-filled `yyyy-MM` column per month in the data.

    Also returns the column names, which are safe to collect as there are at most 12 per year.
    """
    map_entry = (
        f"struct(date_format(month, 'yyyy-MM'), {cents_to_dollars('net_cents')})"
    )
    per_client_df = materialize(
        monthly_df.groupBy("client_id").agg(
            F.expr(f"map_from_entries(collect_list({map_entry})) AS spend")
        )
    )
    distinct_months_df = per_client_df.selectExpr(
        "explode(map_keys(spend)) AS month"
    ).distinct()
    month_cols = sorted(row.month for row in distinct_months_df.collect())
    pivot_exprs = (
        f"coalesce(spend[{string(month)}], 0) AS `{month}`" for month in month_cols
    )
    return per_client_df.selectExpr("client_id", *pivot_exprs), month_cols


def compute_spend_slopes(monthly_df: DataFrame) -> DataFrame:
    """Fit a least-squares line to each client's dated monthly totals, with x = 0 at their first month."""
    x = _MONTH_INDEX_SQL
    y = cents_to_dollars("net_cents")
    stats_df = monthly_df.groupBy("client_id").agg(
        F.expr("count(*) AS n_months"),
        F.expr(f"regr_slope({y}, {x}) AS slope"),
        F.expr(f"(sum({x}) - count(*) * min({x})) / count(*) AS mean_x"),
        F.expr(f"{cents_to_dollars('sum(net_cents)')} / count(*) AS mean_y"),
        F.expr(
            f"if(min(net_cents) < max(net_cents), regr_r2({y}, {x}), NULL) AS r_squared"
        ),
    )
    return stats_df.selectExpr(
        "client_id",
        "n_months",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "r_squared",
    )


def compute_seasonality(monthly_df: DataFrame) -> DataFrame:
    """Compute each client's mean spend per calendar month, relative to their overall mean."""
    seasonal_df = (
        monthly_df.repartition("client_id")
        .groupBy("client_id", F.expr("month(month) AS month_of_year"))
        .agg(F.expr("count(*) AS n_years"), F.expr("sum(net_cents) AS cents"))
    )
    client_window = "OVER (PARTITION BY client_id)"
    overall_mean = f"double(sum(cents) {client_window}) / sum(n_years) {client_window}"
    return seasonal_df.selectExpr(
        "client_id",
        "month_of_year",
        "n_years",
        f"{cents_to_dollars('cents')} / n_years AS mean_spend",
        f"try_divide(double(cents) / n_years, {overall_mean}) AS seasonal_index",
    )


def detect_lifestyle_inflation(monthly_df: DataFrame) -> DataFrame:
    """Compare the latest 12 months of dated monthly totals with the previous 12.

    A client is `inflating` if their discretionary spend grew and outpaced their total spend.
    """
    indexed_df, latest_month_index = materialize_with_metric(
        monthly_df.selectExpr(
            "client_id", f"{_MONTH_INDEX_SQL} AS number", "net_cents", "wants_cents"
        ),
        "coalesce(max(number), 0)",
    )
    period_aggs = (
        F.expr(
            f"{cents_to_dollars(f'coalesce(sum(if(age = {years_ago}, {cents_col}, 0)), 0)')} AS {period}_{metric}"
        )
        for metric, cents_col in (("spend", "net_cents"), ("wants", "wants_cents"))
        for period, years_ago in (("prior", 1), ("recent", 0))
    )
    growth_exprs = (
        f"if(prior_{metric} > 0, recent_{metric} / prior_{metric} - 1, NULL) AS {metric}_growth"
        for metric in ("spend", "wants")
    )
    wants_growth = round_for_comparison("wants_growth")
    spend_growth = round_for_comparison("spend_growth")
    return (
        indexed_df.selectExpr("*", f"({latest_month_index} - number) div 12 AS age")
        .groupBy("client_id")
        .agg(*period_aggs)
        .selectExpr("*", *growth_exprs)
        .selectExpr(
            "*",
            f"coalesce({wants_growth} > 0 AND {wants_growth} > {spend_growth}, false) AS inflating",
        )
    )


def compute_spending_mix(transactions_df: DataFrame) -> DataFrame:
    """Compute each client's net spend, share of spend and spend rank per merchant category."""
    client_window = "PARTITION BY client_id"
    return aggregate_transactions(transactions_df, "mcc").selectExpr(
        "client_id",
        "mcc",
        "txn_count AS n_transactions",
        f"{cents_to_dollars('net_cents')} AS net_spend",
        f"try_divide(double(net_cents), sum(net_cents) OVER ({client_window})) + 0D AS spend_share",
        f"row_number() OVER ({client_window} ORDER BY net_cents DESC, mcc NULLS LAST) AS spend_rank",
    )
