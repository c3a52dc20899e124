"""Data quality checks for raw rows that cleaning would drop, zero-fill, impute or double-count."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.functions import parsing
from spendrisk.functions.sql_text import array, cents_to_dollars, stack, string
from spendrisk.operators.cleaning import (
    get_active_client_ids,
    build_category_lookup,
    clean_profiles,
)
from spendrisk.operators.joins import join_lookup
from spendrisk.session import materialize_with_metric

TRANSACTION_CHECKS = {
    "no_client": "client_id IS NULL",
    "unknown_client": "client_id IS NOT NULL AND _has_profile IS NULL",
    "bad_amount": "_amount IS NULL",
    "no_date": "coalesce(date, '') = ''",
    "bad_date": "date != '' AND _time IS NULL",
    "no_mcc": "mcc IS NULL",
    "unknown_mcc": "mcc IS NOT NULL AND _is_listed IS NULL",
    "repeated_id": "_is_repeated",
}

PROFILE_CHECKS = {
    "inactive": "_is_active IS NULL",
    "bad_income": "yearly_income IS NULL",
    "bad_debt": "total_debt IS NULL",
    "bad_per_capita_income": "per_capita_income IS NULL",
    "no_age": "current_age IS NULL",
    "no_coordinates": "latitude IS NULL OR longitude IS NULL",
    "bad_coordinates": """latitude IS NOT NULL AND longitude IS NOT NULL
        AND (abs(latitude) > 90 OR abs(longitude) > 180)""",
}


def check_transactions(
    raw_df: DataFrame, users_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Return the raw transactions with a `problems` column listing each row's failed checks."""
    duplicate_ids_df = raw_df.groupBy("id").count().filter("count > 1")
    flagged_ids_df = duplicate_ids_df.selectExpr("id", "true AS _is_repeated")
    duplicates_df, n_duplicates = materialize_with_metric(flagged_ids_df)
    known_clients_df = users_df.selectExpr("id AS client_id", "true AS _has_profile")
    known_mccs_df = build_category_lookup(categories_df).selectExpr(
        "mcc", "true AS _is_listed"
    )

    joined_df = join_lookup(
        raw_df, known_mccs_df, ["mcc"], "left", categories_df.count()
    )
    joined_df = join_lookup(
        joined_df,
        known_clients_df,
        ["client_id"],
        "left",
        known_clients_df.count(),
        keys_like=raw_df,
    )
    joined_df = join_lookup(
        joined_df, duplicates_df, ["id"], "left", n_duplicates, keys_like=raw_df
    )
    parsed_cols = {
        "_amount": parsing.parse_amount("amount"),
        "_time": parsing.parse_time("date"),
    }
    return joined_df.withColumns(parsed_cols).select(
        *raw_df.columns, _build_problems_column(TRANSACTION_CHECKS)
    )


def check_profiles(users_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Return the raw profiles with a `problems` column listing each row's failed checks."""
    active_df = get_active_client_ids(transactions_df).selectExpr(
        "client_id", "true AS _is_active"
    )
    profiles_df = clean_profiles(
        users_df.selectExpr("*", "struct(*) AS _raw"), carry=["_raw"]
    )
    return profiles_df.join(active_df, "client_id", "left").select(
        "_raw.*", _build_problems_column(PROFILE_CHECKS)
    )


def count_problems(flagged_df: DataFrame, check_names: Collection[str]) -> DataFrame:
    """Count the rows that fail each check, including checks with no failures."""
    count_exprs = (
        f"count_if(array_contains(problems, {string(name)})) AS {name}"
        for name in check_names
    )
    unpivot_expr = stack(
        ((string(name), name) for name in check_names), "problem", "n_rows"
    )
    return flagged_df.selectExpr(*count_exprs).selectExpr(unpivot_expr)


def compute_category_coverage(
    transactions_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Compute the transaction count and net amount for every MCC in either input."""
    usage_df = transactions_df.groupBy("mcc").agg(
        F.expr("count(*) AS n_transactions"), F.expr("sum(cents) AS net_cents")
    )
    lookup_df = build_category_lookup(categories_df).selectExpr("*", "true AS listed")
    return lookup_df.join(usage_df, "mcc", "full").selectExpr(
        "mcc",
        "listed IS NOT NULL AS listed",
        "mcc_description",
        "coalesce(n_transactions, 0) AS n_transactions",
        f"{cents_to_dollars('coalesce(net_cents, 0)')} AS net_amount",
    )


def count_populations(transactions_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Total the clients, transactions and amounts used for features, and those excluded by reason."""
    per_client_df = transactions_df.groupBy("client_id").agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(cents) AS cents")
    )
    population_filters = {
        "active": "id IS NOT NULL AND client_id IS NOT NULL",
        "inactive": "id IS NOT NULL AND client_id IS NULL",
        "unknown_client": "id IS NULL AND client_id IS NOT NULL",
        "no_client": "id IS NULL AND client_id IS NULL",
    }
    total_exprs = (f"""struct(
            count(coalesce(id, client_id)) FILTER (WHERE {condition}) AS n_clients,
            coalesce(sum(n_rows) FILTER (WHERE {condition}), 0) AS n_transactions,
            {cents_to_dollars(f"coalesce(sum(cents) FILTER (WHERE {condition}), 0)")} AS net_amount
        ) AS {name}""" for name, condition in population_filters.items())
    return (
        users_df.select("id")
        .join(per_client_df, F.expr("id = client_id"), "full")
        .selectExpr(*total_exprs)
        .selectExpr(
            stack(
                ((string(name), name) for name in population_filters),
                "population",
                "totals",
            )
        )
        .select("population", "totals.*")
    )


def _build_problems_column(checks: Mapping[str, str]) -> Column:
    check_exprs = (
        f"if({condition}, {array([string(name)])}, array())"
        for name, condition in checks.items()
    )
    return F.expr(f"concat({', '.join(check_exprs)}) AS problems")
