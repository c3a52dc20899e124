"""Clean raw rows into typed transactions, profiles and category descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions import parsing
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.joins import join_lookup

MONEY_COLUMNS = ("yearly_income", "total_debt", "per_capita_income")
PROFILE_COLUMNS = ("client_id", "current_age", *MONEY_COLUMNS, "latitude", "longitude")
REPORTED_PROFILE_COLUMNS = (
    "current_age",
    "yearly_income",
    "total_debt",
    "latitude",
    "longitude",
)

# True for a cleaned transaction whose date is non-empty but failed to parse.
HAS_MALFORMED_DATE = "(coalesce(date, '') != '' AND transaction_time IS NULL)"


def clean_transactions(raw: DataFrame, iso_dates: bool = False) -> DataFrame:
    """Add `transaction_time` and `cents`, and parse `amount` as dollars. No rows are dropped.

    An unparseable amount becomes 0, so the transaction still counts; an unparseable date becomes
    null. Dates must be `yyyy-MM-dd HH:mm:ss`, unless `iso_dates` allows other ISO 8601 formats.
    """
    parse_time = parsing.parse_iso_time if iso_dates else parsing.parse_time
    return raw.withColumns(
        {
            "transaction_time": parse_time("date"),
            "cents": F.coalesce(parsing.parse_cents("amount"), F.lit(0)),
            "amount": F.coalesce(parsing.parse_amount("amount"), F.lit(0.0)),
        }
    )


def clean_profiles(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Key profiles by `client_id`, nulling unparseable money values and non-finite coordinates."""
    money_exprs = {name: parsing.parse_money(name) for name in MONEY_COLUMNS}
    coordinate_exprs = {
        name: parsing.finite_or_null(name) for name in ("latitude", "longitude")
    }
    cleaned_df = raw.withColumns(money_exprs | coordinate_exprs)
    return cleaned_df.selectExpr("id AS client_id", *PROFILE_COLUMNS[1:], *carry)


def get_reported_profiles(profiles: DataFrame) -> DataFrame:
    """Return profiles for reporting, with missing income and debt as 0, never an imputed median."""
    return profiles.drop("per_capita_income").fillna(0, ["yearly_income", "total_debt"])


def get_active_client_ids(transactions: DataFrame) -> DataFrame:
    """Return the distinct IDs of clients with at least one transaction, even a malformed one."""
    return transactions.select("client_id").filter("client_id IS NOT NULL").distinct()


def active_profiles(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the profiles with at least one transaction."""
    return profiles.join(get_active_client_ids(transactions), "client_id", "left_semi")


def impute_income_and_debt(clients: Cohorts, *income_columns: str) -> Cohorts:
    """Impute nulls in `income_columns` with the cohort's exact median, and null debt with 0."""
    median_columns = {f"median_{name}": name for name in income_columns}
    impute_exprs = {
        name: F.expr(f"coalesce({name}, median_{name}[0])") for name in income_columns
    }
    impute_exprs["total_debt"] = F.expr("coalesce(total_debt, 0)")
    return (
        clients.with_quantiles(median_columns, [0.5])
        .with_columns(impute_exprs)
        .drop(*median_columns)
    )


def build_category_lookup(categories: DataFrame) -> DataFrame:
    """Return one `(mcc, mcc_description)` row per valid code.

    Entries that parse to the same `mcc` are deduplicated by keeping the smallest raw `code` string.
    """
    return (
        categories.withColumn("mcc", parsing.parse_category_code("code"))
        .filter("mcc IS NOT NULL")
        .groupBy("mcc")
        .agg(F.expr("min_by(description, code) AS mcc_description"))
    )


def count_invalid_codes(categories: DataFrame) -> int:
    """Count the lookup entries whose key is not a valid category code."""
    return categories.filter(parsing.parse_category_code("code").isNull()).count()


def with_category_description(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `mcc_description`, which is null when the code is missing or not in the lookup."""
    return join_lookup(
        df, build_category_lookup(categories), ["mcc"], "left", categories.count()
    )
