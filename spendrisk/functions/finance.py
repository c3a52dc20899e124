"""Column expressions for the behavioural features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendrisk import config
from spendrisk.functions.sql_text import (
    cents_to_dollars,
    double,
    is_finite,
    safe_denominator,
    full_days_between,
)


def truncate_to_month(timestamp: str) -> Column:
    """Truncate a timestamp to the first day of its calendar month."""
    return F.expr(f"trunc({timestamp}, 'month')")


def activity_years(first_time: str, last_time: str) -> Column:
    """Return the number of full days between two timestamps, converted to years."""
    return F.expr(
        f"{full_days_between(first_time, last_time)} / {double(config.DAYS_PER_YEAR)}"
    )


def spend_ratio(category_cents: str, net_cents: str) -> Column:
    """Return a category's share of net spend. Refunds can push it below 0 or above 1."""
    return F.expr(
        f"{cents_to_dollars(category_cents)} / {safe_denominator(cents_to_dollars(net_cents))} + 0D"
    )


def dti_ratio(debt: str, income: str) -> Column:
    """Return the ratio of debt to yearly income."""
    return F.expr(f"try_divide({debt}, {income} + {double(config.EPSILON)})")


def savings_rate(income: str, years: str, spend: str) -> Column:
    """Return the unspent fraction of the income earned over the active period."""
    total_income = f"({income} * {years})"
    return F.expr(
        f"try_divide({total_income} - {spend}, {total_income} + {double(config.EPSILON)})"
    )


def is_debt_free(debt: str) -> Column:
    """Return 1 if debt is exactly zero, otherwise 0."""
    return F.expr(f"if({debt} = 0, 1, 0)")


def is_high_saver(rate: str) -> Column:
    """Return 1 if the savings rate exceeds 25%, otherwise 0 (including for a null rate)."""
    return F.expr(f"if({rate} > {double(config.HIGH_SAVINGS_RATE)}, 1, 0)")


def age_risk_factor(age: str) -> Column:
    """Return 1 risk point per year of age under 30 and 1.5 per year over 60."""
    return F.expr(f"""
        CASE
            WHEN {age} < {config.YOUNG_UNDER} THEN {double(config.YOUNG_UNDER)} - {age}
            WHEN {age} > {config.OLD_OVER}
                THEN {double(config.OLD_AGE_WEIGHT)} * ({age} - {config.OLD_OVER})
            ELSE 0
        END""")


def percentile_rank(position: str) -> Column:
    """Convert a `Cohorts.with_positions` struct to a percentile rank in (0, 1], averaging ties."""
    return F.expr(f"({position}.below + {position}.through + 1) / 2 / {position}.total")


def zero_filled(value: str) -> Column:
    """Replace null and non-finite values with 0."""
    return F.expr(f"if({is_finite(value)}, {value}, 0)")


def log_scaled(value: str) -> Column:
    """Return ln(1 + x), or 0 where the result would be null or non-finite."""
    return F.expr(f"if({value} > -1 AND {is_finite(value)}, log1p({value}), 0)")
