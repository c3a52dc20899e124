"""Column expressions for the lending policy, from percentile rank to loan decision."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendrisk import config
from spendrisk.functions.sql_text import (
    array,
    clip_to_range,
    round_for_comparison,
    double,
    string,
)

# Eligibility condition for each discount. `discipline_cut` is the cohort's upper quartile.
DISCOUNT_CONDITIONS = {
    "Debt-Free": "is_debt_free = 1",
    "High Savings": "high_savings_behavior = 1",
    "High Discipline": (
        f"{round_for_comparison('financial_discipline_score')} >= {round_for_comparison('discipline_cut')}"
    ),
}


def base_score(position: str) -> Column:
    """Return 100 minus the percentile of a raw score, which need not occur in the population."""
    n_below = f"{position}.below"
    n_at_or_below = f"{position}.through"
    doubled_rank = f"{n_below} + {n_at_or_below} + int({n_at_or_below} > {n_below})"
    return F.expr(f"100 - try_divide(50D * ({doubled_rank}), {position}.total)")


def discount(rules: Iterable[str] = tuple(DISCOUNT_CONDITIONS)) -> Column:
    """Return the uncapped sum of the discounts in `rules` that the client qualifies for."""
    terms = (
        f"if({DISCOUNT_CONDITIONS[rule]}, {double(config.DISCOUNTS[rule])}, 0)"
        for rule in rules
    )
    return F.expr(" + ".join(terms))


def discount_reasons() -> Column:
    """Return the names of the discounts that the client qualifies for, in policy order."""
    names = array(
        f"if({condition}, {string(rule)}, NULL)"
        for rule, condition in DISCOUNT_CONDITIONS.items()
    )
    return F.expr(f"array_compact({names})")


def adjusted_score(base: str, total_discount: str) -> Column:
    """Apply the capped discount to the base score."""
    return F.expr(
        f"{base} * (1 - least({total_discount}, {double(config.MAX_DISCOUNT)}))"
    )


def round_score(score: str) -> Column:
    """Round a score to an integer using half-even rounding."""
    return F.expr(f"int(rint({round_for_comparison(score)}))")


def final_score(adjusted: str) -> Column:
    """Clip the adjusted score to the published range and round it to an integer."""
    return round_score(clip_to_range(adjusted, config.MIN_SCORE, config.MAX_SCORE))


def decision(score: str, threshold: int | str) -> Column:
    """Return REJECT if score >= `threshold` (a number or column), else ACCEPT; null if unscored."""
    is_rejected = f"{score} >= {threshold}"
    return F.expr(
        f"CASE {is_rejected} WHEN true THEN 'REJECT' WHEN false THEN 'ACCEPT' END"
    )


def risk_band(score: str) -> Column:
    """Bucket a score as LOW, MEDIUM or HIGH, independent of the threshold; null if unscored."""
    return F.expr(f"""
        CASE
            WHEN {score} >= {config.HIGH_RISK_FROM} THEN 'HIGH'
            WHEN {score} >= {config.MEDIUM_RISK_FROM} THEN 'MEDIUM'
            WHEN {score} IS NOT NULL THEN 'LOW'
        END""")
