"""Reports over a scored portfolio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_THRESHOLD, DISCOUNTS, OLD_OVER, YOUNG_UNDER
from spendrisk.functions import scoring
from spendrisk.functions.sql_text import cents_to_dollars, stack, string
from spendrisk.operators.activity import aggregate_transactions
from spendrisk.operators.cohorts import DEFAULT_COHORT, Cohorts


def sweep_thresholds(scores: DataFrame) -> DataFrame:
    """Compute approvals and approved debt at each threshold from 0 to 100.

    Clients are pre-aggregated by final score, which has fewer than 100 distinct values.
    """
    histogram = (
        scores.groupBy("final_score")
        .agg(F.expr("count(*) AS n"), F.expr("sum(total_debt) AS debt"))
        .selectExpr(
            "coalesce(sum(n), 0) AS n_clients",
            "sort_array(collect_list(struct(final_score, n, debt))) AS bars",
        )
    )
    return (
        histogram.selectExpr("*", "explode(sequence(0, 100)) AS threshold")
        .selectExpr("*", "filter(bars, bar -> bar.final_score < threshold) AS accepted")
        .selectExpr("*", "aggregate(accepted.n, 0L, (a, b) -> a + b) AS n_accepted")
        .selectExpr(
            "threshold",
            "n_accepted",
            "n_clients - n_accepted AS n_rejected",
            "try_divide(n_accepted, n_clients) AS approval_rate",
            "aggregate(accepted.debt, 0D, (a, b) -> a + b) AS accepted_debt",
        )
    )


def summarize_by_region(decisions: Cohorts) -> DataFrame:
    """Summarise risk bands, rejection rate, median income and total debt by geographic cluster."""
    columns = (
        "geo_cluster",
        "risk_band",
        "final_score",
        "decision",
        "yearly_income",
        "total_debt",
    )
    regions = Cohorts(
        decisions.rows.selectExpr(
            "coalesce(string(geo_cluster), 'none') AS cohort", *columns
        ),
        decisions.n_rows,
    )
    bands = ("LOW", "MEDIUM", "HIGH")
    return (
        regions.stored_if_large()
        .with_quantiles({"median": "yearly_income"}, [0.5])
        .rows.groupBy("cohort", "geo_cluster")
        .agg(
            F.expr("count(*) AS n_clients"),
            *(
                F.expr(f"count_if(risk_band = '{band}') AS n_{band.lower()}")
                for band in bands
            ),
            F.expr("avg(final_score) AS mean_score"),
            F.expr("avg(int(decision = 'REJECT')) AS reject_rate"),
            F.expr("max(median[0]) AS median_income"),
            F.expr("sum(total_debt) AS total_debt"),
        )
        .drop("cohort")
    )


def compute_approval_rates_by_age(decisions: DataFrame) -> DataFrame:
    """Compute each age group's approval rate and its ratio to the highest non-null group's rate."""
    age_group_expr = f"""
        CASE
            WHEN current_age < {YOUNG_UNDER} THEN 'under {YOUNG_UNDER}'
            WHEN current_age <= {OLD_OVER} THEN '{YOUNG_UNDER} to {OLD_OVER}'
            WHEN current_age > {OLD_OVER} THEN 'over {OLD_OVER}'
        END AS age_group"""
    rates = decisions.groupBy(F.expr(age_group_expr)).agg(
        F.expr("count(*) AS n_clients"),
        F.expr("avg(final_score) AS mean_score"),
        F.expr("avg(int(decision = 'ACCEPT')) AS approval_rate"),
    )
    max_rate = "max(approval_rate) OVER (PARTITION BY age_group IS NULL)"
    impact_ratio = f"if(age_group IS NULL, NULL, try_divide(approval_rate, {max_rate})) AS impact_ratio"
    return rates.selectExpr("*", impact_ratio)


def filter_accepted_due_to_discounts(
    scores: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the accepted clients who would have been rejected on their `undiscounted_score`."""
    undiscounted = scores.withColumn(
        "undiscounted_score", scoring.final_score("base_score")
    )
    return undiscounted.filter(
        f"undiscounted_score >= {threshold} AND final_score < {threshold}"
    )


def compute_discount_impact(
    scores: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Measure the impact of each discount rule by rescoring every client without it."""
    excluded_rules = {f"without_{i}": rule for i, rule in enumerate(DISCOUNTS)}
    remaining_rules = {
        name: [r for r in DISCOUNTS if r != rule]
        for name, rule in excluded_rules.items()
    }
    rescored = (
        scores.withColumns(
            {name: scoring.discount(rules) for name, rules in remaining_rules.items()}
        )
        .withColumns(
            {
                name: scoring.adjusted_score("base_score", name)
                for name in excluded_rules
            }
        )
        .withColumns({name: scoring.final_score(name) for name in excluded_rules})
    )
    impact_exprs = (f"""struct(
            count_if({scoring.DISCOUNT_CONDITIONS[rule]}) AS n_earned,
            avg({name} - final_score) FILTER (WHERE {scoring.DISCOUNT_CONDITIONS[rule]}) AS mean_points_saved,
            count_if(final_score < {threshold} AND {name} >= {threshold}) AS n_decisions_changed
        ) AS {name}""" for name, rule in excluded_rules.items())
    unpivot_expr = stack(
        ((string(rule), name) for name, rule in excluded_rules.items()),
        "rule",
        "impact",
    )
    return (
        rescored.selectExpr(*impact_exprs)
        .selectExpr(unpivot_expr)
        .select("rule", "impact.*")
    )


def aggregate_spend_by_band(transactions: DataFrame, bands: DataFrame) -> DataFrame:
    """Aggregate spend by risk band and category, given one `(client_id, risk_band)` row per client.

    Pre-aggregating by client and category prevents high-volume clients from skewing the join and
    replaces a distinct count of clients with a plain count.
    """
    spend = (
        aggregate_transactions(transactions, "mcc")
        .join(bands, "client_id")
        .groupBy("risk_band", "mcc")
        .agg(
            F.expr("sum(txn_count) AS n_transactions"),
            F.expr("count(*) AS n_clients"),
            F.expr(f"{cents_to_dollars('sum(net_cents)')} AS net_spend"),
        )
    )
    with_band_size = spend.join(bands.groupBy("risk_band").count(), "risk_band")
    return with_band_size.selectExpr("*", "n_clients / count AS client_share").drop(
        "count"
    )


def compute_band_migration(scores: DataFrame, baseline_cohort: str) -> DataFrame:
    """Compute risk band transitions from `baseline_cohort` to the current cohort."""
    score_pairs = scores.groupBy("client_id").agg(
        F.expr(
            f"max(if(cohort = {string(baseline_cohort)}, final_score, NULL)) AS earlier"
        ),
        F.expr(
            f"max(if(cohort = {string(DEFAULT_COHORT)}, final_score, NULL)) AS later"
        ),
    )
    bands = {
        "from_band": F.coalesce(scoring.risk_band("earlier"), F.lit("NEW")),
        "to_band": scoring.risk_band("later"),
    }
    return (
        score_pairs.withColumns(bands)
        .groupBy("from_band", "to_band")
        .agg(
            F.expr("count(*) AS n_clients"),
            F.expr("avg(later - earlier) AS mean_score_change"),
        )
        .selectExpr(
            "from_band",
            "to_band",
            "n_clients",
            "n_clients / sum(n_clients) OVER (PARTITION BY from_band) AS share",
            "mean_score_change",
        )
    )
