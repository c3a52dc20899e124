"""Test reports on small synthetic datasets against hand-calculated expected values."""

import math
from datetime import date, datetime

import pytest

from spendrisk.operators import drift, experiments, labels, portfolio
from spendrisk.operators.cohorts import Cohorts
from spendrisk.plans import spending
from spendrisk.sources.models import create_small_df
from tests.sample_tables import write_tables


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    """Write sample transactions and score requests, and return the data directory.

    Client 1 has monthly totals of 100, 50 and 240. Clients 2 and 3 have undated transactions
    with very large amounts.
    """
    rows = [
        ("2023-01-10 12:00:00", 1, "$100.00", 5411, datetime(2023, 1, 11)),
        ("2023-02-10 12:00:00", 1, "$50.00", 5812, datetime(2023, 6, 1)),
        ("2024-12-10 12:00:00", 1, "$150.00", 5812, datetime(2024, 12, 11)),
        ("2024-12-11 12:00:00", 1, "$90.00", 6010, datetime(2024, 12, 12)),
        *[(None, 2, "9.9e15", None, datetime(2023, 1, 1))] * 10,
        *(
            (None, 3, amount, None, datetime(2023, 1, 1))
            for amount in ("1e16", "0.01", "-1e16")
        ),
    ]
    tables = {
        "card_transactions": [
            (i, *row[:4], None, None, row[4]) for i, row in enumerate(rows)
        ],
        "score_requests": [
            (1, 1, datetime(2023, 3, 1)),
            (2, 1, datetime(2024, 12, 12)),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("history"), tables)


def test_large_amounts_are_summed_without_precision_loss(spark, history):
    totals_df = spending.txn_aggregates(spark, history).select(
        "client_id", "txn_sum", "txn_max"
    )
    assert sorted(totals_df.collect()) == [
        (1, 390, 150),
        (2, 9.9e16, 9.9e15),
        (3, 0.01, 1e16),
    ]


def test_spending_slope_matches_least_squares_fit(spark, history):
    # Month indices 0, 1 and 23 have a mean of 8; the mean monthly spend is 130.
    sxy = 8 * 30 + 7 * 80 + 15 * 110
    sxx = 64 + 49 + 225
    syy = 900 + 6400 + 12_100
    [row] = spending.spending_slope(spark, history).collect()
    assert row == pytest.approx(
        (1, 3, sxy / sxx, 130 - 8 * sxy / sxx, sxy**2 / sxx / syy)
    )


def test_lifestyle_inflation_flags_tripled_discretionary_spend(spark, history):
    [row] = spending.lifestyle_inflation(spark, history).collect()
    assert row == pytest.approx((1, 150, 240, 50, 150, 0.6, 2, True))


def test_request_time_features_exclude_data_loaded_after_request(spark, history):
    features_df = spending.request_time_features(spark, history).drop(
        "client_id", "requested_at"
    )
    assert sorted(features_df.collect()) == [(1, 1, 100, 0, 49), (2, 4, 390, 1, 0)]


def test_score_drift_matches_ks_statistic(spark):
    rows = [("2024-01-01", x) for x in (-0.1, 0.1, 0.2, 0.4)] + [
        ("2024-04-01", 0.2)
    ] * 2
    scored = Cohorts.of(create_small_df(spark, rows, "cohort string, raw_score double"))
    assert sorted(drift.score_drift(scored).collect()) == [
        ("2024-01-01", 4, pytest.approx(0.15), 0.25, None),
        ("2024-04-01", 2, 0.2, 0, 0.5),
    ]


def test_discount_impact_respects_cap(spark):
    schema = """base_score double, final_score int, is_debt_free int, high_savings_behavior int,
        financial_discipline_score double, discipline_cut double"""
    scores_df = create_small_df(
        spark, [(80, 20, 1, 1, 0.9, 0.5), (90, 54, 1, 0, 0.1, 0.5)], schema
    )
    assert sorted(portfolio.compute_discount_impact(scores_df).collect()) == [
        ("Debt-Free", 2, (48 - 20 + 90 - 54) / 2, 1),
        ("High Discipline", 1, 28 - 20, 0),
        ("High Savings", 1, 36 - 20, 0),
    ]


def test_approvals_by_age_and_calibration(spark):
    rows = [(29, 10, "ACCEPT", 0), (18, 70, "REJECT", 1), (60, 19, "ACCEPT", 1)]
    rows += [(None, 79, "REJECT", None)]
    schema = "current_age int, final_score int, decision string, label int"
    df = create_small_df(spark, rows, schema)
    assert set(portfolio.compute_approval_rates_by_age(df).collect()) == {
        ("under 30", 2, 40, 0.5, 0.5),
        ("30 to 60", 1, 19, 1, 1),
        (None, 1, 79, 0, None),
    }
    assert sorted(labels.compute_calibration(df).collect()) == [
        (10, 2, 2, 0.5),
        (70, 2, 1, 1),
    ]


def test_backtest_counts_distress_in_following_quarter_only(spark):
    scores = [
        ("2024-01-01", *row) for row in [(1, 90, 0), (2, 70, 3), (3, 10, 0), (4, 10, 0)]
    ]
    schema = (
        "cohort string, client_id bigint, final_score int, distress_txn_count bigint"
    )
    txns_df = spark.sql("""
        SELECT client_id, mcc, timestamp(day) AS transaction_time
        FROM VALUES (1, 6010, '2024-01-01'), (1, 6010, '2024-03-31'), (2, 5411, '2024-02-01'),
            (3, 6010, '2024-04-01'), (4, 6010, NULL) AS rows (client_id, mcc, day)""")
    bands_df = experiments.compute_distress_by_band(
        create_small_df(spark, scores, schema), txns_df
    )
    assert sorted(bands_df.collect()) == [
        (date(2024, 1, 1), "HIGH", 2, 1, 0.5, 2, 1, 1, 1),
        (date(2024, 1, 1), "LOW", 2, 0, 0, 0, 2, 0, 0),
    ]


def test_compare_arms_uses_pooled_z_score(spark):
    rows = [("current", "ACCEPT", 1), *[("current", "REJECT", 1)] * 3]
    rows += [("candidate", "REJECT", 0), *[("candidate", "ACCEPT", None)] * 3]
    participants_df = create_small_df(
        spark, rows, "arm string, decision string, label int"
    )
    assert experiments.compare_arms(participants_df).collect() == [
        ("approval", 4, 4, 0.25, 0.75, 0.5, pytest.approx(math.sqrt(2))),
        ("high_risk", 1, 0, 1, None, None, None),
    ]
