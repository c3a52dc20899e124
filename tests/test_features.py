"""Tests for features and scores against hand-calculated results."""

from datetime import datetime

import pandas as pd
import pytest

from spendrisk.config import Settings
from spendrisk.operators import activity, risk
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.split import compute_holdout_size, split_cohorts
from spendrisk.plans import features, ingestion
from spendrisk.plans.lender import Lender
from spendrisk.sources.versions import get_current_version, read_published
from tests.sample_tables import write_tables
from tests.support import assert_same_rows, index_by_client, expected_rows

USERS = [
    (0, 22, "$30000", "$0"),
    (1, 45, "$60000", "$30000"),
    (2, 70, None, "$90000"),
    (3, 30, "$60000", None),
    (4, 61, "$1000", "$30000"),
    (5, 50, "$999999", "$5"),
]
TRANSACTIONS = [
    ("2020-01-01 23:00:00", 0, "$100.00", 5812),
    ("2020-01-02 01:00:00", 0, "$50.00", 5411),
    ("2020-04-01 00:00:00", 0, "$150.00", 5411),
    ("2020-01-15 12:00:00", 1, "$200.00", 7995),
    ("2020-02-15 12:00:00", 1, "$200.00", 5814),
    ("2020-04-15 12:00:00", 1, "$200.00", 6011),
    ("2020-02-10 08:00:00", 2, "$80.00", 5411),
    ("2020-01-05 00:00:00", 3, "$40.00", 7801),
    ("2020-02-05 00:00:00", 3, "$-40.00", 5812),
    ("2020-01-10 00:00:00", 4, "$-77.00", 9999),
    ("2020-04-10 00:00:00", 4, "oops", 6010),
]
EXPECTED_FEATURES = {
    "txn_sum": [5.707110, 6.398595, 4.394449, 0, 0],
    "txn_mean": [4.615121, 5.303305, 4.394449, 0, 0],
    "txn_count": [3, 3, 1, 2, 2],
    "txn_max": [5.017280, 5.303305, 4.394449, 3.713572, 0],
    "spending_cv": [0.623811, 0, 1.005053, 17.504390, 0],
    "txn_regularity_days": [44.5, 45.5, 1.24, 31, 89.18],
    "days_since_last_txn": [14, 0, 65, 70, 5],
    "dti_ratio": [0, 0.405465, 1.098612, 0, 3.433987],
    "estimated_savings_rate": [0.959417, 0.959863, -80_000_000, 1, 1.309058],
    "distress_txn_count": [0, 1, 0, 0, 1],
    "gambling_spend_ratio": [0, 0.333333, 0, 40_000_000, 0],
    "is_debt_free": [1, 0, 0, 1, 0],
    "high_savings_behavior": [1, 1, 0, 1, 1],
    "financial_discipline_score": [0.283333, 0.381333, 0, 0.333333, 0],
    "age_cushion_interaction": [7.272727, 0, 24.290909, 0, 3],
}

# Input: (raw score, debt-free, high savings, discipline).
# Expected: (base score, discount, final score, decision).
SCORE_CASES = [
    ((-0.20, 0, 0, 0.1), (90, 0, 90, "REJECT")),
    ((-0.10, 1, 1, 0.9), (80, 0.80, 20, "ACCEPT")),
    ((-0.05, 0, 0, 0.2), (70, 0, 70, "REJECT")),
    ((0.00, 1, 0, 0.3), (60, 0.40, 36, "ACCEPT")),
    ((0.02, 1, 1, 0.7), (50, 0.80, 12, "ACCEPT")),
    ((0.04, 0, 0, 0.4), (40, 0, 40, "ACCEPT")),
    ((0.06, 0, 1, 0.5), (25, 0.25, 19, "ACCEPT")),
    ((0.06, 0, 0, 0.7), (25, 0.15, 21, "ACCEPT")),
    ((0.08, 0, 0, 0.0), (10, 0, 10, "ACCEPT")),
    ((0.10, 0, 0, 0.7), (0, 0.15, 5, "ACCEPT")),
]


def test_behavioral_features_for_edge_case_clients(spark, tmp_path):
    rows = [
        (i, *txn, None, None, datetime(2021, 1, 1))
        for i, txn in enumerate(TRANSACTIONS)
    ]
    data_dir = write_tables(
        tmp_path, {"card_transactions": rows, "user_profiles": USERS}
    )
    actual = index_by_client(features.behavioral_features(spark, data_dir)).to_dict(
        "list"
    )
    assert actual == {
        name: pytest.approx(values, abs=1e-6)
        for name, values in EXPECTED_FEATURES.items()
    }


@pytest.mark.usefixtures("any_size")
def test_risk_scores_discounts_and_decisions(spark):
    schema = """client_id bigint, raw_score double, is_debt_free int, high_savings_behavior int,
        financial_discipline_score double"""
    scored_df = spark.createDataFrame(
        [(i, *inputs) for i, (inputs, _) in enumerate(SCORE_CASES)], schema
    )
    decisions_df = risk.with_decisions(
        risk.with_risk_scores(Cohorts.of(scored_df)).rows
    )
    actual = index_by_client(decisions_df)[
        ["base_score", "discount", "final_score", "decision"]
    ]
    assert list(actual.itertuples(index=False, name=None)) == [
        pytest.approx(expected) for _, expected in SCORE_CASES
    ]


@pytest.mark.usefixtures("any_size")
def test_transaction_gaps_are_independent_of_partitioning(spark, odd_dir):
    repartitioned_df = Lender(spark, odd_dir).transactions().repartition(7)
    gaps_df = activity.compute_transaction_gaps(repartitioned_df)
    assert_same_rows(gaps_df.toArrow(), expected_rows("txn_gaps", odd_dir))


@pytest.mark.parametrize(
    ("n", "fraction", "size"), [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7)]
)
def test_holdout_size_rounds_up_without_float_error(n, fraction, size):
    assert compute_holdout_size(n, Settings(test_fraction=fraction)) == size


def test_split_is_uniform_and_depends_only_on_seed(spark, request):
    def get_holdout_ids(n_partitions: int, seed: int) -> set[int]:
        clients_df = (
            spark.range(1001).repartition(n_partitions).selectExpr("id AS client_id")
        )
        split_df = split_cohorts(Cohorts.of(clients_df), Settings(seed=seed)).rows
        return {row.client_id for row in split_df.collect() if row.cohort == "test"}

    holdout_ids = get_holdout_ids(1, 42)
    assert len(holdout_ids) == 201
    assert (
        pd.Series(list(holdout_ids)).floordiv(251).value_counts().between(25, 75).all()
    )
    assert len(holdout_ids & get_holdout_ids(1, 43)) < 80
    request.getfixturevalue("as_if_large")
    assert get_holdout_ids(6, 42) == holdout_ids


@pytest.mark.usefixtures("any_size")
def test_transactions_are_partitioned_by_client_cohort(spark, odd_dir, output):
    cohorts = index_by_client(ingestion.split_users(spark, odd_dir))
    assert list(cohorts.index) == list(
        index_by_client(expected_rows("prepare_users", odd_dir)).index
    )
    assert (cohorts.cohort == "test").sum() == compute_holdout_size(len(cohorts))

    actual_df = ingestion.cohort_transactions(spark, odd_dir, output)
    prepared_df = spark.createDataFrame(expected_rows("prepare_transactions", odd_dir))
    expected_df = prepared_df.join(
        spark.createDataFrame(cohorts.reset_index()), "client_id"
    )
    assert_same_rows(
        actual_df.toArrow(), expected_df.select(actual_df.columns).toArrow()
    )

    version_dir = get_current_version(spark, f"{output}/cohort_transactions").folder
    for cohort, n_rows, n_clients in read_published(
        spark, f"{output}/cohort_counts"
    ).collect():
        assert spark.read.parquet(f"{version_dir}/cohort={cohort}").count() == n_rows
        assert (cohorts.cohort == cohort).sum() == n_clients
