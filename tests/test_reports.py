"""Tests comparing each exact report with its reference SQL query."""

import pytest

from spendrisk.plans.catalog import discover_reports
from spendrisk.plans.definitions import list_sql_reports
from tests.sample_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, expected_rows, session_settings

FOREST_TRAINING_REPORTS = (
    "fit_isolation_forest",
    "train_anomaly_model",
    "assess_holdout_end_to_end",
    "tune_anomaly_model",
)


def assert_report_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        discover_reports()[name](spark, data_dir).toArrow(),
        expected_rows(name, data_dir),
    )


@pytest.mark.parametrize("name", list_sql_reports())
def test_report_matches_sql_on_lender_tables(spark, small_dir, name):
    assert_report_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", list_sql_reports())
def test_report_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_report_matches_sql(spark, name, odd_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "validate_transactions",
        "request_time_features",
        "fraud_client_labels",
        "prepare_users",
        "feature_correlations",
        "feature_drift",
        "score_drift",
        "regional_risk_summary",
        "score_performance",
        "stream_prepare_transactions",
        "stream_live_scoring",
    ],
)
def test_report_matches_sql_with_large_table_plans(spark, odd_dir, name):
    assert_report_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", discover_reports())
def test_report_handles_empty_tables(spark, empty_dir, name):
    if name in list_sql_reports():
        assert_report_matches_sql(spark, name, empty_dir)
    elif name in FOREST_TRAINING_REPORTS:
        with pytest.raises(ValueError, match="at least two clients"):
            discover_reports()[name](spark, empty_dir)
    else:
        assert discover_reports()[name](spark, empty_dir).collect() == []


def test_only_first_quarter_has_null_drift_with_sentinel_date(spark, tmp_path):
    tables = generate_edge_case_tables()
    rows = tables["card_transactions"]
    rows.append((-1, "9999-12-31 00:00:00", *rows[0][2:]))
    drift_df = discover_reports()["score_drift"](
        spark, write_tables(tmp_path, tables)
    ).orderBy("as_of")
    first, *rest = (row.ks_distance for row in drift_df.select("ks_distance").collect())
    assert first is None and None not in rest


@pytest.mark.parametrize(
    "name",
    [
        "spending_cv",
        "age_cushion",
        "risk_migration",
        "feature_drift",
        "stream_live_scoring",
    ],
)
def test_report_matches_sql_with_single_month_and_no_income_or_location(
    spark, tmp_path, name
):
    tables = generate_edge_case_tables()
    transactions = tables["card_transactions"]
    users = tables["user_profiles"]
    tables["card_transactions"] = [
        row for row in transactions if "2024-03" in (row[1] or "")
    ]
    tables["user_profiles"] = [(row[0], row[1], None, row[3]) for row in users]
    assert_report_matches_sql(spark, name, write_tables(tmp_path, tables))


@pytest.mark.parametrize("name", ["monthly_spend", "request_time_features"])
def test_report_matches_sql_in_non_utc_session(spark, odd_dir, name):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_report_matches_sql(spark, name, odd_dir)
