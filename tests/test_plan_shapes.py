"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

import re

import pytest

from spendrisk.jobs import build_features
from spendrisk.operators import activity, cleaning, drift
from spendrisk.operators.cohorts import SORT_ROWS_SETTING, Cohorts
from spendrisk.operators.joins import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from spendrisk.plans import explanations, scoring, spending, training
from spendrisk.plans.lender import Lender
from tests.support import assert_same_rows, expected_rows, session_settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_histories_prune_columns_and_aggregate_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(activity.client_histories(Lender(spark, odd_dir).transactions()))
    assert (
        "ReadSchema: struct<date:string,client_id:bigint,amount:string,mcc:int>" in plan
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "partial_sum" in plan.split("Exchange")[-1].splitlines()[1]
    assert "Python" not in plan


def test_histories_shuffle_once_without_skew(spark, odd_dir, plan_of):
    plan = plan_of(Lender(spark, odd_dir).histories())
    assert (
        "ReadSchema: struct<date:string,client_id:bigint,amount:string,mcc:int>" in plan
    )
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("RLIKE(date"),
    ) == (1, 1, 1)


def test_only_hot_clients_are_preaggregated_by_day_with_same_results(
    spark, odd_dir, plan_of
):
    dataset = Lender(spark, odd_dir)
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: 20}):
        skew_aware_df = dataset.histories()
    plan = plan_of(skew_aware_df)
    assert plan.count("Exchange") == 3
    assert "partial_sum" in plan.split("Exchange")[-1].splitlines()[1]
    preaggregated_df = activity.client_histories(dataset.transactions())
    assert_same_rows(
        *(
            df.fillna(0, "gap_days").toArrow()
            for df in (skew_aware_df, preaggregated_df)
        )
    )


def test_score_drift_avoids_case_when_per_snapshot(spark, plan_of):
    scores_df = spark.range(80).selectExpr(
        "string(2000 + id div 2) AS cohort", "id / 1 AS raw_score"
    )
    drift_df = drift.score_drift(Cohorts.of(scores_df))
    assert "CASE WHEN" not in plan_of(drift_df)
    assert [row.ks_distance for row in drift_df.orderBy("cohort").collect()] == [
        None
    ] + [1.0] * 39


def test_category_filter_is_pushed_down_to_parquet(spark, odd_dir, plan_of):
    plan = plan_of(spending.flagged_transactions(spark, odd_dir), "formatted")
    assert re.search(r"PushedFilters: .*In\(mcc", plan)


@pytest.mark.parametrize("report", [spending.monthly_spend, spending.txn_gaps])
def test_dates_are_parsed_once(spark, odd_dir, plan_of, report):
    assert plan_of(report(spark, odd_dir)).count("RLIKE(date") == 1


def test_iso_date_parsing_uses_one_regex_match_and_no_regex_extract(
    spark, odd_dir, plan_of
):
    raw_df = Lender(spark, odd_dir).raw("card_transactions")
    plan = plan_of(
        cleaning.clean_transactions(raw_df, iso_dates=True).select("transaction_time")
    )
    assert plan.count("RLIKE(date") == 1
    assert "regexp_extract" not in plan and "as interval" not in plan


@pytest.mark.parametrize(
    ("report", "calls"),
    [
        (scoring.risk_scores, 1),
        (explanations.top_risk_drivers, 1),
        (explanations.good_outliers, 2),
    ],
)
def test_model_udfs_are_vectorized_and_evaluated_once(
    spark, odd_dir, plan_of, report, calls
):
    plan = plan_of(report(spark, odd_dir))
    assert plan.count("ArrowEvalPython") == calls
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.usefixtures("as_if_large")
def test_large_cohort_avoids_single_partition_sort(spark, plan_of):
    cohorts = Cohorts.of(spark.range(1000).selectExpr("id % 3 * id AS x"))
    plan = plan_of(cohorts.with_positions({"place": "x"}).rows)
    shuffles = re.findall(r"Exchange (\w+\(.*?\)|SinglePartition)", plan)
    assert "Window" in plan and all("_range" in keys for keys in shuffles)


def test_large_cohort_is_scored_with_balanced_partitions_and_few_jobs(
    spark, medium_dir
):
    sc = spark.sparkContext
    large_cohort_conf = {
        SORT_ROWS_SETTING: 90,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    sc.setLocalProperty("spark.jobGroup.id", "large cohort")
    with session_settings(spark, large_cohort_conf):
        scores_df = scoring.risk_scores(spark, medium_dir)
        actual = scores_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert_same_rows(
        actual.drop_columns("task"), expected_rows("risk_scores", medium_dir)
    )
    assert actual["task"].to_pandas().value_counts().max() < len(actual) / 3
    assert len(sc.statusTracker().getJobIdsForGroup("large cohort")) <= 36


def test_transaction_gaps_shuffle_once_without_skew(spark, odd_dir, plan_of):
    assert plan_of(spending.txn_gaps(spark, odd_dir)).count("Exchange") == 1


@pytest.mark.parametrize("client", ["id % 2000", "if(id % 2 = 0, -1, id % 2000)"])
def test_transaction_gap_partition_sizes_stay_bounded_for_large_input(spark, client):
    transactions_df = spark.range(40_000).selectExpr(
        "id",
        f"{client} AS client_id",
        "timestamp_seconds(id * 600) AS transaction_time",
    )
    with session_settings(spark, {TASK_ROWS_SETTING: 1000, HOT_KEY_ROWS_SETTING: 1000}):
        gaps_df = activity.compute_transaction_gaps(transactions_df).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        partition_sizes = gaps_df.toArrow()["task"].to_pandas().value_counts()
    assert partition_sizes.sum() == 40_000 and partition_sizes.max() < 2000


def test_feature_sets_parse_and_shuffle_input_once(
    spark, odd_dir, plan_of, monkeypatch
):
    original_client_table = build_features.client_table
    plans = []

    def client_table_spy(histories, *args):
        plans.append(plan_of(histories))
        return original_client_table(histories, *args)

    monkeypatch.setattr(build_features, "client_table", client_table_spy)
    training.build_feature_sets(spark, odd_dir)
    [plan] = plans
    assert plan.count("Exchange") == 1 and "RLIKE" not in plan
