"""Tests for supervised models, evaluated on holdout clients."""

import pytest

from spendrisk.config import BASELINE_DATE
from spendrisk.jobs.side_models import apply_side_models
from spendrisk.operators import risk, tuning
from spendrisk.plans import ingestion, personas, supervised, training
from spendrisk.plans.lender import Lender
from spendrisk.sources.models import read_model
from spendrisk.sources.versions import read_published
from tests.brute_force import roc_auc
from tests.sample_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, index_by_client, expected_rows


def get_latest_labels(spark, data_dir: str):
    reviews_df = Lender(spark, data_dir).raw("expert_reviews")
    reviews_df = reviews_df.dropna(subset=["client_id", "high_risk"])
    ordered = reviews_df.toPandas().sort_values(
        ["reviewed_at", "review_id"], na_position="first"
    )
    return ordered.groupby("client_id").high_risk.last().astype(float)


def test_fraud_classifier_meets_minimum_holdout_auc(spark, large_dir, output):
    actual = index_by_client(
        supervised.fraud_label_classifier(spark, large_dir, output)
    )
    assert actual.label.equals(
        index_by_client(expected_rows("fraud_client_labels", large_dir)).label
    )
    assert actual.cohort.equals(
        index_by_client(ingestion.split_users(spark, large_dir)).cohort
    )
    assert actual.probability.between(0, 1).all()

    holdout = actual[actual.cohort == "test"].dropna()
    auc = roc_auc(holdout.label, holdout.probability)
    assert auc >= 0.75
    assert holdout.probability.mean() == pytest.approx(holdout.label.mean(), abs=0.05)
    metrics_df = read_published(spark, f"{output}/fraud_classifier", "metrics").where(
        "cohort = 'test'"
    )
    assert metrics_df.first()[1:] == pytest.approx(
        (len(holdout), holdout.label.mean(), auc)
    )


def test_second_stage_auc_is_at_least_anomaly_score_auc(spark, large_dir, output):
    actual = index_by_client(supervised.two_stage_risk_model(spark, large_dir, output))
    assert actual.label.equals(
        get_latest_labels(spark, large_dir).reindex(actual.index)
    )

    holdout = actual[actual.cohort == "test"].dropna()
    aucs = (
        roc_auc(holdout.label, -holdout.raw_score),
        roc_auc(holdout.label, holdout.probability),
    )
    assert aucs[1] >= max(0.75, aucs[0])
    metrics_df = read_published(spark, f"{output}/second_stage", "metrics").where(
        "cohort = 'test'"
    )
    assert metrics_df.first()[3:] == pytest.approx(aucs)


def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, odd_dir, tmp_path
):
    original = index_by_client(supervised.two_stage_risk_model(spark, odd_dir))
    holdout_ids = set(original.index[original.cohort == "test"])
    tables = {name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    tables["expert_reviews"] = [
        (*review[:3], not review[3]) if review[1] in holdout_ids else review
        for review in tables["expert_reviews"]
    ]
    perturbed = index_by_client(
        supervised.two_stage_risk_model(spark, write_tables(tmp_path, tables))
    )
    assert not perturbed.label.equals(original.label)
    assert perturbed.probability.tolist() == pytest.approx(
        original.probability.tolist()
    )


def test_single_class_labels_yield_null_probabilities(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["fraud_labels"] = [(txn_id, False) for txn_id, _ in tables["fraud_labels"]]
    actual = index_by_client(
        supervised.fraud_label_classifier(spark, write_tables(tmp_path, tables))
    )
    assert len(actual) > 0 and actual.probability.isna().all()


def test_reloaded_side_models_reproduce_report_predictions(
    spark, odd_dir, output, tmp_path
):
    predictions_df = supervised.apply_side_models(spark, odd_dir, output)
    current_df = predictions_df.where("population = 'present'")
    for report, report_cols, output_cols in (
        (personas.personas_kmeans, ["persona", "distance"], ["persona", "distance"]),
        (personas.personas_gaussian_mixture, ["memberships"], ["memberships"]),
        (supervised.fraud_label_classifier, ["probability"], ["fraud_probability"]),
        (supervised.two_stage_risk_model, ["probability"], ["high_risk_probability"]),
    ):
        expected_df = (
            report(spark, odd_dir)
            .select("client_id", *report_cols)
            .toDF("client_id", *output_cols)
        )
        assert_same_rows(
            current_df.select(expected_df.columns).toArrow(), expected_df.toArrow()
        )
    snapshots = expected_rows("feature_backfill", odd_dir).to_pandas()
    baseline = predictions_df.where("population = 'earlier'").dropna().toPandas()
    assert set(baseline.client_id) == set(
        snapshots.client_id[snapshots.as_of == BASELINE_DATE]
    )

    features_df = read_published(spark, f"{output}/population_features")
    features_df.drop("dti_ratio").write.parquet(f"{tmp_path}/short")
    model_paths = (output, Lender(spark, odd_dir).models_path)
    with pytest.raises(ValueError, match="lacks the model input.* dti_ratio"):
        apply_side_models(
            spark, f"{tmp_path}/short", *model_paths, f"{tmp_path}/predicted", "current"
        )


def test_side_models_read_transactions_once(spark, empty_dir, monkeypatch):
    original_transactions = Lender.transactions
    calls = []

    def spy_transactions(lender: Lender):
        calls.append(lender)
        return original_transactions(lender)

    monkeypatch.setattr(Lender, "transactions", spy_transactions)
    supervised.apply_side_models(spark, empty_dir)
    assert len(calls) == 1


def test_proposed_model_reproduces_reported_auc(spark, medium_dir, output):
    trials = training.tune_anomaly_model(spark, medium_dir, output).toPandas()
    assert len(trials) == len(tuning.DEFAULT_GRID) and trials.proposed.sum() == 1
    assert trials.groupby("n_trees").stability.mean().is_monotonic_increasing
    proposed = trials[trials.proposed].iloc[0]
    assert (
        proposed.train_auc
        == trials.train_auc[trials.stability >= tuning.STABILITY_THRESHOLD].max()
    )

    model = read_model(spark, f"{output}/proposed_model")
    features_df = training.build_feature_sets(spark, medium_dir).where(
        "cohort = 'test'"
    )
    scores = index_by_client(risk.score(features_df, model)).raw_score
    labels = get_latest_labels(spark, medium_dir).reindex(scores.index)
    assert roc_auc(labels, -scores) == pytest.approx(proposed.test_auc)


def test_selects_most_stable_trial_when_none_meets_threshold():
    trials = [
        tuning.Trial(None, None, 0.5, 0.4, None),
        tuning.Trial(None, None, 0.7, 0.2, None),
    ]
    assert tuning.select_best_trial(trials) is trials[1]
