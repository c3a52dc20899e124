"""Tests for the feature, training and scoring stages, individually and as a resumable pipeline."""

import math

import numpy as np
import pandas as pd
import pytest

from spendrisk import cli
from spendrisk.config import BEHAVIORAL_FEATURES, MODEL_FEATURES
from spendrisk.jobs import score, train
from spendrisk.jobs.build_features import FeatureSetPaths
from spendrisk.jobs.lookup import lookup_clients
from spendrisk.plans import ingestion, monitoring, training
from spendrisk.sources.feature_files import write_features
from spendrisk.sources.holdout import read_holdout_ids
from spendrisk.sources.models import read_centroids, read_model
from spendrisk.sources.raw_files import RawFiles
from spendrisk.sources.versions import get_current_version, read_published
from tests import brute_force
from tests.sample_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    index_by_client,
    expected_rows,
    rank_correlation,
)


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory) -> str:
    """Run the full pipeline on the edge-case tables and return its output folder."""
    output = str(tmp_path_factory.mktemp("finished"))
    training.assess_holdout_end_to_end(spark, odd_dir, output)
    return output


def test_features_are_computed_independently_per_cohort(
    spark, odd_dir, output, tmp_path
):
    actual = index_by_client(training.build_feature_sets(spark, odd_dir, output))
    assert actual.cohort.equals(
        index_by_client(ingestion.split_users(spark, odd_dir)).cohort
    )
    users = index_by_client(expected_rows("prepare_users", odd_dir))

    for cohort, members in actual.groupby("cohort"):
        tables = generate_edge_case_tables()
        tables["user_profiles"] = [
            (user[0], user[1], str(users.yearly_income[user[0]]), user[3])
            for user in tables["user_profiles"]
            if user[0] in members.index
        ]
        expected = expected_rows(
            "behavioral_features", write_tables(tmp_path / cohort, tables)
        )
        cohort_features = members[list(BEHAVIORAL_FEATURES)]
        pd.testing.assert_frame_equal(
            cohort_features, index_by_client(expected), rtol=1e-9
        )

    paths = FeatureSetPaths(get_current_version(spark, f"{output}/features"))
    assert paths.version.manifest["n_users"] == actual.cohort.value_counts().to_dict()
    holdout_ids = index_by_client(read_holdout_ids(spark, paths.holdout_ids)).index
    assert list(holdout_ids) == list(actual.index[actual.cohort == "test"])

    coords = users[["latitude", "longitude"]].dropna()
    centroids = np.array(
        [centroid[1:] for centroid in read_centroids(spark, paths.centroids)]
    )
    nearest = brute_force.squared_distances(coords.to_numpy(), centroids).argmin(axis=1)
    assert actual.geo_cluster.dropna().to_dict() == dict(zip(coords.index, nearest))
    train_coords = coords[actual.cohort[coords.index] == "train"]
    np.testing.assert_allclose(
        train_coords.groupby(actual.geo_cluster).mean(), centroids, atol=0.1
    )


def test_model_is_fitted_on_train_cohort(spark, medium_dir, output):
    actual = index_by_client(training.train_anomaly_model(spark, medium_dir, output))
    paths = FeatureSetPaths(get_current_version(spark, f"{output}/features"))
    features = index_by_client(paths.read(spark))[list(MODEL_FEATURES)]
    is_train = actual.cohort == "train"
    scaled = (
        (features - features[is_train].mean()) / features[is_train].std(ddof=0)
    ).fillna(0)

    np.testing.assert_allclose(np.stack(actual.scaled), scaled, atol=1e-9)
    expected_scores = 0.5 - 2 ** (
        -actual.path_length / brute_force.average_path_length(256)
    )
    np.testing.assert_allclose(actual.raw_score, expected_scores, atol=1e-12)
    reference_path_lengths = brute_force.mean_path_lengths(scaled[is_train].to_numpy())
    assert rank_correlation(actual.raw_score[is_train], reference_path_lengths) >= 0.85


def test_ranks_and_discounts_are_computed_within_holdout_cohort(spark, finished):
    actual = index_by_client(
        read_published(spark, f"{finished}/assessment", "decisions")
    )
    features = index_by_client(read_published(spark, f"{finished}/features", "test"))
    discipline = features.financial_discipline_score
    base_scores = 100 - 100 * actual.raw_score.round(9).rank(pct=True)
    discount = 0.4 * features.is_debt_free + 0.25 * features.high_savings_behavior
    discount += 0.15 * (discipline.round(9) >= round(discipline.quantile(0.75), 9))
    final_scores = (
        (base_scores * (1 - discount.clip(upper=0.75))).clip(5, 95).round(9).round()
    )

    assert list(actual.index) == list(features.index)
    np.testing.assert_allclose(actual.base_score, base_scores, atol=1e-9)
    np.testing.assert_allclose(actual.discount, discount)
    assert actual.final_score.tolist() == final_scores.tolist()
    assert actual.decision.tolist() == [
        "REJECT" if s >= 70 else "ACCEPT" for s in final_scores
    ]
    np.testing.assert_allclose(
        actual.base_value + actual.shap_values.map(sum), actual.path_length
    )
    attributions_df = read_published(spark, f"{finished}/assessment", "attributions")
    assert attributions_df.count() == 16 * len(actual)


def test_cohort_balance_matches_population_stability_index(spark, odd_dir, finished):
    cohorts = [
        read_published(spark, f"{finished}/features", name)
        for name in ("train", "test")
    ]
    cohorts = [df.toPandas().round(9) for df in cohorts]
    rows = monitoring.cohort_balance(spark, odd_dir).collect()
    assert {row.feature for row in rows} == set(BEHAVIORAL_FEATURES)
    for feature, n_bins, psi in rows:
        ordered = sorted(cohorts[0][feature])
        edges = sorted(
            {ordered[math.ceil(k * len(ordered) / 10) - 1] for k in range(1, 10)}
        )
        bins = [np.searchsorted(edges, cohort[feature]) for cohort in cohorts]
        p, q = (
            np.maximum(np.bincount(b, minlength=len(edges) + 1) / len(b), 1e-4)
            for b in bins
        )
        assert (n_bins, psi) == pytest.approx((len(edges) + 1, (q - p) @ np.log(q / p)))


def test_resumed_run_matches_uninterrupted_run(
    spark, reversed_odd_dir, finished, output
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(train, "read_model", raise_interrupt)
        training.assess_holdout_end_to_end(spark, reversed_odd_dir, output)
    with pytest.raises(FileNotFoundError):
        read_model(spark, f"{output}/model")

    resumed_df = training.assess_holdout_end_to_end(spark, reversed_odd_dir, output)
    expected_df = read_published(spark, f"{finished}/assessment", "decisions").select(
        resumed_df.columns
    )
    assert_same_rows(resumed_df.toArrow(), expected_df.toArrow())

    rejected_df = training.assess_holdout_end_to_end(
        spark, reversed_odd_dir, output, threshold=0
    )
    assert {row.decision for row in rejected_df.collect()} == {"REJECT"}
    stages = ("features", "model", "assessment")
    assert [
        int(get_current_version(spark, f"{output}/{s}").name[1:]) for s in stages
    ] == [1, 2, 2]


def test_scoring_fails_on_holdout_id_mismatch(spark, finished, output, monkeypatch):
    monkeypatch.setattr(
        FeatureSetPaths, "table", lambda paths, _: f"{paths.version.folder}/train"
    )
    paths = FeatureSetPaths(get_current_version(spark, f"{finished}/features"))
    with pytest.raises(ValueError, match="not the hold-out ids"):
        score.assess_holdout(
            spark, paths, f"{finished}/model", RawFiles.in_folder(output), output
        )


def test_training_requires_at_least_two_clients(spark, finished, tmp_path, output):
    single_client_df = read_published(spark, f"{finished}/features", "train").limit(1)
    write_features(single_client_df, f"{tmp_path}/one")
    with pytest.raises(ValueError, match="at least two clients"):
        train.train_model(spark, f"{tmp_path}/one", output)


def test_lookup_preserves_cohort_score_and_recomputes_decision(spark, finished):
    stored = read_published(spark, f"{finished}/assessment", "decisions").first()
    ids = [stored.client_id, 424242]
    matched_df, missing_df = lookup_clients(
        spark, f"{finished}/assessment", ids * 2, threshold=0
    )
    actual = matched_df.select(
        "final_score", "adjusted_score", "total_debt", "decision"
    ).collect()
    assert (
        actual
        == [(stored.final_score, stored.adjusted_score, stored.total_debt, "REJECT")]
        * 8
    )
    assert math.isclose(
        matched_df.where("position = 8").first().running_total, stored.path_length
    )
    assert missing_df.collect() == [(424242,)]


def test_malformed_dates_are_counted_without_strict_mode(spark, odd_dir, finished):
    rows = expected_rows("validate_transactions", odd_dir)["problems"].to_pylist()
    n_malformed = get_current_version(spark, f"{finished}/features").manifest[
        "malformed_dates"
    ]
    assert n_malformed == sum("bad_date" in problems for problems in rows) > 0


def test_individual_cli_commands_match_end_to_end_run(
    spark, odd_dir, finished, output, capsys
):
    def run_cli(command: str) -> int:
        return cli.main(command.split(), spark)

    export_dir = get_current_version(spark, f"{finished}/export").folder
    input_args = f"--input {export_dir}"
    assert run_cli(f"prepare {input_args} --output {output} --strict") == 1
    assert run_cli(f"prepare {input_args} --output {output}") == 0
    assert run_cli(f"features {input_args} --output {output}/f --format csv") == 0
    assert (
        run_cli(f"train --features {output}/f/train --output {output}/m --format csv")
        == 0
    )
    score_args = f"--features {output}/f/test --output {output}/s --format csv"
    assert run_cli(f"score {score_args} --model {output}/absent") == 1
    assert run_cli(f"score {score_args} --model {output}/m") == 0
    decision_args = f"--users {export_dir}/users.csv --output {output}/d"
    assert run_cli(f"score {score_args} --model {output}/m {decision_args}") == 0
    assert run_cli(f"assess {input_args} --output {finished} --strict") == 1
    assert run_cli(f"assess {input_args} --output {finished}") == 0

    actual_df = read_published(spark, f"{output}/d", "decisions")
    expected_df = read_published(spark, f"{finished}/assessment", "decisions")
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())

    scores_df = read_published(spark, f"{finished}/assessment", "scores")
    assert_same_rows(
        read_published(spark, f"{output}/s").toArrow(), scores_df.toArrow()
    )
    users_df = read_published(spark, f"{output}/prepared_users")
    assert_same_rows(users_df.toArrow(), expected_rows("prepare_users", odd_dir))
    show_command = f"show --assessment {finished}/assessment"
    assert run_cli(f"{show_command} {scores_df.first().client_id}") == 0
    stdout = capsys.readouterr().out
    assert "9 other features" in stdout and "$" in stdout
    assert run_cli(show_command) == 0
    assert "mean_abs_shap" in capsys.readouterr().out


def test_report_runs_by_name_and_rejects_unsupported_options(spark, odd_dir, output):
    command = ["report", "monthly_spend", "--tables", odd_dir, "--output", output]
    assert cli.main([*command, "--threshold", "50"], spark) == 1
    assert cli.main(command, spark) == 0
    published_df = read_published(spark, f"{output}/reports/monthly_spend")
    assert_same_rows(published_df.toArrow(), expected_rows("monthly_spend", odd_dir))
