"""Tests comparing the approximate reports with exact results."""

import numpy as np
import pandas as pd
import pytest

from spendrisk.config import DISTRESS_MCCS, GAMBLING_MCCS
from spendrisk.plans import estimates, explanations
from spendrisk.sources.versions import read_published
from tests.support import index_by_client, expected_rows


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(values: pd.Series, percent: int, estimate: float) -> None:
    n = len(values)
    level = percent / 100
    tolerance = 1e-9 * max(1, abs(estimate))
    assert (values < estimate - tolerance).sum() <= (level + 0.002) * n + 1
    assert (values <= estimate + tolerance).sum() >= (level - 0.002) * n - 1


def test_feature_quantiles_are_within_rank_tolerance(spark, data_dir):
    features = index_by_client(expected_rows("behavioral_features", data_dir))
    rows = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 15 * 4
    for row in rows:
        assert row.n_values == len(features)
        assert_near_quantile(features[row.feature], row.percent, row.value)


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    transactions = expected_rows("prepare_transactions", data_dir).to_pandas()
    amounts = {
        mcc: group.amount
        for mcc, group in transactions.groupby(transactions.mcc.fillna(-1))
    }
    rows = estimates.approx_amount_quantiles(spark, data_dir).fillna(-1).collect()
    assert len(rows) == 4 * len(amounts)
    for row in rows:
        assert row.n_transactions == len(amounts[row.mcc])
        assert_near_quantile(amounts[row.mcc], row.percent, row.amount)


def test_client_counts_are_within_five_percent(spark, data_dir):
    transactions = expected_rows("prepare_transactions", data_dir).to_pandas()
    transactions = transactions.dropna(subset=["client_id", "transaction_time"])
    expected = {}
    signals = {"any": None, "distress": DISTRESS_MCCS, "gambling": GAMBLING_MCCS}
    for signal, codes in signals.items():
        subset = transactions[transactions.mcc.isin(codes)] if codes else transactions
        seen_ids = set()
        for month, ids in subset.client_id.groupby(
            subset.transaction_time.dt.strftime("%Y-%m-01")
        ):
            seen_ids |= set(ids)
            client_counts = pytest.approx(
                (ids.nunique(), len(seen_ids)), rel=0.05, abs=2
            )
            expected[signal, month] = (len(ids), client_counts)
    actual = estimates.approx_active_clients(spark, data_dir).collect()
    assert {
        (r.signal, str(r.month)): (r.n_transactions, r[3:]) for r in actual
    } == expected


def test_approx_base_scores_are_within_half_a_point(spark, data_dir, output):
    approx = index_by_client(estimates.approx_base_risk(spark, data_dir, output))
    exact = index_by_client(expected_rows("risk_scores", data_dir))
    tie_counts = approx.raw_score.round(9).map(approx.raw_score.round(9).value_counts())
    adjusted = approx.base_score * (1 - approx.discount.clip(upper=0.75))

    assert (
        (approx.base_score - exact.base_score).abs()
        <= 0.5 + 100 * tie_counts / len(exact)
    ).all()
    assert approx.sort_values("raw_score").base_score.is_monotonic_decreasing
    np.testing.assert_allclose(approx.discount, exact.discount)
    assert approx.final_score.tolist() == adjusted.clip(5, 95).round(9).round().tolist()
    assert read_published(spark, f"{output}/score_summary").count() == 1000


def test_sampled_feature_importance_is_close_to_exact(spark, data_dir):
    approx = (
        estimates.approx_feature_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    exact = explanations.global_feature_importance(spark, data_dir, top=16).toPandas()
    exact = exact.set_index("feature").mean_abs_shap
    n_clients = expected_rows("prepare_users", data_dir).num_rows

    assert approx.n_clients.tolist() == [n_clients] * 16
    assert approx.n_explained.tolist() == pytest.approx(
        [min(n_clients, 5000)] * 16, rel=0.05
    )
    assert (approx.mean_abs_shap - exact).abs().max() <= 0.1 * exact.max()
