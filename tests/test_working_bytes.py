"""Test the feature stage's intermediate storage and shuffle footprint on synthetic data."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from spendrisk.config import SEED
from spendrisk.jobs import build_features
from spendrisk.operators import activity, cleaning, cohorts
from spendrisk.operators.cohorts import SORT_ROWS_SETTING, Cohorts
from spendrisk.operators.split import TEST, compute_holdout_size, split_cohorts
from spendrisk.plans import training
from spendrisk.sources.versions import write_parquet
from tests.support import assert_same_rows, session_settings


def get_input_size_bytes(df) -> int:
    return sum(Path(urlparse(path).path).stat().st_size for path in df.inputFiles())


def test_feature_sets_shuffle_typical_amounts_as_bigint(spark, small_dir, monkeypatch):
    original_client_histories = activity.client_histories
    cents_dtypes = []

    def client_histories_spy(transactions, volume):
        cents_dtypes.append(dict(transactions.dtypes)["cents"])
        return original_client_histories(transactions, volume)

    monkeypatch.setattr(activity, "client_histories", client_histories_spy)
    training.build_feature_sets(spark, small_dir)
    assert cents_dtypes == ["bigint"]


@pytest.mark.parametrize(
    ("cents", "kind"),
    [
        ([2**60, 2**60 + 1, -7], "bigint"),
        ([2**61] * 5, "decimal(38,0)"),
        ([10**30, 1, -(10**30)], "decimal(38,0)"),
    ],
)
def test_cents_are_downcast_only_when_sums_cannot_overflow(spark, cents, kind):
    df = spark.createDataFrame([(str(value),) for value in cents], "text string")
    result_df = activity.downcast_cents_if_safe(
        df.selectExpr("cast(text AS decimal(38)) AS cents")
    )
    assert result_df.dtypes == [("cents", kind)]
    assert result_df.selectExpr("sum(cents)").first()[0] == sum(cents)


def test_materialized_transactions_preserve_microsecond_precision(spark):
    dates = [
        "0001-01-01",
        "1969-12-31T23:59:59.25",
        "9999-12-31T23:59:59.999999",
        "soon",
        None,
    ]
    df = spark.createDataFrame(
        [(date, "$1.00") for date in dates], "date string, amount string"
    )
    cleaned_df = cleaning.clean_transactions(df, iso_dates=True)
    before, after = (
        dict(txns_df.selectExpr("date", "unix_micros(transaction_time)").collect())
        for txns_df in (
            cleaned_df,
            build_features._materialize_transactions(cleaned_df),
        )
    )
    assert after == before and before["1969-12-31T23:59:59.25"] == -750_000


def test_materialized_times_use_fewer_bytes_than_plain_timestamps(spark, output):
    time_expr = (
        "timestamp_seconds(1700000000 + id * 9 + pmod(hash(id), 9)) AS transaction_time"
    )
    df = spark.range(0, 100_000, 1, 1).selectExpr(time_expr, "1 AS cents")
    baseline_df = write_parquet(df, output, "zstd")
    assert (
        get_input_size_bytes(build_features._materialize_transactions(df))
        < get_input_size_bytes(baseline_df) / 2
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("n_clients", [0, 1, 203])
def test_split_holds_out_lowest_hashes_without_shuffling(spark, n_clients):
    ids_df = spark.range(0, n_clients, 1, 4)
    clients = Cohorts.of(
        ids_df.selectExpr("id AS client_id", "spark_partition_id() AS task")
    )
    split = split_cohorts(clients)
    sorted_by_hash = sorted(ids_df.selectExpr(f"xxhash64({SEED}L, id)", "id").collect())
    holdout_ids = {row.client_id for row in split.only(TEST).rows.collect()}
    assert holdout_ids == {
        row.id for row in sorted_by_hash[: compute_holdout_size(n_clients)]
    }
    assert split.rows.filter("task = spark_partition_id()").count() == n_clients


def test_training_on_many_clients_writes_histories_and_features_once(
    spark, odd_dir, monkeypatch
):
    written_datasets = []

    def write_parquet_spy(df, folder):
        written_datasets.append("histories" if "months" in df.columns else "features")
        return write_parquet(df, folder)

    expected = training.train_anomaly_model(spark, odd_dir).toArrow()
    monkeypatch.setattr(cohorts, "write_parquet", write_parquet_spy)
    with session_settings(spark, {SORT_ROWS_SETTING: 3}):
        actual = training.train_anomaly_model(spark, odd_dir).toArrow()
    assert written_datasets == ["histories", "features"]
    assert_same_rows(actual, expected)
