"""Tests for tables that are updated incrementally across runs."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameReader

from spendrisk.jobs import refresh
from spendrisk.jobs.decisions import DecisionTable
from spendrisk.jobs.quarantine import quarantine
from spendrisk.jobs.refresh import FeatureStore
from spendrisk.operators.joins import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from spendrisk.plans import features, ingestion, monitoring, scoring, supervised
from spendrisk.plans.lender import Lender
from spendrisk.sources.filesystem import FileSystem
from spendrisk.sources.mutable_tables import PartitionedTable
from spendrisk.sources.versions import (
    MANIFEST_FILE,
    find_latest_version,
    publish,
    read_published,
)
from tests.sample_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, expected_rows, session_settings


def test_increments_match_full_rebuild_after_interruption_and_replay(
    spark, odd_dir, output
):
    lender = Lender(spark, odd_dir)
    store = FeatureStore(spark, output)
    is_late = "coalesce(id % 2 = 0 AND client_id < 30, false) OR client_id <=> 100"
    late_df = lender.transactions().where(is_late)
    profiles_df = lender.profiles()
    store.apply("base", lender.transactions().where(f"NOT ({is_late})"), profiles_df)
    before = store.read().toArrow()

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "behavioral_features", raise_interrupt)
        store.apply("late", late_df, profiles_df)
    assert_same_rows(store.read().toArrow(), before)

    store.apply("late", late_df, profiles_df)
    store.apply("late", late_df, profiles_df)
    assert_same_rows(
        store.read().toArrow(), expected_rows("incremental_feature_refresh", odd_dir)
    )


def test_increments_can_start_mid_month(spark, odd_dir):
    start_dates = [
        date(2022, 1, 1),
        date(2023, 6, 15),
        date(2023, 6, 16),
        date(2024, 2, 10),
    ]
    stored_df = features.incremental_feature_refresh(
        spark, odd_dir, increment_starts=start_dates
    )
    assert_same_rows(
        stored_df.toArrow(), expected_rows("incremental_feature_refresh", odd_dir)
    )


def test_reruns_process_only_new_loads(spark, tmp_path, output):
    def run_and_get_versions(tables: dict) -> list[str]:
        if tables:
            write_tables(tmp_path, tables)
        features.incremental_feature_refresh(
            spark, str(tmp_path), output, increment_starts=()
        )
        scoring.upsert_risk_decisions(spark, str(tmp_path), output)
        return [
            find_latest_version(spark, f"{output}/{n}").name
            for n in ("feature_store", "decisions")
        ]

    tables = generate_edge_case_tables()
    initial_rows = [row for row in tables["card_transactions"] if row[-1].year < 2025]
    first = run_and_get_versions({**tables, "card_transactions": initial_rows})
    second = run_and_get_versions(tables)
    assert first[0] < second[0] and first[1] < second[1]
    assert run_and_get_versions({}) == second
    stored_df = FeatureStore(spark, f"{output}/feature_store").read()
    assert_same_rows(
        stored_df.toArrow(), expected_rows("incremental_feature_refresh", str(tmp_path))
    )


def test_refresh_reads_only_affected_month_partitions_and_none_for_profile_changes(
    spark, tmp_path, output, monkeypatch
):
    original_parquet = DataFrameReader.parquet
    read_paths = []

    def refresh_and_compare() -> set[str]:
        read_paths.clear()
        data_dir = write_tables(tmp_path, tables)
        stored_df = features.incremental_feature_refresh(
            spark, data_dir, output, increment_starts=()
        )
        assert_same_rows(
            stored_df.toArrow(), expected_rows("incremental_feature_refresh", data_dir)
        )
        return {path.rpartition("=")[2] for path in read_paths if "/days" in path}

    def spy_parquet(reader, *paths: str):
        read_paths.extend(paths)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    tables = generate_edge_case_tables()
    common_fields = (7, "$5.00", 5411, None, None, datetime(2025, 2, 1, 3))
    tables["card_transactions"].append((9000, "2025-01-31 10:00:00", *common_fields))
    refresh_and_compare()
    tables["card_transactions"].append((9001, "2023-03-15 10:00:00", *common_fields))
    assert refresh_and_compare() == {"2023-03", "2025-01"}
    tables["user_profiles"][7] = (7, 19, "$1", "$99999")
    assert refresh_and_compare() == set()
    tables["card_transactions"].pop()
    with pytest.raises(ValueError, match="1 loads have lost rows"):
        refresh_and_compare()


@pytest.mark.parametrize("crowded", [False, True])
def test_increment_rebuilds_only_potentially_affected_histories(
    spark, odd_dir, output, monkeypatch, crowded
):
    original_histories = refresh._histories
    rebuilt_ids = set()

    def spy_histories(months_df):
        rebuilt_ids.update(
            row.client_id for row in months_df.select("client_id").collect()
        )
        return original_histories(months_df)

    lender = Lender(spark, odd_dir)
    store = FeatureStore(spark, output)
    is_late = "coalesce(id % 2 = 0 AND client_id BETWEEN 7 AND 16, false)"
    late_df = lender.transactions().where(is_late)
    store.apply(
        "base", lender.transactions().where(f"NOT {is_late}"), lender.profiles()
    )
    monkeypatch.setattr(refresh, "_histories", spy_histories)
    join_settings = (
        {BROADCAST_ROWS_SETTING: 1, HOT_KEY_ROWS_SETTING: 20} if crowded else {}
    )
    with session_settings(spark, join_settings):
        store.apply("late", late_df, lender.profiles())

    expected = expected_rows("incremental_feature_refresh", odd_dir)
    assert_same_rows(store.read().toArrow(), expected)
    changed_ids = {row.client_id for row in late_df.select("client_id").collect()}
    assert changed_ids < rebuilt_ids if crowded else changed_ids == rebuilt_ids
    assert len(rebuilt_ids) < len(expected)


def test_loads_are_counted_once_and_increment_stores_only_deltas(
    spark, tmp_path, output, monkeypatch
):
    # Synthetic late-arriving rows: one duplicated, one with a null date, one with a null client ID.
    common_fields = (5411, None, None, datetime(2026, 6, 1, 3))
    duplicate = (9000, "2023-03-15 10:00:00", 7, "$5.00", *common_fields)
    late_rows = [
        duplicate,
        duplicate,
        (9001, None, 7, None, *common_fields),
        (9002, duplicate[1], None, "$1.00", *common_fields),
    ]
    tables = generate_edge_case_tables()
    tables["card_transactions"] += late_rows
    data_dir = write_tables(tmp_path, tables)

    def fail_on_recount(_):
        pytest.fail("the store counted the loads again")

    monkeypatch.setattr(refresh, "load_sizes", fail_on_recount, raising=False)
    stored_df = features.incremental_feature_refresh(
        spark, data_dir, output, [date(2026, 6, 1)]
    )
    assert_same_rows(
        stored_df.toArrow(), expected_rows("incremental_feature_refresh", data_dir)
    )
    folder = find_latest_version(spark, f"{output}/feature_store").folder
    assert spark.read.parquet(f"{folder}/days").count() == 3
    assert spark.read.parquet(f"{folder}/months").count() == 2


def test_legacy_store_accepts_and_compacts_delta_layers(
    spark, odd_dir, output, monkeypatch
):
    lender = Lender(spark, odd_dir)
    store = FeatureStore(spark, output)

    def apply_increment(index: int) -> dict:
        store.apply(
            str(index),
            lender.transactions().where(f"pmod(id, 3) = {index}"),
            profiles_df,
        )
        return find_latest_version(spark, output).manifest

    monkeypatch.setattr(refresh, "_MOST_LAYERS", 2)
    profiles_df = lender.profiles()
    legacy_manifest = apply_increment(0)
    del legacy_manifest["months"]
    legacy_manifest.update(
        layout=2,
        periods={name: layer for name, [layer] in legacy_manifest["periods"].items()},
    )
    FileSystem(spark, output).write_hint(
        f"{output}/v00000001/{MANIFEST_FILE}", json.dumps(legacy_manifest)
    )
    for index in (1, 2):
        manifest = apply_increment(index)
        assert (
            len(manifest["months"]) == 2
            and max(map(len, manifest["periods"].values())) <= 2
        )
    assert list(manifest["months"]) == ["v00000003/folded_months", "v00000003/months"]
    assert_same_rows(
        store.read().toArrow(), expected_rows("incremental_feature_refresh", odd_dir)
    )


def test_store_with_outdated_layout_rejects_increments(spark, odd_dir, output):
    lender = Lender(spark, odd_dir)
    publish(spark.range(1), output, increments=[], periods={})
    with pytest.raises(ValueError, match="older layout"):
        FeatureStore(spark, output).catch_up(lender.transactions(), lender.profiles())


def test_snapshot_rebuild_overwrites_only_its_partition(spark, odd_dir, output):
    history = PartitionedTable(spark, f"{output}/feature_history", "as_of")
    full_backfill = features.feature_backfill(spark, odd_dir, output).toArrow()
    before = history.folders()
    rebuilt_df = features.feature_backfill(spark, odd_dir, output, [date(2023, 10, 1)])
    assert_same_rows(rebuilt_df.toArrow(), full_backfill)
    overwritten = [
        name for name, folder in history.folders().items() if folder != before[name]
    ]
    assert overwritten == ["as_of=2023-10-01"]


def test_decision_merge_is_atomic_and_idempotent(spark, output):
    def make_decisions(*rows: tuple):
        return spark.createDataFrame(
            rows, "client_id bigint, final_score int, decision string"
        )

    table = DecisionTable(spark, output)
    table.merge(
        "first", make_decisions((1, 10, "ACCEPT"), (2, 20, "ACCEPT"), (3, 30, "ACCEPT"))
    )
    updates_df = make_decisions((1, 10, "ACCEPT"), (2, 80, "REJECT"), (4, 40, "ACCEPT"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            "second", updates_df.where("assert_true(client_id < 4, 'stopped') IS NULL")
        )
    assert table.read().count() == 3

    for _ in range(2):
        table.merge("second", updates_df)
        assert sorted(table.read().collect()) == [
            (1, 10, "ACCEPT", 10, "ACCEPT", "unchanged"),
            (2, 80, "REJECT", 20, "ACCEPT", "updated"),
            (3, 30, "ACCEPT", None, None, "inserted"),
            (4, 40, "ACCEPT", None, None, "inserted"),
        ]


def test_quarantine_preserves_raw_rows_and_counts_each_problem(spark, odd_dir, output):
    problems = (
        ingestion.validate_transactions(spark, odd_dir, output)
        .toPandas()
        .problems.explode()
    )
    path = f"{output}/transaction_quarantine"
    raw_columns = Lender(spark, odd_dir).raw("card_transactions").columns
    assert read_published(spark, path, "rows").columns == [*raw_columns, "problems"]
    counts = read_published(spark, path, "problem_counts").collect()
    assert dict(counts) == problems.value_counts().to_dict()


def test_published_counts_match_report_rows(spark, odd_dir, output):
    problems = (
        ingestion.validate_users(spark, odd_dir, output).toPandas().problems.explode()
    )
    counts = read_published(
        spark, f"{output}/profile_quarantine", "problem_counts"
    ).collect()
    assert dict(counts) == problems.value_counts().to_dict()

    changes = monitoring.model_comparison(spark, odd_dir, output).toPandas().change
    counts = read_published(spark, f"{output}/decision_changes").collect()
    assert dict(counts) == changes.value_counts().to_dict()

    labels = supervised.fraud_client_labels(spark, odd_dir, output).toPandas().label
    share = find_latest_version(spark, f"{output}/client_labels").manifest[
        "positive_share"
    ]
    assert share == pytest.approx(labels.mean())


def test_quarantine_is_not_published_on_row_count_mismatch(spark, output):
    validated_df = spark.range(5).selectExpr(
        "id", "if(id = 0, array('zero'), array()) AS problems"
    )
    with pytest.raises(RuntimeError, match="4 clean and 1 flagged rows of 6"):
        quarantine(validated_df, ["zero"], 6, output)
    assert find_latest_version(spark, output) is None
