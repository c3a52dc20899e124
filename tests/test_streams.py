"""Streams that are stopped at the worst moment and then resumed."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from spendrisk.operators.joins import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from spendrisk.plans import streams
from spendrisk.plans.lender import Lender
from spendrisk.sources.mutable_tables import BatchLog
from spendrisk.sources.tables import SCHEMAS
from spendrisk.sources.versions import get_current_version, read_published
from spendrisk.streaming import runner
from spendrisk.streaming.transactions import (
    MonthlySpendStream,
    TransactionPreparationStream,
)
from tests.sample_tables import generate_edge_case_tables, write_rows, write_tables
from tests.support import assert_same_rows, expected_rows, session_settings


@pytest.mark.parametrize(
    "stream",
    [
        streams.stream_prepare_transactions,
        streams.stream_client_aggregates,
        streams.stream_monthly_spend,
        streams.stream_live_scoring,
    ],
)
def test_a_batch_that_was_written_but_not_acknowledged_counts_once(
    spark, reversed_odd_dir, output, monkeypatch, stream
):
    start, written = runner.start, []

    def start_and_stop_once(rows, write_batch, *arguments):
        def write_then_stop(batch, batch_id):
            write_batch(batch, batch_id)
            written.append(batch_id)
            if written == [0, 1]:
                raise RuntimeError("stopped")

        return start(rows, write_then_stop, *arguments)

    monkeypatch.setattr(runner, "start", start_and_stop_once)
    with pytest.raises(StreamingQueryException):
        stream(spark, reversed_odd_dir, output)
    resumed = stream(spark, reversed_odd_dir, output)
    assert written == [0, 1, 1, 2]
    assert_same_rows(
        resumed.toArrow(), expected_rows(stream.__name__, reversed_odd_dir)
    )


def test_every_row_is_either_prepared_or_set_aside_raw(spark, odd_dir, output):
    prepared = streams.stream_prepare_transactions(spark, odd_dir, output)
    set_aside = TransactionPreparationStream(
        spark, f"{output}/preparation_stream"
    ).quarantine.read()
    raw = Lender(spark, odd_dir).raw("card_transactions")
    assert prepared.count() + set_aside.count() == raw.count()
    assert set_aside.drop("reason").exceptAll(raw).isEmpty()
    assert set(set_aside.toPandas().reason) == {
        "no_client",
        "unknown_client",
        "bad_date",
    }


def test_a_batch_is_cached_once_and_not_parsed_again_for_writing(
    spark, odd_dir, output, monkeypatch, capsys
):
    cached = runner.cached
    append = BatchLog.append
    kept = []
    after_cache = []

    def watched_cached(rows):
        kept.append(rows.columns)
        return cached(rows)

    def watched_append(log, rows, batch_id):
        rows.explain()
        after_cache.append(capsys.readouterr().out.partition("InMemoryRelation")[0])
        append(log, rows, batch_id)

    monkeypatch.setattr(runner, "cached", watched_cached)
    monkeypatch.setattr(BatchLog, "append", watched_append)
    streams.stream_prepare_transactions(spark, odd_dir, output)
    assert len(kept) == 3 and not any("memo" in columns for columns in kept)
    assert len(after_cache) == 6 and not any("RLIKE" in plan for plan in after_cache)


@pytest.mark.parametrize(
    "broadcast_rows", [100, 5, 1], ids=["broadcast", "narrowed", "salted"]
)
def test_odd_and_repeated_rows_keep_their_values_in_both_tables(
    spark, tmp_path, output, broadcast_rows
):
    # All rows, also the damaged ones, are made up for the test.
    day = "2024-03-01 10:00:00"
    loaded_at = datetime(2024, 3, 2)
    usable = [
        (1, day, 7, "1e40", 5411, 3, "huge", loaded_at),
        (2, None, 7, None, None, None, None, loaded_at),
        (3, "", 7, "oops", 9999, None, "", loaded_at),
    ]
    unusable = [
        (4, None, None, None, None, None, None, loaded_at),
        (5, "soon", 555, "1e40", 5411, 3, "", loaded_at),
        (6, " ", 7, "$1.50", 5411, None, "two\nlines", loaded_at),
    ]
    tables = {
        "card_transactions": (usable + unusable) * 12,
        "user_profiles": [(client,) for client in range(10)],
        "mcc_codes": [("5411", "Food")],
    }
    data_dir = write_tables(tmp_path, tables)
    with session_settings(
        spark, {BROADCAST_ROWS_SETTING: broadcast_rows, HOT_KEY_ROWS_SETTING: 5}
    ):
        prepared = streams.stream_prepare_transactions(spark, data_dir, output)

    shown = prepared.selectExpr(
        "id", "string(transaction_time)", "amount", "mcc_description"
    )
    typed = [(1, day, 1e40, "Food"), (2, None, 0, None), (3, None, 0, None)]
    assert sorted(shown.collect()) == sorted(typed * 12)
    raw = Lender(spark, data_dir).raw("card_transactions").where("id > 3")
    reason = "elt(int(id) - 3, 'no_client', 'unknown_client', 'bad_date') AS reason"
    set_aside = TransactionPreparationStream(
        spark, f"{output}/preparation_stream"
    ).quarantine.read()
    assert_same_rows(set_aside.toArrow(), raw.selectExpr("*", reason).toArrow())


@pytest.mark.parametrize("by_new_file", [True, False])
def test_a_rerun_takes_in_the_rows_that_a_one_file_table_has_gained(
    spark, odd_dir, tmp_path, output, by_new_file
):
    def run(name: str, rows: list[tuple]):
        write_rows(
            tmp_path / "card_transactions.parquet" / name, "card_transactions", rows
        )
        return streams.stream_client_aggregates(spark, str(tmp_path), output)

    rows = generate_edge_case_tables()["card_transactions"]
    run("first file.parquet", rows[:900])
    totals = (
        run("second.parquet", rows[900:])
        if by_new_file
        else run("first file.parquet", rows)
    )
    assert_same_rows(
        totals.toArrow(), expected_rows("stream_client_aggregates", odd_dir)
    )
    with pytest.raises(ValueError, match="has lost rows"):
        run("first file.parquet", rows[1:900])


def test_new_requests_are_answered_from_new_transactions(spark, tmp_path, output):
    tables = generate_edge_case_tables()
    newcomer = 110
    tables["score_requests"] = [(1, newcomer, None, 70)]
    streams.stream_live_scoring(spark, write_tables(tmp_path, tables), output)
    purchase = (
        9000,
        "2024-11-01 10:00:00",
        newcomer,
        "$5.00",
        5411,
        1,
        None,
        datetime(2025, 1, 9),
    )
    tables["card_transactions"].append(purchase)
    tables["score_requests"] += [(1, newcomer, None, 70), (2, newcomer, None, 70)]
    answers = streams.stream_live_scoring(spark, write_tables(tmp_path, tables), output)

    assert answers.where("request_id = 1").select("status").collect() == [
        ("no_transactions",)
    ]
    fresh = expected_rows("stream_live_scoring", str(tmp_path)).sort_by("request_id")[
        1:
    ]
    assert_same_rows(answers.where("status = 'ok'").toArrow(), fresh)
    assert (
        get_current_version(spark, f"{output}/scoring_stream/frozen").name
        == "v00000001"
    )


def test_a_file_that_arrives_years_late_rewrites_only_its_own_month(
    spark, tmp_path, output
):
    job = MonthlySpendStream(spark, output)
    inbox = f"{tmp_path}/inbox"

    def deliver(loaded_at: datetime, *dates: str) -> None:
        rows = [(1, date, 7, "$1.50", 5411, None, None, loaded_at) for date in dates]
        spark.createDataFrame(rows, SCHEMAS["card_transactions"]).write.parquet(
            inbox, "append"
        )
        job.start(
            runner.read_file_stream(spark, inbox, "card_transactions")
        ).awaitTermination()

    deliver(datetime(2024, 6, 2), "2020-01-05 10:00:00", "2024-06-01 10:00:00")
    deliver(datetime(2026, 1, 1), "2020-01-31 23:59:59")
    spend = job.table.read().selectExpr("string(month)", "spend")
    assert dict(spend.collect()) == {"2020-01-01": 3.0, "2024-06-01": 1.5}
    assert (
        spark.read.parquet(get_current_version(spark, job.table.path).folder).count()
        == 1
    )


def test_the_frozen_distribution_holds_every_baseline_client(spark, odd_dir, output):
    streams.stream_live_scoring(spark, odd_dir, output)
    snapshots = expected_rows("feature_backfill", odd_dir).to_pandas()
    baseline = snapshots[snapshots.as_of.astype(str) == "2024-01-01"]
    frozen = f"{output}/scoring_stream/frozen"
    assert read_published(spark, frozen).toPandas()["count"].sum() == len(baseline)
    cut = get_current_version(spark, frozen).manifest["discipline_cut"]
    assert cut == pytest.approx(baseline.financial_discipline_score.quantile(0.75))
