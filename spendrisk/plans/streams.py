"""Run each streaming job until all stored input is processed, and return its output table.

Rerunning with the same `output` resumes from the stream's checkpoint and processes the rows added
to the source table since the previous run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import BASELINE_DATE
from spendrisk.operators.cohorts import DEFAULT_COHORT
from spendrisk.plans.lender import Lender
from spendrisk.session import resolve_output_folder
from spendrisk.streaming.replay import replay_table
from spendrisk.streaming.scoring import ScoringStream
from spendrisk.streaming.transactions import (
    ClientTotalsStream,
    MonthlySpendStream,
    TransactionPreparationStream,
)


def stream_prepare_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming transactions, add category descriptions and quarantine invalid rows."""
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = TransactionPreparationStream(spark, f"{output}/preparation_stream")
    stream_df = _replay_transactions(spark, data_dir, output)
    job.start(
        stream_df, dataset.raw("user_profiles"), dataset.raw("mcc_codes")
    ).awaitTermination()
    return job.prepared.read()


def stream_client_aggregates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each client's running totals and risk signals."""
    output = resolve_output_folder(spark, output)
    job = ClientTotalsStream(spark, f"{output}/client_totals_stream")
    job.start(_replay_transactions(spark, data_dir, output)).awaitTermination()
    return job.table.read()


def stream_monthly_spend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update monthly spend per client, revising months with late-arriving rows."""
    output = resolve_output_folder(spark, output)
    job = MonthlySpendStream(spark, f"{output}/monthly_spend_stream")
    job.start(_replay_transactions(spark, data_dir, output)).awaitTermination()
    return job.table.read()


def stream_live_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline: date = BASELINE_DATE,
) -> DataFrame:
    """Evaluate incoming score requests against the score distribution frozen at `baseline`.

    The distribution is frozen only once. Clients are rescored whenever the input tables change.
    """
    dataset = Lender(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = ScoringStream(spark, f"{output}/scoring_stream")
    input_fingerprint = dataset.fingerprint(
        "card_transactions", "user_profiles", "saved_models"
    )
    if not job.is_current(input_fingerprint):
        scores = dataset.anomaly_scores_then_and_now(baseline).drop("point").stored()
        if not job.is_frozen():
            job.freeze(scores.only(str(baseline)))
        job.assess(
            scores.only(DEFAULT_COHORT).rows,
            dataset.raw("user_profiles"),
            input_fingerprint,
        )
    stream_df = replay_table(
        spark, data_dir, "score_requests", f"{output}/request_inbox"
    )
    job.start(stream_df).awaitTermination()
    return job.log.read()


def _replay_transactions(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    return replay_table(
        spark, data_dir, "card_transactions", f"{output}/transaction_inbox"
    )
