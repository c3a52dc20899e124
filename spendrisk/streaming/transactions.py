"""Streaming queries over incoming transactions.

These queries use no watermark, because arbitrarily late transactions must still update their client
and monthly totals. State is therefore one small row per client, or per client and month.
"""

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendrisk.functions.sql_text import cents_to_dollars
from spendrisk.operators import activity, cleaning
from spendrisk.operators.features import with_spending
from spendrisk.operators.joins import join_lookup, prune_lookup, requires_batch_rescan
from spendrisk.session import materialize_with_metric
from spendrisk.sources.mutable_tables import BatchLog, KeyedTable
from spendrisk.streaming import runner

_TYPED_COLUMNS = ("id", "client_id", "transaction_time", "amount", "mcc")
_PREPARED_COLUMNS = (*_TYPED_COLUMNS, "mcc_description")
_QUARANTINE_REASON_SQL = f"""
    CASE
        WHEN client_id IS NULL THEN 'no_client'
        WHEN has_profile IS NULL THEN 'unknown_client'
        WHEN {cleaning.HAS_MALFORMED_DATE} THEN 'bad_date'
    END AS reason"""


@dataclass(frozen=True)
class TransactionPreparationStream:
    """Appends valid transactions to a prepared table and quarantines invalid ones in raw form."""

    spark: SparkSession
    output: str

    def start(
        self,
        raw_stream: DataFrame,
        users: DataFrame,
        categories: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start validating and enriching raw transactions with static user and category tables."""
        client_lookup = users.selectExpr("id AS client_id", "true AS has_profile")
        n_clients = client_lookup.count()
        category_lookup, n_categories = materialize_with_metric(
            cleaning.build_category_lookup(categories)
        )
        cache_if_rescanned = (
            runner.cached
            if requires_batch_rescan(client_lookup, n_clients)
            else nullcontext
        )

        def validate_batch(batch: DataFrame) -> DataFrame:
            """Return typed rows. Only invalid rows have a `reason` and original values in `_raw`."""
            pruned_lookup, n_lookup_rows = prune_lookup(
                client_lookup, n_clients, batch, ["client_id"]
            )
            return (
                join_lookup(batch, pruned_lookup, ["client_id"], "left", n_lookup_rows)
                .withColumn("_raw", F.struct(*batch.columns))
                .transform(cleaning.clean_transactions)
                .selectExpr(*_TYPED_COLUMNS, _QUARANTINE_REASON_SQL, "_raw")
                .withColumn("_raw", F.expr("if(reason IS NULL, NULL, _raw)"))
            )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with cache_if_rescanned(batch), runner.cached(
                validate_batch(batch)
            ) as checked_df:
                valid_df = checked_df.filter("reason IS NULL")
                valid_df = join_lookup(
                    valid_df, category_lookup, ["mcc"], "left", n_categories
                )
                self.prepared.append(valid_df.selectExpr(*_PREPARED_COLUMNS), batch_id)
                invalid_df = checked_df.filter("reason IS NOT NULL").select(
                    "_raw.*", "reason"
                )
                self.quarantine.append(invalid_df, batch_id)

        return runner.start(
            raw_stream, write_batch, f"{self.output}/checkpoint", interval
        )

    @property
    def prepared(self) -> BatchLog:
        """The log of typed transactions enriched with category descriptions."""
        return BatchLog(self.spark, f"{self.output}/prepared")

    @property
    def quarantine(self) -> BatchLog:
        """The log of rows with no known client or a malformed date, each with its `reason`."""
        return BatchLog(self.spark, f"{self.output}/quarantine")


@dataclass(frozen=True)
class ClientTotalsStream:
    """Upserts running totals and risk signals for the clients in each micro-batch."""

    spark: SparkSession
    output: str

    def start(
        self, raw_stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating raw transactions by client into `table`."""
        totals = with_spending(
            activity.aggregate_transactions(cleaning.clean_transactions(raw_stream))
        ).selectExpr(
            "client_id",
            "txn_sum",
            "txn_mean",
            "txn_count",
            "txn_max",
            "distress_txn_count",
            "gambling_spend_ratio",
            "wants_spend_ratio",
            "first_txn_time",
            "last_txn_time",
        )
        return _start_upsert_query(totals, self.table, self.output, interval)

    @property
    def table(self) -> KeyedTable:
        """The output table, with one row per client."""
        return KeyedTable(self.spark, f"{self.output}/table", ["client_id"])


@dataclass(frozen=True)
class MonthlySpendStream:
    """Upserts new and updated monthly spend totals for each client."""

    spark: SparkSession
    output: str

    def start(
        self, raw_stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating raw transactions by client and month into `table`."""
        transactions = cleaning.clean_transactions(raw_stream)
        monthly_totals = activity.aggregate_monthly(
            transactions, activity.TOTAL_AGGREGATES_WITH_LOAD_TIME
        )
        monthly_spend = activity.filter_dated_totals(monthly_totals).select(
            "client_id",
            "month",
            F.expr(f"{cents_to_dollars('net_cents')} AS spend"),
            F.expr("txn_count AS n_transactions"),
            "last_loaded_at",
        )
        return _start_upsert_query(monthly_spend, self.table, self.output, interval)

    @property
    def table(self) -> KeyedTable:
        """The output table, with one row per client and month."""
        return KeyedTable(self.spark, f"{self.output}/table", ["client_id", "month"])


def _start_upsert_query(
    updates: DataFrame, table: KeyedTable, output_dir: str, interval: str | None
) -> StreamingQuery:
    checkpoint = f"{output_dir}/checkpoint"
    return runner.start(
        updates, lambda batch, _: table.upsert(batch), checkpoint, interval
    )
