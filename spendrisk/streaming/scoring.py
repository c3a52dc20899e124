"""Process a stream of score requests.

Percentiles depend on the scored population. To keep responses independent of other requests, a
baseline cohort's score distribution and discipline threshold are frozen before the stream starts.
A batch job ranks clients against this baseline, so the stream needs only one lookup per request.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendrisk.config import HIGH_DISCIPLINE_QUANTILE
from spendrisk.functions import scoring
from spendrisk.functions.sql_text import round_for_comparison
from spendrisk.operators import requests, risk
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.joins import prune_lookup
from spendrisk.sources.mutable_tables import BatchLog
from spendrisk.sources.versions import get_current_version, find_latest_version, publish
from spendrisk.streaming import runner

_DISCOUNT_INPUTS = (
    "is_debt_free",
    "high_savings_behavior",
    "financial_discipline_score",
)


@dataclass(frozen=True)
class ScoringStream:
    """Appends one response per request to a decision log, no matter how late retries arrive."""

    spark: SparkSession
    output: str

    def freeze(self, baseline: Cohorts) -> None:
        """Save a single scored cohort's raw score counts and discipline threshold as the baseline."""
        quantile_columns = {"cut": "financial_discipline_score"}
        quantile_row = baseline.quantiles(
            quantile_columns, [HIGH_DISCIPLINE_QUANTILE]
        ).first()
        score_counts = baseline.rows.groupBy(
            F.expr(f"{round_for_comparison('raw_score')} AS raw_score")
        ).count()
        discipline_threshold = quantile_row.quantiles[0] if quantile_row else None
        publish(
            score_counts, f"{self.output}/frozen", discipline_cut=discipline_threshold
        )

    def assess(
        self,
        scored_df: DataFrame,
        users: DataFrame,
        input_fingerprint: int | None = None,
    ) -> None:
        """Score all users against the baseline and publish the results.

        A running stream picks up the new version. `input_fingerprint` identifies the source data
        and is checked by `is_current`.
        """
        baseline_version = get_current_version(self.spark, f"{self.output}/frozen")
        # Give clients zero weight so they are ranked against the baseline without affecting it.
        clients = scored_df.selectExpr(
            "client_id", "raw_score", *_DISCOUNT_INPUTS, "0L AS count"
        )
        score_counts = self.spark.read.parquet(baseline_version.folder)
        combined_df = clients.unionByName(score_counts, allowMissingColumns=True)
        ranked_df = (
            Cohorts.of(combined_df)
            .with_positions({"place": round_for_comparison("raw_score")}, "count")
            .rows
        )
        baseline_columns = {
            "base_score": scoring.base_score("place"),
            "discipline_cut": F.lit(baseline_version.manifest["discipline_cut"]).cast(
                "double"
            ),
        }
        base_scores = ranked_df.filter("client_id IS NOT NULL").withColumns(
            baseline_columns
        )
        assessments = risk.with_final_score(
            risk.with_discounts(base_scores)
        ).selectExpr(
            "client_id",
            "if(base_score IS NULL, NULL, raw_score) AS raw_score",
            "base_score",
            "final_score",
        )
        client_lookup = requests.build_client_lookup(users, assessments)
        publish(
            client_lookup,
            f"{self.output}/clients",
            n_users=users.count(),
            inputs=input_fingerprint,
        )

    def is_frozen(self) -> bool:
        """Return whether a baseline has been saved."""
        return find_latest_version(self.spark, f"{self.output}/frozen") is not None

    def is_current(self, input_fingerprint: int | None) -> bool:
        """Return whether the latest client assessments match `input_fingerprint`."""
        clients_version = find_latest_version(self.spark, f"{self.output}/clients")
        return (
            clients_version is not None
            and clients_version.manifest["inputs"] == input_fingerprint
        )

    def start(
        self, request_stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start processing requests, using the latest published assessments for each micro-batch."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            clients_version = get_current_version(self.spark, f"{self.output}/clients")
            client_lookup = self.spark.read.parquet(clients_version.folder)
            n_users = clients_version.manifest["n_users"]
            with runner.cached(batch):
                lookup_and_count = prune_lookup(
                    client_lookup, n_users, batch, ["client_id"]
                )
                self.log.append(
                    requests.build_responses(batch, *lookup_and_count), batch_id
                )

        new_requests = _deduplicate_request_stream(request_stream)
        return runner.start(
            new_requests, write_batch, f"{self.output}/checkpoint", interval
        )

    @property
    def log(self) -> BatchLog:
        """The log of responses written so far."""
        return BatchLog(self.spark, f"{self.output}/decisions")


def _deduplicate_request_stream(request_stream: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`, emitting each request in the first micro-batch that contains it.

    Unlike `dropDuplicates`, an aggregation combines bursts of retries before the shuffle. In a
    streaming query, `current_timestamp` is the batch timestamp and does not change on replay.
    """
    grouped_requests = request_stream.withColumn(
        "batch_time", F.current_timestamp()
    ).groupBy("request_id")
    return grouped_requests.agg(
        *(F.max(name).alias(name) for name in ("client_id", "threshold")),
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
    ).filter("is_new")
