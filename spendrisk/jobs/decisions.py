"""Table of current loan decisions, upserted after each scoring run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendrisk.sources.versions import get_current_version, find_latest_version, publish

_SCHEMA = (
    "client_id bigint, final_score int, decision string, "
    "previous_score int, previous_decision string, action string"
)


@dataclass(frozen=True)
class DecisionTable:
    """Each client's current and previous decision, and the merge action from their latest run."""

    spark: SparkSession
    path: str

    def merge(self, run_id: str, decisions: DataFrame) -> None:
        """Upsert a run's `(client_id, final_score, decision)` rows. Idempotent per `run_id`.

        Rows for clients absent from the run are left unchanged.
        """
        latest_version = find_latest_version(self.spark, self.path)
        merged_run_ids = latest_version.manifest["runs"] if latest_version else []
        if run_id not in merged_run_ids:
            merged_df = (
                _upsert_decisions(self.read(), decisions)
                if latest_version
                else _build_initial_decisions(decisions)
            )
            publish(merged_df, self.path, runs=[*merged_run_ids, run_id])

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        version = get_current_version(self.spark, self.path)
        return self.spark.read.schema(_SCHEMA).parquet(version.folder)


def _build_initial_decisions(decisions: DataFrame) -> DataFrame:
    return decisions.selectExpr(
        "client_id",
        "final_score",
        "decision",
        "int(NULL) AS previous_score",
        "string(NULL) AS previous_decision",
        "'inserted' AS action",
    )


def _upsert_decisions(existing_df: DataFrame, decisions: DataFrame) -> DataFrame:
    updates_df = decisions.selectExpr(
        "client_id", "struct(final_score, decision) AS run"
    )
    return existing_df.join(updates_df, "client_id", "full").selectExpr(
        "client_id",
        "coalesce(run.final_score, final_score) AS final_score",
        "coalesce(run.decision, decision) AS decision",
        "if(run IS NULL, previous_score, final_score) AS previous_score",
        "if(run IS NULL, previous_decision, decision) AS previous_decision",
        """CASE
            WHEN run IS NULL THEN action
            WHEN final_score IS NULL THEN 'inserted'
            WHEN final_score = run.final_score THEN 'unchanged'
            ELSE 'updated'
        END AS action""",
    )
