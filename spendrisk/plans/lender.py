"""Shared pipeline steps, from reading a lender's input tables to computing risk scores."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import Settings
from spendrisk.jobs.prepare import export_raw_files
from spendrisk.model import AnomalyModel, Centroid
from spendrisk.operators import activity, cleaning, risk
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.features import behavioral_features, client_table
from spendrisk.operators.geo import COORDINATES, with_geo_cluster
from spendrisk.operators.snapshots import build_snapshot_features
from spendrisk.operators.split import split_cohorts
from spendrisk.sources import models
from spendrisk.sources.filesystem import fingerprint
from spendrisk.sources.raw_files import RawFiles
from spendrisk.sources.tables import read_table, get_table_path
from spendrisk.sources.versions import ensure_version

CURRENT_MODEL = "current"
CANDIDATE_MODEL = "candidate"


@dataclass(frozen=True)
class Lender:
    """Access to the input tables under `data_dir`. Nothing is cached between calls."""

    spark: SparkSession
    data_dir: str

    def raw(self, table: str) -> DataFrame:
        """Read an input table without cleaning it."""
        return read_table(self.spark, self.data_dir, table)

    def fingerprint(self, *tables: str) -> int | None:
        """Return a fingerprint that changes whenever any of the tables' files change."""
        return fingerprint(
            self.spark, (get_table_path(self.data_dir, table) for table in tables)
        )

    def export(self, output: str) -> RawFiles:
        """Export the tables as raw job input files, reusing an existing export if up to date."""
        tables = ("card_transactions", "user_profiles", "mcc_codes")
        source_fingerprints = {"tables": self.fingerprint(*tables)}
        version = ensure_version(
            self.spark,
            output,
            source_fingerprints,
            lambda path: export_raw_files(
                self.spark, path, *map(self.raw, tables), source_fingerprints
            ),
        )
        return RawFiles.in_folder(version.folder)

    def transactions(self) -> DataFrame:
        """Return all transactions with parsed amounts and timestamps."""
        return cleaning.clean_transactions(self.raw("card_transactions"))

    def profiles(self) -> DataFrame:
        """Return all profiles with parsed monetary columns, before imputation."""
        return cleaning.clean_profiles(self.raw("user_profiles"))

    def active_profiles(self) -> DataFrame:
        """Return the profiles with at least one transaction."""
        return cleaning.active_profiles(self.profiles(), self.raw("card_transactions"))

    def only_known(self, client_totals: DataFrame) -> DataFrame:
        """Filter pre-aggregated rows to clients that have a profile."""
        profile_ids = self.raw("user_profiles").selectExpr("id AS client_id")
        return client_totals.join(profile_ids, "client_id", "left_semi")

    def dated_months(self) -> DataFrame:
        """Return totals per client and month, including clients without a profile."""
        return activity.filter_dated_totals(
            activity.aggregate_monthly(self.transactions())
        )

    def histories(self) -> DataFrame:
        """Return each client's full history, including clients without a profile."""
        transactions = self.transactions()
        return activity.client_histories(
            transactions, activity.estimate_client_volume(transactions)
        )

    @property
    def models_path(self) -> str:
        return get_table_path(self.data_dir, "saved_models")

    def model(self, name: str = CURRENT_MODEL) -> AnomalyModel:
        """Load a released model by name."""
        return models.read_model(self.spark, self.models_path, name)

    def centroids(self, name: str = CURRENT_MODEL) -> tuple[Centroid, ...]:
        """Load a released model's geographic cluster centroids."""
        return models.read_model_centroids(self.spark, self.models_path, name)

    def features(self, *carry: str) -> Cohorts:
        """Compute behavioural features for all active users as a single cohort.

        `carry` names the profile columns to pass through to the result.
        """
        return behavioral_features(
            client_table(self.histories(), self.profiles(), carry), carry
        )

    def split_features(self, settings: Settings, *carry: str) -> Cohorts:
        """Compute features per train/test cohort. Incomes are imputed before the split."""
        clients = split_cohorts(
            client_table(self.histories(), self.profiles(), carry), settings
        )
        return behavioral_features(clients, carry)

    def model_features(self, centroids: tuple[Centroid, ...], *carry: str) -> Cohorts:
        """Compute all active users' features plus `geo_cluster`, the 16th model feature."""
        return self.features(*COORDINATES, *carry).transform(
            with_geo_cluster, centroids
        )

    def anomaly_scores(self, model: AnomalyModel, *carry: str) -> Cohorts:
        """Return all active users' features with the model's anomaly scores."""
        return self.model_features(model.centroids, *carry).transform(risk.score, model)

    def risk_scores(self, model: AnomalyModel, *carry: str) -> Cohorts:
        """Return all active users' features, anomaly scores and ranked, discounted risk scores."""
        return risk.with_risk_scores(self.anomaly_scores(model, *carry))

    def features_then_and_now(self, as_of: date, *carry: str) -> Cohorts:
        """Compute features for the `as_of` snapshot and the current cohort in a single scan.

        The snapshot cohort is labelled with its ISO date.
        """
        return build_snapshot_features(
            self.transactions(), self.profiles(), [as_of], True, carry
        )

    def anomaly_scores_then_and_now(self, as_of: date) -> Cohorts:
        """Score the `as_of` snapshot and the current cohort with the current model."""
        features = self.features_then_and_now(as_of, *COORDINATES)
        return features.transform(risk.locate_and_score, self.model())
