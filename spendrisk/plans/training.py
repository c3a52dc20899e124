"""Training entry points for the individual anomaly model components and the three-stage pipeline."""

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import DEFAULT_SETTINGS, DEFAULT_THRESHOLD, Settings
from spendrisk.jobs import build_features
from spendrisk.jobs.end_to_end import run_assessment
from spendrisk.jobs.train import train_model
from spendrisk.model import NODE_COLUMNS, AnomalyModel
from spendrisk.operators import geo, labels, risk, scaling, tuning
from spendrisk.operators.forest import ForestSpec, grow_trees
from spendrisk.operators.split import TRAIN
from spendrisk.plans.lender import Lender
from spendrisk.session import materialize, resolve_output_folder
from spendrisk.sources.models import CENTROID_SCHEMA, create_small_df, write_model
from spendrisk.sources.versions import new_version, publish

_TRIAL_SCHEMA = (
    "feature_set string, sample_size int, n_trees int, "
    "stability double, train_auc double, test_auc double, proposed boolean"
)


def fit_geo_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster active users' home coordinates and save each cluster's centroid, size and inertia."""
    profiles_df = geo.filter_with_coordinates(Lender(spark, data_dir).active_profiles())
    coordinates_df = materialize(profiles_df.select(*geo.COORDINATES))
    centroids = geo.fit_centroids(coordinates_df, settings)
    clusters_df = create_small_df(spark, centroids, CENTROID_SCHEMA).join(
        geo.summarize_clusters(coordinates_df, centroids), "cluster_id"
    )
    return publish(clusters_df, f"{resolve_output_folder(spark, output)}/centroids")


def assign_geo_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to the current model's nearest geographic centroid."""
    dataset = Lender(spark, data_dir)
    clustered_df = geo.with_geo_cluster(dataset.profiles(), dataset.centroids())
    return clustered_df.selectExpr(
        "client_id", "geo_cluster", "geo_distance AS distance"
    )


def fit_scaler(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the mean and scale of each of the sixteen model features."""
    dataset = Lender(spark, data_dir)
    scaler_df = scaling.compute_scaler_stats(
        dataset.model_features(dataset.centroids()).rows
    )
    return publish(scaler_df, f"{resolve_output_folder(spark, output)}/scaler")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each active user's sixteen features with the current model's scaler."""
    dataset = Lender(spark, data_dir)
    model = dataset.model()
    scaled_exprs = (
        f"{expr} AS {name}"
        for name, expr in scaling.standardize_sql(model.scaler).items()
    )
    return dataset.model_features(model.centroids).rows.selectExpr(
        "client_id", *scaled_exprs
    )


def fit_isolation_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit an isolation forest on the scaled features and save it with each leaf's client IDs."""
    dataset = Lender(spark, data_dir)
    model = dataset.model()
    points = dataset.model_features(model.centroids).transform(
        scaling.with_point, model.scaler
    )
    nodes_df = grow_trees(points.rows, [ForestSpec(points.n_rows, settings)])
    return publish(
        nodes_df.selectExpr(*NODE_COLUMNS, "client_ids"),
        f"{resolve_output_folder(spark, output)}/forest",
    )


def build_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the raw files, then build and save the train and test feature tables from them."""
    return _build_feature_sets(
        spark, data_dir, resolve_output_folder(spark, output), settings
    ).read(spark)


def train_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model on the training set, then reload it and score both cohorts."""
    output = resolve_output_folder(spark, output)
    feature_sets = _build_feature_sets(spark, data_dir, output, settings)
    model = train_model(
        spark,
        feature_sets.table(TRAIN),
        f"{output}/model",
        settings,
        feature_sets.centroids,
    )
    return risk.score(feature_sets.read(spark), model).selectExpr(
        "client_id", "cohort", "point AS scaled", "path_length", "raw_score"
    )


def assess_holdout_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run the resumable pipeline from raw files to holdout decisions with SHAP explanations."""
    output = resolve_output_folder(spark, output)
    raw_files = Lender(spark, data_dir).export(f"{output}/export")
    decisions_df = run_assessment(spark, raw_files, output, settings, threshold)
    explanation_columns = ("path_length", "raw_score", "base_value", "shap_values")
    decision_columns = ("base_score", "discount", "final_score", "decision")
    return decisions_df.select("client_id", *explanation_columns, *decision_columns)


def tune_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune forest size and feature set against expert labels, and save the proposed model.

    Returns one row per candidate, with the rank correlation between scores from two random seeds
    (`stability`) and the ROC AUC for each cohort.
    """
    dataset = Lender(spark, data_dir)
    labels_df = labels.get_latest_labels(dataset.raw("expert_reviews"))
    labeled_features = (
        dataset.split_features(settings, *geo.COORDINATES)
        .transform(lambda df: df.join(labels_df, "client_id", "left"))
        .stored()
    )
    centroids = geo.fit_centroids(labeled_features.only(TRAIN).rows, settings)
    clustered_features = labeled_features.transform(geo.with_geo_cluster, centroids)
    scaler, _ = scaling.fit_scaler(clustered_features.only(TRAIN).rows)

    trials = tuning.run_trials(
        clustered_features.transform(scaling.with_point, scaler), settings=settings
    )
    best_trial = tuning.select_best_trial(trials)
    path = f"{resolve_output_folder(spark, output)}/proposed_model"
    with new_version(spark, path, **best_trial.candidate._asdict()) as version:
        write_model(
            spark,
            AnomalyModel("proposed", centroids, scaler, best_trial.forest),
            version.folder,
        )
    rows = [
        (*t.candidate, t.stability, t.train_auc, t.test_auc, t is best_trial)
        for t in trials
    ]
    return create_small_df(spark, rows, _TRIAL_SCHEMA)


def _build_feature_sets(
    spark: SparkSession, data_dir: str, output: str, settings: Settings
) -> build_features.FeatureSetPaths:
    raw_files = Lender(spark, data_dir).export(f"{output}/export")
    return build_features.build_feature_sets(
        spark, raw_files, f"{output}/features", settings
    )
