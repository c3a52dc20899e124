"""Apply the saved persona, Gaussian mixture and boosted tree models to a saved feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.config import MODEL_FEATURES
from spendrisk.operators import boosting, mixture, personas, risk
from spendrisk.sources import side_models
from spendrisk.sources.filesystem import require_path
from spendrisk.sources.models import read_model
from spendrisk.sources.versions import publish

_CLASSIFIERS = {
    "fraud_probability": side_models.FRAUD_CLASSIFIER,
    "high_risk_probability": side_models.SECOND_STAGE,
}
_FALLBACK_COLUMN_TYPES = {
    "persona": "int",
    "distance": "double",
    "memberships": "array<double>",
}


def apply_side_models(
    spark: SparkSession,
    features_path: str,
    models_folder: str,
    model_path: str,
    output: str,
    model_name: str | None = None,
) -> DataFrame:
    """Publish each client's persona, memberships and two classifier probabilities, without refitting.

    The Parquet table must contain every input of the four models in `models_folder`; other columns
    pass through. The anomaly model must be the one they were fitted with, since it scales their
    inputs and supplies `raw_score`. A model that had no training data produces nulls.
    """
    anomaly_model = read_model(spark, model_path, model_name)
    saved_personas = side_models.read_personas(
        spark, f"{models_folder}/{side_models.PERSONAS}"
    )
    saved_mixture = side_models.read_mixture(
        spark, f"{models_folder}/{side_models.MIXTURE}"
    )
    classifiers = {
        column: side_models.read_classifier(spark, f"{models_folder}/{name}")
        for column, name in _CLASSIFIERS.items()
    }
    features = spark.read.parquet(require_path(spark, features_path))
    inputs = (
        saved.inputs for saved in (saved_personas, saved_mixture, *classifiers.values())
    )
    required_columns = set(MODEL_FEATURES).union(*inputs)
    if missing := sorted(required_columns - {"raw_score", *features.columns}):
        raise ValueError(
            f"{features_path} lacks the model input(s) {', '.join(missing)}"
        )

    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in _FALLBACK_COLUMN_TYPES.items()
    }
    df = risk.score(features, anomaly_model).withColumns(null_columns)
    if saved_personas.model:
        vector = F.expr(
            personas.persona_features_sql(anomaly_model.scaler, saved_personas.inputs)
        )
        df = df.drop("persona", "distance").withColumn("traits", vector)
        df = personas.with_persona(df, saved_personas.model)
    if saved_mixture.model:
        vector = F.expr(
            personas.persona_features_sql(anomaly_model.scaler, saved_mixture.inputs)
        )
        df = df.withColumn(
            "memberships", mixture.memberships(saved_mixture.model, vector)
        )
    for column, saved in classifiers.items():
        df = boosting.with_probability(df, *saved).withColumnRenamed(
            "probability", column
        )

    outputs = [*_FALLBACK_COLUMN_TYPES, *_CLASSIFIERS]
    passthrough = [
        name for name in features.columns if name not in (*required_columns, *outputs)
    ]
    return publish(df.select(*passthrough, *outputs), output)
