"""Persist models as Parquet. Trained and released models share a schema, with one row per model."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendrisk.config import MODEL_FEATURES
from spendrisk.functions.sql_text import string
from spendrisk.model import AnomalyModel, Centroid, FeatureScale, Forest
from spendrisk.sources.filesystem import FileSystem
from spendrisk.sources.versions import resolve_path

CENTROID_SCHEMA = "cluster_id int, latitude double, longitude double"
SCALER_SCHEMA = "feature_position int, feature string, mean double, scale double"
NODE_SCHEMA = "tree_id int, node_id int, depth int, feature_position int, threshold double, n_samples int"
MODEL_SCHEMA = (
    f"model_name string, sample_size int, centroids array<struct<{CENTROID_SCHEMA}>>, "
    f"scaler array<struct<{SCALER_SCHEMA}>>, nodes array<struct<{NODE_SCHEMA}>>"
)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    ).coalesce(1)


def write_centroids(
    spark: SparkSession, centroids: Sequence[Centroid], folder: str
) -> None:
    """Write geographic centroids, one row per cluster."""
    create_small_df(spark, centroids, CENTROID_SCHEMA).write.parquet(folder)


def read_centroids(spark: SparkSession, path: str) -> tuple[Centroid, ...]:
    """Load geographic centroids saved as one row per cluster."""
    rows = (
        spark.read.schema(CENTROID_SCHEMA).parquet(resolve_path(spark, path)).collect()
    )
    return tuple(sorted(Centroid(*row) for row in rows))


def read_scaler(spark: SparkSession, path: str) -> tuple[FeatureScale, ...]:
    """Load a scaler saved as one row per feature, sorted by feature position."""
    rows = spark.read.schema(SCALER_SCHEMA).parquet(resolve_path(spark, path)).collect()
    return tuple(sorted(FeatureScale(*row) for row in rows))


def write_forests(
    spark: SparkSession,
    forests: Mapping[int, Forest],
    partition_column: str,
    folder: str,
) -> None:
    """Write each forest, one row per node, to the partition `<partition_column>=<forest ID>`."""
    tables = [
        forest.nodes.append_column(
            partition_column, pa.repeat(forest_id, forest.nodes.num_rows)
        )
        for forest_id, forest in forests.items()
    ]
    if tables:
        nodes_df = spark.createDataFrame(pa.concat_tables(tables))
        nodes_df.coalesce(len(tables)).write.partitionBy(partition_column).parquet(
            folder
        )


def read_forest(spark: SparkSession, path: str) -> Forest:
    """Load a forest saved as one row per node, inferring the sample size from its root nodes."""
    nodes = spark.read.schema(NODE_SCHEMA).parquet(resolve_path(spark, path)).toArrow()
    return Forest(nodes, int(nodes["n_samples"].to_numpy().max(initial=0)))


def write_model(spark: SparkSession, model: AnomalyModel, folder: str) -> None:
    """Write a complete model as a single row."""
    row = (
        model.name,
        model.forest.sample_size,
        [centroid._asdict() for centroid in model.centroids],
        [entry._asdict() for entry in model.scaler],
        model.forest.nodes.to_pylist(),
    )
    create_small_df(spark, [row], MODEL_SCHEMA).write.parquet(folder)


def read_models(spark: SparkSession, path: str, *names: str) -> list[AnomalyModel]:
    """Load the named models in the given order, or all models sorted by name if none are given."""
    table = _read_model_rows(spark, path, names).toArrow()
    models = {
        model.name: model
        for model in (_parse_model(table, i) for i in range(table.num_rows))
    }
    missing_names = [name for name in names if name not in models]
    if missing_names or not models:
        raise FileNotFoundError(
            f"{path} holds no model {', '.join(missing_names)}".rstrip()
        )
    return [models[name] for name in names or sorted(models)]


def read_model(spark: SparkSession, path: str, name: str | None = None) -> AnomalyModel:
    """Load a single model. `name` is optional if the table contains only one."""
    models = read_models(spark, path, name) if name else read_models(spark, path)
    if len(models) > 1:
        raise ValueError(
            f"{path} holds several models; name one of {[m.name for m in models]}"
        )
    return models[0]


def read_model_centroids(
    spark: SparkSession, path: str, name: str
) -> tuple[Centroid, ...]:
    """Load a model's geographic centroids without reading its trees."""
    rows = _read_model_rows(spark, path, [name]).select("centroids").collect()
    if not rows:
        raise FileNotFoundError(f"{path} holds no model {name}")
    return tuple(sorted(Centroid(*centroid) for centroid in rows[0].centroids))


def _read_model_rows(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"{path} holds no model")
    df = spark.read.schema(MODEL_SCHEMA).parquet(resolve_path(spark, path))
    return df.where(f"model_name IN ({', '.join(map(string, names))})") if names else df


def _parse_model(table: pa.Table, row_index: int) -> AnomalyModel:
    name = table["model_name"][row_index].as_py()
    centroids = sorted(
        Centroid(**entry) for entry in table["centroids"][row_index].as_py()
    )
    scaler = sorted(
        FeatureScale(**entry) for entry in table["scaler"][row_index].as_py()
    )
    features = tuple(entry.feature for entry in scaler)
    if features != MODEL_FEATURES:
        raise ValueError(
            f"model {name} takes the features {features}, not {MODEL_FEATURES}"
        )
    nodes = pa.Table.from_struct_array(table["nodes"][row_index].values)
    forest = Forest(nodes, table["sample_size"][row_index].as_py())
    return AnomalyModel(name, tuple(centroids), tuple(scaler), forest)
