"""Geographic clustering of home coordinates, in unprojected degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_SETTINGS, Settings
from spendrisk.functions.sql_text import array, double
from spendrisk.model import Centroid
from spendrisk.operators.kmeans import fit_kmeans

COORDINATES = ("latitude", "longitude")
_HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"


def filter_with_coordinates(profiles: DataFrame) -> DataFrame:
    """Return the cleaned profiles that have both latitude and longitude."""
    return profiles.filter(_HAS_COORDINATES)


def fit_centroids(
    profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Centroid, ...]:
    """Fit k-means centroids to the profiles' home coordinates.

    The model uses the cluster id as a numeric feature, so ids are assigned by latitude and then
    longitude rather than in the order k-means found the clusters.
    """
    points_df = filter_with_coordinates(profiles).selectExpr(
        "array(latitude, longitude) AS point"
    )
    centres = fit_kmeans(points_df, 2, settings.geo_clusters, settings.seed)
    return tuple(
        Centroid(i, *centre) for i, centre in enumerate(sorted(centres.tolist()))
    )


def with_geo_cluster(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the nearest centroid's `geo_cluster` and `geo_distance`; null if a coordinate is missing.

    Ties go to the lower id. Distances are computed from non-nullable coordinates, because null
    checks on every term would make the generated method too long for the JVM to compile.
    """
    squared_distances = array(
        f"pow(nvl(latitude, 0D) - {double(c.latitude)}, 2)"
        f" + pow(nvl(longitude, 0D) - {double(c.longitude)}, 2)"
        for c in centroids
    )
    distance_id_pairs = (
        f"arrays_zip({squared_distances}, {array(c.cluster_id for c in centroids)})"
    )
    nearest_expr = (
        f"cast(array_min({distance_id_pairs}) AS struct<square: double, id: int>)"
    )
    geo_cols = {
        "geo_cluster": F.expr("_nearest.id"),
        "geo_distance": F.sqrt("_nearest.square"),
    }
    assigned_df = profiles.selectExpr(
        "*", f"if({_HAS_COORDINATES}, {nearest_expr}, NULL) AS _nearest"
    )
    return assigned_df.withColumns(geo_cols).drop("_nearest")


def summarize_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Return the size and inertia of each cluster as `(cluster_id, n_clients, inertia)`."""
    return (
        with_geo_cluster(filter_with_coordinates(profiles), centroids)
        .groupBy(F.expr("geo_cluster AS cluster_id"))
        .agg(
            F.expr("count(*) AS n_clients"),
            F.expr("sum(pow(geo_distance, 2)) AS inertia"),
        )
    )
