"""Behavioural personas: clusters of clients with similar standardised features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_SETTINGS, SEED, Settings
from spendrisk.functions.sql_text import array, clip_to_range
from spendrisk.model import FeatureScale, Forest
from spendrisk.operators import forest as isolation
from spendrisk.operators.kmeans import fit_kmeans, nearest_centroid
from spendrisk.operators.scaling import standardize_sql

N_PERSONAS = 5

# Clip z-scores so that a few outliers do not each form their own cluster.
_MAX_Z_SCORE = 4

# A Gaussian mixture assumes continuous features, so counts and flags are excluded.
MIXTURE_FEATURES = (
    "txn_sum",
    "txn_mean",
    "spending_cv",
    "txn_regularity_days",
    "dti_ratio",
    "estimated_savings_rate",
    "financial_discipline_score",
)


class Persona(NamedTuple):
    """A k-means cluster of clients. Personas are numbered in descending order of size."""

    persona: int
    n_clients: int
    centre: list[float]


def persona_features_sql(
    scaler: Sequence[FeatureScale], features: Sequence[str]
) -> str:
    """Build SQL for the array of standardised, clipped features used for clustering."""
    scaled = standardize_sql(scaler)
    clipped = clip_to_range("x", -_MAX_Z_SCORE, _MAX_Z_SCORE)
    return f"transform({array(scaled[name] for name in features)}, x -> {clipped})"


def fit_personas(
    clients: DataFrame, dimensions: int, k: int = N_PERSONAS, seed: int = SEED
) -> list[Persona]:
    """Cluster the `traits` column. Order by descending size, breaking ties by lowest client ID."""
    centroids = fit_kmeans(
        clients.selectExpr("traits AS point"), dimensions, k, seed
    ).tolist()
    unranked = [Persona(i, 0, centroid) for i, centroid in enumerate(centroids)]
    by_persona = with_persona(clients, unranked).groupBy("persona")
    sizes = by_persona.agg(
        F.expr("count(*) AS n"), F.expr("min(client_id) AS first_id")
    ).collect()
    ranked = sorted(sizes, key=lambda row: (-row.n, row.first_id))
    return [Persona(i, row.n, centroids[row.persona]) for i, row in enumerate(ranked)]


def with_persona(clients: DataFrame, personas: Sequence[Persona]) -> DataFrame:
    """Add the `persona` nearest to `traits`, the `distance` to its centroid and `persona_size`."""
    nearest = nearest_centroid(np.array([p.centre for p in personas]), "traits")
    sizes = f"cast({array(p.n_clients for p in personas)} AS array<bigint>)"
    return clients.withColumn("_nearest", nearest).selectExpr(
        "* EXCEPT (_nearest)",
        "_nearest.index AS persona",
        "_nearest.distance AS distance",
        f"get({sizes}, _nearest.index) AS persona_size",
    )


def fit_persona_forests(
    clients: DataFrame,
    personas: Sequence[Persona],
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[int, Forest]:
    """Fit an isolation forest on the `point` column for each persona with at least two clients."""
    eligible = [p for p in personas if p.n_clients > 1]
    specs = [
        isolation.ForestSpec(p.n_clients, settings, str(p.persona)) for p in eligible
    ]
    points = clients.selectExpr("string(persona) AS cohort", "client_id", "point")
    return {
        p.persona: f for p, f in zip(eligible, isolation.fit_forests(points, specs))
    }


def with_persona_scores(clients: DataFrame, forests: dict[int, Forest]) -> DataFrame:
    """Add `path_length` and `raw_score` using the isolation forest of each client's persona."""
    null_double = F.expr("double(NULL)")
    path_lengths = (
        isolation.path_length(
            clients.sparkSession, forest, f"if(persona = {persona}, point, NULL)"
        )
        for persona, forest in forests.items()
    )
    scores = (
        F.when(F.col("persona") == persona, isolation.raw_score("path_length", forest))
        for persona, forest in forests.items()
    )
    with_path_length = clients.withColumn(
        "path_length", F.coalesce(*path_lengths, null_double)
    )
    return with_path_length.withColumn("raw_score", F.coalesce(*scores, null_double))
