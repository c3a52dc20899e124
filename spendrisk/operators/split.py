"""Deterministic train/test split of clients."""

import math
from fractions import Fraction

from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_SETTINGS, Settings
from spendrisk.operators.cohorts import Cohorts

TRAIN, TEST = "train", "test"


def compute_holdout_size(n_clients: int, settings: Settings = DEFAULT_SETTINGS) -> int:
    """Return the test set size, rounded up with exact arithmetic to avoid floating-point error."""
    return math.ceil(Fraction(str(settings.test_fraction)) * n_clients)


def split_cohorts(clients: Cohorts, settings: Settings = DEFAULT_SETTINGS) -> Cohorts:
    """Split a single cohort into a `train` cohort and a `test` cohort of exact size.

    The clients with the lowest seeded ID hashes are held out. The hash is collision-free on 64-bit
    IDs, so there are no ties and the split is independent of row order and file layout. Only the
    hashes are sorted to find the cutoff; the client rows are not shuffled.
    """
    hash_expr = f"xxhash64({settings.seed}L, bigint(client_id))"
    ranked_df = (
        clients.select(f"{hash_expr} AS draw").with_positions({"place": "draw"}).rows
    )
    holdout_df = ranked_df.filter(
        f"place.through <= {compute_holdout_size(clients.n_rows, settings)}"
    )
    cutoff_hash = holdout_df.selectExpr("max(draw)").first()[0]
    cohort = F.when(F.expr(hash_expr) <= F.lit(cutoff_hash), TEST).otherwise(TRAIN)
    return clients.with_columns({"cohort": cohort})
