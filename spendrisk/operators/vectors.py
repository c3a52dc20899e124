"""Shared helpers for algorithms that operate on a `point array<double>` column."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a NumPy matrix."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    df: DataFrame,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-shape statistic within each partition, then merge the partials in a shuffle."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (statistic_fn(batch) for batch in batches if batch.num_rows),
            np.zeros(shape),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    sums_df = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return sums_df.toArrow().sort_by("cell").column(1).to_numpy().reshape(shape)


def create_rng(*keys: int) -> np.random.Generator:
    """Create a deterministic random number generator seeded by the keys."""
    return np.random.default_rng([key % 2**64 for key in keys])
