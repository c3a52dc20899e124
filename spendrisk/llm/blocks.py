"""Run NumPy kernels over a DataFrame in blocks whose size is independent of the table size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_OUTPUT_BATCH_ROWS = 10_000

# Kernel return type: one array or list per column of the output schema.
Columns = Sequence[object]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default of 10,000 rows per batch uses too much worker memory when rows are documents.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BLOCK_BYTES))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func` and cast the results to `schema`."""
    limit_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply `kernel` to blocks of whole rows, each holding about `BLOCK_BYTES` of column `by`."""
    return map_partitions(
        df, lambda batches: map(kernel, iter_blocks(batches, by)), schema
    )


def make_block_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `kernel` to blocks of texts and returns a `schema` struct."""
    limit_batch_bytes(spark)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = (
            kernel(block["text"])
            for block in iter_blocks([pa.record_batch({"text": texts})])
        )
        batches = [
            pa.record_batch(list(columns), schema=arrow_schema) for columns in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply_kernel, struct_type).asNondeterministic()


def iter_blocks(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of similar byte size. A row is never split, however large it is."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[by]).fill_null(0).to_numpy()
        )
        n_blocks = max(1, round(offsets[-1] / BLOCK_BYTES))
        for start, stop in pairwise(
            run_offsets(offsets[:-1] * n_blocks // (offsets[-1] + 1))
        ):
            yield batch.slice(start, stop - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply a kernel that returns NumPy arrays to each group. Group sizes must be bounded.

    The grouping keys must be non-null integers. Unlike `applyInArrow`, this sends many groups per
    batch, which matters when most groups have only two or three rows.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        results, n_rows = [], 0
        for group in _iter_groups(batches, keys):
            results.append(kernel(group))
            n_rows += 1 + len(results[-1][0])
            if n_rows >= _OUTPUT_BATCH_ROWS:
                yield concat_columns(results)
                results, n_rows = [], 0
        if results:
            yield concat_columns(results)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(run_offsets(*key_columns)):
            key = [column[start] for column in key_columns]
            if slices and key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, stop - start))
            current_key = key
    if slices:
        yield pa.concat_batches(slices)


def concat_columns(chunks: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the corresponding columns of several chunks."""
    return [np.concatenate(column) for column in zip(*chunks)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
