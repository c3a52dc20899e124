"""Range partitioning for ranking groups that are too large to sort in one task.

Each range is sorted independently, and a row's position in its group is its position in its range
plus the size of all preceding ranges. A frequent value gets a range of its own that needs no
sorting, so heavily tied values stay distributed across tasks. The boundaries come from a sample
and affect only load balancing, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from copy import copy
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.config import SEED
from spendrisk.functions.sql_text import array
from spendrisk.operators.joins import join_lookup

_MAX_BOUNDARIES = 16_384
_SAMPLED_ROWS_PER_BOUNDARY = 100


def normalize_boundaries(candidates: Iterable[float]) -> list[float]:
    """Return one or more sorted, finite boundaries with at least one double between any two."""
    boundaries = []
    for boundary in sorted(
        float(value) + 0.0 for value in candidates if abs(value) < 1e308
    ):
        if not boundaries or boundary > math.nextafter(boundaries[-1], math.inf):
            boundaries.append(boundary)
    return boundaries or [0.0]


def with_range_id(df: DataFrame, value: str, boundaries: Iterable[float]) -> DataFrame:
    """Add `_range`, the bucket index of `value`, by binary search over normalised boundaries.

    Range 2i + 1 holds values equal to the i-th boundary when cast to double. Even ranges lie
    between and beyond the boundaries, and nulls go to range -1.
    """
    splits = [
        -math.inf,
        *chain(*((b, math.nextafter(b, math.inf)) for b in boundaries)),
        math.inf,
    ]
    bucketizer = Bucketizer(splits=splits, inputCol="_sought", outputCol="_range")
    # Adding zero normalises -0.0 to 0.0; Bucketizer would otherwise treat them as different.
    bucketed = bucketizer.transform(df.selectExpr("*", f"({value}) + 0D AS _sought"))
    return bucketed.withColumn("_range", F.expr("coalesce(int(_range), -1)")).drop(
        "_sought"
    )


def cumulative_weights_sql(
    value: str, weight: str, partition_by: str
) -> tuple[str, str]:
    """Build SQL for the exclusive and inclusive cumulative weight of a value in its partition."""
    sum_prefix = f"sum({weight}) OVER (PARTITION BY {partition_by} ORDER BY {value}"
    inclusive_sum = f"{sum_prefix} RANGE UNBOUNDED PRECEDING)"
    return f"{inclusive_sum} - {sum_prefix} RANGE CURRENT ROW)", inclusive_sum


def position_struct(
    value: str, exclusive_sum: str, inclusive_sum: str, total: str
) -> Column:
    """Return `struct(below, through, total)`, or null if `value` is null."""
    fields = f"'below', {exclusive_sum}, 'through', {inclusive_sum}, 'total', {total}"
    return F.expr(f"if({value} IS NULL, NULL, named_struct({fields}))")


class RangePartitioner:
    """Partition rows with a `_value` and `_weight` into ranges of about `rows_per_range` or fewer.

    The input is scanned once for the boundaries, once for the range sizes and once per result. Only
    a bounded sample and one size per group and range are collected to the driver.
    """

    def __init__(
        self, df: DataFrame, group_cols: Sequence[str], n_rows: int, rows_per_range: int
    ):
        self.groups = list(group_cols)
        self.cuts = _choose_boundaries(df, n_rows, rows_per_range)
        self.rows = with_range_id(df, "_value", self.cuts)
        sizes = self.rows.groupBy(*group_cols, "_range").agg(
            F.expr("sum(_weight) AS _size")
        )
        self.sizes = sizes.toArrow().sort_by("_range")
        sizes_by_group = self.sizes.to_pandas().groupby(self.groups)["_size"]
        range_offsets = (
            sizes_by_group.cumsum().to_numpy() - self.sizes["_size"].to_numpy()
        )
        for name, values in (
            ("_before", range_offsets),
            ("_total", sizes_by_group.transform("sum")),
        ):
            self.sizes = self.sizes.append_column(name, pa.array(values))

    def only(self, group_col: str, values: list[str]) -> Self:
        """Return a copy filtered to rows whose `group_col` is in `values`, with the same ranges."""
        filtered = copy(self)
        filtered.rows = self.rows.where(F.col(group_col).isin(values))
        filtered.sizes = self.sizes.filter(pc.field(group_col).isin(values))
        return filtered

    def with_position(self, output_col: str) -> DataFrame:
        """Add each row's position within its group and drop `_value` and `_weight`."""
        # An odd range holds a single double, but several large bigints can round to the same one.
        is_long = dict(self.rows.dtypes)["_value"] == "bigint"
        may_lose_precision = f"abs(double(_value)) >= {2**53}" if is_long else "false"
        is_tied = f"_range % 2 != 0 AND ({may_lose_precision}) IS NOT TRUE"

        # A surrogate key per group and range is much cheaper to shuffle and sort than its columns.
        sizes = self.sizes.append_column(
            "_range_id", pa.array(np.arange(len(self.sizes)))
        )
        exclusive_sum, inclusive_sum = cumulative_weights_sql(
            "_value", "_weight", "_range_part"
        )
        exclusive_sum = f"_before + if({is_tied}, 0, {exclusive_sum})"
        inclusive_sum = f"_before + if({is_tied}, _size, {inclusive_sum})"
        partition_key = f"shiftleft(_range_id, 32) + if({is_tied}, spark_partition_id(), 0) AS _range_part"
        return (
            join_lookup(
                self.rows,
                self._local(sizes),
                [*self.groups, "_range"],
                "left",
                len(sizes),
            )
            .selectExpr("* EXCEPT (_range_id)", partition_key)
            .withColumn(
                output_col,
                position_struct("_value", exclusive_sum, inclusive_sum, "_total"),
            )
            .drop(
                "_value",
                "_weight",
                "_range",
                "_range_part",
                "_size",
                "_before",
                "_total",
            )
        )

    def order_statistics(self, positions: Sequence[str]) -> DataFrame:
        """Return each group's size (`n`) and its values at `positions` (`picked`).

        Only the ranges that contain a requested position are sorted.
        """
        offsets = array(f"bigint({position}) - _before" for position in positions)
        target_ranges = (
            self._local(self.sizes)
            .withColumnRenamed("_total", "n")
            .selectExpr(
                "*",
                f"struct({', '.join(self.groups)}) AS group",
                f"{offsets} AS offsets",
            )
            .where("exists(offsets, offset -> offset >= 0 AND offset < _size)")
            .collect()
        )
        targets = [
            (row, i, (row["_range"], offset))
            for row in target_ranges
            for i, offset in enumerate(row.offsets)
            if 0 <= offset < row["_size"]
        ]
        sorted_values = self._values_at(
            {location for _, _, location in targets if location[0] % 2 == 0}
        )
        values_by_group = defaultdict(lambda: [None] * len(positions))
        for row, i, location in targets:
            value = (
                self.cuts[location[0] // 2]
                if location[0] % 2
                else sorted_values[row.group, location]
            )
            values_by_group[(*row.group, row.n)][i] = value

        fields = [("n", pa.int64()), ("picked", pa.list_(pa.float64()))]
        schema = pa.schema([*self.sizes.select(self.groups).schema, *fields])
        records = [
            dict(zip(schema.names, (*key, values)))
            for key, values in values_by_group.items()
        ]
        return self._local(pa.Table.from_pylist(records, schema))

    def _values_at(self, locations: set[tuple[int, int]]) -> dict[tuple, float]:
        """Collect the values at the `(range, offset)` locations, keyed by group and location."""
        if not locations:
            return {}
        range_window = Window.partitionBy(*self.groups, "_range").orderBy("_value")
        location = F.struct(
            "_range", (F.row_number().over(range_window) - 1).alias("offset")
        )
        values_df = (
            self.rows.where(
                f"_range IN ({', '.join(str(range_id) for range_id, _ in locations)})"
            )
            .select(
                F.struct(F.struct(*self.groups), location.alias("place")).alias("key"),
                "_value",
            )
            .where(
                f"key.place.offset IN ({', '.join(str(offset) for _, offset in locations)})"
            )
        )
        return dict(values_df.collect())

    def _local(self, table: pa.Table) -> DataFrame:
        return self.rows.sparkSession.createDataFrame(table)


def _choose_boundaries(df: DataFrame, n_rows: int, rows_per_range: int) -> list[float]:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_boundaries = min(
        _MAX_BOUNDARIES, max(8 * parallelism, 2 * math.ceil(n_rows / rows_per_range))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_BOUNDARY * n_boundaries / n_rows)
    sample = (
        df.selectExpr("double(_value) AS value")
        .sample(fraction, SEED)
        .toArrow()["value"]
    )
    sorted_sample = np.sort(sample.drop_null().to_numpy())
    indices = np.arange(1, n_boundaries + 1) * len(sorted_sample) // (n_boundaries + 1)
    return normalize_boundaries(sorted_sample[indices] if len(sorted_sample) else ())
