"""Exact ranks and quantiles within cohorts of any size.

Many features compare a client with their cohort: the train or test set, a snapshot, or all clients.
A window partitioned by cohort sorts the whole cohort in one task, so it is used only when the row
count is known to be small. Larger tables are range-partitioned with `RangePartitioner`.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from spendrisk.functions.sql_text import array, double, stack, string
from spendrisk.operators.joins import join_lookup
from spendrisk.operators.ranges import (
    RangePartitioner,
    position_struct,
    cumulative_weights_sql,
)
from spendrisk.session import (
    get_int_setting,
    materialize,
    materialize_with_metric,
    resolve_output_folder,
)
from spendrisk.sources.versions import write_parquet

DEFAULT_COHORT = "all"

SORT_ROWS_SETTING = "spark.spendrisk.sortRows"
_DEFAULT_SORT_ROWS = 100_000
# Sorting this many scalar values costs a task less time and memory than sorting one full row.
_VALUES_PER_ROW = 10
_MIN_ROWS_PER_TASK = 12_000


@dataclass(frozen=True)
class Cohorts:
    """A DataFrame with a non-null `cohort` column, together with its row count.

    The count is exact when created with `of`; an upper bound is enough for choosing a plan.
    Statistics scan a large table several times, so call `stored_if_large` after expensive steps.
    Methods take `value_exprs` as a mapping from output name to numeric SQL expression.
    """

    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "Cohorts":
        """Materialize and count `df`. Without a `cohort` column, all rows form a single cohort."""
        if "cohort" not in df.columns:
            df = df.selectExpr("*", f"{string(DEFAULT_COHORT)} AS cohort")
        return cls(*materialize_with_metric(df))

    def transform(self, func: Callable[..., DataFrame], *args: object) -> "Cohorts":
        """Apply a transformation that returns one output row per input row."""
        return Cohorts(func(self.rows, *args), self.n_rows)

    def with_columns(self, columns: Mapping[str, Column]) -> "Cohorts":
        """Add or replace columns."""
        return Cohorts(self.rows.withColumns(dict(columns)), self.n_rows)

    def select(self, *expressions: str) -> "Cohorts":
        """Select `cohort` and the given SQL expressions."""
        return Cohorts(self.rows.selectExpr("cohort", *expressions), self.n_rows)

    def drop(self, *columns: str) -> "Cohorts":
        """Drop the given columns."""
        return Cohorts(self.rows.drop(*columns), self.n_rows)

    def only(self, cohort: str) -> "Cohorts":
        """Filter to one cohort; the row count becomes an upper bound."""
        return Cohorts(self.rows.filter(f"cohort = {string(cohort)}"), self.n_rows)

    def stored(self) -> "Cohorts":
        """Materialize the rows so that expensive steps are not recomputed for every consumer.

        A large table is written to Parquet, so each statistic reads only the columns it needs.
        """
        if self._is_small():
            return Cohorts(materialize(self.rows), self.n_rows)
        output_path = f"{resolve_output_folder(self.rows.sparkSession)}/rows"
        return Cohorts(write_parquet(self.rows, output_path), self.n_rows)

    def stored_if_large(self) -> "Cohorts":
        """Materialize a large table, as its statistics take several passes; a small one takes one."""
        return self if self._is_small() else self.stored()

    def stored_if_small(self) -> "Cohorts":
        """Materialize a small table after statistics; a large one was materialized before them."""
        return self.stored() if self._is_small() else self

    def spread(self) -> "Cohorts":
        """Repartition a small table that ranking left in few partitions; large ones don't need it."""
        n_partitions = self.n_rows // _MIN_ROWS_PER_TASK
        if n_partitions < 2 or not self._is_small():
            return self
        return Cohorts(self.rows.repartition(n_partitions, "client_id"), self.n_rows)

    def sizes(self) -> dict[object, int]:
        """Return the number of rows in each cohort."""
        return dict(self.rows.groupBy("cohort").count().collect())

    def with_summary(self, summary_df: DataFrame) -> "Cohorts":
        """Add the numeric columns of `summary_df`, which has at most one row per cohort.

        A large table is scanned several times, so the values are added as literals, not joined.
        """
        if self._is_small():
            return self.transform(
                join_lookup, summary_df, ["cohort"], "left", self.n_rows
            )
        values_by_cohort = {row.cohort: row.asDict() for row in summary_df.collect()}
        return self._with_constants(values_by_cohort, summary_df.drop("cohort").schema)

    def with_positions(
        self, value_exprs: Mapping[str, str], weight: str = "1"
    ) -> "Cohorts":
        """Add each value's position within its cohort as `struct(below, through, total)`.

        The fields are the summed weights of rows with a smaller value, a smaller or equal value,
        and any non-null value. A null value has no position and no weight. Multiple values are
        compared as doubles and require `client_id` to be unique within each cohort.
        """
        if self._is_small():
            position_cols = {
                name: _position_in_cohort(name, weight) for name in value_exprs
            }
            with_values = self.with_columns(
                {name: F.expr(value) for name, value in value_exprs.items()}
            )
            return with_values.with_columns(position_cols)

        weight_expr = f"{_non_null_weight_sql('_value', weight)} AS _weight"
        if len(value_exprs) == 1:
            [(name, value)] = value_exprs.items()
            weighted_df = self.rows.selectExpr("*", f"{value} AS _value").selectExpr(
                "*", weight_expr
            )
            partitioner = RangePartitioner(
                weighted_df, ["cohort"], self.n_rows, self._sort_rows()
            )
            return Cohorts(partitioner.with_position(name), self.n_rows)

        # Unpivot and sort all values as one narrow table, so the wide rows are shuffled only once.
        indexed_values = array(
            f"struct({i} AS number, double({value}) AS _value)"
            for i, value in enumerate(value_exprs.values())
        )
        join_keys = ["client_id", "cohort"]
        long_df = self.rows.selectExpr("*", f"inline({indexed_values})")
        long_df = long_df.selectExpr(*join_keys, "number", "_value", weight_expr)
        partitioner = RangePartitioner(
            long_df,
            ["cohort", "number"],
            self.n_rows * len(value_exprs),
            self._sort_rows(),
        )
        # A client's values fall in different ranges, so map-side aggregation would merge nothing.
        by_client = (
            partitioner.with_position("place")
            .repartition(*join_keys)
            .groupBy(*join_keys)
        )
        positions_df = by_client.agg(
            *(_pick_position_agg(i).alias(name) for i, name in enumerate(value_exprs))
        )
        joined_df = self.rows.join(positions_df, join_keys).selectExpr(
            "cohort", "* EXCEPT (cohort)"
        )
        return Cohorts(joined_df, self.n_rows)

    def order_statistics(
        self, value_exprs: Mapping[str, str], positions: Sequence[str]
    ) -> DataFrame:
        """Return each cohort's order statistics as `(cohort, name, n, picked array<double>)`.

        Each position is a zero-based SQL expression in terms of `n`, the number of non-null values.
        Cohorts with no non-null values are omitted.
        """
        long_df = self._cells(value_exprs).filter("_value IS NOT NULL")
        group_keys = ["cohort", "name"]
        if self.n_rows > _VALUES_PER_ROW * self._sort_rows():
            long_df = long_df.selectExpr(*group_keys, "_value", "1 AS _weight")
            partitioner = RangePartitioner(
                long_df, group_keys, self.n_rows * len(value_exprs), self._sort_rows()
            )
            return partitioner.order_statistics(positions)
        order_stats_expr = array(f"sorted[int({position})]" for position in positions)
        return (
            long_df.groupBy(*group_keys)
            .agg(
                F.expr("count(*) AS n"),
                F.expr("sort_array(collect_list(_value)) AS sorted"),
            )
            .selectExpr(*group_keys, "n", f"{order_stats_expr} AS picked")
        )

    def quantiles(
        self, value_exprs: Mapping[str, str], probabilities: Sequence[float]
    ) -> DataFrame:
        """Return exact quantiles, interpolated at p(n - 1), as `(cohort, name, quantiles)`."""
        return _compute_quantiles(
            partial(self.order_statistics, value_exprs), probabilities
        )

    def with_quantiles(
        self, value_exprs: Mapping[str, str], probabilities: Sequence[float]
    ) -> "Cohorts":
        """Add the cohort's exact quantiles to every row, as one array column per value."""
        if self._is_small():
            probabilities_sql = array(map(double, probabilities))
            return self.with_columns(
                {
                    name: F.expr(
                        f"percentile({value}, {probabilities_sql}) OVER (PARTITION BY cohort)"
                    )
                    for name, value in value_exprs.items()
                }
            )
        return self._with_picked(
            self.quantiles(value_exprs, probabilities), value_exprs
        )

    def with_position_and_quantiles(
        self,
        name: str,
        value: str,
        value_exprs: Mapping[str, str],
        probabilities: Sequence[float],
    ) -> "Cohorts":
        """Add one value's position and other values' quantiles, computing range bounds only once."""
        if self._is_small():
            return self.with_quantiles(value_exprs, probabilities).with_positions(
                {name: value}
            )
        long_df = self._cells({name: value, **value_exprs})
        long_df = long_df.selectExpr(
            "*", f"{_non_null_weight_sql('_value', '1')} AS _weight"
        )
        n_long_rows = self.n_rows * (1 + len(value_exprs))
        partitioner = RangePartitioner(
            long_df, ["cohort", "name"], n_long_rows, self._sort_rows()
        )
        ranked_df = partitioner.only("name", [name]).with_position(name).drop("name")
        quantiles_df = _compute_quantiles(
            partitioner.only("name", list(value_exprs)).order_statistics, probabilities
        )
        return Cohorts(ranked_df, self.n_rows)._with_picked(quantiles_df, value_exprs)

    def _with_picked(self, quantiles_df: DataFrame, names: Iterable[str]) -> "Cohorts":
        quantiles_by_cohort = defaultdict(dict)
        for cohort, name, values in quantiles_df.collect():
            quantiles_by_cohort[cohort][name] = values
        schema = StructType.fromDDL(
            ", ".join(f"{name} array<double>" for name in names)
        )
        return self._with_constants(quantiles_by_cohort, schema)

    def _with_constants(
        self, values_by_cohort: Mapping[object, dict], schema: StructType
    ) -> "Cohorts":
        lookup_map = F.from_json(
            F.lit(json.dumps(values_by_cohort)), MapType(StringType(), schema)
        )
        cohort_values = lookup_map[F.expr("string(cohort)")]
        return self.with_columns({name: cohort_values[name] for name in schema.names})

    def _sort_rows(self) -> int:
        return get_int_setting(
            self.rows.sparkSession, SORT_ROWS_SETTING, _DEFAULT_SORT_ROWS
        )

    def _is_small(self) -> bool:
        return self.n_rows <= self._sort_rows()

    def _cells(self, value_exprs: Mapping[str, str]) -> DataFrame:
        """Unpivot to one row per input row and value, adding `name` and `_value` columns."""
        name_value_pairs = (
            (string(name), f"double({value})") for name, value in value_exprs.items()
        )
        return self.rows.selectExpr("*", stack(name_value_pairs, "name", "_value"))


def _compute_quantiles(
    order_statistics: Callable[[Sequence[str]], DataFrame],
    probabilities: Sequence[float],
) -> DataFrame:
    fractional_positions = [f"({double(p)} * (n - 1))" for p in probabilities]
    neighbours = [
        f"{round_fn}{position}"
        for position in fractional_positions
        for round_fn in ("floor", "ceil")
    ]
    quantiles_expr = array(
        _interpolate_sql(f"picked[{2 * i}]", f"picked[{2 * i + 1}]", position)
        for i, position in enumerate(fractional_positions)
    )
    return order_statistics(neighbours).selectExpr(
        "cohort", "name", f"{quantiles_expr} AS quantiles"
    )


def _pick_position_agg(value_index: int) -> Column:
    """Build an aggregate that takes `place` from the one row whose `number` is `value_index`."""
    fields = ("below", "through", "total")
    below, through, total = (
        f"sum(if(number = {value_index}, place.{f}, NULL))" for f in fields
    )
    return position_struct(total, below, through, total)


def _non_null_weight_sql(value: str, weight: str) -> str:
    return f"if({value} IS NULL, 0, {weight})"


def _position_in_cohort(value: str, weight: str) -> Column:
    weight = _non_null_weight_sql(value, weight)
    unbounded_frame = (
        f"ORDER BY {value} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    total = f"sum({weight}) OVER (PARTITION BY cohort {unbounded_frame})"
    return position_struct(
        value, *cumulative_weights_sql(value, weight, "cohort"), total
    )


def _interpolate_sql(lower: str, upper: str, place: str) -> str:
    """Interpolate as Spark's `percentile` does, so that small and large tables give equal results."""
    interpolated = (
        f"(ceil{place} - {place}) * {lower} + ({place} - floor{place}) * {upper}"
    )
    return f"if({lower} = {upper}, {lower}, {interpolated})"
