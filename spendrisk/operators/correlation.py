"""Pearson and Spearman correlations between the columns of one cohort."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.sql_text import array, round_for_comparison, stack, string
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.vectors import to_matrix


def compute_correlations(table: Cohorts, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman coefficients for each column pair, earlier column first.

    Both are null if the input is empty or a column is constant to nine decimal places. Each task
    reduces its centred rows to a small Gram matrix, so no self-join is needed.
    """
    indices_a, indices_b = np.triu_indices(len(columns), k=1)

    def sum_cross_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrices = {
            kind: np.zeros((len(columns), len(columns))) for kind in ("value", "rank")
        }
        for batch in filter(len, batches):
            for kind, gram in gram_matrices.items():
                centred = to_matrix(batch[kind])
                gram += centred.T @ centred
        output_columns = {"a": indices_a, "b": indices_b}
        for kind, gram in gram_matrices.items():
            output_columns[f"{kind}_ab"] = gram[indices_a, indices_b]
            output_columns[f"{kind}_aa"] = gram[indices_a, indices_a]
            output_columns[f"{kind}_bb"] = gram[indices_b, indices_b]
        yield pa.record_batch(output_columns)

    sum_cols = [
        f"{kind}_{pair}" for kind in ("value", "rank") for pair in ("ab", "aa", "bb")
    ]
    schema = ", ".join(
        ["a bigint", "b bigint", *(f"{name} double" for name in sum_cols)]
    )
    names_sql = array(map(string, columns))
    has_variance = "rank_aa > 0 AND rank_bb > 0"
    pairs_df = table.rows.sparkSession.createDataFrame(
        pa.table({"a": indices_a, "b": indices_b})
    )
    return (
        _center_values_and_ranks(table, columns)
        .mapInArrow(sum_cross_products, schema)
        .unionByName(pairs_df, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in sum_cols))
        .selectExpr(
            f"{names_sql}[int(a)] AS feature_a",
            f"{names_sql}[int(b)] AS feature_b",
            f"if({has_variance}, value_ab / sqrt(value_aa) / sqrt(value_bb), NULL) AS pearson",
            f"if({has_variance}, rank_ab / sqrt(rank_aa) / sqrt(rank_bb), NULL) AS spearman",
        )
    )


def _center_values_and_ranks(table: Cohorts, columns: Sequence[str]) -> DataFrame:
    """Return each client's mean-centred values and ranks as two arrays.

    The columns are unpivoted and treated as cohorts, so a single sort ranks all of them.
    """
    column_indices = range(len(columns))
    unpivot_expr = stack(
        ((str(i), f"double({columns[i]})") for i in column_indices), "cohort", "value"
    )
    unpivoted = Cohorts(
        table.stored().rows.selectExpr("client_id", unpivot_expr),
        table.n_rows * len(columns),
    )
    means_df = unpivoted.rows.groupBy("cohort").agg(F.expr("avg(value) AS mean"))
    ranked = unpivoted.with_positions(
        {"place": round_for_comparison("value")}
    ).with_summary(means_df)
    centred_exprs = {
        "value": "value - mean",
        "rank": "(place.below + place.through - place.total) / 2",
    }
    array_aggs = (
        F.expr(
            array(f"max(if(cohort = {i}, {expr}, NULL))" for i in column_indices)
        ).alias(kind)
        for kind, expr in centred_exprs.items()
    )
    return ranked.rows.groupBy("client_id").agg(*array_aggs).drop("client_id")
