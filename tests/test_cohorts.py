"""Tests for exact ranks, exact quantiles and salted joins on skewed keys."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.features import with_percentile_ranks
from spendrisk.operators.joins import join_lookup, prune_lookup
from spendrisk.operators.ranges import with_range_id
from tests.support import assert_same_rows, session_settings


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Return cohorts covering many ties, a long tail, a tight cluster, one value and only nulls."""
    rng = np.random.default_rng(3)
    x = np.concatenate(
        [
            np.zeros(300),
            -np.zeros(9),
            rng.lognormal(0, 9, 300),
            1 + rng.random(200) * 1e-12,
        ]
    )
    x = np.concatenate([x, rng.integers(-5, 5, 150), np.full(40, np.nan)])
    pdf = pd.DataFrame({"cohort": rng.choice(["a", "b"], len(x), p=[0.9, 0.1]), "x": x})
    pdf = pd.concat(
        [pdf, pd.DataFrame({"cohort": ["one", "none"], "x": [4.0, np.nan]})]
    )
    pdf = pdf.assign(client_id=range(len(pdf)), w=rng.integers(0, 3, len(pdf)))
    return pdf.set_index("client_id")


def build_cohorts(spark, pdf: pd.DataFrame) -> Cohorts:
    df = spark.createDataFrame(pa.Table.from_pandas(pdf.reset_index()))
    return Cohorts.of(df.repartition(5))


@pytest.mark.usefixtures("any_size")
def test_positions_match_cumulative_weights(spark, values):
    rows = (
        build_cohorts(spark, values)
        .with_positions({"up": "x", "down": "-x"}, "w")
        .rows.collect()
    )
    assert len(rows) == len(values)
    for row in rows:
        group = values[(values.cohort == row.cohort) & values.x.notna()]
        if row.x is None:
            assert row.up is None and row.down is None
        else:
            assert row.up == (
                group.w[group.x < row.x].sum(),
                group.w[group.x <= row.x].sum(),
                group.w.sum(),
            )
            assert row.down[:2] == (
                group.w[group.x > row.x].sum(),
                group.w[group.x >= row.x].sum(),
            )
            assert row.down.total == group.w.sum()


@pytest.mark.usefixtures("any_size")
def test_quantiles_interpolate_linearly(spark, values):
    levels = [0, 0.01, 0.37, 0.5, 0.75, 0.99, 1]
    groups = values.dropna().groupby("cohort")
    expected = {name: group.x.quantile(levels).tolist() for name, group in groups}
    cohorts = build_cohorts(spark, values)
    actual = (
        cohorts.quantiles({"x": "x"}, levels).select("cohort", "quantiles").collect()
    )
    attached = (
        cohorts.with_quantiles({"q": "x"}, levels).select("q").rows.distinct().collect()
    )
    assert dict(attached) == {**dict(actual), "none": None}
    assert dict(actual) == {
        name: pytest.approx(quantiles, rel=1e-13)
        for name, quantiles in expected.items()
    }


@pytest.mark.usefixtures("any_size")
def test_ties_get_average_rank(spark):
    cohorts = Cohorts.of(spark.sql("SELECT explode(array(10, 20, 20, 40, NULL)) AS x"))
    ranks = (
        with_percentile_ranks(cohorts, {"rank": "x"}).rows.select("x", "rank").collect()
    )
    assert dict(ranks) == {10: 0.25, 20: 0.625, 40: 1, None: None}


@pytest.mark.usefixtures("as_if_large")
def test_consecutive_bigints_get_distinct_ranks(spark):
    cohorts = Cohorts.of(spark.range(2**62, 2**62 + 200))
    rows = cohorts.with_positions({"place": "id"}).rows.collect()
    assert all(row.place.through == row.id - 2**62 + 1 for row in rows)


@pytest.mark.parametrize("n_cuts", [1, 2, 7, 8])
def test_range_ids_alternate_between_intervals_and_boundaries(spark, n_cuts):
    df = spark.sql("SELECT explode(concat(sequence(0, 20), array(NULL))) AS x")
    actual = with_range_id(df, "x", range(1, 2 * n_cuts, 2)).collect()
    assert dict(actual) == {None: -1} | {x: min(x, 2 * n_cuts) for x in range(21)}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN nullif(id % 2, 0) * id ELSE id END AS key"
    facts_df = spark.range(0, 3000, numPartitions=16).selectExpr(key_expr)
    lookup_df = spark.range(100).selectExpr("int(id) AS key", "-id AS found")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_lookup(facts_df, lookup_df, ["key"], how, 100)
        assert_same_rows(
            joined_df.toArrow(), facts_df.join(lookup_df, "key", how).toArrow()
        )
        tagged_df = joined_df.selectExpr("*", "spark_partition_id() AS task")
        partition_ids = tagged_df.where("key = 7").toPandas().task
    assert partition_ids.value_counts().max() < len(partition_ids) / 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("n_keys", "n_kept"), [(5, 5), (50, 100)])
def test_lookup_is_pruned_only_when_keys_can_be_broadcast(spark, n_keys, n_kept):
    batch_df = spark.range(200).selectExpr(f"id % {n_keys} AS id")
    pruned_df, max_rows = prune_lookup(spark.range(100), 100, batch_df, ["id"])
    assert pruned_df.count() == max_rows == n_kept
