"""Skew-aware join and repartitioning utilities."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import SEED
from spendrisk.functions.sql_text import double
from spendrisk.session import get_int_setting, materialize

BROADCAST_ROWS_SETTING = "spark.spendrisk.broadcastRows"
HOT_KEY_ROWS_SETTING = "spark.spendrisk.hotKeyRows"
TASK_ROWS_SETTING = "spark.spendrisk.taskRows"
_DEFAULT_BROADCAST_ROWS = 500_000
_DEFAULT_HOT_KEY_ROWS = 1_000_000
_DEFAULT_TASK_ROWS = 1_000_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 4096


class HotKeys(NamedTuple):
    """A SQL predicate matching the hot keys, and the number of tasks the largest key needs."""

    condition: str
    n_tasks: int


class KeyVolume(NamedTuple):
    """A table's estimated row count and its hot keys (those with too many rows for one task)."""

    n_rows: int
    hot: HotKeys | None


def estimate_volume(df: DataFrame, on: Sequence[str]) -> KeyVolume:
    """Estimate the row count and hot keys from a sample.

    Use the estimates only for load balancing; results must not depend on them. Any key outside
    the top `_MAX_HOT_KEYS` holds less than 0.1% of the rows.
    """
    rows_per_task = get_int_setting(
        df.sparkSession, HOT_KEY_ROWS_SETTING, _DEFAULT_HOT_KEY_ROWS
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / rows_per_task)
    key_hash = f"xxhash64({', '.join(on)})"
    # Hashes are never null, so the null key is the rollup's grand total.
    key_counts = (
        df.selectExpr(f"{key_hash} AS key").sample(fraction, SEED).rollup("key").count()
    )
    n_tasks_sql = f"ceil(count / {double(rows_per_task * fraction)}) AS n_tasks"
    hot_counts = key_counts.selectExpr("*", n_tasks_sql).filter(
        "n_tasks > 1 OR key IS NULL"
    )
    top_keys = hot_counts.orderBy(F.desc("count"), "key").take(1 + _MAX_HOT_KEYS)
    n_rows = round(top_keys[0]["count"] / fraction) if top_keys else 0
    hot_keys = top_keys[1:]
    if not hot_keys:
        return KeyVolume(n_rows, None)
    hashes = ", ".join(f"{row.key}L" for row in hot_keys)
    return KeyVolume(
        n_rows,
        HotKeys(f"{key_hash} IN ({hashes})", min(_MAX_SALTS, hot_keys[0].n_tasks)),
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> HotKeys | None:
    """Detect keys with too many rows for one task by sampling; return None if there are none."""
    return estimate_volume(df, on).hot


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated `n_rows`.

    Spark sizes partitions by compressed bytes, which underestimates the memory used by narrow rows,
    and never exceeds the session's shuffle partition setting.
    """
    spark = df.sparkSession
    n_tasks = n_rows / get_int_setting(spark, TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS)
    if n_tasks <= 1:
        return df.repartition(*keys)
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(n_tasks / cores), *keys)


class KeyBitmapFilter:
    """Split tables by the keys of `df` without a shuffle, using a bitmap of key hashes.

    The bitmap is always small enough to broadcast, at the cost of false positives that increase as
    it fills up. The false positives are the same for every table with the same key types.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        max_words = get_int_setting(
            df.sparkSession, BROADCAST_ROWS_SETTING, _DEFAULT_BROADCAST_ROWS
        )
        key_hash = f"xxhash64({', '.join(on)})"
        self._word = f"shiftrightunsigned({key_hash}, 6) % {max(max_words, 1)}"
        self._bit = f"shiftleft(1L, int({key_hash} & 63))"
        by_word = df.groupBy(F.expr(f"{self._word} AS _word"))
        self._bitmap = materialize(by_word.agg(F.expr(f"bit_or({self._bit}) AS _bits")))

    def part(
        self, df: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that match both the bitmap and the SQL `condition`, and the rest."""
        joined = df.join(
            F.broadcast(self._bitmap), F.expr(f"{self._word} = _word"), "left"
        )
        is_match = F.expr(
            f"coalesce(_bits, 0) & {self._bit} != 0 AND ({condition}) IS TRUE"
        )
        return joined.filter(is_match).select(df.columns), joined.filter(
            ~is_match
        ).select(df.columns)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_rows: int | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `lookup` that has few rows per key; `how` is left or inner.

    A lookup that is known to be small is broadcast. Otherwise hot keys are salted across tasks,
    and only their lookup rows are replicated for each salt. The salt is derived from the input
    partition ID, so it spreads even identical rows and is stable across task retries. Hot keys are
    detected by sampling `facts`, or `keys_like` if given, which should have the same keys and be
    cheaper to read.
    """
    if lookup_rows is not None and _can_broadcast(lookup, lookup_rows):
        return facts.join(F.broadcast(lookup), list(on), how)

    hot_keys = find_hot_keys(facts if keys_like is None else keys_like, on)
    if hot_keys is None:
        return facts.join(lookup, list(on), how)

    # Align the join key types, since equal values only hash the same if their types match.
    lookup = lookup.withColumns(
        {key: lookup[key].cast(facts.schema[key].dataType) for key in on}
    )
    n_salts = f"if({hot_keys.condition}, {hot_keys.n_tasks}, 1)"
    salted_facts = facts.selectExpr("*", f"spark_partition_id() % {n_salts} AS _salt")
    salted_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def prune_lookup(
    lookup: DataFrame, lookup_rows: int, batch: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, int]:
    """Filter a large lookup to the keys of a small batch; return it with a bound on its row count.

    A streaming query then scans the lookup for each micro-batch but avoids shuffling it.
    """
    if not _can_broadcast(lookup, lookup_rows):
        keys = batch.select(*on).distinct()
        n_keys = keys.count()
        if _can_broadcast(keys, n_keys):
            return lookup.join(F.broadcast(keys), list(on), "left_semi"), n_keys
    return lookup, lookup_rows


def requires_batch_rescan(lookup: DataFrame, lookup_rows: int) -> bool:
    """Return whether pruning and joining this lookup takes more than one pass over a batch."""
    return not _can_broadcast(lookup, lookup_rows)


def maybe_broadcast(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is within the broadcast threshold. Assumes narrow rows."""
    return F.broadcast(df) if _can_broadcast(df, n_rows) else df


def _can_broadcast(df: DataFrame, n_rows: int) -> bool:
    return n_rows <= get_int_setting(
        df.sparkSession, BROADCAST_ROWS_SETTING, _DEFAULT_BROADCAST_ROWS
    )
