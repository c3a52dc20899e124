"""Incrementally refresh a feature table from new loads, matching the result of a full rebuild."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendrisk.functions.finance import truncate_to_month
from spendrisk.functions.sql_text import full_days_between
from spendrisk.operators import activity
from spendrisk.operators.features import (
    PROFILE_INPUTS,
    behavioral_features,
    client_table,
)
from spendrisk.operators.joins import (
    KeyBitmapFilter,
    repartition_by_row_count,
    maybe_broadcast,
)
from spendrisk.session import materialize_with_metric, resolve_output_folder
from spendrisk.sources.filesystem import FileSystem, escape_glob
from spendrisk.sources.versions import (
    Version,
    find_latest_version,
    new_version,
    read_published,
    write_parquet,
)

_PERIOD_EXPR = "coalesce(date_format(transaction_time, 'yyyy-MM'), 'undated')"
_TABLE_KEYS = {
    "months": ("bigint(client_id)", "month"),
    "histories": ("bigint(client_id)",),
}
_STORED_COLUMNS = ("client_id", "transaction_time", "cents", "mcc", "loaded_at")
_COMPRESSION = "zstd"
_MOST_LAYERS = 8
_LAYOUT, _UNLAYERED_LAYOUT = 3, 2


@dataclass(frozen=True)
class FeatureStore:
    """A feature table at `path`, together with the state needed for incremental updates.

    The state holds each load's row count, five transaction columns partitioned by month, each
    client's monthly totals with intra-month gaps, and each client's history. A late-arriving
    transaction therefore reprocesses only its own month, and only the months and histories that
    may have changed are shuffled. Medians, ranks and clip bounds are always recomputed.

    Each increment writes its transactions and changed monthly totals as a new delta layer. When a
    month partition or the monthly totals reach the layer limit, their layers are compacted.
    """

    spark: SparkSession
    path: str

    def catch_up(
        self,
        transactions: DataFrame,
        profiles: DataFrame,
        loads: DataFrame | None = None,
    ) -> None:
        """Merge loads that are new or have grown, and apply profile changes.

        Changes are detected by per-load row counts, which only need a scan of `loaded_at`. Pass
        `load_sizes(transactions)` as `loads` if it is already computed. A load that has grown
        replaces its stored rows, a missing load is retained, and a load that has shrunk raises.
        """
        previous = self._previous()
        if loads is None:
            loads = load_sizes(transactions)
        if previous is None:
            self._commit(None, transactions, profiles, loads)
            return

        stored = self.spark.read.schema(loads.schema).parquet(
            f"{previous.folder}/loads"
        )
        joined = loads.join(
            stored.withColumnRenamed("n_rows", "n_merged"), "loaded_at", "left"
        )
        changed, stats = materialize_with_metric(
            joined.filter("NOT n_rows <=> n_merged"),
            """struct(count(*) AS n, count_if(n_rows < n_merged) AS n_shrunk,
                count_if(n_rows > n_merged) AS n_grown, unix_micros(min(loaded_at)) AS since)""",
        )
        if stats.n_shrunk:
            raise ValueError(
                f"{stats.n_shrunk} loads have lost rows that {self.path} has merged"
            )
        if stats.n or previous.manifest["profiles"] != _compute_profile_checksum(
            profiles
        ):
            load_keys = maybe_broadcast(changed.select("loaded_at"), stats.n)
            since = F.timestamp_micros(F.lit(stats.since))
            recent = transactions.filter(F.col("loaded_at") >= since)
            loads = stored.join(load_keys, "loaded_at", "left_anti").union(
                changed.drop("n_merged")
            )
            replaced = load_keys if stats.n_grown else None
            self._commit(
                previous, recent.join(load_keys, "loaded_at"), profiles, loads, replaced
            )

    def apply(
        self, increment: str, transactions: DataFrame, profiles: DataFrame
    ) -> None:
        """Idempotently append the cleaned transactions of a named increment."""
        previous = self._previous()
        loads = load_sizes(transactions)
        if previous:
            if increment in previous.manifest["increments"]:
                return
            all_loads = loads.union(self.spark.read.parquet(f"{previous.folder}/loads"))
            loads = all_loads.groupBy("loaded_at").agg(F.expr("sum(n_rows) AS n_rows"))
        self._commit(previous, transactions, profiles, loads, increments=[increment])

    def read(self) -> DataFrame:
        """Return each active user's features and `last_loaded_at`."""
        return read_published(self.spark, self.path, "features")

    def _previous(self) -> Version | None:
        previous = find_latest_version(self.spark, self.path)
        if previous and previous.manifest.get("layout") == _UNLAYERED_LAYOUT:
            periods = {
                name: [folder] for name, folder in previous.manifest["periods"].items()
            }
            n_months = self.spark.read.parquet(f"{previous.folder}/months").count()
            previous.manifest.update(
                periods=periods, months={f"{previous.name}/months": n_months}
            )
        elif previous and previous.manifest.get("layout") != _LAYOUT:
            raise ValueError(
                f"{self.path} has an older layout; build the store at a new path"
            )
        return previous

    def _commit(
        self,
        previous: Version | None,
        transactions: DataFrame,
        profiles: DataFrame,
        loads: DataFrame,
        replaced: DataFrame | None = None,
        increments: Sequence[str] = (),
    ) -> None:
        """Commit a new version that adds `transactions`, overwriting the `replaced` loads."""
        prior = (
            previous.manifest
            if previous
            else {"increments": [], "periods": {}, "months": {}}
        )
        new_rows = transactions.filter("client_id IS NOT NULL").select(*_STORED_COLUMNS)
        manifest = {
            "layout": _LAYOUT,
            "profiles": _compute_profile_checksum(profiles),
            "increments": [*prior["increments"], *increments],
            "periods": dict(prior["periods"]),
            "months": dict(prior["months"]),
        }
        with new_version(self.spark, self.path, **manifest) as version:
            if previous:
                histories = self._merge(new_rows, replaced, previous, version)
            else:
                histories = self._build(new_rows, version)
            histories = write_parquet(
                histories, f"{version.folder}/histories", _COMPRESSION
            )
            loads.write.parquet(f"{version.folder}/loads")
            features = behavioral_features(
                client_table(histories, profiles), ["last_loaded_at"]
            )
            features.rows.drop("cohort").write.parquet(f"{version.folder}/features")

    def _build(self, df: DataFrame, version: Version) -> DataFrame:
        """Write the initial transactions and their monthly totals, and return all histories."""
        self._write_periods(df, version)
        written = self._read_periods(version.manifest["periods"], df.schema, version)
        return _histories(self._upsert_months(_aggregate_monthly(written), version))

    def _merge(
        self,
        new_rows: DataFrame,
        replaced: DataFrame | None,
        previous: Version,
        version: Version,
    ) -> DataFrame:
        """Write new transactions, upsert the affected monthly totals, and return all histories."""
        new_rows, periods = materialize_with_metric(
            new_rows, f"collect_set({_PERIOD_EXPR})"
        )
        self._extend_periods(new_rows, periods, replaced, version)

        period_rows = _with_month(self._read_periods(periods, new_rows.schema, version))
        affected, _ = KeyBitmapFilter(
            _with_month(new_rows), _TABLE_KEYS["months"]
        ).part(period_rows)
        # Aggregation takes up to three passes, so stage these rows to avoid rescanning full months.
        staging_path = f"{resolve_output_folder(self.spark)}/touched"
        affected = write_parquet(affected.drop("month"), staging_path, _COMPRESSION)

        clients = KeyBitmapFilter(new_rows, _TABLE_KEYS["histories"])
        updated = _histories(
            self._upsert_months(_aggregate_monthly(affected), version, clients)
        )
        stored = self.spark.read.schema(updated.schema).parquet(
            f"{previous.folder}/histories"
        )
        _, unchanged = clients.part(stored)
        return updated.unionByName(unchanged)

    def _extend_periods(
        self,
        new_rows: DataFrame,
        periods: list[str],
        replaced: DataFrame | None,
        version: Version,
    ) -> None:
        """Append to month partitions, rewriting one only to compact it or drop replaced loads."""
        layers = version.manifest["periods"]
        max_layers = _MOST_LAYERS if replaced is None else 1
        to_compact = [
            name for name in periods if len(layers.get(name, [])) >= max_layers
        ]
        existing = self._read_periods(to_compact, new_rows.schema, version)
        if replaced is not None:
            existing = existing.join(replaced, "loaded_at", "left_anti")
        layers.update({name: [] for name in to_compact})
        self._write_periods(
            new_rows.unionByName(existing) if to_compact else new_rows, version
        )

    def _write_periods(self, df: DataFrame, version: Version) -> None:
        """Write transactions partitioned by month, registering a new layer for each partition."""
        days_path = f"{version.folder}/days"
        layers = version.manifest["periods"]
        writer = df.withColumn("period", F.expr(_PERIOD_EXPR)).write.partitionBy(
            "period"
        )
        writer.parquet(days_path, compression=_COMPRESSION)
        for folder in FileSystem(self.spark, days_path).matches(
            f"{escape_glob(days_path)}/period=*"
        ):
            name = folder.rpartition("=")[2]
            layers[name] = [*layers.get(name, []), f"{version.name}/days/period={name}"]

    def _read_periods(
        self, periods: Iterable[str], schema: StructType, version: Version
    ) -> DataFrame:
        layers = (
            layer for name in periods for layer in version.manifest["periods"][name]
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in layers)
        )

    def _upsert_months(
        self,
        updates: DataFrame,
        version: Version,
        clients: KeyBitmapFilter | None = None,
    ) -> DataFrame:
        """Upsert monthly totals and return the current ones, optionally filtered to `clients`."""
        if len(version.manifest["months"]) >= _MOST_LAYERS:
            compacted = self._read_months(updates.schema, version)
            version.manifest["months"] = {}
            self._write_months(compacted, "folded_months", version)
        self._write_months(updates, "months", version)
        return self._read_months(updates.schema, version, clients)

    def _write_months(self, months: DataFrame, name: str, version: Version) -> None:
        """Write monthly totals as the latest layer and record its row count in the manifest."""
        observation = Observation()
        observed = months.observe(observation, F.expr("count(*) AS n_rows"))
        observed.write.parquet(f"{version.folder}/{name}", compression=_COMPRESSION)
        version.manifest["months"][f"{version.name}/{name}"] = observation.get["n_rows"]

    def _read_months(
        self,
        schema: StructType,
        version: Version,
        clients: KeyBitmapFilter | None = None,
    ) -> DataFrame:
        """Return the latest total per client and month across layers, partitioned by client."""
        sizes = version.manifest["months"]
        layers = (
            self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
            for name in sizes
        )
        indexed_layers = (
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layers)
        )
        months = reduce(DataFrame.unionByName, indexed_layers)
        if clients:
            months, _ = clients.part(months)
        months = repartition_by_row_count(months, sum(sizes.values()), "client_id")
        if len(sizes) > 1:
            rank_expr = (
                "row_number() OVER (PARTITION BY client_id, month ORDER BY _layer DESC)"
            )
            months = months.withColumn("_age", F.expr(rank_expr)).filter("_age = 1")
        return months.select(schema.names)


def load_sizes(transactions: DataFrame) -> DataFrame:
    """Return the row count, `n_rows`, for each `loaded_at`."""
    return transactions.groupBy("loaded_at").agg(F.expr("count(*) AS n_rows"))


def _compute_profile_checksum(profiles: DataFrame) -> int | None:
    return profiles.select(
        F.bit_xor(F.xxhash64(F.to_json(F.struct(*PROFILE_INPUTS))))
    ).first()[0]


def _with_month(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("month", truncate_to_month("transaction_time"))


def _gap_before_month_expr() -> str:
    prev_txn_time = "lag(last_txn_time) OVER (PARTITION BY client_id ORDER BY month)"
    return f"coalesce({full_days_between(prev_txn_time, 'first_txn_time')}, 0)"


def _aggregate_monthly(transactions: DataFrame) -> DataFrame:
    """Compute monthly totals with only intra-month gaps, so each month is independent."""
    gap_days = F.expr(f"coalesce(gap_days, 0) - {_gap_before_month_expr()}")
    return activity.transform_monthly_totals(
        transactions,
        lambda months: months.withColumn("gap_days", gap_days),
        activity.estimate_client_volume(transactions),
        activity.TOTAL_AGGREGATES_WITH_LOAD_TIME,
    )


def _histories(months: DataFrame) -> DataFrame:
    gap_days = F.expr(f"gap_days + {_gap_before_month_expr()}")
    return activity.histories(months.withColumn("gap_days", gap_days))
