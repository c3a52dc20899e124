"""Point-in-time client aggregates, computed without a range join of requests and transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.sql_text import cents_to_dollars, full_days_between
from spendrisk.operators.activity import TOTAL_AGGREGATES
from spendrisk.operators.joins import find_hot_keys, join_lookup
from spendrisk.session import materialize

_POINT_IN_TIME_AGGREGATES = {
    name: TOTAL_AGGREGATES[name]
    for name in ("txn_count", "net_cents", "distress_txn_count", "last_txn_time")
}


def aggregate_as_of_request(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate the transactions that had both occurred and been loaded as of each request.

    Transactions and requests are unioned into one timeline per client, with one row per distinct
    timestamp, and the running totals are joined back to the requests. To handle skew, a client with
    too many rows for one task is partitioned by hour, and prior hours' totals are added afterwards.
    """
    client_ids = transactions.select("client_id").union(requests.select("client_id"))
    hot_keys = find_hot_keys(client_ids, ["client_id"])
    hour_expr = f"if({hot_keys.condition if hot_keys else 'false'}, unix_seconds(moment) div 3600, NULL) AS hour"

    window_spec = "PARTITION BY client_id, hour ORDER BY moment"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    timeline = _build_timeline(requests, transactions).selectExpr("*", hour_expr)
    running_totals = timeline.selectExpr(
        "client_id",
        "hour",
        "moment AS requested_at",
        "is_asked",
        f"hour IS NOT NULL AND lead(moment) OVER ({window_spec}) IS NULL AS ends_hour",
        *(
            f"{agg}({name}) {running_window} AS {name}"
            for name, (agg, _) in _POINT_IN_TIME_AGGREGATES.items()
        ),
    ).filter("is_asked OR ends_hour")
    as_of_totals = (
        _add_prior_hour_totals(materialize(running_totals))
        if hot_keys
        else running_totals
    )

    return join_lookup(
        requests, as_of_totals, ["client_id", "requested_at"]
    ).selectExpr(
        "request_id",
        "client_id",
        "requested_at",
        "coalesce(txn_count, 0) AS txn_count",
        f"{cents_to_dollars('coalesce(net_cents, 0)')} AS txn_sum",
        "coalesce(distress_txn_count, 0) AS distress_txn_count",
        f"{full_days_between('last_txn_time', 'requested_at')} AS days_since_last_txn",
    )


def _build_timeline(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by client and time of availability, flagging request timestamps."""
    txn_events = transactions.selectExpr(
        "client_id",
        "if(transaction_time IS NULL, NULL, greatest(transaction_time, loaded_at)) AS moment",
        *(
            f"{value} AS {name}"
            for name, (_, value) in _POINT_IN_TIME_AGGREGATES.items()
        ),
    )
    request_events = requests.selectExpr(
        "client_id", "requested_at AS moment", "true AS is_asked"
    )
    agg_exprs = (
        F.expr(f"{agg}({name}) AS {name}")
        for name, (agg, _) in _POINT_IN_TIME_AGGREGATES.items()
    )
    return (
        txn_events.unionByName(
            request_events.filter("moment IS NOT NULL"), allowMissingColumns=True
        )
        .filter("client_id IS NOT NULL")
        .groupBy("client_id", "moment")
        .agg(*agg_exprs, F.expr("max(is_asked) AS is_asked"))
        .filter("last_txn_time IS NOT NULL OR is_asked")
    )


def _add_prior_hour_totals(running_totals: DataFrame) -> DataFrame:
    """Add the client's totals from prior hours to the running totals at each request timestamp."""
    prior_window = "PARTITION BY client_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_totals = running_totals.filter("ends_hour").selectExpr(
        "client_id",
        "hour",
        *(
            f"{agg}({n}) OVER ({prior_window}) AS earlier_{n}"
            for n, (agg, _) in _POINT_IN_TIME_AGGREGATES.items()
        ),
    )
    total_exprs = (
        (
            f"greatest({name}, earlier_{name}) AS {name}"
            if agg == "max"
            else f"coalesce({name}, 0) + coalesce(earlier_{name}, 0) AS {name}"
        )
        for name, (agg, _) in _POINT_IN_TIME_AGGREGATES.items()
    )
    request_totals = running_totals.filter("is_asked").join(
        prior_totals, ["client_id", "hour"], "left"
    )
    return request_totals.selectExpr("client_id", "requested_at", *total_exprs)
