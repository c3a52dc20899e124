"""Small input tables for tests. All data, including the malformed text, is synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendrisk.config import MODEL_FEATURES

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_COLUMNS = {
    "card_transactions": {
        "id": _LONG,
        "date": _TEXT,
        "client_id": _LONG,
        "amount": _TEXT,
        "mcc": _INT,
        "merchant_id": _LONG,
        "memo": _TEXT,
        "loaded_at": _TIME,
    },
    "user_profiles": {
        "id": _LONG,
        "current_age": _INT,
        "yearly_income": _TEXT,
        "total_debt": _TEXT,
        "per_capita_income": _TEXT,
        "latitude": pa.float64(),
        "longitude": pa.float64(),
        "city": _TEXT,
        "state": _TEXT,
    },
    "mcc_codes": {"code": _TEXT, "description": _TEXT},
    "score_requests": {
        "request_id": _LONG,
        "client_id": _LONG,
        "requested_at": _TIME,
        "threshold": _INT,
    },
    "fraud_labels": {"txn_id": _LONG, "is_fraud": pa.bool_()},
    "expert_reviews": {
        "review_id": _LONG,
        "client_id": _LONG,
        "reviewed_at": _TIME,
        "high_risk": pa.bool_(),
        "remark": _TEXT,
    },
}

POOLED_ACCOUNT_ID = 7
MAX_ID = 2**63 - 1

EDGE_CASE_AMOUNTS = (
    *(
        "12.34",
        "-$77.00",
        "+$5.00",
        "$$5.00",
        "1.2e+03",
        " $3 ",
        "$.5",
        "7.",
        "$0.126",
        "$-0.00",
    ),
    *(
        None,
        "",
        "$",
        "$1,200.00",
        "($5.00)",
        "5.00 USD",
        "12d",
        "nan",
        "inf",
        "1e999",
        "$5\n",
        "٣",
    ),
)
EDGE_CASE_DATES = (
    *(
        None,
        "",
        " ",
        "unknown",
        "2023-02-30 10:00:00",
        "2023-03-01 24:00:00",
        "2023-03-01",
    ),
    *(
        "2023-3-1 10:00:00",
        "2023-03-01T10:00:00",
        "2023-03-01 10:00:00 ",
        "0000-00-00 00:00:00",
    ),
)
EDGE_CASE_MEMOS = (
    *(
        "",
        " ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\ronly",
        "cr\r\nlf",
    ),
    *(
        "\n",
        "  padded  ",
        "\ttab",
        "#hash",
        "ヴェルカ 😀",
        "null",
        "\\N",
        "long " * 2000,
    ),
)
_MCC_CODES = (
    5411,
    5411,
    5411,
    5812,
    5814,
    7011,
    6010,
    5933,
    7995,
    7801,
    742,
    9999,
    None,
)
_START = datetime(2023, 1, 1)
_LAST_LOAD = datetime(2025, 1, 9, 3)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables (empty if not given) and two small models, and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in _COLUMNS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    pq.write_table(_build_models_table(), data_dir / "saved_models.parquet")
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(_COLUMNS[table_name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(_COLUMNS[table_name])), path)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with 60 regular users, a pooled account with a third of the rows, and edge cases."""
    rng = random.Random(1)
    users = _generate_users(rng)
    transactions = _generate_transactions(rng)
    client_ids = [user[0] for user in users] + [None, 555]
    requests = [
        (
            request_id,
            POOLED_ACCOUNT_ID if request_id % 3 == 0 else rng.choice(client_ids),
            rng.choice(
                [None, rng.choice(transactions)[-1], *[_random_timestamp(rng)] * 4]
            ),
            rng.choice([None, -1, 0, 30, 50, 70, 100, 101]),
        )
        for request_id in range(150)
    ]
    review_times = [None, datetime(2024, 7, 1, 12), datetime(2024, 8, 1, 12)]
    reviews = [
        (
            n,
            rng.choice(client_ids),
            rng.choice(review_times),
            rng.choice([True, False, False, None]),
            None,
        )
        for n in range(120)
    ]
    label_values = [True, None, *[False] * 6]
    fraud_labels = [
        (rng.choice(transactions)[0], rng.choice(label_values)) for _ in range(300)
    ]
    return {
        "card_transactions": transactions,
        "user_profiles": users,
        "mcc_codes": [
            *(
                ("5411", 'Food, "fresh"'),
                ("5812", "Meals"),
                ("5814", "Meals"),
                ("7995", None),
            ),
            *(
                ("742", "Loses"),
                ("0742", "Loses"),
                (" 742", "Wins"),
                ("6010", ""),
                ("1", "Unused"),
            ),
            *(
                ("abc", "Not a code"),
                ("", "Empty"),
                ("-5", "Signed"),
                ("1234567890", "Too long"),
            ),
        ],
        "score_requests": requests + requests[:20],
        "fraud_labels": [*fraud_labels, *fraud_labels[:10], (-1, True)],
        "expert_reviews": reviews + reviews[:10],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return _START + timedelta(seconds=rng.randrange(730 * 86_400))


def _generate_users(rng: random.Random) -> list[tuple]:
    def sample_amount(*valid_amounts: str) -> str | None:
        return rng.choice(EDGE_CASE_AMOUNTS if rng.random() < 0.25 else valid_amounts)

    edge_case_coords = [
        (None, 3.0),
        (0.0, 0.0),
        (float("nan"), 1.0),
        (2.0, float("inf")),
        (-99.0, 22.0),
    ]
    edge_case_coords += [(90.0, -180.0), (0.125, 2.675), (95.0, None)]
    users = []
    for user_id in [*range(60), *range(100, 112), -3, MAX_ID]:
        age = rng.choice([None, -1, 999, 30, 60, *range(18, 85, 3)])
        income = sample_amount(
            "$0", "$3000", "$3000", "$2500.50", f"${rng.randrange(500, 9000)}"
        )
        debt = sample_amount("$0", "$-250", *[f"${rng.randrange(100, 20_000)}.50"] * 3)
        valid_coords = (rng.uniform(25, 45), rng.uniform(-120, -70))
        coords = edge_case_coords.pop() if edge_case_coords else valid_coords
        users.append(
            (
                user_id,
                age,
                income,
                debt,
                sample_amount("$2000", "$2400"),
                *coords,
                "a, b ",
                None,
            )
        )
    return users


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for txn_id in range(1500):
        client_id = (
            POOLED_ACCOUNT_ID
            if txn_id % 3 == 0
            else rng.choice([*range(60), None, 555, -3])
        )
        event_time = _random_timestamp(rng)
        if event_time.month == 8 and client_id != 555:
            event_time -= timedelta(days=31)
        date = rng.choice(EDGE_CASE_DATES) if rng.random() < 0.05 else str(event_time)
        valid_amount = f"${rng.randrange(-3000, 30_000) / 100:.2f}"
        amount = rng.choice(EDGE_CASE_AMOUNTS) if rng.random() < 0.1 else valid_amount
        delay = timedelta(days=rng.choice([0, 1, 1, 400]))
        loaded_at = event_time.replace(hour=3, minute=0, second=0) + delay
        memo = rng.choice(EDGE_CASE_MEMOS) if rng.random() < 0.1 else None
        rows.append(
            (
                txn_id,
                date,
                client_id,
                amount,
                rng.choice(_MCC_CODES),
                txn_id % 9,
                memo,
                loaded_at,
            )
        )

    edge_case_histories = {
        100: [("2024-03-05 08:00:00", "$80.00", 5411)],
        101: [
            ("2023-12-31 23:00:00", "$10.00", 5812),
            ("2024-01-01 00:00:00", "$5.00", 5812),
        ],
        102: [
            ("2023-05-01 10:00:00", "$-20.00", 5411),
            ("2023-06-01 09:59:59", "$-9.00", 7995),
        ],
        103: [
            ("2023-05-01 10:00:00", "$0.10", 7801),
            ("2023-05-02 10:00:00", "$0.20", 5812),
        ],
        104: [
            ("2023-05-01 10:00:00", "$4.00", 5411),
            ("2024-02-29 10:00:00", "$-5.00", 5411),
        ],
        105: [(None, "$40.00", 5812), ("unknown", "$2.00", 6010)],
        106: [
            ("2023-05-01 10:00:00", "pending", 5812),
            ("2023-07-01 10:00:00", None, None),
        ],
        107: [("2024-12-31 23:59:59", "$1.00", 5411)] * 3,
        MAX_ID: [
            ("2023-01-01 00:00:00", "$123456789012.34", 5814),
            (None, "$1.00", 5411),
        ],
    }
    edge_case_histories[103].append(("2023-09-01 10:00:00", "$-0.30", 5411))
    for client_id, history in edge_case_histories.items():
        rows += [
            (-client_id, date, client_id, *amount_and_mcc, None, None, _LAST_LOAD)
            for date, *amount_and_mcc in history
        ]
    redelivered_rows = [(*row[:-1], _LAST_LOAD) for row in rows[30:40]]
    cross_client_duplicates = [(row[0], row[1], 1, *row[3:]) for row in rows[40:50]]
    return (
        rows + rows[:30] + [rows[3]] * 40 + redelivered_rows + cross_client_duplicates
    )


def _build_models_table() -> pa.Table:
    rng = random.Random(2)
    means = (7, 4.5, 16, 5.4, 0.9, 45, 50, 0.9, 0.4, 2, 0.1, 0.3, 0.6, 0.45, 8, 1)
    scales = (1, 0.4, 5, 0.3, 0.2, 15, 50, 0.8, 0.5, 2, 0.1, 0.5, 0.5, 0.2, 10, 1)

    def build_tree(tree_id: int, node_id: int, n_samples: int) -> list[tuple]:
        depth = node_id.bit_length() - 1
        if n_samples == 1 or depth == 6:
            return [(tree_id, node_id, depth, None, None, n_samples)]
        n_left = rng.randrange(1, n_samples)
        return [
            (tree_id, node_id, depth, rng.randrange(16), rng.gauss(0, 1), n_samples),
            *build_tree(tree_id, 2 * node_id + 1, n_samples - n_left),
            *build_tree(tree_id, 2 * node_id, n_left),
        ]

    def list_of_structs(**fields: pa.DataType) -> pa.DataType:
        return pa.list_(pa.struct(fields))

    double = pa.float64()
    schema = pa.schema(
        {
            "model_name": _TEXT,
            "sample_size": _INT,
            "centroids": list_of_structs(
                cluster_id=_INT, latitude=double, longitude=double
            ),
            "scaler": list_of_structs(
                feature_position=_INT, feature=_TEXT, mean=double, scale=double
            ),
            "nodes": list_of_structs(
                tree_id=_INT,
                node_id=_INT,
                depth=_INT,
                feature_position=_INT,
                threshold=double,
                n_samples=_INT,
            ),
        }
    )
    models = [
        {
            "model_name": name,
            "sample_size": sample_size,
            "centroids": [
                (i, rng.uniform(25, 45), rng.uniform(-120, -70)) for i in range(3)
            ],
            "scaler": list(zip(range(16), MODEL_FEATURES, means, scales))[::-1],
            "nodes": [
                node
                for tree_id in range(n_trees)
                for node in build_tree(tree_id, 1, sample_size)
            ],
        }
        for name, sample_size, n_trees in (("current", 64, 12), ("candidate", 32, 3))
    ]
    return pa.Table.from_pylist(models, schema)
