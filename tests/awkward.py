"""Generate a small dataset of edge cases. All data, including the corrupt payloads, is synthetic.

The data is skewed: one user has over a third of the rows, many of them in a single second. Timestamps lie on a coarse
grid with one second of jitter, so rows fall exactly on, just inside and just outside every window frame and tolerance.
"""

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txrisk.models.ensemble import NODE_COLUMNS
from txrisk.schemas import TABLE_SCHEMAS, TRANSACTION_FIELDS

START = datetime(2025, 1, 1, tzinfo=UTC)

USERS = ["HOT"] * 8 + [
    "A",
    "a",
    "A ",
    "B",
    "C",
    "",
    "None",
    "é",
    "é",
    "\U0001f600",
    "Ａ",
    None,
]
MERCHANTS = ["Shop"] * 4 + ["shop", "Café", 'Say "hi"\n', "", "M" * 3000, None]
LOCATIONS = ["Web"] * 3 + ["Oslo", "oslo", "", None]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.01,
    -12.05,
    3000.0,
    3000.01,
    19.999,
    9e12,
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2025-02-30 00:00:00",
    "2025-01-01T00:00:00",
    "2025-1-1 0:0:0",
    " 2025-01-01 00:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "2025-03-09 02:30:00",
    "2099-06-01 12:00:00",
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"oops",
    b"null",
    b"12",
    b"{}",
    b"[]",
    b'[{"user_id": "A"}]',
    b'{"user_id": "A", "amount": 1',
    b'{"user_id": "A"} trailing',
    b'{"user_id": "A"}{"user_id": "B"}',
    b'{"user_id": "A"},{"user_id": "B"}',
    b"{'user_id': 'A'}",
    b'{"user_id": "\xff\xfe"}',
    b'{"timestamp": "2025-03-01 00:00:00", "user_id": "A", "amount": "12.5"}',
    b'{"timestamp": "2025-03-01 00:00:00", "user_id": "A", "amount": {"value": 1}, "merchant": "Shop"}',
    b'{"timestamp": "2025-03-01 00:00:00", "user_id": 17, "amount": 5, "merchant": true, "extra": {"amount": 9}}',
    b'{"timestamp": "2025-03-01 00:00:00", "User_Id": "A", "amount": "NaN", "location": ["x",1]}',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_timestamp(seconds: int) -> str:
    return at(seconds).strftime("%Y-%m-%d %H:%M:%S")


def transactions(
    seed: int, count: int, days: Sequence[int] = (0, 1, 30, 31, 38, 44, 52)
) -> list[dict]:
    """Generate archive rows. Their ids depend on the seed and are unrelated to arrival order."""
    rng, rows = random.Random(seed), []
    for tx_id in rng.sample(range(seed * 10_000, (seed + 1) * 10_000), count):
        event_second = (
            rng.choice(days) * 86_400
            + rng.choice([0, 600, 1800, 3600])
            + rng.choice([-1, 0, 0, 1])
        )
        row = {
            "timestamp": (
                rng.choice(MALFORMED_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.1
                else format_timestamp(event_second)
            ),
            "user_id": rng.choice(USERS),
            "amount": (
                rng.choice(EDGE_CASE_AMOUNTS)
                if rng.random() < 0.12
                else round(rng.lognormvariate(5, 2), 2)
            ),
            "merchant": rng.choice(MERCHANTS),
            "location": rng.choice(LOCATIONS),
        }
        if rng.random() < 0.15:
            event_second = days[1] * 86_400
            row |= {"user_id": "HOT", "timestamp": format_timestamp(event_second)}
        row["arrival_ts"] = at(
            event_second
            + rng.choice([0, 0, 0.25, 2, 600, 600.001, -600, -601, 20 * 86_400])
        )
        if rows and rng.random() < 0.12:
            original = rng.choice(rows)
            delay = timedelta(seconds=rng.choice([0, 5, 86_400, 86_400.001, 200_000]))
            row = original | {"arrival_ts": original["arrival_ts"] + delay}
        if rng.random() < 0.02:
            row |= dict.fromkeys(TRANSACTION_FIELDS)
        rows.append(row | {"tx_id": tx_id})
    return rows


def make_payload(row: Mapping, **extra_fields: object) -> bytes:
    return json.dumps(
        {name: row.get(name) for name in TRANSACTION_FIELDS} | extra_fields
    ).encode()


def generate_tables(size: int = 1) -> dict[str, list[dict]]:
    """Generate all standard tables. ``size`` scales the tables used for model training."""
    rng = random.Random(0)
    archive = transactions(1, 400 * size)
    topic_rows = transactions(2, 300 * size, days=(52, 53, 60, 82, 83)) + rng.sample(
        archive, 8
    )
    return {
        "tx_archive": archive,
        "tx_messages": _make_message_rows(
            rng,
            "tx_id",
            [
                (row["tx_id"], row["arrival_ts"], make_payload(row))
                for row in topic_rows
            ],
        ),
        "alert_messages": _make_message_rows(
            rng,
            "alert_id",
            [_make_alert(rng, alert_id, archive) for alert_id in range(200)],
        ),
        "training_rows": [
            _make_training_row(rng, row) for row in transactions(3, 400 * size)
        ],
        "score_log": _make_score_log(rng),
        "events": _make_events(),
        **_make_model_tables(),
    }


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    for name, rows in tables.items():
        columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def _make_message_rows(
    rng: random.Random, id_column: str, messages: list[tuple]
) -> list[dict]:
    malformed = [
        (900_000 + index, rng.choice(messages)[1], payload)
        for index, payload in enumerate(MALFORMED_PAYLOADS)
    ]
    offsets, rows = [0, 0, 0], []
    for message_id, arrival_ts, payload in sorted(
        messages + malformed, key=lambda message: message[1]
    ):
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 8 + [2, 5000])
        position = {"msg_partition": partition, "msg_offset": offsets[partition]}
        rows.append(
            {
                id_column: message_id,
                "arrival_ts": arrival_ts,
                "payload": payload,
                **position,
            }
        )
    rng.shuffle(rows)
    return rows


def _make_alert(rng: random.Random, alert_id: int, archive: list[dict]) -> tuple:
    row = rng.choice(archive[:120])
    null_sentinels = {
        name: math.nan if name == "amount" else "None"
        for name in TRANSACTION_FIELDS
        if row[name] is None
    }
    probability = rng.choice(
        [0.51, 0.875, 0.9, 0.9, 0.63045, 0.962, 1, None, math.nan, "0.7"]
    )
    arrival_ts = row["arrival_ts"] + timedelta(
        seconds=rng.choice([0, 0.0015, 1, 1800, 3600, 3600.001, -1])
    )
    return (
        alert_id,
        arrival_ts,
        make_payload(
            row | null_sentinels,
            fraud_probability=probability,
            is_fraud=rng.choice([1, 1, "1"]),
        ),
    )


def _make_training_row(rng: random.Random, row: dict) -> dict:
    """Add features and a label. Large amounts, or moderately large ones in a busy hour, are usually labelled fraud."""
    tx_count = rng.randint(0, 6)
    amount = row["amount"] or 0
    is_suspicious = (500 if tx_count > 3 else 3000) < amount < math.inf
    return row | {
        "tx_timestamp": rng.choice(
            [None, row["arrival_ts"], row["arrival_ts"] - timedelta(days=300)]
        ),
        "user_tx_count_1h": tx_count,
        "user_avg_amount_30d": rng.choice(
            [None, math.nan, math.inf, -5.0, 80.0, 200.0, 950.5]
        ),
        "is_fraudulent_claim": int(is_suspicious and rng.random() < 0.9),
    }


def _make_score_log(rng: random.Random) -> list[dict]:
    """Generate a score log in which model versions 1 to 3 score overlapping transactions.

    Version 8 has no fraud labels, version 9 has only fraud labels, and neither is registered.
    """
    rows = []
    for row in transactions(4, 400):
        label = rng.choice([0, 0, 0, 1, 1, None, 2])
        for version in rng.sample(
            [1, 2, 3, 9 if label == 1 else 8], rng.choice([1, 1, 2, 3])
        ):
            score = min(1, round(rng.random() * 0.8 + 0.3 * (label == 1), 2))
            if rng.random() < 0.2:
                score = rng.choice(
                    [0.0, 0.5, 0.9, 1.0, 0.29, 0.57, None, math.nan, -0.1, 1.5]
                )
            prediction = {
                "fraud_probability": score,
                "is_fraud": rng.choice([0, 0, 1, 1, None, 7]),
            }
            rows += [
                row
                | prediction
                | {"model_version": version, "is_fraudulent_claim": label}
            ] * rng.choice([1, 1, 2])
    return rows


def _make_events() -> list[dict]:
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        None,
    ]
    user_values = [(7, 1.5), (123_456, math.nan), (-5, None), (None, -2.0)]
    return [
        {"event_id": 1, "ts": ts, "user_id": user_id, "value": value}
        for ts in timestamps
        for user_id, value in user_values
    ]


def _make_model_tables() -> dict[str, list[dict]]:
    """Build tables for three small models. Two share a registration time, and some messages predate all three."""
    versions, nodes = [], []
    for version, day in [(1, 53), (2, 82), (3, 82)]:
        params = {
            "n_estimators": version,
            "max_depth": 2,
            "learning_rate": 0.1,
            "base_margin": -0.3,
        }
        versions.append(
            {"model_version": version, "registered_at": at(day * 86_400), **params}
        )
        for tree_no in range(version):
            splits = [
                ("amount", 3000.0 / (1 + 9 * tree_no), 1, 2, 3),
                ("user_tx_count_1h", 4.0, 4, 5, 5),
                ("user_avg_amount_30d", 200.0, 6, 7, 6),
            ]
            leaves = [0.11, -1.5, 0.21 * version, 2.0, 0.7 - tree_no]
            tree = [(*split, 0.0) for split in splits] + [
                ("leaf", 0.0, -1, -1, -1, value) for value in leaves
            ]
            for node_no, node in enumerate(tree):
                nodes.append(
                    dict(
                        zip(NODE_COLUMNS, (tree_no, node_no, *node)),
                        model_version=version,
                    )
                )
    return {"model_versions": versions, "model_nodes": nodes}
