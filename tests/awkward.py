"""A small, complete set of synthetic input tables covering many edge cases.

The data is skewed: one customer and one merchant each account for about a third of the rows, and one transaction
is heavily duplicated. Timestamps use a coarse grid, so ties and gaps of exactly one window length are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import schemas

Rows = list[dict]

SCHEMAS = {
    "card_transactions": schemas.CARD_TRANSACTIONS,
    "transaction_messages": schemas.TRANSACTION_MESSAGES,
    "customer_profiles": """
        customer_id string, age_band string, income_band string, region_name string, risk_score double""",
    "merchants": "merchant_id string, risk_score double",
    "customer_features": schemas.CUSTOMER_FEATURES,
    "default_labels": schemas.LABELS,
    "model_predictions": schemas.PREDICTION_LOG,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "saved_models": schemas.SAVED_MODELS,
    "regional_unemployment": """
        region_name string, period_start date, unemployment_rate double, published_at timestamp_ntz""",
    "sector_weights": "merchant_category string, risk_weight double",
}

HOT_CUSTOMER = "fleet"
CUSTOMERS = [
    HOT_CUSTOMER,
    "Fleet",
    "fleet ",
    "",
    "shared",
    "o'brien",
    "zoë",
    "😀",
    *(f"c{n}" for n in range(12)),
]
MERCHANTS = ["hub", "HUB", "shared", "", *(f"m{n}" for n in range(14))]

# Events cluster around these dates: before the Unix epoch, two DST transitions, and period boundaries.
_BOUNDARY_DAYS = [
    datetime(1969, 12, 31),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12),
    datetime(2023, 11, 5),
    datetime(2024, 1, 31),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 1),
]
_MICROSECOND = timedelta(microseconds=1)


def write_table(data_dir: Path, name: str, rows: Rows, part: int = 0) -> None:
    """Write one Parquet part file to a table's directory. Missing columns are written as null."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]).toNullable())
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part}.parquet"
    )


def tables() -> dict[str, Rows]:
    rng = random.Random(7)
    transactions = _generate_transactions(rng)
    scores = [None, 0.0, 0.1, 0.5, 0.500001, 0.9, 1.0]
    rows_by_table = {
        "card_transactions": transactions
        + [transactions[0]] * 120
        + rng.sample(transactions, 20),
        "transaction_messages": _generate_messages(rng),
        "customer_profiles": [
            {
                "customer_id": customer,
                "age_band": rng.choice(["18-24", " 18-24", "65+", None]),
                "income_band": rng.choice(["LOW", "low", "unknown", None]),
                "risk_score": rng.choice(scores),
                "region_name": rng.choice(
                    ["North", " NORTH ", "south", "Atlantis", None]
                ),
            }
            for customer in [*CUSTOMERS[:-2], "profile only"]
        ],
        "merchants": [
            {"merchant_id": merchant, "risk_score": rng.choice(scores)}
            for merchant in [*MERCHANTS[:-2], "idle"]
        ],
        "customer_features": _add_duplicates(rng, _generate_snapshots(rng)),
        "default_labels": _add_duplicates(rng, _generate_labels(rng)),
        "model_predictions": _add_duplicates(rng, _generate_predictions(rng)),
        "scoring_requests": _add_duplicates(rng, _generate_requests(rng)),
        "saved_models": _generate_models(rng),
        "regional_unemployment": _generate_unemployment(rng),
        "sector_weights": [
            {"merchant_category": name, "risk_weight": weight}
            for name, weight in (
                ("fuel", 1.0),
                ("travel", 0.3),
                ("betting", None),
                ("unused", 0.2),
            )
        ],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _add_duplicates(rng: random.Random, rows: Rows) -> Rows:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 30


def _skewed_choice(rng: random.Random, ids: list[str]) -> str:
    return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)


def _maybe_null(rng: random.Random, value, null_rate: float = 0.05):
    return None if rng.random() < null_rate else value


def _random_timestamp(
    rng: random.Random, days: list[datetime] = _BOUNDARY_DAYS
) -> datetime:
    offset = timedelta(
        days=rng.choice([0, 0, 1, 7, 14, 30]),
        minutes=rng.choice([0, 0, 30, 60, 150, 360, 720, 1320]),
    )
    return (
        rng.choice(days) + offset + rng.choice([0, 0, 0, 1, -1, 500_000]) * _MICROSECOND
    )


def _generate_transactions(rng: random.Random) -> Rows:
    amounts = [
        "0.00",
        "0.10",
        "0.10",
        "19.99",
        "19.99",
        "-19.99",
        "250.00",
        "1234567.89",
    ]
    delays = [
        timedelta(0),
        timedelta(hours=-1),
        timedelta(hours=24),
        timedelta(hours=24) + _MICROSECOND,
        timedelta(days=45),
    ]
    rows = []
    for _ in range(420):
        txn_ts = _random_timestamp(rng)
        rows.append(
            {
                "customer_id": _maybe_null(rng, _skewed_choice(rng, CUSTOMERS)),
                "merchant_id": _maybe_null(rng, _skewed_choice(rng, MERCHANTS)),
                "merchant_category": rng.choice(
                    ["fuel", " FUEL ", "travel", "betting", "unlisted", "", None]
                ),
                "amount": _maybe_null(rng, Decimal(rng.choice(amounts)), 0.15),
                "txn_ts": _maybe_null(rng, txn_ts),
                "posted_at": txn_ts + rng.choice(delays),
                "is_online": rng.choice([True, False, None]),
                "currency": (
                    "CHF"
                    if txn_ts.date() == date(2024, 3, 8)
                    else rng.choice(["GBP", "gbp ", "EUR", None])
                ),
            }
        )
    day = datetime(2023, 6, 1)
    edge_cases = [
        ("cancelled", "island", "5.00", day),
        ("cancelled", "island", "-5.00", day),
        ("refunded", "lonely", "-0.50", day),
        ("timeless", "far", "7.00", None),
        ("unpriced", "far", None, day),
        ("shopless", None, "3.00", day),
        (None, "unvisited", "3.00", day),
        ("bridge", "far", "1.00", day),
        ("bridge", "m0", "1.00", day),
    ]
    rows += [
        {
            "customer_id": customer,
            "merchant_id": merchant,
            "amount": amount and Decimal(amount),
            "txn_ts": txn_ts,
            "posted_at": day,
        }
        for customer, merchant, amount, txn_ts in edge_cases
    ]
    return [{**row, "transaction_id": f"t{i}"} for i, row in enumerate(rows)]


def _generate_messages(rng: random.Random) -> Rows:
    rows = []
    for message_id in range(150):
        fields = {
            "transaction_id": rng.choice(
                [f"t{rng.randrange(400, 460)}"] * 8 + ["t0", " ", None]
            ),
            "customer_id": rng.choice(CUSTOMERS),
            "merchant_id": _maybe_null(rng, rng.choice(MERCHANTS)),
            "amount": rng.choice(
                [12.5, "12.50", -3, "9999999999.99", 7, "1.234", "n/a"]
            ),
            "timestamp": rng.choice(
                [
                    "2024-04-01T00:30:00+01:00",
                    "2024-03-10 02:30:00",
                    "2024-04-01T10:00:00.123456Z",
                    "2024-04-01T22:00:00-03:30",
                    "2024-02-30T10:00:00Z",
                ]
            ),
            "is_online": rng.choice([True, False, "true", 1]),
            "terminal": {"amount": "nested", "tries": [1, 2]},
        }
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        rows.append(
            {
                "message_id": message_id,
                "topic_partition": message_id % 3,
                "received_at": datetime(2024, 4, 1) + timedelta(days=rng.randrange(6)),
                "payload": rng.choice(
                    [payload] * 12
                    + [payload[:-9], f"[{payload}]", f"{payload} tail", "", None]
                ),
            }
        )
    return rows


def _generate_snapshots(rng: random.Random) -> Rows:
    def generate_feature_value(name: str, feature_ts: datetime):
        if name == "peer_risk_exposure" and feature_ts < datetime(2024, 2, 1):
            return None
        if name == "clustering_coefficient":
            return 0.1
        if name in schemas.INTEGER_FEATURES:
            return _maybe_null(rng, rng.randrange(4), 0.02)
        if rng.random() < 0.03:
            return rng.choice([None, float("nan"), float("inf"), float("-inf")])
        return round(rng.gauss(1, 1), rng.choice([0, 3]))

    delays = [timedelta(0), timedelta(hours=2), timedelta(days=40), timedelta(hours=-1)]
    rows = {}
    for _ in range(260):
        customer, feature_ts = _skewed_choice(
            rng, [*CUSTOMERS[:-1], "store only"]
        ), _random_timestamp(rng)
        created_at = feature_ts + rng.choice(delays)
        rows[customer, feature_ts, created_at] = {
            "customer_id": customer,
            "feature_timestamp": feature_ts,
            "created_at": created_at,
            "feature_version": rng.choice(["v1", "v2", None]),
            **{
                name: generate_feature_value(name, feature_ts)
                for name in schemas.STORED_FEATURES
            },
        }
    return list(rows.values())


def _generate_labels(rng: random.Random) -> Rows:
    return [
        {
            "customer_id": _skewed_choice(rng, [*CUSTOMERS, "label only"]),
            "event_date": _random_timestamp(rng).date(),
            "is_default": rng.choice([True, False, False, False, None]),
            "created_at": datetime(2024, 5, 1) + i * _MICROSECOND,
        }
        for i in range(420)
    ]


def _generate_predictions(rng: random.Random) -> Rows:
    rows = []
    for i in range(360):
        prediction_ts = _random_timestamp(rng, _BOUNDARY_DAYS[3:])
        top_features = {}
        for rank in rng.sample(range(1, 6), rng.randrange(6)):
            top_features[f"top_feature_{rank}"] = rng.choice(
                [*schemas.STORED_FEATURES, "TXN_COUNT_1H", "retired_feature"]
            )
            top_features[f"top_feature_{rank}_contribution"] = _maybe_null(
                rng, rng.random()
            )
        rows.append(
            {
                "prediction_id": f"p{i}",
                "customer_id": _skewed_choice(rng, [*CUSTOMERS, "stranger"]),
                "prediction_timestamp": prediction_ts,
                "created_at": prediction_ts,
                "risk_score": rng.choice(
                    [
                        0.0,
                        0.3,
                        0.5,
                        0.7,
                        1.0,
                        *(round(rng.random(), 2) for _ in range(7)),
                    ]
                ),
                "model_version": (
                    "once" if i == 1 else rng.choice(["main", "main", "trial"])
                ),
                **top_features,
            }
        )
    return rows


def _generate_requests(rng: random.Random) -> Rows:
    customer_ids = [*CUSTOMERS, "stranger", "x' OR '1'='1", None]
    durations = [None, 0.0, 0.01, 0.075, 0.0750001, 1.0, 30.0]
    return [
        {
            "request_id": request_id,
            "received_at": _random_timestamp(
                rng, [_BOUNDARY_DAYS[0], *_BOUNDARY_DAYS[-2:]]
            ),
            "endpoint": rng.choice(
                ["/predict", "/predict", "/predict/batch", "/Predict", "/health"]
            ),
            "customer_id": _skewed_choice(rng, customer_ids),
            "customer_ids": _maybe_null(
                rng,
                [
                    _skewed_choice(rng, customer_ids)
                    for _ in range(rng.choice([0, 1, 3, 12]))
                ],
                0.1,
            ),
            "include_explanation": rng.choice([True, False, None]),
            "latency_seconds": rng.choice(durations),
            "feature_fetch_seconds": rng.choice(durations),
        }
        for request_id in range(300)
    ]


def random_tree(rng: random.Random, features: list[str], max_depth: int) -> Rows:
    """Generate a decision tree in the saved model format. A path may split on the same feature more than once."""
    nodes: Rows = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(
            {
                "feature": None,
                "leaf_value": rng.gauss(0, 0.8),
                "cover": float(rng.randint(1, 50)),
            }
        )
        if remaining_depth and rng.random() < 0.85:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[node_index] = {
                "feature": rng.choice(features),
                "threshold": rng.choice([0.0, 1.0, 1.5, 2.0]),
                "left_node": left,
                "right_node": right,
                "missing_left": rng.random() < 0.5,
                "cover": nodes[left]["cover"] + nodes[right]["cover"],
            }
        return node_index

    build_subtree(max_depth)
    return nodes


def _generate_models(rng: random.Random) -> Rows:
    base_features = [
        "txn_count_24h",
        "txn_count_30d",
        "amount_zscore",
        "peer_risk_exposure",
    ]

    def build_model(features: list[str]) -> dict:
        return {
            "saved_at": datetime(2022, 12, 1),
            "feature_names": features,
            "trees_a": [
                random_tree(rng, base_features, depth) for depth in (0, 2, 4, 4)
            ],
            "trees_b": [random_tree(rng, features, 3) for _ in range(3)],
            "meta_intercept": -3.0,
            "meta_weight_a": 4.0,
            "meta_weight_b": 2.0,
        }

    deployed_model = build_model(
        [*base_features, "weighted_degree", "night_ratio_7d", "avg_amount_7d"]
    )
    return [
        {**deployed_model, "model_version": "latest"},
        {**deployed_model, "model_version": "a twin"},
        {**build_model(base_features), "model_version": "older"},
    ]


def _generate_unemployment(rng: random.Random) -> Rows:
    months = [date(2022 + (month // 12), month % 12 + 1, 1) for month in range(10, 27)]
    return [
        {
            "region_name": region,
            "period_start": month,
            "unemployment_rate": _maybe_null(rng, round(rng.uniform(3, 9), 1), 0.15),
            "published_at": datetime(month.year, month.month, 1)
            + timedelta(days=delay),
        }
        for region in ("North", "South")
        for month in months
        for delay in (31, 60, 120)
        if rng.random() < 0.7
    ]
