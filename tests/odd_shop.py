"""Generators for a small edge-case dataset. All names, contact details and corrupt files are synthetic.

Each table is skewed, with a third of its rows on one id. Timestamps tie and fall on boundaries, records arrive late
or before their creation time, one record has dozens of duplicates, and all other fields are sometimes null or dirty.
"""

import json
import random
from datetime import datetime, timedelta

from tillhouse.sources.entities import (
    BOOLEAN,
    ENTITIES,
    NUMBER,
    ORDER_ITEM_SCHEMA,
    WHOLE,
)

NAMES = [
    "ada",
    " ADA  lind ",
    "o'neil-voss",
    "émile\t",
    "ЖОРЖ велик",
    "霧沢",
    "a b",
    "",
    "  ",
]
DATES = [
    "2023-12-30",
    "2023-12-31",
    "2024-06-28",
    "2024-06-30",
    "2024-07-01",
    "2024-10-02",
    "2024-10-03",
    "2024-12-31",
]
MALFORMED_DATES = [
    "n/a",
    "2023-02-30",
    "0000-00-00",
    "31.12.2023",
    "2024-7-1",
    " 2024-07-01",
    "2024-07-01\n",
    "2024",
    "",
]
TIMES = ["00:00:00", "09:00:00", "10:00:00", "10:00:01", "23:30:00", "23:59:59"]
MALFORMED_TIMES = ["24:00:00", "25:61:00", "9:00:00", "09:00", "09:00:00.5", "noon", ""]
AMOUNTS = [
    0.0,
    0.005,
    0.145,
    -0.004,
    -0.005,
    -19.5,
    10.0,
    24.995,
    25.0,
    55.0,
    100.0,
    200.005,
    500.0,
    1000.01,
    2.675,
]
EXTREME_AMOUNTS = [99999999.995, 1e12, 1e-7, float("nan"), float("inf"), float("-inf")]
RATES = [
    0.0,
    0.015,
    0.08,
    0.1,
    0.195,
    0.495,
    0.505,
    0.795,
    1.0,
    1.004,
    1.005,
    -0.1,
    15.0,
]


def _label_pool(*values):
    return [*values * 6, f" {values[0].upper()} ", f"{values[0]}\t", "other", ""]


VALUE_POOLS = {
    "email": [f"user{n}@mail.example" for n in range(500)]
    + [" USER1@Mail.example ", "nobody", "a@b@c", "@", ""] * 6,
    "phone": [f"+999 00 {n:04d}" for n in range(1, 500)]
    + ["(999) 00-0001", "n/a", "000-000-0000", "٣٣٣", ""] * 6,
    "address": ["1 Quay"] * 9
    + [
        "2 Lane",
        " 1 Quay",
        'The "Mill",\nYard',
        "a\r\nb",
        "back\\slash",
        "#5",
        '\\"',
        "",
    ],
    "city": ["port vale"] * 9 + [" PORT VALE "] * 3 + NAMES,
    "country": ["varnoria"] * 12 + ["BELMARÜCK", " ", ""],
    "country_code": _label_pool("xv", "xb"),
    "postal_code": ["00282", "0", ""],
    "customer_segment": _label_pool("premium", "regular", "occasional"),
    "category": _label_pool("gadgets", "apparel", "tv"),
    "sku": ["GAD00000001", "APP00000002", "TV00000003"],
    "dimensions": [
        *[
            "10x20x30",
            "1.005x2x3",
            "1x1x8",
            "20 x 14 x 6",
            "40x25",
            "30X20X10",
            "axbxc",
            "5x5x5x5",
            "9x-4x6",
            "1x1x0",
        ],
        *[
            "18x9x4cm",
            "xx",
            "",
            "999999x999999x0.01",
            "1000000x1x1",
            "+1x.5x2.",
            "1e2x1x1",
            "0.004x1x1",
        ],
    ],
    "weight": [0.9994, 0.9995, 1.0045, 4.999, 5.0, 15.0, -0.0004, -1.5, 99999.9995],
    "product_rating": [0.0, 2.444, 2.445, 2.46, 4.95, 5.004, 5.005, -0.004, -1.0, 48.0],
    "order_status": _label_pool(
        "completed", "completed", "completed", "cancelled", "pending"
    ),
    "payment_status": _label_pool(
        "success", "success", "failed", "failed", "pending", "paid"
    ),
    "payment_method": _label_pool(
        "credit_card", "debit_card", "paypal", "apple_pay", "google_pay"
    ),
    "payment_gateway": _label_pool("northpay", "southpay"),
    "currency_code": _label_pool("usd", "eur"),
    "shipping_method": _label_pool("standard", "express", "overnight", "pickup"),
    "payment_time": TIMES * 5 + MALFORMED_TIMES,
    "ip_address": ["240.0.0.1"] * 100
    + [f"240.0.1.{n}" for n in range(200)]
    + ["240.0.0.1 ", ""] * 5,
    "chargeback_amount": [0.0] * 60 + [0.004, 0.005, -12.5, 40.0],
}


def generate_edge_case_records(seed=1, rows_per_entity=540):
    """Return random raw records keyed by entity name."""
    rng = random.Random(seed)
    tables = {}
    for entity in ENTITIES:
        records = [_random_record(rng, entity) for _ in range(rows_per_entity)]
        records += rng.sample(records, 20) + [records[0]] * 40
        rng.shuffle(records)
        tables[entity.name] = records
    return tables


def generate_edge_case_uploads():
    """Return upload rows covering valid files, files with edge-case records, and corrupt files."""
    rng = random.Random(2)
    payment = {
        "payment_id": 1,
        "order_id": 7,
        "payment_method": "paypal",
        "payment_status": "success",
        "order_amount": 5,
    }
    payload = json.dumps(payment)
    bodies = [
        *[
            payload,
            f" \n{payload}\n",
            f"[{payload}]",
            f"[{payload}, {payload}]",
            json.dumps([payment, {**payment, "order_id": 8}], indent=2),
        ],
        *[
            json.dumps([{**payment, "order_amount": amount}])
            for amount in ("5", "NaN", "", 0, -1, None, True, [5], {"a": 5})
        ],
        *[
            json.dumps([{"extra": {"seal": [1]}, "payment_metadata": 3, **payment}]),
            "[]",
            "{}",
            "[{}]",
        ],
        *[
            None,
            "",
            " ",
            "upload timed out",
            "null",
            "5",
            '"text"',
            f"[{payload}",
            f"[{payload}, {payload[:20]}",
            f"[{payload}] x",
        ],
        *[
            f"[{payload}]]",
            f"[{payload}][{payload}]",
            f"{payload}\n{payload}",
            f"{payload}, {payload}",
            f"[{payload}], [{payload}]",
            f"[[{payload}]]",
        ],
        *[
            f"[{payload}, null]",
            f"[{payload}, 5]",
            json.dumps([payload]),
            "[{'payment_id': 1}]",
        ],
    ]
    files = [("payments", body) for body in bodies]
    for entity in ENTITIES * 15:
        records = [
            {**_random_record(rng, entity), "landed_at": None}
            for _ in range(rng.randint(1, 3))
        ]
        files.append(
            (
                entity.name,
                json.dumps(json.loads(json.dumps(records), parse_constant=str)),
            )
        )
    return [
        {
            "object_key": f"{name}_batch_{i}.json",
            "entity": name,
            "landed_at": datetime(2024, 1, 1),
            "body": body,
        }
        for i, (name, body) in enumerate(files)
    ]


def _random_id(rng, column):
    regular_id = rng.randint(
        2, 40 if column == "product_id" else 900 if column == "payment_id" else 200
    )
    return rng.choices([1, regular_id, 0, 5_000_000_001], [33, 64, 1, 2])[0]


def _random_record(rng, entity):
    created_ts = datetime.fromisoformat(f"{rng.choice(DATES)} {rng.choice(TIMES)}")
    created_ts -= timedelta(
        seconds=rng.choice(
            [0, rng.randrange(3000), rng.randrange(3000), rng.randrange(3000)]
        )
    )
    delay_seconds = rng.choices(
        [0, 3600, 72 * 3600, 72 * 3600 + 1, 200 * 86400, -7200], [10, 60, 5, 5, 15, 5]
    )[0]
    return {
        **_random_fields(rng, entity.schema),
        entity.id: _random_id(rng, entity.id),
        entity.uuid: f"{rng.getrandbits(64):016x}",
        "created_at": str(created_ts),
        "landed_at": created_ts + timedelta(seconds=delay_seconds),
    }


def _random_fields(rng, schema):
    return {field.name: _random_value(rng, field) for field in schema}


def _random_value(rng, field):
    name = field.name
    if rng.random() < 0.06:
        return None
    if name in VALUE_POOLS:
        return rng.choice(VALUE_POOLS[name])
    if name == "order_items":
        item_count = rng.choices([0, 1, 2, 4, 90], [5, 30, 30, 33, 2])[0]
        return [
            _random_fields(rng, ORDER_ITEM_SCHEMA) if rng.random() < 0.97 else None
            for _ in range(item_count)
        ]
    if name == "payment_metadata":
        return _random_fields(rng, field.dataType)
    if name.endswith("_id"):
        return _random_id(rng, name) if rng.random() < 0.95 else 777_777
    if name in ("updated_at", "last_updated"):
        return f"{rng.choice(DATES * 5 + MALFORMED_DATES)} {rng.choice(TIMES * 5 + MALFORMED_TIMES)}"
    if "date" in name:
        return rng.choice(DATES * 6 + MALFORMED_DATES)
    if field.dataType == NUMBER:
        is_rate = name.endswith(("rate", "percentage", "score", "margin"))
        return rng.choice((RATES if is_rate else AMOUNTS) * 4 + EXTREME_AMOUNTS)
    if field.dataType == WHOLE:
        return rng.choice([1, 1, 2, 3, 8, 9, 10, 0, -1, 3_000_000_000])
    return rng.random() < 0.7 if field.dataType == BOOLEAN else rng.choice(NAMES)
