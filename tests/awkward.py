"""Generate a small dataset with a high rate of edge cases.

All rows are synthetic test data, including the deliberately corrupted names, times and payloads.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from kitchenstars.schemas import (
    LINE_PARTITION_COLUMNS,
    REVIEW_PARTITION_COLUMNS,
    STAR_COLUMNS,
)
from tests.rows import SYNONYMS, Row, make_order_line, make_review

FIRST_DAY = datetime(2023, 8, 25)
# Just before Santiago's DST transition, a Friday dinner slot, and two month boundaries.
HOT_TIMESTAMPS = [
    datetime(2023, 9, 2, 23, 30),
    datetime(2023, 10, 6, 18, 30),
    datetime(2023, 11, 30, 23, 0),
    datetime(2023, 12, 31, 23, 30),
]
SCOPES = [("AR", "rappi")] * 7 + [("AR", "peya")] * 2 + [("CL", "rappi"), ("uy", "web")]
COMMON_PRODUCTS = ["Fries", "fries ", "", "Café", "Café", "\U0001f354", "Ａ"]
TAGS = [
    None,
    "",
    "Late",
    " late",
    "Food quality",
    "FOOD  QUALITY ",
    "Put all ingredients",
]
TAGS += ["Slow", "\U0001f44e", "Ａ", 'cold,\n"again"']
RAW_TIMESTAMPS = [
    None,
    "",
    "today",
    "2023-02-30 10:00:00",
    "2023-12-01 24:00:00",
    "01/12/2023 10:00",
]
RAW_TIMESTAMPS += [
    f"2023-12-01{suffix}"
    for suffix in ("", " 10:00:00Z", " 10:00:00.1234567", " 10:00:00\t")
]
RAW_IDS = [
    None,
    "",
    "n/a",
    " 12 ",
    "0012",
    "12.0",
    "12.00",
    "12.5",
    "-12",
    "+12",
    "1e3",
    "12\n",
]
RAW_IDS += [str(2**63 - 1), str(2**63), "0" * 30 + "12", "١٢"]
PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "{}",
    " {} ",
    "[{}]",
    "{} {}",
    "{},{}",
    "{'a': 1}",
    '{"app"',
]
PAYLOADS += [
    f'{{"fg_history": {flag}}}'
    for flag in ("1", "0", "-2", "1.0", '"1"', "true", "[1]")
]
PAYLOADS += [
    f'{{"app": {app}}}' for app in ('"peya"', '"Rappi"', '"web"', '" RP"', "null", "1")
]
PAYLOADS += [
    f'{{"country": {name}}}' for name in ('"cl"', '""', '"uy"', "null", "54", "{}")
]
PAYLOADS += ['{"Country": "CL", "detail": {"app": "PY", "fg_history": 1}}']


def generate_edge_case_tables(seed: int, n_orders: int = 1500) -> dict[str, list[Row]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    lines, reviews = [], []
    for order_id in range(n_orders):
        # Reuse a few order IDs with conflicting header fields.
        order_id = rng.randrange(20) if rng.random() < 0.03 else order_id
        created_at, (country, app) = _random_order_time(rng), rng.choice(SCOPES)
        if rng.random() < 0.97:
            lines += _generate_order_lines(
                rng, order_id, created_at, country=country, app=app
            )
        reviews += _reviews(
            rng, order_id, created_at, country, "PY" if app == "peya" else "RP"
        )
    lines = _inject_duplicates_and_nulls(
        rng, lines, keep=("created_datetime", *LINE_PARTITION_COLUMNS)
    )
    reviews = _inject_duplicates_and_nulls(rng, reviews, keep=REVIEW_PARTITION_COLUMNS)
    chained_synonyms = [
        {"option": "Slow", "score_option": "Late"},
        {"option": "Late", "score_option": "Z"},
    ]
    return {
        "order_lines": lines,
        "reviews": reviews,
        "export_lines": [_to_export_line(rng, row) for row in lines],
        "export_reviews": [_to_export_review(rng, row) for row in reviews],
        "option_synonyms": SYNONYMS + chained_synonyms,
        "refresh_requests": [
            {
                "request_id": request_id,
                "requested_at": _random_order_time(rng),
                "payload": payload,
            }
            for request_id, payload in enumerate(PAYLOADS)
        ],
    }


def _random_order_time(rng: random.Random) -> datetime:
    if rng.random() < 0.15:
        offset = timedelta(
            minutes=30 * rng.randrange(5), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return rng.choice(HOT_TIMESTAMPS) + offset
    return FIRST_DAY + timedelta(seconds=rng.randrange(168 * 86_400))


def _generate_order_lines(
    rng: random.Random, order_id: int, created_at: datetime, **scope: str
) -> list[Row]:
    header = {
        "branch_id": rng.choice([1, 1, 1, 2, 3, -4, 2**40]),
        "branch_name": rng.choice(["Centro", "Centro", "Centro ", "centro"]),
        "brand_id": rng.choice([10, 10, 11, 0]),
        **scope,
    }
    rare_products = [
        f"Special {rng.randrange(150)}"
        for _ in range(120 if rng.random() < 0.004 else 1)
    ]
    rows = []
    for product in rng.sample(COMMON_PRODUCTS, rng.randrange(3)) + rare_products:
        partition_ts = created_at + timedelta(
            days=rng.choice([-1, 1, 3]) if rng.random() < 0.02 else 0
        )
        line_type = rng.choice(["product"] * 20 + ["Product", "product ", "promo"])
        rows.append(
            make_order_line(
                order_id, created_at, product, partition_ts, type=line_type, **header
            )
        )
    if rng.random() < 0.3:
        topping = {
            "topping_id": rng.randrange(3),
            "topping_units": rng.choice([1, 2, 0, -1]),
            "topping_price": rng.choice([0.1, 250.0, -0.0, math.nan, math.inf]),
        }
        rows.append(
            make_order_line(order_id, created_at, type="topping", **header, **topping)
        )
    return rows


def _reviews(
    rng: random.Random, order_id: int, created_at: datetime, country: str, app: str
) -> list[Row]:
    rows = []
    for _ in range(rng.choice([0, 0, 1, 1, 1, 2])):
        delay_hours = rng.choice([-1, 0, 2, 2, 2, 7 * 24, 70 * 24])
        reviewed_at = created_at + timedelta(
            hours=delay_hours, microseconds=rng.choice([-1, 0, 0, 1])
        )
        fields = {
            "rating_type": rng.choice(
                ["RATE_AND_REVIEW_STARS", "SUPPORT_RATING_CLIENT_FEEDBACK"]
            ),
            "country": rng.choice([country] * 20 + ["AR", "CL"]),
            "app": rng.choice([app] * 9 + ["RP"]),
            "year_month": f"{reviewed_at + timedelta(days=rng.choice([0] * 9 + [31])):%Y-%m}",
        }
        if rng.random() < 0.05:
            fields[rng.choice(STAR_COLUMNS)] = rng.choice([-1, 0, 1, 2])
        score = rng.choice([1, 1, 2, 2, 3, 4, 5, 5] * 3 + [0, -1, 10, 33])
        for tag in rng.sample(TAGS, rng.randint(1, 3)):
            rows.append(make_review(order_id, score, tag, reviewed_at, **fields))
    return rows


def _inject_duplicates_and_nulls(
    rng: random.Random, rows: list[Row], keep: tuple[str, ...]
) -> list[Row]:
    """Duplicate some rows, shuffle, and randomly drop values from columns not in ``keep``."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return [
        {
            name: value
            for name, value in row.items()
            if name in keep or rng.random() > 0.02
        }
        for row in rows
    ]


def _stringify_values(row: Row, keep: tuple[str, ...]) -> Row:
    non_null = {name: value for name, value in row.items() if value is not None}
    return {
        name: value if name in keep else str(value) for name, value in non_null.items()
    }


def _to_export_line(rng: random.Random, row: Row) -> Row:
    export_row = _stringify_values(row, keep=("year", "month", "day"))
    created_at = export_row["created_datetime"]
    export_row["created_datetime"] = rng.choice(
        [created_at, created_at.replace(" ", "T"), f" {created_at} "]
    )
    for name, raw_values in (
        ("created_datetime", RAW_TIMESTAMPS),
        ("branch_id", RAW_IDS),
        ("brand_id", RAW_IDS),
    ):
        if rng.random() < 0.1:
            export_row[name] = rng.choice(raw_values)
    return export_row


def _to_export_review(rng: random.Random, row: Row) -> Row:
    export_row = _stringify_values(row, keep=("score", *STAR_COLUMNS))
    if rng.random() < 0.2:
        export_row[rng.choice(STAR_COLUMNS)] = rng.choice(
            [math.nan, math.inf, -math.inf, 1.9, -0.9]
        )
    if rng.random() < 0.05:
        export_row["order_id"] = f"0{export_row.get('order_id')}"
    return export_row
