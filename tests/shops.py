"""Small shop datasets for tests. All rows, including the malformed JSON, are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.sources.schemas import SHOP_TABLE_SCHEMAS, to_ddl

DAY = date(2024, 1, 1)
DINER_CATALOG = [
    ("p1", "Burger", "burger", "Mains", 8.0, 1.0),
    ("p2", "Wrap", "wrap", "Mains", 7.5, 1.0),
    ("p3", "Fries", "fries", "Sides", 3.5, 1.0),
    ("p4", "Soda", "soda", "Drinks", 2.25, 1.0),
    ("p5", "Tea", "tea", "Drinks", 2.0, 1.0),
    ("p6", "Pie", "pie", "Sweets", 2.5, 1.0),
]
DINER_ORDERS = [
    ("o01", "u1", DAY, "s1", ["burger", "fries", "soda"]),
    ("o02", "u1", DAY, "s1", ["burger", "fries", "burger"]),
    ("o03", "u1", DAY, "s2", ["burger", "ketchup", "soda"]),
    ("o04", "u2", DAY, "s1", ["wrap", "fries", "soda"]),
    ("o05", "u2", DAY, "s2", ["burger", "fries", "soda", "pie"]),
    ("o06", "u3", DAY, "s2", ["wrap", "soda"]),
    ("o07", "u3", DAY, "s2", ["pie"]),
    ("o08", "u3", DAY, "s1", ["burger", "pie"]),
    ("o09", "u4", DAY, "s1", ["ketchup"]),
    ("o10", "u4", DAY, "s1", []),
    ("o11", "u4", DAY, "s3", None),
]

# The last two slugs sort in opposite order by code point and by UTF-16 code unit.
SLUGS = [
    "tea",
    "Tea",
    "tea ",
    "",
    "café",
    "café",
    "a,b",
    'say "hi"',
    "jam",
    "oats",
    "Ａ",
    "\U0001f375",
]
USERS = ["walk-in"] * 8 + [None, "", "U1", " u1"] + [f"u{i}" for i in range(12)]


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples. ``schema`` is a DDL string or the name of a shop table."""
    return spark.createDataFrame(
        arrow_table(
            rows,
            (
                to_ddl(SHOP_TABLE_SCHEMAS[schema])
                if schema in SHOP_TABLE_SCHEMAS
                else schema
            ),
        )
    )


def write_shop(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every shop table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, columns in SHOP_TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), to_ddl(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_edge_case_shop_rows() -> dict[str, list[tuple]]:
    """Generate shop tables of mostly edge-case rows, skewed towards one user, order, request and cart."""
    rng = random.Random(7)
    catalog = _catalog()
    product_names = [row[1] for row in catalog] + [
        "Gift Receipt",
        "Bottle Deposit",
        "unheard of",
        "tea",
        "",
    ]
    search_terms = [
        None,
        "",
        "e",
        "TE",
        "name 1",
        "%",
        "_",
        ".*",
        "É",
        "me 1x",
        " name",
        "ΣΟΦ",
        "n" * 300,
    ]
    categories = [None, "", "Teas", "teas", "None such"]
    return {
        "product_catalog": catalog,
        "raw_orders": _random_orders(rng),
        "till_orders": _with_duplicates(
            rng,
            [
                (
                    rng.choice([None, "", *"abcdefghijklmnopqrstuvwxyz"]),
                    *_random_order(rng, product_names),
                )
                for _ in range(150)
            ],
        )
        + [
            (None, None, None, None, products)
            for products in (["Name 3", "Name 1"], ["Name 2", "Name 3"])
        ],
        "shop_templates": _make_templates(),
        "recommend_requests": _random_requests(rng),
        "request_bodies": [
            (request_id, _random_time_near_dst_gap(rng), body)
            for request_id, body in enumerate(_random_request_bodies(rng))
        ],
        "cart_events": cart_events(rng, 400),
        "product_searches": [
            (search_id, _random_time_near_dst_gap(rng), *search)
            for search_id, search in enumerate(
                [(term, category) for term in search_terms for category in categories]
                + [("e", "")] * 40
            )
        ],
        "live_product_lists": [
            (slug, _random_stored_list(rng)) for slug in [*SLUGS[1:], "retired"]
        ],
        "live_user_lists": [
            (user, _random_stored_list(rng))
            for user in ["walk-in", "gone", *USERS[9:-2]]
        ],
        "product_factors": _random_factors(rng, [*SLUGS, "retired"]),
        "user_factors": _random_factors(rng, ["walk-in", "gone", *USERS[9:-4]]),
    }


def cart_events(
    rng: random.Random, n_events: int, clear_weight: int = 1
) -> list[tuple]:
    """Generate out-of-order events with timestamp ties and duplicates. About half belong to one cart."""
    event_types = (
        ["add"] * 10 + ["remove"] * 5 + ["clear"] * clear_weight + ["view", "ADD", None]
    )
    events = []
    for event_id in range(n_events):
        cart_id = rng.choice([0, rng.randrange(1, 12)])
        event_time = _random_time_near_dst_gap(rng)
        slug = rng.choice([*SLUGS, None, "retired"])
        events.append(
            (
                event_id,
                cart_id,
                event_time,
                event_time,
                rng.choice([None, "", *USERS[7:]]),
                rng.choice(event_types),
                slug,
            )
        )
    view_only_event = (n_events, 99, events[0][2], events[0][2], None, "view", "tea")
    return [*events, *events[::9], view_only_event]


def _catalog() -> list[tuple]:
    categories = ["Teas", "teas", "Grains", None, "", "Teas"]
    prices = [
        1.005,
        0.0,
        None,
        math.nan,
        math.inf,
        2.675,
        0.1,
        0.2,
        19.99,
        -1.0,
        3.0,
        4.5,
    ]
    rows = [
        (f"p{n}", f"Name {n}", slug, categories[n % 6], prices[n], None)
        for n, slug in enumerate(SLUGS)
    ]
    return [
        *rows,
        ("q1", "Name 1", "jam", None, 7.0, 1.0),
        ("q2", "Name 0", "tea", "Teas", 9.0, 1.0),
        ("q3", "Carrier Bag", "bag", "Extras", 0.1, 1.0),
        ("q4", "100% é_σοφ", "bag", "Extras", 0.2, 1.0),
    ]


def _random_basket(rng: random.Random, products: list[str]) -> list | None:
    if rng.random() < 0.1:
        return rng.choice([None, [], [None], [None, None]])
    return rng.choices([*products, None], k=rng.randint(1, 5))


def _random_order(rng: random.Random, products: list[str]) -> tuple:
    order_date = rng.choice(
        [
            None,
            date(1970, 1, 1),
            *[date(2025, 5, 1) + timedelta(rng.randrange(245))] * 14,
        ]
    )
    return (
        rng.choice(USERS),
        order_date,
        rng.choice([None, "", "s1", "s1", "S1", "unknown"]),
        _random_basket(rng, products),
    )


def _random_orders(rng: random.Random) -> list[tuple]:
    bulk_order = (
        "bulk",
        "u1",
        date(2025, 7, 1),
        "s1",
        [*SLUGS, *(f"rare {i}" for i in range(150))],
    )
    guest_order = (
        "guest",
        None,
        date(2025, 6, 30),
        None,
        ["only guests buy this", "tea"],
    )
    return _with_duplicates(
        rng, [(f"o{n}", *_random_order(rng, [*SLUGS, "retired"])) for n in range(400)]
    ) + [bulk_order, guest_order]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    hot_row = next(row for row in rows if len(set(row[-1] or [None]) - {None}) > 3)
    all_rows = [*rows, *rows[::7], *[hot_row] * (len(rows) // 2)]
    rng.shuffle(all_rows)
    return all_rows


def _random_time_near_dst_gap(rng: random.Random) -> datetime:
    """Return a naive timestamp in or near New York's spring-forward DST gap."""
    return datetime(2026, 3, 8, 1, 30) + timedelta(minutes=rng.randrange(120))


def _random_requests(rng: random.Random) -> list[tuple]:
    modes = ["known", "anonymous"] * 6 + [None, "Known", ""]
    rows = [
        (
            request_id,
            _random_time_near_dst_gap(rng),
            rng.choice(modes),
            rng.choice([*USERS, "new"]),
            _random_basket(rng, [*SLUGS * 2, "retired"]),
        )
        for request_id in range(150)
    ]
    return _with_duplicates(rng, rows)


def _random_request_bodies(rng: random.Random) -> list[str | None]:
    field_values = {
        "mode": ["known", "anonymous"] * 4 + [None, 1, "KNOWN", ["known"]],
        "user_id": ["u1", "é\n", "", None, None, 7, True, {}],
        "cart": [
            ["tea"],
            ["a", "a", ""],
            ["1"],
            [],
            None,
            "tea",
            [1],
            [None],
            [["tea"]],
            {"0": "tea"},
            '["tea"]',
        ],
        "Mode": ["known"],
    }
    bodies = [
        {
            key: rng.choice(field_values[key])
            for key in field_values
            if rng.random() < 0.8
        }
        for _ in range(200)
    ]
    valid_body = '{"mode": "known", "user_id": "u1"}'
    malformed_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"known"',
        f"[{valid_body}]",
        valid_body[:-1],
        f"{valid_body} x",
        f"{valid_body},{valid_body}",
    ]
    return [
        json.dumps(body, indent=rng.choice([None, 1])) for body in bodies
    ] + malformed_bodies


def _random_stored_list(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(
            [
                None,
                "",
                "[]",
                "{}",
                '[{"product": "tea"',
                '[{"product": "tea"}, null]',
                "[1]",
                "[{}]]",
            ]
        )
    slugs = [*SLUGS, "retired", None]
    scores = [0.1, 0.2, 0.3, 0.30004, 1, 0, -0.5, 2.5e-7, None]
    field_values = {
        "consequent": slugs,
        "product": slugs,
        "rule_score": scores,
        "score": scores,
        "Score": [9],
    }
    entries = [
        {
            key: rng.choice(field_values[key])
            for key in field_values
            if rng.random() < 0.7
        }
        for _ in range(8)
    ]
    return json.dumps(entries[: rng.randint(1, 8)])


def _random_factors(rng: random.Random, keys: list[str]) -> list[tuple]:
    vectors = [[rng.randint(-64, 64) / 64 for _ in range(16)] for _ in keys]
    vectors[2:8] = [
        vectors[0],
        [0.0] * 16,
        [1.0] * 15,
        [math.nan] * 16,
        [None, *[1.0] * 15],
        [math.inf] * 16,
    ]
    return list(zip(keys, vectors))


def _make_templates() -> list[tuple]:
    products = [
        ("A", "a", "x", 1.0, 2),
        None,
        ("A", "a", "x", None, None),
        (None, None, None, 2.0, 1),
    ]
    products += [
        ("B", "b", "X", 1.0, 3),
        ("C", "c", "y", 1.0, 1),
        ("D", "d", "", 1.0, 0),
    ]
    affinities = [
        ("x", "y", 0.9),
        None,
        ("x", "y", 0.4),
        ("x", "y", None),
        ("X", "x", 0.3),
        ("x", "X", 0.0),
    ]
    affinities += [(None, "x", 0.7), ("x", "absent", 0.6), ("y", "y", 0.8)]
    return [
        ("music", products, affinities),
        ("bare", [], []),
        ("plain", products[:1], []),
    ]
