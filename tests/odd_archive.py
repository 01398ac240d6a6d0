"""Generate a small archive of mostly edge cases: nulls, duplicates, ties, boundary timestamps and special characters.

All names, addresses, chat turns and corrupted lines are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopsignal import schemas

TABLES = {
    "clickstream_events": schemas.LANDED_EVENT,
    "products_catalog": schemas.PRODUCT,
    "catalog_uploads": schemas.UPLOADED_PRODUCT,
    "customer_profiles": schemas.PROFILE,
    "product_vectors": schemas.PRODUCT_VECTOR,
    "search_queries": schemas.SEARCH,
    "chat_requests": schemas.CHAT_REQUEST,
    "served_replies": schemas.SERVED_REPLY,
    "landing_lines": schemas.LANDING_LINE,
}

_PRODUCTS = [f"p_{i:05d}" for i in [*range(1, 34), 99999, 100000, 100005]]
_CUSTOMERS = [f"c_{i:05d}" for i in [*range(1, 22), 99999, 100000]]
_CATEGORIES = [
    "denim",
    "denim",
    "shoes",
    "shoes",
    "Shoes",
    "tops ",
    'gifts, "last"',
    "two\nlines",
    "～",
    "😀",
    "",
    None,
]
_STYLES = ["Clogs", "Mules", "Wide Leg", "Polo", "Crêpe", "", None]
_BRANDS = [
    "Acme",
    "Acme",
    "ACME",
    "Birch & Fir",
    "İpek",
    "\u212aelvin ",
    "{brand} 100%",
    "",
    None,
]
_NAMES = [
    "Acme Clogs",
    "Acme Clogs #1",
    '32" "easy", cut',
    "back\\slash\\",
    " padded ",
    "a\r\nb",
    "#1",
    "雨",
    "",
    None,
]
_PRICES = [19.9, 20.0, 19.99, 0.125, 2.675, 0.0, 1234.5, 12345678.9, None]
_TYPES = [
    *["view", "click", "add_to_cart"] * 3,
    "wishlist",
    "wishlist",
    "search",
    "View",
    " click",
    "",
    None,
]
_BAD_TIMES = [
    *(
        "2024-02-30 08:15:00",
        "2024-01-22 24:00:00",
        "2024-01-29 23:59:60",
        "0000-01-01 00:00:00",
        "2024-01-30",
    ),
    *(
        "2024-01-30T10:00:00",
        "2024-1-30 10:00:00",
        " 2024-01-30 10:00:00",
        "2024-01-30 10:00:00.5",
    ),
    *("2024-01-30 10:00:0Z", "2024-01-30 10:00:00\n", "now", "", None),
]
_BASE_TIMESTAMPS = [
    datetime(2024, 1, day) for day in (17, 20, 24, 26, 27, 28, 29, 29, 30, 31)
]
_OFFSETS = [0, 0, -1, 1, 60, 900, 1800, 1801, 3600, 3601, 5402, 40000]
_UPLOAD_TIMES = [datetime(2024, 1, day) for day in (20, 24, 27, 30)]
_EMAILS = [
    "ann@a.example",
    " ANN@A.example ",
    "Éva@a.example",
    "éva@a.example",
    "x@y@b.example",
    "a",
    " ",
    "",
    None,
]
_TEXTS = [
    "denim clogs",
    "DENIM  Clogs",
    "acme acme 19",
    "ipek kelvin",
    "雨 🧥",
    "",
    None,
    "{0} %s",
    "polo " * 300,
]


def _random_attributes(rng: random.Random) -> tuple:
    return tuple(map(rng.choice, (_NAMES, _CATEGORIES, _STYLES, _BRANDS, _PRICES)))


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(_OFFSETS))


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rng.sample(
        rows + rng.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        customer_id, event_time = _skewed_choice(
            rng, [*_CUSTOMERS[:-3], "c_100000", None]
        ), _random_timestamp(rng)
        shared_session_id = "s_shared" if customer_id in _CUSTOMERS[3:6] else None
        delay = timedelta(
            seconds=rng.choice(
                [0, 0, 0.5, -0.5, 3600, 3601, 172800, 172801, -86400 * 9]
            )
        )
        rows.append(
            (
                f"e_{rng.randrange(1400):06d}",
                customer_id,
                rng.choice(
                    [*(f"s_{customer_id}_{i}" for i in range(6)), shared_session_id]
                ),
                rng.choice(_TYPES),
                _skewed_choice(rng, [*_PRODUCTS, "p_unknown", None]),
                rng.choice(_CATEGORIES),
                rng.choice(_BAD_TIMES) if rng.random() < 0.1 else str(event_time),
                rng.choice([0, 3, 9, 15, 60, -60, -600, 2147483647, None]),
                event_time + delay,
            )
        )
    isolated_view = (
        "e_lone",
        "c_00777",
        None,
        "view",
        None,
        "denim",
        None,
        None,
        datetime(2024, 1, 18),
    )
    return _with_duplicates(rng, [*rows, isolated_view])


def _generate_uploads(rng: random.Random, products: list[tuple]) -> list[tuple]:
    attrs_by_id = {product_id: _random_attributes(rng) for product_id in _PRODUCTS} | {
        row[0]: row[1:] for row in products
    }
    rows = []
    for uploaded_at in _UPLOAD_TIMES:
        for product_id, old_attrs in attrs_by_id.items():
            attrs_by_id[product_id] = tuple(
                new if rng.random() < 0.15 else old
                for old, new in zip(old_attrs, _random_attributes(rng))
            )
            if rng.random() < 0.8:
                rows.append((product_id, *attrs_by_id[product_id], uploaded_at))
            if rng.random() < 0.1:
                rows.append(
                    (
                        product_id,
                        *attrs_by_id[product_id][:-1],
                        rng.choice(_PRICES),
                        uploaded_at,
                    )
                )
    return _with_duplicates(rng, rows)


def _generate_profiles(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(_CUSTOMERS),
            rng.choice(_EMAILS) if rng.random() < 0.5 else f"member{i}@c.example",
            rng.choice(["Ann", " Bo ", "{first_name}", 'Cy, "C"', "", None]),
            rng.choice(_NAMES),
            rng.choice([date(2022, 1, 31), date(2023, 5, 1), None]),
            rng.choice(["bronze", "gold", "platinum", "Gold", "", None]),
            rng.choice([0, 7, None]),
            rng.choice([*_PRICES, -19.5, 1 / 3]),
            rng.choice([date(2020, 1, 1), date(2023, 8, 4), date(2023, 8, 5), None]),
        )
        for i in range(36)
    ]
    return _with_duplicates(rng, rows)


def _random_vector(rng: random.Random) -> list[float | None] | None:
    if rng.random() < 0.2:
        return rng.choice(
            [
                None,
                [],
                [1.0] * 32,
                *([value] * 64 for value in (0.0, 0.0, math.nan, math.inf, None)),
            ]
        )
    # Vectors at adjacent angles are near-duplicates, so they form chains with dissimilar endpoints.
    angle = rng.randrange(24) * 0.17
    norm = rng.choice([1.0, 4.0])
    return [norm * math.cos(angle), norm * math.sin(angle)] + [0.0] * 62


def _generate_requests(rng: random.Random) -> list[tuple]:
    def random_turn() -> dict | None:
        ids = [
            *_CUSTOMERS,
            "c_00001",
            "c_00777",
            "abc_1234567x",
            "C_00001",
            "c_0001 c_00002 c_00003",
            "c_٠٠٠٠١",
            "",
        ]
        content = rng.choice(
            [f"{rng.choice(ids)} {rng.choice(_TEXTS)}"] * 8 + ["", None]
        )
        return rng.choice(
            [{"role": rng.choice(["user", "assistant", None]), "content": content}] * 9
            + [None]
        )

    chats = [
        None,
        [],
        *([random_turn() for _ in range(rng.randint(1, 3))] for _ in range(50)),
    ]
    start = datetime(2024, 1, 30, 23)
    return _with_duplicates(
        rng, [(i, start + timedelta(minutes=i), chat) for i, chat in enumerate(chats)]
    )


def _random_response(rng: random.Random) -> str | None:
    words = rng.sample(["Ann", "Bo", "gold", "ann@a.example", *filter(None, _NAMES)], 8)
    prices = ["$19.90", "$1,234.50", "$0", "$", "\n$7", "$1,23", "$5.", "$.5"]
    text = " ".join(f"{word} {price}" for word, price in zip(words, prices))
    valid = json.dumps(
        {
            "choices": [
                {"index": 3, "message": {"content": text}},
                {"message": {"content": "other"}},
            ]
        }
    )
    edge_cases = [
        *(
            None,
            "",
            "null",
            f"[{valid}]",
            valid[:-9],
            valid + " x",
            valid + valid,
            f"{valid}, {valid}",
            f" \n{valid} ",
        ),
        *(
            "{'choices': []}",
            "{}",
            '{"error": {"code": 503}}',
            '{"choices": []}',
            '{"choices": "no"}',
        ),
        *(
            valid.replace("choices", "Choices"),
            '{"choices": [null]}',
            '{"choices": [{"message": {"content": 7}}]}',
        ),
        *(
            '{"choices": [{"message": {"content": null}}]}',
            '{"choices": [{"message": {"content": ""}}]}',
        ),
    ]
    return valid if rng.random() < 0.5 else rng.choice(edge_cases)


def _generate_replies(rng: random.Random) -> list[tuple]:
    def random_offers() -> list[str | None] | None:
        return rng.choice(
            [[_skewed_choice(rng, [*_PRODUCTS, "p_unknown", None]) for _ in range(10)]]
            * 8
            + [[], None]
        )

    customer_ids = [*_CUSTOMERS, "c_00777", None]
    rows = [
        (
            i,
            _random_timestamp(rng),
            _skewed_choice(rng, customer_ids),
            random_offers(),
            _random_response(rng),
        )
        for i in range(200)
    ]
    return _with_duplicates(rng, rows)


def _generate_landing_lines() -> list[tuple]:
    header = "event_id,customer_id,session_id,event_type,product_id,category,timestamp,duration_seconds"
    durations = [
        "7",
        "+7",
        "-7",
        "007",
        " 7",
        "7.0",
        "1e2",
        "n/a",
        "2147483648",
        '"8"',
        "",
        "٧",
    ]
    events = [
        f'e_{n}, c_00001 ,s\\1,view,"","a, ""b""",2024-01-31 00:00:00,{text}'
        for n, text in enumerate(durations)
    ]
    json_durations = [
        "7",
        "-2147483648",
        "null",
        "2147483648",
        "7.0",
        "1e2",
        '"7"',
        "true",
        "[7]",
    ]
    files = {
        "clickstream_events_a.csv": [
            "",
            "  ",
            header,
            *events,
            "",
            "junk",
            "#e,c",
            ",,,",
            header,
            "1,2,3,4,5,6,7,8,9",
        ],
        "clickstream_events b+c%20.csv": ["other,names", events[0], events[0]],
        "clickstream_events[1].csv": [header, "\t", " \t\t", events[1]],
        "clickstream_events {a,b}* 10:30.csv": ["\t", header],
        "clickstream_events[1].jsonl": [
            '{"event_id": "e_4", "x": 1, "x": {"y": 2, "y": 3}}'
        ],
        "notes 10:30.txt": ["a stray"],
        "products_catalog 10:30.txt": ["another stray"],
        "clickstream_events.csv": [header],
        "clickstream_events_blank.csv": [""],
        "Clickstream_events_a.csv": [header, events[0]],
        "old_clickstream_events.csv": [header, events[0]],
        "clickstream_events_a.csv.tmp": [header, events[0]],
        "clickstream_events_a.jsonl": [
            *(
                f'{{"event_id": "e_1", "timestamp": "junk", "duration_seconds": {text}}}'
                for text in json_durations
            ),
            *(
                '{"Event_ID": "e_2", "category": "soir\\u00e9e\\n", "extra": {"event_id": 1}, "session_id": ""}',
                "{}",
            ),
            *(
                "",
                "   ",
                "junk",
                '{"event_id":',
                '[{"event_id": "e_3"}]',
                "{} {}",
                "{}, {}",
                "{'event_id': 'e'}",
                "7",
            ),
        ],
        "products_catalog_1.csv": [
            " ",
            "id,name",
            'p_1,"32"" cut, wide",a\\,, Acme ,1e2',
            ",,,,,free",
            "p_1",
            "\t",
        ],
        "products_catalog [2].csv": ["id,name", "p_2,雨,b,c,d,-.5,surplus"],
        "customer_profiles.csv": [
            "header",
            'c_00001, ann@a.example ,Ann,"O""Neil, Jr",2022-01-31,gold,3,10.5,',
            "c_00001,,,,2022-02-30,,3.5,lots,2023-05-01,surplus",
            "c_00002,,,,2022,,2147483648",
        ],
    }
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ][::-1]


def write_archive(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet with timezone-naive timestamps. Tables not in ``rows_by_table`` are empty."""
    for name, schema in TABLES.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(
            records, to_arrow_schema(schema, timestamp_utc=False)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_archive(output_dir: Path) -> str:
    return write_archive(output_dir, {})


def write_edge_case_archive(output_dir: Path, seed: int = 5) -> str:
    rng = random.Random(seed)
    products = [
        (product_id, *_random_attributes(rng))
        for product_id in _PRODUCTS
        if product_id != "p_00030"
    ]
    rows_by_table = {
        "clickstream_events": _generate_events(rng),
        "products_catalog": products,
        "catalog_uploads": _generate_uploads(rng, products),
        "customer_profiles": _generate_profiles(rng),
        "product_vectors": [
            (product_id, _random_vector(rng))
            for product_id in [*_PRODUCTS[:-1], "p_unknown"]
        ],
        "search_queries": [
            (i, rng.choice(_TEXTS), _random_vector(rng)) for i in range(40)
        ],
        "chat_requests": _generate_requests(rng),
        "served_replies": _generate_replies(rng),
        "landing_lines": _generate_landing_lines(),
    }
    return write_archive(output_dir, rows_by_table)
