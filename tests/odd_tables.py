"""Small synthetic input tables covering the edge cases that the jobs must handle."""

import random
from datetime import date, datetime, time, timedelta

import pyarrow.parquet as pq

from adshelf.queries.dataset import TABLE_SCHEMAS
from adshelf.queries.reads import ADVERTISER
from tests.support import create_arrow_table, june

ACTIVE_ADVERTISERS = [
    ADVERTISER,
    "B" * 20,
    "C" * 20,
    "c" * 20,
    "ñandú",
    "",
    'say "hi", twice',
    "#7:",
]
INACTIVE_ADVERTISERS = [
    "Z" * 20,
    ADVERTISER.lower(),
    f" {ADVERTISER} ",
    f"{ADVERTISER}\n",
    "\t" + "B" * 20,
    "ÑANDÚ",
]
EDGE_CASE_PRODUCTS = [
    *[
        "000042",
        "1e5",
        "0",
        "NA",
        "null",
        "",
        " ",
        " abc123",
        "abc123 ",
        "abc123\n",
        "ABC123",
        "two\r\nlines",
    ],
    *[
        "kit,2u",
        'tv40"',
        '"',
        "a\\b",
        "ends\\",
        "café",
        "café",
        "ｓku",
        "\U0001f45f42",
        "x" * 40_000,
    ],
]
PRODUCTS = [f"p{number}" for number in range(30)] + ["abc123"] + EDGE_CASE_PRODUCTS
EVENT_TYPES = (
    ["impression"] * 8 + ["click"] * 4 + ["CLICK", "impression ", "hover", "", None]
)
EDGE_CASE_DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1970, 1, 1),
    date(2099, 12, 31),
]
# Delays from the start of the event date, including arrivals at, just before and just after the nightly cutoff.
ARRIVAL_DELAYS = [
    timedelta(hours=hours) for hours in (-3, 5, 12, 23, 30, 80, 200, 320)
] + [
    timedelta(days=days, minutes=105, microseconds=offset)
    for days in (1, 2, 7)
    for offset in (-1, 0, 1)
]


def _sample_advertiser(rng: random.Random) -> str | None:
    return rng.choice(
        [ADVERTISER] * 8 + ACTIVE_ADVERTISERS + INACTIVE_ADVERTISERS + [None]
    )


def _generate_events(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        day = date(2025, 5, 19) + timedelta(days=rng.randrange(42))
        received_at = datetime.combine(day, time()) + rng.choice(ARRIVAL_DELAYS)
        event_date = rng.choice(EDGE_CASE_DATES) if rng.random() < 0.02 else day
        row = (
            _sample_advertiser(rng),
            rng.choice(PRODUCTS + [None]),
            rng.choice(EVENT_TYPES),
            event_date,
            received_at,
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 6])
    return rows


def _generate_click_bursts() -> list[tuple]:
    """Generate click bursts with gaps at and just over the limit: across batches, across a DST change, and at the end of the data."""
    start_times = [
        datetime(2025, 6, 8, 23, 30),
        datetime(2025, 6, 19, 23, 40),
        datetime(2025, 3, 9, 1, 45),
    ]
    gaps = {"on": timedelta(minutes=10), "over": timedelta(minutes=10, microseconds=1)}
    return [
        (ADVERTISER, product, "click", None, start + gap * click_index)
        for start in [*start_times, datetime(2025, 8, 1)]
        for product, gap in gaps.items()
        for click_index in range(6)
    ]


def _generate_stored_lists(rng: random.Random, days: list[int]) -> list[tuple]:
    rows = []
    for day in days:
        for advertiser in [
            ADVERTISER,
            *rng.sample(ACTIVE_ADVERTISERS + INACTIVE_ADVERTISERS, 5),
        ]:
            for _ in range(
                9 if (advertiser, day) == (ADVERTISER, 21) else rng.choice([1, 1, 1, 2])
            ):
                products = rng.sample(
                    PRODUCTS[:-1],
                    20 if advertiser == ADVERTISER else rng.randint(1, 20),
                )
                batch = [
                    (advertiser, june(day), product, rank)
                    for rank, product in enumerate(products, 1)
                ]
                rows += [row for row in batch if rng.random() < 0.97] * rng.choice(
                    [1, 1, 1, 2]
                )
    return (
        rows
        + [("ranks", june(20), "p1", rank) for rank in (-3, 0, 21, 500)]
        + [("", june(19), PRODUCTS[-1], -1)]
    )


def _generate_csv_lines() -> list[tuple]:
    days = [
        "2025-06-14",
        '"2024-02-29"',
        "",
        '""',
        "2025-02-29",
        "2025-6-4",
        "20250614",
        " 2025-06-14",
        "２０２５-06-14",
    ]
    fields = [
        "p1",
        "",
        '""',
        '"a,b"',
        '"tv40"""',
        '""""',
        'tv40"',
        '"open',
        '"a"b',
        ' "a"',
        "a\\",
        "NA",
        "000042",
    ]
    recent_lines = [
        f"{advertiser},{field},2025-06-20" for advertiser in "AZ" for field in fields
    ]
    data_lines = [
        f"A,{field},{day}" for field in fields for day in days
    ] + recent_lines[::2]
    data_lines += [
        "",
        " ",
        ",,",
        "A,p1",
        "A,p1,2025-06-14,1",
        "A,p1,2025-06-14",
        f'A,"{"a,," * 9_000}",2025-06-14',
    ]
    files = {
        "raw/1/product_views.csv": [
            "advertiser_id,product_id,date",
            *data_lines,
            "advertiser_id,product_id,date",
        ],
        "raw/2/product_views.csv": ['"product_id",advertiser_id,"date"', *data_lines],
        "raw/3/product_views.csv": [
            ",type,date,product_id,advertiser_id,",
            "0,click,2025-06-14,p1,A,",
            "0,,,,",
        ],
        "raw/4/product_views.csv": ["advertiser_id,sku,date", *data_lines[:3], ""],
        "raw/5/product_views.csv": [
            "advertiser_id,product_id,date,date",
            "A,p1,2025-06-14,2025-06-14",
        ],
        "raw/6/product_views.csv": ['advertiser_id,product_id,date,"', *data_lines[:3]],
        "raw/1/ads_views.csv": [
            "type,advertiser_id,product_id,date",
            *(f"click,{line}" for line in data_lines),
        ],
        "raw/2/ads_views.csv": ["advertiser_id,product_id,type,date"],
        "raw/3/ads_views.csv": [
            "type,advertiser_id,product_id,date",
            *(f"impression,{line}" for line in recent_lines),
        ],
        "raw/1/advertiser_ids.csv": [
            "advertiser_id",
            "A",
            "A",
            "",
            '""',
            "advertiser_id",
            "A,B",
        ],
        "raw/2/advertiser_ids.csv": ["date,advertiser_id", "never,A"],
        "raw/old_advertiser_ids.csv": ["advertiser_id", "A"],
    }
    lines = [
        (path, line_no, line)
        for path, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return lines + [("raw/headless/advertiser_ids.csv", 2, "A")]


def _generate_catalog(rng: random.Random) -> list[tuple]:
    catalogs = {
        ADVERTISER: PRODUCTS + ["p1", None],
        "B" * 20: ["p1", "own"],
        "ñandú": [None],
        "": [None, "P1"],
    }
    chain = rng.sample(range(100), 25)
    catalogs |= {
        f"chain{node_id}": [f"link{index}", f"link{index + 1}"]
        for index, node_id in enumerate(chain)
    }
    rows = [
        (advertiser, *offer)
        for advertiser, products in catalogs.items()
        for offer in enumerate(products)
    ]
    return rows + rows[:10]


def write_tables(tables_dir: str, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            f"{tables_dir}/{name}.parquet",
        )
    return tables_dir
