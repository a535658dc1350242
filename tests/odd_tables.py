"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic.

Values are sampled from short lists of edge cases, so ties, duplicates and nulls are common.
"""

import csv
import io
import itertools
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillflow.schemas import LINE_FIELDS

_TIMESTAMP_TYPE = pa.timestamp("us")
_UNIT_PRICE_TYPE = pa.decimal128(8, 2)
_TOTAL_PRICE_TYPE = pa.decimal128(10, 2)

# "plumless" and "buckeroo" collide under CRC-32, as do "codding" and "gnu".
PRODUCTS = [
    *["garden_m"] * 4,
    *[
        "garden_xl",
        "garden_xxl",
        "garden",
        "GARDEN_M",
        "garden_m ",
        "garden_m\n",
        "double_l_s",
    ],
    *[
        "crème_s",
        "crème_s",
        "🌶_l",
        "～_l",
        "plumless",
        "buckeroo",
        "_m",
        "",
        " ",
        None,
    ],
]

# DST in Los Angeles: 02:30 does not exist on 10 March 2024, and 01:30 occurs twice on 3 November.
TIMES = [
    *[
        "0:00:00",
        "1:30:00",
        "02:30:00",
        "4:59:59",
        "5:00:00",
        "9:05:07",
        "09:05:07",
        "9:05:40",
    ],
    *[
        "10:59:59",
        "11:00:00",
        "11:14:59",
        "11:15:00",
        "15:59:59",
        "16:00:00",
        "21:59:59",
    ],
    *[
        "22:00:00",
        "23:59:59",
        "24:00:00",
        "9:5:07",
        " 9:05:07",
        "9:05:07\n",
        "noon",
        "",
        None,
    ],
]

INGEST_TIMES = [
    datetime(2023, 1, 1, 2, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 5),
    datetime(2024, 3, 10, 5, 0, 0, 1),
    datetime(2024, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
]

_PRODUCT_ATTRIBUTES = {
    "pizza_size": ["S", "M", "m", "XL", "", None],
    "pizza_category": [
        "Veggie",
        "Veggie",
        "VEGGIE",
        "Veggie ",
        "Seafood",
        "Meat",
        "",
        None,
    ],
    "pizza_ingredients": [
        "Tomato, Basil",
        " basil ,TOMATO,,tomato",
        "Chèvre,CHÈVRE",
        ",",
        None,
    ],
    "pizza_name": [
        "Garden",
        " garden ",
        'The "Big", One',
        "Back\\slash",
        "🌶",
        " ",
        *[None] * 30,
    ],
}

_RAW_PRICES = [
    "12.50",
    "12.345",
    "-12.345",
    " 9 ",
    "0.004",
    "999999.995",
    "9,50",
    "NaN",
    "",
    None,
]

_RAW_VALUES = {
    "pizza_id": ["1", "01", "2", "2.9", "3", "4", "5", "6", "x", "", None],
    "order_id": [
        *["7", "07", "7.0", " 7", "+7", "-1", "TEST", "", None, "9223372036854775808"],
        *["9223372036854775807", *map(str, range(3_000_000_000, 3_000_000_015))],
    ],
    "pizza_name_id": PRODUCTS,
    "quantity": [
        "1",
        "2",
        "2.0",
        "-2.7",
        "2147483647",
        "2147483648",
        "1e2",
        "two",
        ".5",
        None,
    ],
    "order_date": [
        *[
            "10/3/2024",
            "10-03-2024",
            "10.3/2024",
            "3/10/2024",
            "3/11/2024",
            "11/3/2024",
        ],
        *[
            "1/1/2023",
            "29.2.2024",
            "6/30/2024",
            "29.2.2023",
            "2024-03-10",
            "10/3/24",
            "1/1/0000",
        ],
        *["10/3/2024\n", " 10/3/2024", "", None],
    ],
    "order_time": TIMES,
    "unit_price": _RAW_PRICES,
    "total_price": [*_RAW_PRICES, "99999999.99", "99999999.995"],
    **_PRODUCT_ATTRIBUTES,
}


def _make_price_values(*prices):
    return [*map(Decimal, prices), None]


def _make_string_columns(choices_by_column):
    return {name: (pa.string(), choices) for name, choices in choices_by_column.items()}


_QUANTITIES = (pa.int32(), [1, 1, 1, 2, 3, 0, -1, 2**31 - 1, None])
_UNIT_PRICES = (
    _UNIT_PRICE_TYPE,
    _make_price_values("10.00", "10.00", "12.50", "0.00", "-1.00", "999999.99"),
)
_TOTAL_PRICES = (
    _TOTAL_PRICE_TYPE,
    _make_price_values("10.00", "10.01", "25.00", "-10.00", "0.00", "99999999.99"),
)

_TYPED_VALUES = {
    "pizza_id": (pa.int64(), [1, 2, 3, 4, None]),
    "order_id": (
        pa.int64(),
        [*[7] * 20, -1, None, None, *range(3_000_000_005, 3_000_000_060)],
    ),
    "pizza_name_id": (pa.string(), PRODUCTS),
    "quantity": _QUANTITIES,
    "order_date": (
        pa.date32(),
        [
            *[
                date(2023, 1, 1),
                date(2023, 3, 15),
                date(2024, 2, 29),
                date(2024, 3, 15),
                None,
            ],
            *[
                date(2024, 9, 15),
                date(2024, 9, 16),
                date(2024, 11, 3),
                date(2024, 12, 30),
            ],
            *[
                date(2024, 3, 10) + timedelta(weeks=week)
                for week in (0, 0, 0, 1, 2, 3, 4, 5)
            ],
        ],
    ),
    "order_time": (pa.string(), TIMES),
    "unit_price": _UNIT_PRICES,
    "total_price": _TOTAL_PRICES,
    **_make_string_columns(_PRODUCT_ATTRIBUTES),
    "channel": (pa.string(), ["web", "web", "app", "WEB", "counter ", "", None]),
    "ingest_time": (_TIMESTAMP_TYPE, INGEST_TIMES),
}

BROKEN_PAYLOADS = [
    *[
        None,
        b"",
        b"  ",
        b"ping",
        b"null",
        b"42",
        b'"text"',
        b"[1, 2]",
        b"{oops",
        b"\xff\xfe",
    ],
    *[b'[{"order_id": 1}]', b'{"order_id": 1', b'{"order_id": "1', b"{'order_id': 1}"],
    *[
        b'{"order_id": 1} x',
        b'{"order_id": 1}{"order_id": 2}',
        b'{"order_id": 1},{"order_id": 2}',
    ],
    *[
        b'{"order_id": 1}]',
        b'{"order_id": 01}',
        b'{"order_id": 1, "pizza_name": "\xff"}',
    ],
]

BROKEN_CSV_LINES = [
    "END OF DAY",
    " ",
    "1,2,3",
    "1,7,garden_m,1,10/3/2024,9:05:07,1,1,M,Veggie,Tomato,Garden,spare",
    '1,7,garden_m,1,10/3/2024,9:05:07,1,1,M,Veggie,Tomato,"Garden',
    '1,7,garden_m,1,10/3/2024,9:05:07,1,1,M,Veggie,"Tomato,Garden',
    '1,7,garden_m,1,10/3/2024,9:05:07,1,1,M,Veggie,Tomato,"Big" One',
]


def _generate_table(seed, num_rows, column_specs):
    """Generate a table of random rows, then append duplicates of 10% of them."""
    rng = random.Random(seed)
    rows = [
        {name: rng.choice(choices) for name, (_, choices) in column_specs.items()}
        for _ in range(num_rows)
    ]
    rows += rng.sample(rows, num_rows // 10)
    return pa.Table.from_pylist(
        rows, pa.schema((name, dtype) for name, (dtype, _) in column_specs.items())
    )


def _generate_export_lines():
    lines = [
        ",".join(LINE_FIELDS),
        "",
        *BROKEN_CSV_LINES,
        "," * 11,
        ",".join(LINE_FIELDS),
    ]
    for i, row in enumerate(
        _generate_table(1, 300, _make_string_columns(_RAW_VALUES)).to_pylist()
    ):
        buffer = io.StringIO()
        quoting = csv.QUOTE_MINIMAL if i % 3 else csv.QUOTE_ALL
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row.values())
        lines.append(buffer.getvalue().replace("\n", ""))
    lines.append('8,7,garden_m,1,10/3/2024,9:05:07,1,1,M,Veggie,Tomato,The "Big" One')
    line_numbers = range(1, len(lines) + 1)
    return pa.table(
        {"file_id": [1] * len(lines), "line_no": line_numbers, "line_text": lines}
    )


def _generate_topic_messages():
    rng = random.Random(2)
    payloads = [*BROKEN_PAYLOADS, b"{}", b' {"Order_ID": 7, "till": {"order_id": 7}}\n']
    for row in _generate_table(3, 400, _make_string_columns(_RAW_VALUES)).to_pylist():
        type_changes = [
            {"order_id": 7},
            {"unit_price": 13.0},
            {"pizza_ingredients": ["Fig", "Leek"]},
        ]
        row.update(
            rng.choice([{}, {}, {"gift": True}, {'say "é"': "[1]"}, *type_changes])
        )
        members = [
            item for item in row.items() if item[1] is not None or rng.random() < 0.5
        ]
        rng.shuffle(members)
        payloads.append(
            json.dumps(dict(members), ensure_ascii=rng.random() < 0.5).encode()
        )
    start_time = datetime(2024, 3, 9, 23, 45)
    delays = [
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=100),
    ]
    timestamps = [
        start_time + timedelta(minutes=5 * rng.randrange(36)) for _ in payloads
    ]
    positions = list(itertools.product(range(2**18 - 90, 2**18 + 90), range(3)))
    offsets, partitions = zip(*rng.sample(positions, len(payloads)))
    return pa.table(
        {
            "msg_offset": offsets,
            "msg_partition": partitions,
            "msg_time": [timestamp + rng.choice(delays) for timestamp in timestamps],
            "payload": payloads,
        }
    )


_DATE_IDS = [*range(20220625, 20220631), *range(20220701, 20220720), None]
_TIME_IDS = [*range(900, 925), None]
_PRODUCT_KEYS = [*range(2**32 - 25, 2**32), None]
_MIDNIGHTS = (_TIMESTAMP_TYPE, [datetime(2022, 7, 1), None])

TABLES = {
    "export_lines": _generate_export_lines(),
    "topic_messages": _generate_topic_messages(),
    "bronze_lines": _generate_table(
        4,
        500,
        {
            **_make_string_columns(_RAW_VALUES),
            "ingest_time": (_TIMESTAMP_TYPE, INGEST_TIMES),
        },
    ),
    "order_lines": _generate_table(5, 500, _TYPED_VALUES),
    "launch_lines": _generate_table(
        10,
        12,
        {
            **_TYPED_VALUES,
            **_make_string_columns(
                {
                    "pizza_name_id": [
                        "codding",
                        "gnu",
                        "plumless",
                        "garden_m",
                        "fig_s",
                        None,
                    ]
                }
            ),
            "ingest_time": (
                _TIMESTAMP_TYPE,
                [datetime(2025, 7, 30, 23, 59, 59), datetime(2025, 7, 31)],
            ),
        },
    ),
    "stored_dim_date": _generate_table(
        6,
        30,
        {
            "date_id": (pa.int64(), _DATE_IDS),
            "order_date": _MIDNIGHTS,
            **dict.fromkeys(["day", "month"], (pa.int32(), [1])),
            "year": (pa.int32(), [2021, 2022, None]),
            "quarter": (pa.int32(), [2, 3, None]),
            **dict.fromkeys(["week_of_year", "weekday_num"], (pa.int32(), [1])),
            "weekday_name": (pa.string(), ["Monday", "monday", None]),
        },
    ),
    "stored_dim_time": _generate_table(
        7,
        40,
        {
            "time_id": (pa.int64(), _TIME_IDS),
            "order_time": (_TIMESTAMP_TYPE, [datetime(2021, 3, 14, 2, 30)]),
            "timeslot": (pa.string(), ["Early", "Early", "Early", "", None]),
        },
    ),
    "stored_dim_pizza": _generate_table(
        8,
        30,
        {
            **_make_string_columns(
                {"pizza_name_id": ["garden_m", "garden_m", "", None]}
            ),
            **_make_string_columns(
                {"pizza_base_id": ["garden"], "pizza_size": ["M", "L", None]}
            ),
            "unit_price": (_UNIT_PRICE_TYPE, [Decimal("10.00")]),
            **_make_string_columns(
                {"pizza_ingredients": ["Tomato, " * 5000], "pizza_name": [None]}
            ),
            "pizza_sk": (pa.int64(), _PRODUCT_KEYS),
        },
    ),
    "stored_fact": _generate_table(
        9,
        600,
        {
            "order_date": _MIDNIGHTS,
            "date_id": (pa.int64(), [*_DATE_IDS, 2**31 - 1, 2**31, None, None]),
            "time_id": (pa.int64(), [*_TIME_IDS, -(2**31), -(2**31) - 1, None, None]),
            "pizza_sk": (pa.int64(), [*_PRODUCT_KEYS, None, None]),
            "quantity": _QUANTITIES,
            "unit_price": _UNIT_PRICES,
            "total_price": _TOTAL_PRICES,
        },
    ),
}


def write(data_dir, tables):
    """Write the tables to a data directory as Parquet files and return its path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_table(name, *rows):
    """Build an Arrow table with the schema of ``TABLES[name]``; omitted fields are null."""
    return pa.Table.from_pylist(list(rows), TABLES[name].schema)
