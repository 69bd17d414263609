"""Generators for edge-case input tables. All values, including corrupted text, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from orderstar.schema import SOURCE_COLUMNS
from tests.support import HEADER, file_line, staged

INT_MAX, BIGINT_MAX = 2**31 - 1, 2**63 - 1

CHOICES = {
    "market": [
        "Télumbra",
        "TELUMBRA",
        "Télumbra",
        "Télumbra ",
        "Norvalia",
        "norvalia",
        "",
    ],
    "order_region": ["Coast", "COAST", "Inland", "a:b"],
    "order_country": ["Ñovmevus", "novmevus", "Việt", "VIET"],
    "order_state": ["Kel", "", "ΆΡΓΟΣ", "αργοσ"],
    "order_city": ["Varn", " Varn", "Ülm", "ulm", "東京", "O'Dell, Upper"],
    "shipping_mode": ["Ground", "ground", "Air", "AÏR", " Air", ""],
    "delivery_status": [
        "Late",
        "LATE",
        "Canceled",
        "CANCÉLED",
        "Canceled ",
        "",
        "On time",
    ],
    "order_status": ["Fulfilled", "fulfilled", "Held"],
    "category_name": ["Café ware", "CAFE WARE", "Storage", "Storage ", "Yarn"],
    "department_name": ["Home", "HOME", "Yard"],
    "customer_segment": ["Household", "BUSINESS", "Freelance"],
    "customer_lname": ["Ruiz", "", "Ruíz"],
    "product_name": ["Crate", "crate", 'Shears 12"', "Box 📦"],
    "product_price": ["10.00", "0.00", "99.95"],
    "sales": [
        "10.00",
        "10.00",
        "10.01",
        "10.02",
        "0.00",
        "-10.00",
        "25.50",
        "9999999999.99",
    ],
    "order_profit_per_order": ["2.00", "-7.25", "0.00"],
    "order_item_quantity": [1, 1, 1, 2, 5, 0, -1, INT_MAX],
    "days_for_shipping_real": [0, 1, 2, 4, 4, 9, -1, INT_MAX],
    "days_for_shipment_scheduled": [0, 2, 4, 4, -3, INT_MAX, -INT_MAX],
    "late_delivery_risk": [0, 0, 1, 1, 2],
}
EDGE_CASE_DATES = [
    "",
    "unknown",
    "2/30/2016 1:00",
    "2/29/2015 1:00",
    "2/29/2016 0:00",
    "13/1/2016 1:00",
    "0/1/2016 1:00",
    "1/5/16 3:07",
    "1/5/2016",
    "1/5/2016 24:00",
    "1/5/2016 3:7",
    "1/5/2016 3:60",
    "1/5/2016 3:07:00",
    " 1/5/2016 3:07",
    "1/5/2016 3:07\n",
    "1/5/0000 3:07",
    "١/5/2016 3:07",
    "2016-01-05 03:07",
    "01/05/2016 03:07",
    "3/13/2016 2:30",
    "12/31/2014 23:59",
    "1/1/2015 0:00",
    "2/28/2018 23:59",
    "3/1/2018 0:00",
    "1/1/1970 0:00",
]
EDGE_CASE_FIELDS = [
    {"product_name": '"Shears, 12"""'},
    {"product_name": '""'},
    {"product_name": '"open'},
    {"product_name": 'in"side'},
    {"product_name": '"closed"then'},
    {"product_name": "one,too many"},
    {"product_name": "Café\x85 \\ back\rslash"},
    {"product_description": '"' + 'x""' * 5000 + '"'},
    {"payment_type": "é" * 20},
    {"payment_type": "x" * 21, "sales": "abc"},
    {"order_state": ""},
    {"order_state": None},
    {"shipping_mode": ""},
    {"shipping_mode": '"Air"'},
    {"order_date": "2/30/2016 1:00"},
    *[
        {"sales": text}
        for text in [
            "",
            '"7.5"',
            "-1.005",
            "12.345000001",
            "9999999999.994",
            "9999999999.995",
        ]
        + ["1e3", "+1", " 1", "1.", ".5", "-", "0" * 50 + "1", "9" * 50]
    ],
    *[
        {"late_delivery_risk": text}
        for text in ["127", "128", "-128", "-129", "1.0", "-0"]
    ],
    *[{"order_id": number} for number in [BIGINT_MAX, BIGINT_MAX + 1, -BIGINT_MAX - 1]],
]


def generate_edge_case_tables(seed: int, size: int = 600) -> dict[str, list]:
    """Generate all six input tables with duplicates, nulls, hot keys and extreme values."""
    rng = random.Random(seed)

    def sample_key(num_keys: int) -> int:
        return rng.choice([7, rng.randrange(num_keys), rng.randrange(-2, num_keys)])

    def inject_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(None if rng.random() < 0.03 else value for value in row)
            for row in rows
        ]
        return rows + rng.choices(rows, k=len(rows) // 10)

    snapshot_dates = [
        date(2014, 12, 1) + timedelta(rng.randrange(1250)) for _ in range(40)
    ]
    costs = [Decimal(text) for text in ("0.00", "0.10", "0.20", "3.33", "-1.00")]
    return {
        "staging_orders": _generate_staging_rows(rng, sample_key, size),
        "order_file_lines": _generate_file_lines(rng),
        "line_supplier": inject_nulls_and_duplicates(
            [
                (
                    sample_key(size),
                    sample_key(30),
                    rng.choice(["b", "B", "é", "！", "📦"]),
                )
                for _ in range(size)
            ]
        ),
        "line_freight": inject_nulls_and_duplicates(
            [(sample_key(size), rng.choice(costs)) for _ in range(size)]
        ),
        "stock_snapshots": inject_nulls_and_duplicates(
            [
                (sample_key(45), rng.randrange(7), rng.choice(snapshot_dates), on_hand)
                for on_hand in rng.choices([0, 0, 0, -3, 1, 4, 20, 21, INT_MAX], k=size)
            ]
        ),
        "stock_locations": [
            (0, "North", "NORVALIA"),
            (1, "South", "Norvalia"),
            (2, None, "telumbra"),
            (3, "Spare", None),
            (4, "Far", "Oravesk"),
            (9, "Unused", "Télumbra"),
        ],
    }


def _generate_staging_rows(rng: random.Random, sample_key, size: int) -> list[dict]:
    def generate_date_string(day: date) -> str:
        if rng.random() < 0.08:
            return rng.choice(EDGE_CASE_DATES)
        return f"{day.month}/{day.day}/{day.year} {rng.randrange(24)}:{rng.randrange(60):02d}"

    load_times = [datetime(2016, 1, 1, 4) + timedelta(5 * step) for step in range(140)]
    rows = []
    for row_id in [*rng.sample(range(-size, size), size), BIGINT_MAX, -BIGINT_MAX - 1]:
        order_date = date(2015, 1, 1) + timedelta(
            rng.choice([rng.randrange(1150), 1100, 424])
        )
        values = {name: rng.choice(choices) for name, choices in CHOICES.items()} | {
            "order_item_id": sample_key(size),
            "order_id": sample_key(size // 5),
            "customer_id": sample_key(60),
            "product_card_id": sample_key(40),
            "order_date": generate_date_string(order_date),
            "shipping_date": generate_date_string(
                order_date + timedelta(rng.randrange(-1, 9))
            ),
        }
        values |= {name: None for name in SOURCE_COLUMNS if rng.random() < 0.015}
        loaded_at = rng.choice([rng.choice(load_times), datetime(2017, 1, 1)])
        rows.append(staged(row_id, loaded_at=loaded_at, **values))
    rows += rng.choices(rows, k=size // 10)
    rng.shuffle(rows)
    return rows


def _generate_file_lines(rng: random.Random) -> list[tuple]:
    lines = [file_line(rng.randrange(40), **fields) for fields in EDGE_CASE_FIELDS]
    files = {
        "plain.csv": [
            HEADER,
            *lines,
            b"",
            HEADER,
            lines[0],
            lines[0][:80],
            b"," * 52,
            b" ",
        ],
        "returns.csv": [
            line + b"\r" for line in [HEADER, *lines, b"", file_line(99) + b"\r"]
        ],
        "header only.csv": [HEADER],
        "no header.csv": [file_line(100), file_line(101)],
    }
    numbered_lines = [
        (file_name, line_number, line)
        for file_name, content in files.items()
        for line_number, line in enumerate(content, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines, 5000)]
