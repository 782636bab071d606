"""A small synthetic dataset covering the edge cases that the table schemas allow.

Values are drawn from small pools, so ties, rounding midpoints, nulls, duplicates and hot keys are
common.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import line
from tillbook.schema import ORDER_COLUMNS, RAW_HEADERS

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    'say "hi", go',
    "back\\slash",
    "two\r\nlines",
    "a\nb",
    "Zoë",
    "漢字😀",
]
EDGE_CASE_DATES = [
    date(2019, 12, 31),
    date(2020, 2, 29),
    date(2020, 3, 8),
    date(2021, 1, 1),
    date(2021, 1, 30),
    date(2021, 1, 31),
    date(2021, 3, 14),
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 3, 13),
]
VALUE_POOLS = {
    "order_id": ["hot"] * 30 + [f"O-{n}" for n in range(60)] + ["o-1", "O-1 ", ""],
    "ship_mode": ["Van", "Van", "Bike", "van", "Own Pickup", None],
    "customer_id": ["walk-in"] * 20 + [f"C-{n}" for n in range(40)] + ["", None, None],
    "customer_name": [
        "Ada Quill",
        " ada  QUILL",
        "Adá Quill",
        "Bo Reed",
        None,
        *EDGE_CASE_TEXTS,
    ],
    "segment": ["Trade", "Trade", "Home", "TRADE", "", None],
    "country": ["Nowhere", None],
    "city": ["Ashby", "x" * 5_000, None],
    "state": ["Upland", "Lowland", " Upland", None],
    "postal_code": ["00501", "501", "", None, *[str(n) for n in range(10_000, 10_030)]],
    "region": ["North", "North", "South", "north", "", None],
    "product_id": ["P-0"] * 4
    + [f"P-{n}" for n in range(7)]
    + ["p-1", "Ｐ", "😀", None],
    "category": ["Tools", "Tools", "Garden", None],
    "sub_category": ["Saws", "Saws", "Lamps", None],
    "product_name": ["Bow Saw", "Bow Saw", "Lamp", None, *EDGE_CASE_TEXTS],
    "sales": [
        "0.25",
        "0.25",
        "1.00",
        "8.00",
        "100.00",
        "200.00",
        "1234.56",
        "0.00",
        "-8.00",
        None,
    ],
    "quantity": [1, 2, 2, 3, 8, 0, -2, None],
    "discount": ["0", "0.1", "0.2", "0.2999", "0.3", "1.5", "-0.05", None],
    "profit": [
        "0.01",
        "0.03",
        "0.00",
        "1.05",
        "-1.05",
        "210.01",
        "-0.25",
        "-300.00",
        None,
    ],
}
RAW_NUMBERS = ["1.5", "1.50", "+15e-1", " 2 ", "2.0", ".005", "-0.005", "0"]
RAW_NUMBERS += ["1e30", "tbd", "$3", " ", "4\r"]
RAW_DATES = [
    "1/5/2021",
    "01/05/2021",
    " 2021-01-05",
    "02/30/2021",
    "1/5/21",
    "12/31/2019",
    "soon",
]
RAW_VALUE_POOLS = {
    **dict.fromkeys(["row_id", "sales", "quantity", "discount", "profit"], RAW_NUMBERS),
    **dict.fromkeys(["order_date", "ship_date"], RAW_DATES),
    "postal_code": ["00501", "501.0", "00000", "12345-6789", " 501"],
}
RAW_MISSING = [None, "", "N/A", "nan", "#N/A N/A", " NA", "Null"]


def generate_edge_case_tables(seed):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    order_lines = _generate_order_lines(rng)
    return {
        "order_lines": order_lines,
        "line_updates": _generate_updates(rng, order_lines),
        "raw_order_lines": _generate_raw_rows(rng, 200),
        "export_files": _generate_files(rng),
        "line_deletions": _generate_deletions(rng),
        "customer_accounts": [
            {"customer_id": f"C-{n}", "customer_name": name, "segment": "Trade"}
            for n, name in enumerate(
                ["Ada Quill", "  Bo  van Reed ", "Cher", " ", *EDGE_CASE_TEXTS[2:]]
            )
        ],
        "product_catalog": [
            {
                "product_id": f"P-{n}",
                "product_name": "",
                "category": "Tools",
                "sub_category": sub,
            }
            for n, sub in zip(
                [0, 1, 2, 3, 99], ["Saws"] * 3 + ["Lamps", "Unsold"], strict=True
            )
        ],
        "subcategory_terms": [
            {
                "id_prefix": prefix,
                "category": category,
                "sub_category": "Lamps",
                "min_price": Decimal("1.99"),
                "max_price": Decimal(max_price),
                "discount_sd": 0.3,
                "base_margin": 0.2,
            }
            for prefix, category, max_price in [
                ("TO-LA", "Tools", "1.99"),
                ("GA-LA", "Garden", "70"),
            ]
        ],
        "ship_modes": [
            {"ship_mode": "Van", "weight": 3.0, "min_days": 1, "max_days": 3},
            {"ship_mode": "Bike", "weight": 1.0, "min_days": 0, "max_days": 0},
        ],
        "territories": [
            {
                "state": "Upland",
                "region": "North",
                "country": "Nowhere",
                "cities": ["Ash", "Elm"],
            },
            {
                "state": "Lowland",
                "region": "South",
                "country": "Nowhere",
                "cities": None,
            },
        ],
    }


def _generate_line(rng, row_id):
    order_date = rng.choice([*EDGE_CASE_DATES, None])
    ship_date = (order_date or EDGE_CASE_DATES[0]) + timedelta(
        rng.choice([-2, 0, 1, 3, 4, 400])
    )
    values = {name: rng.choice(pool) for name, pool in VALUE_POOLS.items()}
    return line(
        **values,
        row_id=row_id,
        order_date=order_date,
        ship_date=rng.choice([ship_date] * 4 + [None]),
    )


def _generate_order_lines(rng):
    distinct = [_generate_line(rng, row_id) for row_id in range(-3, 400)]
    distinct.append(
        dict.fromkeys(ORDER_COLUMNS) | {"row_id": 2**40, "order_id": "blank"}
    )
    distinct.append(
        line(row_id=900, order_date=date(2018, 12, 1), region="Lone", sales=None)
    )
    rekeyed = [
        rng.choice(distinct[:5]) | {"row_id": row_id} for row_id in range(500, 520)
    ]
    rows = distinct + rekeyed + rng.choices(distinct, k=40) + [distinct[7]] * 60
    rng.shuffle(rows)
    return rows


def _generate_updates(rng, order_lines):
    lines_by_id = {row["row_id"]: row for row in order_lines}
    rows = []
    for update_id in rng.sample(range(1_000), 150):
        row_id = rng.choice([4] * 15 + [900, *range(20), *range(1_000, 1_010)])
        new_line = _generate_line(rng, row_id)
        before = lines_by_id.get(row_id, new_line)
        after = rng.choice([new_line, before, before | {"sales": new_line["sales"]}])
        lines_by_id[row_id] = after
        # The first hour of 12 March 2023 falls in a DST gap in some time zones.
        changed_at = datetime(2023, 3, rng.choice([5, 6, 12]), rng.choice([0, 23]), 30)
        load_date = date(2023, 3, rng.choice([13, 20, 27]))
        rows.append(
            {"update_id": update_id, "load_date": load_date, "changed_at": changed_at}
        )
        rows[-1] |= after
    return rows + rng.choices(rows, k=20)


def _generate_deletions(rng):
    rows = [
        {
            "deletion_id": deletion_id,
            "load_date": date(2023, 3, rng.choice([13, 20, 27, 30])),
            "deleted_at": datetime(
                2023, 3, rng.choice([5, 6, 12]), rng.choice([0, 23]), 30
            ),
            "row_id": rng.choice([900, 77_777, *range(40), *range(1_000, 1_010)]),
        }
        for deletion_id in range(60)
    ]
    return rows + rng.choices(rows, k=10)


def _generate_raw_rows(rng, count):
    def sample_value(name):
        return rng.choice(
            RAW_MISSING
            if rng.random() < 0.05
            else (VALUE_POOLS | RAW_VALUE_POOLS)[name]
        )

    rows = [{name: sample_value(name) for name in ORDER_COLUMNS} for _ in range(count)]
    columns_to_vary = rng.choices(list(RAW_VALUE_POOLS), k=count // 2)
    variants = [rows[0] | {name: sample_value(name)} for name in columns_to_vary]
    return (
        rows
        + variants
        + rng.choices(rows, k=count // 4)
        + [dict.fromkeys(ORDER_COLUMNS)] * 2
    )


def _generate_files(rng):
    headers = dict(zip(ORDER_COLUMNS, RAW_HEADERS, strict=True))

    def generate_csv(csv_headers, **dialect):
        buffer = io.StringIO()
        writer = csv.writer(buffer, **dialect)
        writer.writerow(csv_headers.values())
        for row in _generate_raw_rows(rng, 12):
            writer.writerow(
                [
                    row.get(name, rng.choice(["", "x;y", "7", "NA"]))
                    for name in csv_headers
                ]
            )
        return buffer.getvalue()

    def omit_headers(*names):
        return {name: header for name, header in headers.items() if name not in names}

    standard_csv = generate_csv(headers).encode()
    contents = [
        standard_csv,
        standard_csv,
        generate_csv(dict(reversed(headers.items())), quoting=csv.QUOTE_ALL).encode(
            "utf-8-sig"
        ),
        generate_csv(headers | {"note": " Till / Note (é)", "n": "N"}).encode(
            "latin-1", "replace"
        ),
        generate_csv(
            omit_headers("order_id", "quantity", "postal_code", "ship_date")
        ).encode(),
        generate_csv(omit_headers("profit")).encode(),
        generate_csv(headers | {"again": "ORDER-ID"}).encode(),
        generate_csv(headers | {"nameless": "%"}).encode(),
        b'\n\r\nSales,Profit,Quantity,Order ID\n\n1,2,3,A,surplus\r\n4,5\n""\n6,7,8,B',
        b"Sales,Profit\n",
        b"\r\n\n",
        b"",
    ]
    return [
        {"file_id": n, "file_name": "export.csv", "content": content}
        for n, content in enumerate(contents, start=-1)
    ]
