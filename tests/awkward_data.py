"""A small synthetic test dataset with a high proportion of edge cases."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import order, make_till_row
from tillhouse import schema
from tillhouse.schema import TILL_HEADER, TILL_TYPES

BIG_ID = 5_000_000_000

NAMES = [
    *("", " ", "north", "North ", "Nörth", "No\N{COMBINING DIAERESIS}rth", "No🛒th"),
    *('a,"b"\\', "#1", "x\ny", "N" * 251),
]
INVOICES = [
    "VOID",
    "",
    "100-10-1000\n",
    " 100-10-1000",
    "１００-１０-１０００",
    "1" * 251,
]
PRICES = ["0.00", "-3.50", "0.01", "4999999999999999.50", "999999999999999999.99"]
QUANTITIES = [0, -1, 1, 40, 2**31 - 1, -(2**31)]
TAXES = [
    "0",
    "-0.0001",
    "20",
    "20.0001",
    "0.9999",
    "1.01",
    "1.0101",
    "9999999999999999.9999",
]
RATINGS = ["0.9", "1.0", "4.9", "5.0", "10.0", "10.1", "-99.9"]
TOTALS = [
    "21",
    "21.01",
    "21.0101",
    "21.",
    "+21",
    "-21",
    "21.00000",
    "21\n",
    "9" * 17,
    "n/a",
]
DATES = [
    *(
        "01/05/2019",
        "2/29/2020",
        "12/31/2018",
        "3/31/2019",
        "12/31/1969",
        "10/10/1582",
        "1/1/2091",
    ),
    *(
        "2/29/2019",
        "13/1/2019",
        "0/1/2019",
        "1/5/19",
        "1/1/0000",
        " 1/5/2019",
        "1/5/2019\n",
        "",
    ),
]
TIMES = [
    "00:00",
    "23:59",
    "02:30",
    "24:00",
    "9:08",
    "12:60",
    "12:00:00",
    "12:00 ",
    "12:00\n",
]
INSTANTS = [
    datetime(2019, 3, 31),
    datetime(2019, 3, 31, 0, 0, 0, 1),
    datetime(2019, 3, 30, 23, 59, 59, 999999),
    datetime(2019, 3, 1),
    datetime(2019, 2, 28, 23, 30),
    datetime(2019, 3, 1, 0, 30, 0, 1),
    datetime(2019, 1, 1),
    datetime(2018, 12, 31, 23, 59),
    datetime(2018, 12, 30, 8),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2091, 1, 1),
]
DELAYS = [0, -0.5, 0.5, 86400, 86400.5, 86401, 40 * 86400]
NUMBER_CELLS = [
    *(
        "",
        '""',
        '"7"',
        "+7",
        "-7",
        "007",
        "7.",
        ".5",
        "9.15",
        "-9.15",
        "1.00005",
        "99.95",
        "99.94",
    ),
    *(
        " 7",
        "7 ",
        "7 pcs",
        "-",
        ".",
        "1.2.3",
        "NaN",
        "2147483648",
        "9" * 18 + ".995",
        "9" * 50,
    ),
]
TEXT_CELLS = [
    "",
    '""',
    " ",
    " padded ",
    '" a, b "',
    '"ends\\"',
    "back\\slash",
    "#1",
    "null",
    "🛒",
]
LINES = ["", "   ", "\t", ",", "#comment", "a;b;c", TILL_HEADER, "," * 16, "x," * 30000]


def generate_edge_case_tables(seed: int = 1) -> dict:
    """Generate all input tables. About a third of the till rows, lines and orders are duplicates."""
    sampler = _EdgeCaseSampler(seed)
    parent_tables = _generate_parent_tables()
    return {
        **parent_tables,
        schema.ORDER: _generate_orders(sampler, parent_tables),
        schema.TILL_ROWS: _generate_till_rows(sampler),
        schema.TILL_LINES: _generate_till_lines(sampler),
    }


class _EdgeCaseSampler(random.Random):
    def mostly(self, typical_values: list, edge_cases: list, odd_share: float = 0.1):
        return self.choice(edge_cases if self.random() < odd_share else typical_values)

    def invoice(self) -> str:
        return self.mostly([f"100-10-100{digit}" for digit in range(6)], INVOICES)

    def instant(self) -> datetime:
        day = self.choice([0, 3, 4, 11, 30, 31, 58, 59, 60, 68, 74, 75, 80, 88])
        return datetime(2019, 1, 1, 12, 38) + timedelta(
            days=day, minutes=self.choice([0, 30, 61])
        )


def _generate_parent_tables() -> dict:
    """Generate parent tables with id gaps, duplicate natural keys and orphaned rows."""
    prices = ["10.00", "10.00", "10.00", "10.00", "25.50", "25.50", "8.00", *PRICES]
    product_line_ids = [0, 0, 3, 4, 0, 99, 3, 0, 0, 3, 3, 0]
    ratings = ["7.5", "7.5", "7.5", "7.5", *RATINGS]
    return {
        schema.CITY: [(0, "Aston"), (2, "Brill"), (3, ""), (7, "Aston")],
        schema.GENDER: [(0, "woman"), (-5, "man")],
        schema.CUSTOMERTYPE: [(0, "member"), (1, "Member"), (BIG_ID, "guest")],
        schema.PRODUCTLINE: [(0, "Tea"), (3, "Fish"), (4, "Tea")],
        schema.PAYMENTTYPE: [(0, "cash"), (1, "CASH"), (2, "cash "), (6, "cash")],
        schema.BRANCH: [
            (0, 0, "North"),
            (-1, 7, "North"),
            (2, 2, "South"),
            (3, 8, "East"),
            (4, 3, "North "),
            (5, 0, "north"),
            (6, 2, "north"),
            (9, 2, "Unused"),
        ],
        schema.PRODUCT: [
            (2 * i, line_id, Decimal(price))
            for i, (line_id, price) in enumerate(zip(product_line_ids, prices))
        ],
        schema.CUSTOMER: [
            (i, [0, 0, -5, 9][i % 4], [0, 0, BIG_ID, 1, 7][i % 5], Decimal(rating))
            for i, rating in enumerate(ratings)
        ],
    }


def _generate_orders(sampler: _EdgeCaseSampler, parent_tables: dict) -> list[dict]:
    def sample_foreign_key(table: schema.Table) -> int:
        existing_ids = [row[0] for row in parent_tables[table] if row[-1] != "Unused"]
        return sampler.mostly(existing_ids, [77, BIG_ID], odd_share=0.04)

    random_overrides = [
        {
            **{
                column: sample_foreign_key(parent)
                for column, parent in schema.ORDER.references.items()
            },
            "invoice": sampler.invoice(),
            "quantity": sampler.mostly([1, 2, 2, 3], QUANTITIES),
            "tax": Decimal(sampler.mostly(["1", "0.5"], TAXES, odd_share=0.2)),
            "dt": sampler.mostly([sampler.instant()], INSTANTS, odd_share=0.3),
        }
        for _ in range(600)
    ]
    all_overrides = random_overrides + [{}] * 300
    sampler.shuffle(all_overrides)
    return [
        order(BIG_ID + 3 * i, **overrides) for i, overrides in enumerate(all_overrides)
    ]


def _generate_till_rows(sampler: _EdgeCaseSampler) -> list[dict]:
    rows = []
    for _ in range(700):
        sold_at = sampler.instant()
        row = make_till_row(
            invoice=sampler.invoice(),
            branch=sampler.mostly(
                ["North", "South", "East", "West"], NAMES, odd_share=0.2
            ),
            city=sampler.mostly(["Aston", "Brill", "Cole"], NAMES),
            customertype=sampler.mostly(["member", "guest"], NAMES),
            gender=sampler.mostly(["woman", "man"], NAMES),
            productline=sampler.mostly(["Tea", "Fish"], NAMES),
            unitprice=Decimal(sampler.mostly(["10.00", "25.50"], PRICES)),
            quantity=sampler.mostly([1, 2, 2, 3], QUANTITIES),
            tax=Decimal(sampler.mostly(["1", "0.5"], TAXES, odd_share=0.2)),
            total=sampler.choice(TOTALS),
            sale_date=sampler.mostly(
                [f"{sold_at.month}/{sold_at.day}/2019"], DATES, odd_share=0.2
            ),
            sale_time=sampler.mostly([f"{sold_at:%H:%M}"], TIMES, odd_share=0.2),
            paymenttype=sampler.mostly(["cash", "card"], NAMES),
            rating=Decimal(sampler.mostly(["7.5"], RATINGS, odd_share=0.3)),
            received_at=sold_at + timedelta(seconds=sampler.choice(DELAYS)),
        )
        null_columns = sampler.mostly(
            [[]], [["city"], ["city", "tax"], sampler.sample(list(TILL_TYPES), 2)], 0.2
        )
        rows.append(row | dict.fromkeys(null_columns))
    rows += [make_till_row(**dict.fromkeys(TILL_TYPES))] * 2 + [make_till_row()] * 400
    resent_rows = sampler.sample(rows, 150)
    return rows + [
        row | {"received_at": row["received_at"] + timedelta(days=60)}
        for row in resent_rows
    ]


def _generate_till_lines(sampler: _EdgeCaseSampler) -> list[tuple]:
    def make_csv_line() -> str:
        row = make_till_row(
            invoice=sampler.choice(["100-10-1000", "100-10-1001", "VOID"]),
            branch=sampler.choice(["North", '"South, Lower"']),
            sale_date=sampler.mostly(
                ["1/5/2019"], [date for date in DATES if "\n" not in date]
            ),
        )
        fields = [
            (
                sampler.mostly([row.get(name, 0)], TEXT_CELLS, 0.03)
                if sql_type == "string"
                else sampler.mostly([row[name]], NUMBER_CELLS, 0.25)
            )
            for name, sql_type in TILL_TYPES.items()
        ]
        return ",".join(
            map(str, sampler.mostly([fields], [fields[:9], [*fields, "extra"]]))
        )

    line_pool = [make_csv_line() for _ in range(400)] + LINES
    lines_by_file = {
        -3: [TILL_HEADER, *line_pool],
        0: [
            "\N{BYTE ORDER MARK}" + TILL_HEADER,
            *sampler.sample(line_pool, 40),
            *[make_csv_line()] * 250,
        ],
        1: [TILL_HEADER],
        2: ["", make_csv_line(), make_csv_line()],
        4: ["\t", make_csv_line()],
        5: [make_csv_line(), make_csv_line()],
        BIG_ID: [TILL_HEADER + ",Note", "", " "],
    }
    numbered_lines = [
        (file_id, line_number, text)
        for file_id, lines in lines_by_file.items()
        for line_number, text in enumerate(lines, start=1)
    ]
    return [*numbered_lines, (6, 2, make_csv_line()), (6, 900_000, make_csv_line())]
