"""Tests for reports and audits against hand-calculated results on a small synthetic retail chain."""

from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.support import order, collect_sorted_rows, make_till_row, write_data_folder
from tillhouse import schema
from tillhouse.catalog import QUERIES

A, B, C, D, E, F = (f"100-10-000{digit}" for digit in range(6))
SUM_TYPE = "decimal(38,4)"


def january(day: int, *time_parts: int) -> date | datetime:
    return datetime(2019, 1, day, *time_parts) if time_parts else date(2019, 1, day)


def make_sale(
    order_id: int, invoice: str, dt: datetime, quantity=1, tax=0, **foreign_keys
) -> dict:
    return order(
        order_id,
        invoice=invoice,
        dt=dt,
        quantity=quantity,
        tax=Decimal(tax),
        **foreign_keys,
    )


# The six valid sales have revenue of 30, 30 and 5 for North, and 10, 10 and 15 for South.
ORDERS = [
    make_sale(1, A, january(1, 9), quantity=3),
    make_sale(
        2, B, january(1, 10), quantity=2, tax=10, customer_id=1, paymenttype_id=1
    ),
    make_sale(3, C, january(12, 13), branch_id=1),
    make_sale(4, C, january(12, 13), branch_id=1),
    make_sale(5, A, january(7, 9), tax=5, branch_id=1, product_id=1, paymenttype_id=1),
    make_sale(6, D, datetime(2019, 3, 31), product_id=2),
    make_sale(7, E, january(2, 12), product_id=4, customer_id=2),
    make_sale(8, F, datetime(2019, 2, 1), branch_id=7),
    *(make_sale(n, "VOID", january(2 + n % 2, 12), quantity=0) for n in range(10, 20)),
]
TILL_ROWS = [
    make_till_row(
        invoice=A, sale_date="1/1/2019", sale_time="09:00", received_at=january(2, 9)
    )
    | {"quantity": 3, "tax": Decimal(0), "total": "30.01", "cogs": "24"},
    make_till_row(
        invoice=B,
        sale_date="1/1/2019",
        sale_time="10:00",
        received_at=january(2, 10, 0, 1),
    )
    | {"city": "Brill", "tax": Decimal("1.01"), "total": "21.0201", "cogs": "1.23456"},
    make_till_row(city="Brill", total="n/a", cogs="26.5"),
    make_till_row(
        invoice="x" * 251, city=None, rating=None, received_at=january(5, 13, 7, 59)
    ),
    make_till_row(
        gender=" ", sale_time="9:08", productline="y" * 250, paymenttype="CASH "
    ),
    make_till_row(tax=None, unitprice=Decimal(10**17), quantity=10),
]
VALID_LINE = '"a,b"' + "," * 16
FILES = {
    1: [f"﻿{schema.TILL_HEADER}", VALID_LINE, "  ", "short"],
    2: ["other header", VALID_LINE, "," * 17],
    3: [schema.TILL_HEADER],
}
TABLES = {
    schema.CITY: [(0, "Aston")],
    schema.GENDER: [(0, "woman")],
    schema.CUSTOMERTYPE: [(0, "member")],
    schema.PRODUCTLINE: [(0, "Tea"), (1, "Jam")],
    schema.PAYMENTTYPE: [(0, "cash"), (1, "card")],
    schema.BRANCH: [(0, 0, "North"), (1, 9, "South"), (2, 0, "Idle")],
    schema.PRODUCT: [
        (n, int(n == 1), Decimal(price)) for n, price in enumerate((10, 10, 5, 5, 0))
    ],
    schema.CUSTOMER: [
        (0, 0, 0, Decimal(8)),
        (1, 9, 0, Decimal(4)),
        (2, 0, 0, Decimal(11)),
    ],
    schema.ORDER: ORDERS,
    schema.TILL_ROWS: TILL_ROWS,
    schema.TILL_LINES: [
        (file_id, *line)
        for file_id, lines in FILES.items()
        for line in enumerate(lines, 1)
    ],
}


class ExpectedResult(NamedTuple):
    """Expected columns and rows. If ``rows`` is a subset, ``count`` is the total row count."""

    columns: str
    rows: list[tuple]
    count: int | None = None


@pytest.fixture(scope="module")
def tiny_chain(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("tiny"), TABLES)


def rounded(rows: list[tuple]) -> set[tuple]:
    return {
        tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows
    }


def test_groups_spellings_transitively_and_breaks_ties_by_lowest_code_point(
    spark, tmp_path
):
    names = ["North", "North", " NORTH ", "Nort", "Nor", "east", "East", "West", None]
    tables = {schema.TILL_ROWS: [make_till_row(branch=name) for name in names]}
    result_df = QUERIES["group_branch_spellings"](
        spark, write_data_folder(tmp_path, tables)
    )
    assert result_df.schema.simpleString() == (
        "struct<branch:string,row_count:bigint,canonical:string,group_size:bigint>"
    )
    assert collect_sorted_rows(result_df) == [
        (" NORTH ", 1, "North", 4),
        ("East", 1, "East", 2),
        ("Nor", 1, "North", 4),
        ("Nort", 1, "North", 4),
        ("North", 2, "North", 4),
        ("West", 1, "West", 1),
        ("east", 1, "East", 2),
    ]
