"""Warehouse table definitions: till exports, quarantine, normalised store and star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

ID = "bigint"
COUNT = "bigint"
TEXT = "string"
PRICE = "decimal(20,2)"
AMOUNT = "decimal(20,4)"
AMOUNT_SUM = "decimal(38,4)"
RATING = "decimal(3,1)"

# Maximum length of a name or invoice ID, in characters.
MAX_TEXT_LENGTH = 250


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table definition: qualified name (``layer.table``), column SQL types and keys.

    ``references`` maps each foreign key column to its parent table. ``natural_key`` lists the
    source till columns that identify a row. ``partition_by`` and ``sort_by`` control the file
    layout for partition pruning and data skipping.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    references: Mapping[str, Table] = field(default_factory=dict)
    natural_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def value_columns(self) -> list[str]:
        """The columns that are not part of the primary key."""
        return [name for name in self.types if name not in self.key]

    @property
    def id(self) -> str:
        """The primary key column name. Requires a single-column key."""
        (column,) = self.key
        return column

    @property
    def flat_name(self) -> str:
        """The table name with dots replaced by underscores, such as ``nds_order``."""
        return self.name.replace(".", "_")

    @property
    def parents(self) -> tuple[Table, ...]:
        return tuple(self.references.values())

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.types.items()
        )

    def keys_only(self) -> Table:
        """Return a definition of this table with only its primary key columns."""
        return Table(
            self.name, {name: self.types[name] for name in self.key}, key=self.key
        )

    def set_aside_in(self, layer: str) -> Table:
        """Define a reject table in ``layer`` with this table's columns plus ``reasons``."""
        return Table(
            f"{layer}.{self.flat_name}", {**self.types, "reasons": TEXT}, key=self.key
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.types.items()
        )
        return spark.range(0).selectExpr(*nulls).limit(0)


# Till file columns in file order, as (CSV header, warehouse column name, SQL type).
TILL_FILE_COLUMNS = (
    ("Invoice ID", "invoice", TEXT),
    ("Branch", "branch", TEXT),
    ("City", "city", TEXT),
    ("Customer type", "customertype", TEXT),
    ("Gender", "gender", TEXT),
    ("Product line", "productline", TEXT),
    ("Unit price", "unitprice", PRICE),
    ("Quantity", "quantity", "int"),
    ("Tax 5%", "tax", AMOUNT),
    ("Total", "total", TEXT),
    ("Date", "sale_date", TEXT),
    ("Time", "sale_time", TEXT),
    ("Payment", "paymenttype", TEXT),
    ("cogs", "cogs", TEXT),
    ("gross margin percentage", "grossmargin", TEXT),
    ("gross income", "grossincome", TEXT),
    ("Rating", "rating", RATING),
)
TILL_HEADER = ",".join(header for header, _, _ in TILL_FILE_COLUMNS)
TILL_TYPES = {name: sql_type for _, name, sql_type in TILL_FILE_COLUMNS}

# Derived by the till. These are not loaded because the warehouse computes its own amounts.
UNUSED_COLUMNS = ("total", "cogs", "grossmargin", "grossincome")
RETAINED_TYPES = {
    name: sql_type
    for name, sql_type in TILL_TYPES.items()
    if name not in UNUSED_COLUMNS
}
RETAINED_COLUMNS = tuple(RETAINED_TYPES)

TILL_ROWS = Table("till.rows", TILL_TYPES | {"received_at": "timestamp"})
TILL_LINES = Table(
    "till.lines",
    {"file_id": ID, "line_no": "bigint", "line": TEXT},
    key=("file_id", "line_no"),
)

INCOMPLETE_ROWS = Table(
    "quarantine.nulls", RETAINED_TYPES | {"missing": TEXT}, file_format="csv"
)
UNDATED_ROWS = Table("quarantine.bad_dt", RETAINED_TYPES, file_format="csv")
QUARANTINE_TABLES = (INCOMPLETE_ROWS, UNDATED_ROWS)

# Audit trail of rows released from quarantine by repairs, with their original values and outcome.
RELEASED_ROWS = Table("quarantine.released", RETAINED_TYPES | {"outcome": TEXT})


def _define_lookup_table(name: str) -> Table:
    return Table(
        f"nds.{name}",
        {f"{name}_id": ID, name: TEXT},
        key=(f"{name}_id",),
        natural_key=(name,),
    )


CITY = _define_lookup_table("city")
GENDER = _define_lookup_table("gender")
CUSTOMERTYPE = _define_lookup_table("customertype")
PRODUCTLINE = _define_lookup_table("productline")
PAYMENTTYPE = _define_lookup_table("paymenttype")
BRANCH = Table(
    "nds.branch",
    {"branch_id": ID, "city_id": ID, "branch": TEXT},
    key=("branch_id",),
    references={"city_id": CITY},
    natural_key=("branch", "city"),
)
PRODUCT = Table(
    "nds.product",
    {"product_id": ID, "productline_id": ID, "unitprice": PRICE},
    key=("product_id",),
    references={"productline_id": PRODUCTLINE},
    natural_key=("productline", "unitprice"),
)
CUSTOMER = Table(
    "nds.customer",
    {"customer_id": ID, "gender_id": ID, "customertype_id": ID, "rating": RATING},
    key=("customer_id",),
    references={"gender_id": GENDER, "customertype_id": CUSTOMERTYPE},
    natural_key=("customertype", "gender", "rating"),
)
ORDER = Table(
    "nds.order",
    {
        "order_id": ID,
        "branch_id": ID,
        "customer_id": ID,
        "product_id": ID,
        "paymenttype_id": ID,
        "invoice": TEXT,
        "quantity": "int",
        "tax": AMOUNT,
        "dt": "timestamp",
    },
    key=("order_id",),
    references={
        "branch_id": BRANCH,
        "customer_id": CUSTOMER,
        "product_id": PRODUCT,
        "paymenttype_id": PAYMENTTYPE,
    },
    sort_by=("dt",),
)

LOOKUP_TABLES = (CITY, GENDER, CUSTOMERTYPE, PRODUCTLINE, PAYMENTTYPE)

# In dependency order: parent tables first.
NORMALIZED_TABLES = (*LOOKUP_TABLES, BRANCH, PRODUCT, CUSTOMER, ORDER)

# Product is the only parent table that grows with sales volume. Joining it first keeps rows narrow
# in the only join that may need a shuffle.
ORDER_JOIN_SEQUENCE = (PRODUCT, BRANCH, CUSTOMER, PAYMENTTYPE)

DIM_CALENDAR = Table(
    "dds.dim_calendar",
    {
        "id": "int",
        "date": "date",
        "ansi_date": TEXT,
        "day": "int",
        "week_number": "int",
        "month": "int",
        "year": "int",
        "work_day": "int",
        "weekend": "int",
        "holiday": "int",
    },
    key=("id",),
    sort_by=("id",),
)
DIM_BRANCH = Table(
    "dds.dim_branch",
    {"id": ID, "branch_id": ID, "branch": TEXT, "city": TEXT},
    key=("id",),
)
DIM_PAYMENTTYPE = Table(
    "dds.dim_paymenttype",
    {"id": ID, "paymenttype_id": ID, "paymenttype": TEXT},
    key=("id",),
)
REJECTED_CUSTOMER = Table(
    "rejected.customer",
    {"customer_id": ID, "gender": TEXT, "customertype": TEXT, "rating": RATING},
    key=("customer_id",),
)
DIM_CUSTOMER = Table(
    "dds.dim_customer", {"id": ID, **REJECTED_CUSTOMER.types}, key=("id",)
)
REJECTED_PRODUCT = Table(
    "rejected.product",
    {"product_id": ID, "productline": TEXT, "unitprice": PRICE},
    key=("product_id",),
)
DIM_PRODUCT = Table(
    "dds.dim_product", {"id": ID, **REJECTED_PRODUCT.types}, key=("id",)
)

# Facts retain order_id so that incremental loads can identify orders already in the star schema.
FACT_ORDER = Table(
    "dds.fact_order",
    {
        "order_id": ID,
        "date_key": "int",
        "branch_key": ID,
        "customer_key": ID,
        "product_key": ID,
        "paymenttype_key": ID,
        "dt": "timestamp",
        "invoice": TEXT,
        "unitprice": PRICE,
        "quantity": "int",
        "salesprice": PRICE,
        "tax": AMOUNT,
        "total": AMOUNT,
        "month_key": "int",
    },
    key=("order_id",),
    references={
        "date_key": DIM_CALENDAR,
        "branch_key": DIM_BRANCH,
        "customer_key": DIM_CUSTOMER,
        "product_key": DIM_PRODUCT,
        "paymenttype_key": DIM_PAYMENTTYPE,
    },
    partition_by=("month_key",),
)

# Rejected orders have no dimension keys. They retain their source IDs so they can be revalidated.
REJECTED_ORDER = Table(
    "rejected.order",
    {
        **ORDER.types,
        "unitprice": PRICE,
        "salesprice": PRICE,
        "total": AMOUNT,
        "reasons": TEXT,
    },
    key=("order_id",),
)

REJECT_TABLES = (REJECTED_CUSTOMER, REJECTED_PRODUCT, REJECTED_ORDER)

# In dependency order: parent tables first.
STAR_TABLES = (
    DIM_CALENDAR,
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_PAYMENTTYPE,
    FACT_ORDER,
    *REJECT_TABLES,
)
