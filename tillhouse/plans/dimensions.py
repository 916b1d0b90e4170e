"""The branch, customer, product and payment type dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.parallel import map_parallel, run_parallel
from tillhouse.operators.rules import Rules, filter_invalid_rows, filter_valid_rows
from tillhouse.plans.views import read_with_lookup_names
from tillhouse.schema import Table
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import Source, Store

LOWEST_RATING, HIGHEST_RATING = 1, 10


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension's source, target and reject tables, and its validation rules."""

    name: str
    source: Table
    table: Table
    rejects: Table | None = None
    conditions: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The fact table column that references this dimension's surrogate key."""
        return f"{self.name}_key"

    def rules(self) -> Rules:
        return {
            reason: F.expr(condition) for reason, condition in self.conditions.items()
        }

    def accepted(self, df: DataFrame) -> DataFrame:
        return filter_valid_rows(df, self.rules()) if self.conditions else df


PRODUCTS = Dimension(
    "product",
    schema.PRODUCT,
    schema.DIM_PRODUCT,
    schema.REJECTED_PRODUCT,
    {"unitprice": "unitprice > 0"},
)
BRANCHES = Dimension("branch", schema.BRANCH, schema.DIM_BRANCH)
CUSTOMERS = Dimension(
    "customer",
    schema.CUSTOMER,
    schema.DIM_CUSTOMER,
    schema.REJECTED_CUSTOMER,
    {"rating": f"rating >= {LOWEST_RATING} AND rating <= {HIGHEST_RATING}"},
)
PAYMENT_TYPES = Dimension("paymenttype", schema.PAYMENTTYPE, schema.DIM_PAYMENTTYPE)

# Listed in the join order used to resolve orders.
DIMENSIONS = (PRODUCTS, BRANCHES, CUSTOMERS, PAYMENT_TYPES)


def load_dimensions(source: Source, star: Store) -> None:
    """Incrementally load all four dimensions and their reject tables."""
    map_parallel(
        star.spark,
        lambda dimension: load_dimension(source, star, dimension),
        DIMENSIONS,
    )


def load_dimension(source: Source, star: Store, dimension: Dimension) -> None:
    """Append new source rows to the dimension if valid, or to its reject table otherwise."""
    source_df = read_with_lookup_names(source, dimension.source)
    actions = [lambda: add_members(star, dimension, dimension.accepted(source_df))]
    if dimension.rejects:
        rejected_df = _filter_new_rows(
            filter_invalid_rows(source_df, dimension.rules()),
            star,
            dimension.rejects,
            dimension,
        )
        actions.append(lambda: star.append(dimension.rejects, rejected_df))
    run_parallel(star.spark, *actions)


def add_members(star: Store, dimension: Dimension, df: DataFrame) -> None:
    """Append new dimension members, assigning surrogate keys above the current maximum."""
    table = dimension.table
    next_id = 0
    if star.exists(table):
        next_id = star.read(table).selectExpr("coalesce(max(id) + 1, 0)").first()[0]
    with scratch_scope(star.spark):
        new_members = number_rows(
            _filter_new_rows(df, star, table, dimension), order_by=[dimension.source.id]
        )
        if new_members.count or not star.exists(table):
            star.append(table, new_members.with_ids("id", next_id))


def _filter_new_rows(
    df: DataFrame, star: Store, table: Table, dimension: Dimension
) -> DataFrame:
    if not star.exists(table):
        return df
    join_key = dimension.source.id
    return df.join(star.read(table).select(join_key), join_key, "left_anti")
