"""Dimension lookups, amount calculations and validation rules for building facts from orders."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import AMOUNT_LIMIT, GROSS, NET
from tillhouse.functions.times import date_key, start_of_day, utc_day
from tillhouse.operators.joins import join_alike
from tillhouse.operators.rules import Rules, filter_valid_rows
from tillhouse.plans.dimensions import CUSTOMERS, DIMENSIONS, PRODUCTS, Dimension
from tillhouse.plans.intake import filter_loadable_rows
from tillhouse.schema import AMOUNT, ORDER, PRICE
from tillhouse.sources.store import Source

# Invoice numbers have the format ddd-dd-dddd.
INVOICE_PATTERN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"

Members = Mapping[Dimension, DataFrame]
"""Dimension members that orders can reference, each with its source id and dimension key."""


def order_rules(run_date: date) -> Rules:
    """Return the rules that a row from ``resolve_orders`` must pass to be loaded as a fact.

    Any timestamp after the start of ``run_date`` is future-dated. Price-dependent checks are
    skipped when the price is null, since the product rule already rejects those orders.
    """
    conditions = {
        "quantity": "quantity > 0",
        "tax": f"tax >= 0 AND (unitprice IS NULL OR tax <= {NET})",
        "invoice": f"invoice RLIKE r'{INVOICE_PATTERN}'",
        "overflow": f"unitprice IS NULL OR abs({GROSS}) < {AMOUNT_LIMIT}",
        "branch": "branch_key IS NOT NULL",
        "customer": "customer_key IS NOT NULL",
        "product": "product_key IS NOT NULL",
        "paymenttype": "paymenttype_key IS NOT NULL",
    }
    not_future_dated = F.col("dt") <= start_of_day(run_date)
    return {"future_date": not_future_dated} | {
        name: F.expr(sql) for name, sql in conditions.items()
    }


def read_dimension_members(star: Source) -> Members:
    """Read dimension members from the star schema, using surrogate ids as dimension keys."""
    return {
        dim: star.read(dim.table).withColumnRenamed("id", dim.key) for dim in DIMENSIONS
    }


def derive_dimension_members(store: Source) -> Members:
    """Derive dimension members without a star schema, using source ids as dimension keys."""
    return {
        dim: dim.accepted(store.read(dim.source)).selectExpr(
            "*", f"{dim.source.id} AS {dim.key}"
        )
        for dim in DIMENSIONS
    }


def resolve_orders(orders_df: DataFrame, members: Members) -> DataFrame:
    """Enrich every order with its dimension attributes, date and amounts.

    A dimension key is null if the lookup finds no match. An amount is null if the price is unknown
    or the value overflows its type.
    """
    for dimension, dimension_df in members.items():
        join_key = dimension.source.id
        if dimension is PRODUCTS:
            # The product dimension may be too large to broadcast, and best sellers skew the join.
            orders_df = join_alike(orders_df, dimension_df, [join_key], "left")
        else:
            orders_df = orders_df.join(dimension_df, join_key, "left")
    return orders_df.withColumn("date", utc_day()).select(
        "*",
        date_key("date").alias("date_key"),
        F.expr(f"try_cast({NET} AS {PRICE}) AS salesprice"),
        F.expr(f"try_cast({GROSS} AS {AMOUNT}) AS total"),
    )


def resolve_stored_orders(store: Source) -> DataFrame:
    """Apply ``resolve_orders`` to all orders in a normalised store."""
    return resolve_orders(store.read(ORDER), derive_dimension_members(store))


def valid_sales(store: Source, run_date: date) -> DataFrame:
    """Read the orders in a normalised store that qualify as facts on ``run_date``."""
    return filter_valid_rows(resolve_stored_orders(store), order_rules(run_date))


def filter_valid_till_rows(raw_df: DataFrame, run_date: date) -> DataFrame:
    """Return the till rows that would pass both the normalised and star loads, adding ``dt``."""
    foreign_key_rules = {dimension.name for dimension in DIMENSIONS}
    rules = {
        name: rule
        for name, rule in order_rules(run_date).items()
        if name not in foreign_key_rules
    }
    return filter_valid_rows(
        filter_loadable_rows(raw_df), rules | PRODUCTS.rules() | CUSTOMERS.rules()
    )
