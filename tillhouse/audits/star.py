"""Audits of the load from the normalized store to the star schema."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.audits.constraints import build_constraint_report
from tillhouse.errors import ReconciliationError
from tillhouse.functions.money import ratio
from tillhouse.functions.times import is_in_period, month_key, utc_day
from tillhouse.operators.frames import literal_rows, stack_rows, union_all
from tillhouse.operators.rules import (
    passes_all_rules,
    filter_valid_rows,
    failure_reasons,
)
from tillhouse.periods import Period
from tillhouse.plans import intake
from tillhouse.plans.dimensions import CUSTOMERS, DIMENSIONS, PRODUCTS
from tillhouse.plans.facts import order_rules, resolve_stored_orders
from tillhouse.schema import (
    COUNT,
    DIM_CALENDAR,
    FACT_ORDER,
    ORDER,
    REJECTED_ORDER,
    TEXT,
    TILL_ROWS,
    Table,
)
from tillhouse.sources.store import Source

VALUE_RULES = ("future_date", "quantity", "tax", "invoice")

_RECONCILIATION_TABLE = Table(
    "audit.conservation",
    {
        "source": TEXT,
        "outcome": TEXT,
        "row_count": COUNT,
        "source_rows": COUNT,
        "units": COUNT,
    },
)


def count_reject_reasons(store: Source, run_date: date) -> DataFrame:
    """Count orders per branch and reject reason, with sole-reason counts and share of branch orders."""
    reason_counts_df = (
        resolve_stored_orders(store)
        .groupBy("branch_id", failure_reasons(order_rules(run_date)).alias("reasons"))
        .agg(F.count("*").alias("orders"))
        .selectExpr("*", "sum(orders) OVER (PARTITION BY branch_id) AS branch_orders")
    )
    return (
        reason_counts_df.filter("reasons != ''")
        .withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy("branch_id", "reason")
        .agg(
            F.sum("orders").alias("order_count"),
            F.expr("sum(IF(reasons = reason, orders, 0)) AS sole_count"),
            ratio(F.sum("orders"), F.max("branch_orders")).alias("share"),
        )
    )


def count_unresolved_keys(
    store: Source, run_date: date, calendar_period: Period
) -> DataFrame:
    """Count orders that pass the value rules but have no dimension row, per fact foreign key."""
    rules = order_rules(run_date)
    candidates_df = filter_valid_rows(
        resolve_stored_orders(store), {name: rules[name] for name in VALUE_RULES}
    )
    missing_id_exprs = [("'date_key'", "IF(in_calendar, NULL, bigint(date_key))")]
    missing_id_exprs += [
        (f"'{dim.key}'", f"IF({dim.key} IS NULL, {dim.source.id}, NULL)")
        for dim in DIMENSIONS
    ]
    counts_df = (
        stack_rows(
            candidates_df.withColumn("in_calendar", is_in_period(calendar_period)),
            ["key_name", "id"],
            missing_id_exprs,
        )
        .groupBy("key_name", "id")
        .agg(F.count("*").alias("orders"))
    )
    zero_counts = [(name, 0) for name in ("date_key", *(dim.key for dim in DIMENSIONS))]
    return (
        union_all(
            [
                counts_df,
                literal_rows(
                    store.spark, {"key_name": TEXT, "orders": COUNT}, zero_counts
                ),
            ]
        )
        .groupBy("key_name")
        .agg(
            F.sum("orders").alias("candidates"),
            F.expr("sum(IF(id IS NULL, 0, orders)) AS violations"),
            F.count("id").alias("missing_values"),
        )
    )


def count_constraint_violations(star: Source) -> DataFrame:
    """Run ``build_constraint_report`` on a persisted star schema, requiring unique source keys too."""
    keys_by_table = {dim.table: [dim.table.key, dim.source.key] for dim in DIMENSIONS}
    keys_by_table |= {table: [table.key] for table in (DIM_CALENDAR, FACT_ORDER)}
    return build_constraint_report(star, keys_by_table)


def reconcile_star_with_store(store: Source, star: Source) -> DataFrame:
    """Reconcile persisted facts and rejects with the store by order, and summarize per month.

    An order is ``missing`` if the star schema lacks it, ``surplus`` if it occurs there more often
    than in the store, and ``stale`` if its invoice, timestamp, quantity or tax differs. Only a
    hash of those columns is shuffled.
    """
    sources_by_table = {ORDER: store, FACT_ORDER: star, REJECTED_ORDER: star}
    tables_by_metric = {"orders": ORDER, "facts": FACT_ORDER, "rejects": REJECTED_ORDER}
    order_hashes_df = union_all(
        source.read(table).select(
            "order_id",
            month_key(utc_day()).alias("month"),
            F.xxhash64("invoice", "dt", "quantity", "tax").alias("digest"),
            *(
                F.lit(table is metric_table).alias(metric)
                for metric, metric_table in tables_by_metric.items()
            ),
        )
        for table, source in sources_by_table.items()
        if source.exists(table)
    )
    return (
        order_hashes_df.groupBy("order_id")
        .agg(
            F.min("month").alias("month"),
            F.expr("min(digest) != max(digest) AS differs"),
            *(F.count_if(metric).alias(metric) for metric in tables_by_metric),
        )
        .groupBy("month")
        .agg(
            *(F.sum(metric).alias(metric) for metric in tables_by_metric),
            F.expr("count_if(facts + rejects < orders) AS missing"),
            F.expr("count_if(facts + rejects > orders) AS surplus"),
            F.count_if("differs").alias("stale"),
        )
    )


def reconcile_control_totals(
    delivery_df: DataFrame, store: Source, run_date: date
) -> DataFrame:
    """Return row and unit totals per source and outcome, checked by ``validate_row_counts``.

    Outcomes are counted after the jobs' own parsing and joins, while inputs are counted directly
    from their files, so rows dropped or duplicated in between are detected.
    """
    outcomes = (intake.LOADED, "rejected")
    count_dfs = [
        _count_outcomes(
            TILL_ROWS,
            delivery_df,
            intake.with_outcome(delivery_df),
            (intake.INCOMPLETE, intake.UNDATED, intake.LOADED),
        ),
        _count_outcomes(
            ORDER,
            store.read(ORDER),
            _with_outcome(
                resolve_stored_orders(store), passes_all_rules(order_rules(run_date))
            ),
            outcomes,
        ),
    ]
    for dim in (CUSTOMERS, PRODUCTS):
        source_df = store.read(dim.source)
        classified_df = _with_outcome(source_df, passes_all_rules(dim.rules()))
        count_dfs.append(
            _count_outcomes(dim.source, source_df, classified_df, outcomes)
        )
    return validate_row_counts(union_all(count_dfs))


def validate_row_counts(counts_df: DataFrame) -> DataFrame:
    """Raise ``ReconciliationError`` unless each source's outcome counts sum to ``source_rows``."""
    rows = _RECONCILIATION_TABLE.conform(counts_df).collect()
    for source, expected in {row.source: row.source_rows for row in rows}.items():
        actual = sum(row.row_count for row in rows if row.source == source)
        if actual != expected:
            raise ReconciliationError(
                f"{source} has {expected} rows, but its outputs have {actual}"
            )
    return literal_rows(counts_df.sparkSession, _RECONCILIATION_TABLE.types, rows)


def _with_outcome(df: DataFrame, is_valid: Column) -> DataFrame:
    return df.withColumn(
        "outcome", F.when(is_valid, intake.LOADED).otherwise("rejected")
    )


def _count_outcomes(
    table: Table,
    source_df: DataFrame,
    classified_df: DataFrame,
    outcomes: tuple[str, ...],
) -> DataFrame:
    """Return row and unit totals per outcome, with zeros for outcomes that do not occur."""
    has_units = "quantity" in table.types
    units = F.sum("quantity") if has_units else F.lit(None).cast(COUNT)
    counts_df = classified_df.groupBy("outcome").agg(
        F.count("*").alias("row_count"), units.alias("units")
    )
    source_count_exprs = [
        (f"'{table.flat_name}'", f"'{outcome}'", "count(*)") for outcome in outcomes
    ]
    return (
        stack_rows(source_df, ["source", "outcome", "source_rows"], source_count_exprs)
        .join(counts_df, "outcome", "left")
        .fillna(0, ["row_count", "units"] if has_units else ["row_count"])
    )
