"""Repair quarantined rows by deriving missing values and standardising date and time formats."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import STANDARD_TAX
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_alike, subtract_rows
from tillhouse.operators.parallel import map_parallel
from tillhouse.plans.deliveries import SALE_KEY, append_new_sales, read_candidate_orders
from tillhouse.plans.intake import (
    filter_complete_rows,
    incomplete_rows,
    filter_loadable_rows,
    with_sale_time,
)
from tillhouse.plans.normalize import LoadReport, is_load_finished
from tillhouse.plans.views import (
    ORDER_DETAIL_COLUMNS,
    denormalize_orders,
    read_with_lookup_names,
)
from tillhouse.schema import (
    AMOUNT,
    BRANCH,
    INCOMPLETE_ROWS,
    RETAINED_COLUMNS,
    RETAINED_TYPES,
    QUARANTINE_TABLES,
    RELEASED_ROWS,
    TEXT,
    Table,
)
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Source, Store

# Regex replacements that convert alternative till formats to M/d/yyyy and HH:mm.
_DATE_REWRITES = {
    r"(\d{4})-(\d\d)-(\d\d)": "$2/$3/$1",
    r"(\d\d?)\.(\d\d?)\.(\d{4})": "$2/$1/$3",
    r"(\d\d?/\d\d?)/(\d\d)": "$1/20$2",
}
_TIME_REWRITES = {
    r"(\d\d?)[:.](\d\d)(:[0-5]\d)?": "$1:$2",
    r"(\d:\d\d)": "0$1",
}

# Maps each repairable column to the column that preserves its original value.
_ORIGINAL_COLUMNS = {
    name: f"original_{name}" for name in ("city", "tax", "sale_date", "sale_time")
}

# Possible outcomes for a repaired row.
LOADED = "loaded"
ALREADY_STORED = "already stored"
DIFFERS = "differs from stored"

_REPAIRS = Table(
    "quarantine.repairs",
    RETAINED_TYPES
    | {"outcome": TEXT}
    | {original: RETAINED_TYPES[name] for name, original in _ORIGINAL_COLUMNS.items()},
)


def fill_missing_values(df: DataFrame, store: Source) -> DataFrame:
    """Fill in a missing city from the stored branch and a missing tax from the standard rate.

    ``repaired`` lists the filled columns. The city stays null if the branch maps to several cities.
    """
    branch_cities = (
        read_with_lookup_names(store, BRANCH)
        .groupBy("branch")
        .agg(F.expr("IF(min(city) = max(city), min(city), NULL) AS known_city"))
    )
    fill_columns = ("city", "tax")
    label_exprs = (
        f"IF({name} IS NULL AND known_{name} IS NOT NULL, '{name}', NULL)"
        for name in fill_columns
    )
    return (
        df.join(branch_cities, "branch", "left")
        .withColumn("known_tax", F.expr(f"try_cast({STANDARD_TAX} AS {AMOUNT})"))
        .withColumn("repaired", F.expr(f"concat_ws(',', {', '.join(label_exprs)})"))
        .withColumns({name: F.coalesce(name, f"known_{name}") for name in fill_columns})
        .select(*df.columns, "repaired")
    )


def standardize_times(df: DataFrame) -> DataFrame:
    """Convert unambiguous dates and times, such as 2019-01-05 or 9:08, to the standard format.

    Seconds are dropped. Out-of-range values, such as 2/30/2019 or 24:00, stay invalid.
    """
    return df.withColumns(
        {
            "sale_date": _apply_rewrites("sale_date", _DATE_REWRITES),
            "sale_time": _apply_rewrites("sale_time", _TIME_REWRITES),
        }
    )


def repair_quarantine(
    incomplete_df: DataFrame, store: Source, quarantine: Store
) -> DataFrame:
    """Return rows completed by ``fill_missing_values``; overwrite the quarantine with the rest."""
    filled_df = materialize(
        fill_missing_values(incomplete_df.select(*RETAINED_COLUMNS), store)
    )
    quarantine.replace(INCOMPLETE_ROWS, incomplete_rows(filled_df))
    return filter_complete_rows(filled_df)


def reload_quarantine(store: Store, quarantine: Store, load: str) -> LoadReport:
    """Load the repairable rows from both quarantine tables, and leave the rest unchanged.

    Every released row is recorded in ``RELEASED_ROWS`` with its outcome. A row is not loaded if its
    invoice and time are already stored; its outcome then indicates whether the other values match.

    Repairs are persisted first because loading them adds branches, which could change the repairs
    on a retry. Rows are removed from quarantine last, so an interruption never loses data.
    """
    df = union_all(
        quarantine.read(table).select(*RETAINED_COLUMNS) for table in QUARANTINE_TABLES
    )
    df = df.withColumns(
        {original: F.col(name) for name, original in _ORIGINAL_COLUMNS.items()}
    )
    repaired_df = filter_loadable_rows(
        standardize_times(fill_missing_values(df, store))
    )
    quarantine.replace(_REPAIRS, repaired_df.withColumn("outcome", F.lit(None)), load)

    report = LoadReport(load)
    if not is_load_finished(store, load):
        quarantine.replace(_REPAIRS, _with_outcomes(quarantine.read(_REPAIRS), store))
        staged_df = quarantine.read(_REPAIRS)
        mismatch_count = staged_df.filter(F.col("outcome") == DIFFERS).count()
        report = append_new_sales(staged_df, store, quarantine, load)
        report = replace(report, differing_sales=mismatch_count)

    original_exprs = (
        f"{_ORIGINAL_COLUMNS.get(name, name)} AS {name}" for name in RETAINED_COLUMNS
    )
    released_df = quarantine.read(_REPAIRS).selectExpr(*original_exprs, "outcome")
    quarantine.append(RELEASED_ROWS, released_df, load)

    def remove_released_rows(table: Table) -> None:
        remaining_df = subtract_rows(
            quarantine.read(table), released_df.drop("outcome")
        )
        quarantine.replace(table, remaining_df, load)

    with scratch_scope(store.spark):
        map_parallel(
            store.spark,
            remove_released_rows,
            filter(quarantine.exists, QUARANTINE_TABLES),
        )
    return report


def _with_outcomes(repaired_df: DataFrame, store: Source) -> DataFrame:
    sales = with_sale_time(repaired_df)
    candidates = read_candidate_orders(store, sales)
    stored = denormalize_orders(
        store, candidates.join(sales.select(*SALE_KEY).distinct(), SALE_KEY)
    )
    for flag, join_keys in (("is_known", SALE_KEY), ("is_same", ORDER_DETAIL_COLUMNS)):
        flagged_keys = (
            stored.select(*join_keys).distinct().withColumn(flag, F.lit(True))
        )
        sales = join_alike(sales, flagged_keys, join_keys, "left")
    outcome = F.when(F.col("is_same"), ALREADY_STORED).when(F.col("is_known"), DIFFERS)
    return sales.withColumn("outcome", outcome.otherwise(LOADED))


def _apply_rewrites(column: str, rewrites: Mapping[str, str]) -> Column:
    text = F.trim(column)
    for pattern, replacement in rewrites.items():
        text = F.regexp_replace(text, rf"\A{pattern}\z", replacement)
    return text
