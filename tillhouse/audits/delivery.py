"""Data quality audits of till deliveries, run before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    AMOUNT_LIMIT,
    GROSS,
    NET,
    PRICE_LIMIT,
    STANDARD_TAX,
)
from tillhouse.functions.text import count_csv_fields, is_blank
from tillhouse.functions.times import DAY_SECONDS, date_key, utc_day
from tillhouse.operators.frames import stack_rows, union_all
from tillhouse.operators.joins import join_alike
from tillhouse.operators.ranking import nearest_rank_percentile, with_running_totals
from tillhouse.plans.deliveries import SALE_KEY
from tillhouse.plans.intake import filter_dated_rows
from tillhouse.schema import (
    AMOUNT,
    RETAINED_COLUMNS,
    TEXT,
    MAX_TEXT_LENGTH,
    TILL_HEADER,
    TILL_TYPES,
)
from tillhouse.sources.scratch import materialize

# The till columns that are stored as text.
LENGTH_LIMITED_COLUMNS = (
    "invoice",
    "branch",
    "city",
    "customertype",
    "gender",
    "productline",
    "paymenttype",
)

# Absolute tolerance for till-reported amounts, and the required format of a total.
TOLERANCE = "0.01"
_TOTAL_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,4})?\z"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count each till column's nulls and blanks, and the rows quarantined solely because of it."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in RETAINED_COLUMNS)
    count_exprs = [
        (
            f"'{name}'",
            name in RETAINED_COLUMNS,
            "count(*)",
            f"count_if({name} IS NULL)",
            f"count_if(trim({name}) = '')" if sql_type == TEXT else "0L",
            (
                f"count_if({name} IS NULL AND gaps = 1)"
                if name in RETAINED_COLUMNS
                else "0L"
            ),
        )
        for name, sql_type in TILL_TYPES.items()
    ]
    columns = [
        "column_name",
        "required",
        "row_count",
        "null_count",
        "blank_count",
        "sole_cause",
    ]
    return stack_rows(
        df.withColumn("gaps", F.expr(null_count_sql)), columns, count_exprs
    )


def count_oversized_values(df: DataFrame) -> DataFrame:
    """Count values that exceed the warehouse's limits, per text column and computed amount."""
    checks = [
        (
            f"'{name}'",
            f"count({name})",
            f"count_if(length({name}) > {MAX_TEXT_LENGTH})",
            f"max(length({name}))",
        )
        for name in LENGTH_LIMITED_COLUMNS
    ]
    amount_limits = (("salesprice", NET, PRICE_LIMIT), ("total", GROSS, AMOUNT_LIMIT))
    checks += [
        (
            f"'{name}'",
            f"count({amount})",
            f"count_if(abs({amount}) >= {limit})",
            "int(NULL)",
        )
        for name, amount, limit in amount_limits
    ]
    return stack_rows(df, ["check_name", "checked", "violations", "longest"], checks)


def count_total_mismatches(df: DataFrame) -> DataFrame:
    """Count till-reported totals and taxes that differ from the recomputed values, per branch."""
    stated_total_sql = (
        f"IF(total RLIKE r'{_TOTAL_PATTERN}', try_cast(total AS {AMOUNT}), NULL)"
    )
    return (
        df.dropna(subset=["unitprice", "quantity", "tax"])
        .withColumn("stated", F.expr(stated_total_sql))
        .groupBy("branch")
        .agg(
            F.count("*").alias("checked"),
            F.expr("count_if(stated IS NULL) AS unreadable"),
            F.expr(f"count_if(abs(stated - {GROSS}) > {TOLERANCE}) AS wrong_totals"),
            F.expr(f"count_if(abs(tax - {STANDARD_TAX}) > {TOLERANCE}) AS wrong_taxes"),
        )
    )


def is_valid_header() -> Column:
    """Return whether an archived line is the first in its file and matches the expected header."""
    return (F.col("line_no") == 1) & F.col("line").isin(
        TILL_HEADER, _BYTE_ORDER_MARK + TILL_HEADER
    )


def profile_till_files(lines_df: DataFrame) -> DataFrame:
    """Validate each archived file's header and count its blank, malformed and resent lines.

    The resent count is the file's data lines minus those first seen in that file. This avoids a
    self-join on the lines, and only their SHA-256 digests are shuffled.
    """
    is_header = F.col("line_no") == 1
    is_data = ~is_header & ~is_blank("line")
    field_count_diff = F.when(is_data, count_csv_fields("line") - len(TILL_TYPES))
    file_stats_df = (
        lines_df.withColumn("surplus_cells", field_count_diff)
        .groupBy("file_id")
        .agg(
            F.bool_or(is_valid_header()).alias("header_ok"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(~is_header & ~is_data).alias("blank_lines"),
            F.expr("count_if(surplus_cells < 0) AS short_lines"),
            F.expr("count_if(surplus_cells > 0) AS long_lines"),
        )
    )
    first_seen_counts_df = (
        lines_df.filter(is_data)
        .groupBy(F.unhex(F.sha2("line", 256)).alias("digest"), "file_id")
        .agg(F.count("*").alias("copies"))
        .groupBy("digest")
        .agg(
            F.min("file_id").alias("file_id"),
            F.min_by("copies", "file_id").alias("copies"),
        )
        .groupBy("file_id")
        .agg(F.sum("copies").alias("own_lines"))
    )
    return (
        file_stats_df.join(first_seen_counts_df, "file_id", "left")
        .withColumn("resent_lines", F.expr("data_lines - coalesce(own_lines, 0)"))
        .drop("own_lines")
    )


def reconcile_sales(delivery_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Count delivered-only, stored-only, matching and mismatched sales per day.

    A sale matches if both sides have the same set of (quantity, tax) versions. One shuffle
    resolves nearly all sales; only the unresolved ones are compared version by version.
    """
    version_columns = [*SALE_KEY, "quantity", "tax"]
    valid_df = filter_dated_rows(delivery_df.filter("invoice IS NOT NULL"))
    combined_df = union_all(
        [
            valid_df.selectExpr(
                *version_columns, "true AS delivered", "false AS stored"
            ),
            orders_df.selectExpr(
                *version_columns, "false AS delivered", "true AS stored"
            ),
        ]
    )
    group_columns = [
        date_key(utc_day()).alias("date_key"),
        "delivered",
        "stored",
        "same",
    ]
    unresolved_key_exprs = [
        F.expr(f"IF(same IS NULL, {name}, NULL) AS {name}") for name in SALE_KEY
    ]
    counts_df = materialize(
        _compare_bounds(combined_df)
        .groupBy(*group_columns, *unresolved_key_exprs)
        .count()
    )

    unresolved_keys_df = counts_df.filter("same IS NULL").select(*SALE_KEY)
    compared_df = _compare_versions(
        join_alike(combined_df, unresolved_keys_df, SALE_KEY, "left_semi")
    )
    return (
        union_all(
            [
                counts_df.filter("same IS NOT NULL"),
                compared_df.groupBy(*group_columns).count(),
            ]
        )
        .groupBy("date_key")
        .agg(
            F.expr("sum(IF(NOT stored, count, 0)) AS delivered_only"),
            F.expr("sum(IF(NOT delivered, count, 0)) AS stored_only"),
            F.expr("sum(IF(same, count, 0)) AS agreeing"),
            F.expr("sum(IF(delivered AND stored AND NOT same, count, 0)) AS differing"),
        )
    )


def _compare_bounds(combined_df: DataFrame) -> DataFrame:
    """Compare sales like ``_compare_versions``, using only each side's min and max version.

    ``same`` is null if the bounds match, min differs from max, and there are more than four rows,
    since the extra rows could hold different versions between the bounds.
    """
    version = F.expr(
        "concat(ifnull(string(quantity), ''), '/', ifnull(string(tax), ''))"
    )
    bound_exprs = (
        F.expr(f"{bound}(version) FILTER (WHERE {condition}) AS {side}_{bound}")
        for side, condition in (("delivered", "delivered"), ("stored", "NOT delivered"))
        for bound in ("min", "max")
    )
    return (
        combined_df.withColumn("version", version)
        .groupBy(*SALE_KEY)
        .agg(*bound_exprs, F.count("*").alias("row_count"))
        .selectExpr(
            *SALE_KEY,
            "delivered_min IS NOT NULL AS delivered",
            "stored_min IS NOT NULL AS stored",
            """CASE
                WHEN NOT (delivered_min <=> stored_min AND delivered_max <=> stored_max) THEN false
                WHEN stored_min = stored_max OR row_count = 4 THEN true
            END AS same""",
        )
    )


def _compare_versions(combined_df: DataFrame) -> DataFrame:
    """Flag whether each sale is ``delivered``, is ``stored`` and has the ``same`` versions in both."""
    presence_flags = [F.bool_or(side).alias(side) for side in ("delivered", "stored")]
    return (
        combined_df.groupBy(*SALE_KEY, "quantity", "tax")
        .agg(*presence_flags)
        .groupBy(*SALE_KEY)
        .agg(*presence_flags, F.expr("bool_and(delivered AND stored) AS same"))
    )


def compute_arrival_latency(df: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum arrival latency per branch, in seconds.

    Rows received before their sale time count as early and are excluded from the percentiles.
    """
    latency_sql = "unix_micros(received_at) - unix_micros(dt)"
    histogram_df = (
        filter_dated_rows(df.filter("branch IS NOT NULL"))
        .groupBy(
            "branch",
            F.expr(
                f"IF({latency_sql} < 0, NULL, ({latency_sql}) DIV 1000000) AS delay"
            ),
        )
        .agg(F.count("*").alias("arrivals"))
        .withColumn("delays", F.expr("IF(delay IS NULL, 0, arrivals)"))
    )
    return (
        with_running_totals(histogram_df, ["branch"], ["delay"], ["delays"])
        .groupBy("branch")
        .agg(
            F.sum("arrivals").alias("row_count"),
            F.expr("sum(arrivals - delays) AS early_rows"),
            F.expr(f"sum(IF(delay > {DAY_SECONDS}, arrivals, 0)) AS late_rows"),
            nearest_rank_percentile("delay", "delays", 50).alias("median_delay"),
            nearest_rank_percentile("delay", "delays", 95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
