"""Order statistics within groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_alike
from tillhouse.sources.scratch import get_writer_task_id, materialize


def first_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a one-based row number in ``place``.

    Spark applies the group limit in each task before the shuffle, so a skewed group contributes at
    most ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {count}")


def with_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the group's inclusive running sum ``running_x`` and total ``all_x`` for each measure x.

    ``order_by`` must be unique within a group. A window per group would send a skewed group to a
    single task, so the rows are range-partitioned instead. Each partition is summed independently
    and offset by the totals of the preceding partitions.
    """
    partitioned_df = materialize(rows.repartitionByRange(*groups, *order_by))
    ranged_df = partitioned_df.withColumn("_range", get_writer_task_id())
    range_keys = [*groups, "_range"]

    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        ranged_df.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(F.sum(name).over(group_window).alias(f"all_{name}") for name in measures),
        )
    )

    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_window)
        + F.zeroifnull(f"_before_{name}")
        for name in measures
    }
    return (
        join_alike(ranged_df, offsets_df, range_keys)
        .withColumns(running_totals)
        .drop("_range", *(f"_before_{name}" for name in measures))
    )


def nearest_rank_percentile(value_col: str, weight_col: str, percent: int) -> Column:
    """Return an aggregate expression for the value at rank ``ceil(percent * n / 100)``.

    Requires the columns that ``with_running_totals`` adds for ``weight_col``.
    """
    return F.expr(
        f"min({value_col}) FILTER (WHERE 100 * running_{weight_col} >= {percent} * all_{weight_col})"
    )
