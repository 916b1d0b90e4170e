"""Consecutive row ids at any scale, without a global window or a shuffle.

Rows are written once. A row's position is its index within its file plus the row counts of all
preceding files. The files are immutable, so ids are stable across reads and task retries, even for
duplicate rows.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import number_array
from tillhouse.sources.scratch import ScratchTable, get_writer_task_id


@dataclass(frozen=True)
class Numbering:
    """Materialized rows with stable positions from 0 to ``count - 1``."""

    table: ScratchTable
    part: str | None
    file_sizes: Mapping[int, int]

    @property
    def count(self) -> int:
        return sum(self.file_sizes.values())

    @cached_property
    def rows(self) -> DataFrame:
        return (
            self.table.read(self.part) if self.file_sizes else self.table.empty_part()
        )

    def with_ids(self, id_col: str, first: int = 0) -> DataFrame:
        """Return the rows with consecutive ids in ``id_col``, starting at ``first``."""
        if not self.file_sizes:
            return self.rows.withColumn(id_col, F.lit(first).cast("bigint"))
        row_counts = (
            self.file_sizes.get(task_id, 0) for task_id in range(max(self.file_sizes))
        )
        file_offsets = number_array(accumulate(row_counts, initial=first), "bigint")
        ids = F.get(file_offsets, get_writer_task_id()) + F.col("_metadata.row_index")
        return self.rows.withColumn(id_col, ids)


def number_rows(df: DataFrame, order_by: Sequence[Column | str] = ()) -> Numbering:
    """Number the rows in input order, or by ``order_by`` if given."""
    return _assign_row_numbers(df, None, order_by)[None]


def number_rows_by_group(
    df: DataFrame, partition_col: str, order_by: Sequence[Column | str] = ()
) -> Mapping[str, Numbering]:
    """Partition the rows by ``partition_col`` and number each partition independently.

    The column must have low cardinality and contain only plain words. Looking up a value that does
    not occur returns an empty ``Numbering``.
    """
    return _assign_row_numbers(df, partition_col, order_by)


def _assign_row_numbers(
    df: DataFrame, partition_col: str | None, order_by: Sequence[Column | str]
) -> Mapping[str | None, Numbering]:
    partition_cols = [partition_col] if partition_col else []
    table = ScratchTable.write(
        df.orderBy(*partition_cols, *order_by) if order_by else df, partition_col
    )
    staged_df = table.read()
    file_counts_df = staged_df.groupBy(
        partition_col or F.lit(None).cast("string"), get_writer_task_id()
    ).count()
    counts_by_partition = defaultdict(dict)
    for partition, task_id, row_count in file_counts_df.collect():
        counts_by_partition[partition][task_id] = row_count
    numberings = {
        partition: Numbering(table, partition, counts)
        for partition, counts in counts_by_partition.items()
    }
    return defaultdict(lambda: Numbering(table, None, {}), numberings)
