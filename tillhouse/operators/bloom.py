"""A Bloom filter stored as a table, so that it can scale beyond a single machine's memory.

It is a blocked filter (Putze, Sanders and Singler, 2007): a value sets eight bits within one block
of four 64-bit words. Building aggregates by block, and probing joins on the block index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_COLUMNS = tuple(f"word_{index}" for index in range(4))
FILTER_TYPES = {
    "block_count": "bigint",
    "block": "bigint",
    **dict.fromkeys(WORD_COLUMNS, "bigint"),
}

# About 18 bits per value, for a false positive rate of roughly 0.1%.
_VALUES_PER_BLOCK = 14


def build_filter(
    df: DataFrame, column: str, most_blocks: int | None = None
) -> DataFrame:
    """Build a Bloom filter sized for the column's cardinality, omitting empty blocks.

    Capping the size at ``most_blocks`` raises the false positive rate but adds no false negatives.
    """
    distinct_count = df.agg(F.approx_count_distinct(column)).first()[0]
    block_count = distinct_count // _VALUES_PER_BLOCK + 1
    if most_blocks:
        block_count = min(block_count, most_blocks)
    block_expr, masks = _block_and_mask_exprs(column, block_count)
    return (
        df.groupBy(F.expr(f"{block_expr} AS block"))
        .agg(*(F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()))
        .withColumn("block_count", F.lit(block_count))
    )


def probe_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the value is definitely not in the filter, otherwise true."""
    first_row = bloom_filter.select("block_count").first()
    block_expr, masks = _block_and_mask_exprs(
        column, first_row.block_count if first_row else 1
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) = {mask}" for word, mask in masks.items()
    )
    return (
        df.withColumn("block", F.expr(block_expr))
        .join(bloom_filter, "block", "left")
        .select(
            *df.columns, F.expr(f"coalesce({all_bits_set}, false)").alias(output_col)
        )
    )


def _block_and_mask_exprs(column: str, block_count: int) -> tuple[str, dict[str, str]]:
    """Return SQL for the block index and each word's two-bit mask, from two independent hashes."""
    second_hash = f"xxhash64({column}, 1)"
    bits = [
        f"shiftleft(1L, int(shiftright({second_hash}, {6 * n}) & 63))" for n in range(8)
    ]
    masks = {
        word: f"({bits[2 * n]} | {bits[2 * n + 1]})"
        for n, word in enumerate(WORD_COLUMNS)
    }
    return f"pmod(xxhash64({column}), {block_count})", masks
