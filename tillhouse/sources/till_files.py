"""Read till exports (17-column CSV files with a header) and restore them from the line archive."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InputError
from tillhouse.functions.text import is_blank, parse_strict_number
from tillhouse.schema import RETAINED_TYPES, TEXT, TILL_HEADER, TILL_TYPES

# By default, a file stream skips files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "3650000d"}

# Matches a comma and the next field. Quotes are special only around a whole field, and are stripped.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_CELL = f',(?:"(?={_QUOTED_TEXT}"(?![^,])))?+((?<="){_QUOTED_TEXT}|[^,]*+)'

_READ_ERROR_CLASSES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")

# Lines never contain a line break, so using one as the only special character writes them verbatim.
_VERBATIM_OPTIONS = {
    **dict.fromkeys(("sep", "quote", "escape", "comment"), "\r"),
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_till_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per data line, casting the retained columns to their declared types.

    The first line of a file is always treated as its header, and fields are mapped by position.
    Empty, missing or unparseable fields become null without affecting the rest of the row. Extra
    fields and lines containing only spaces are ignored.
    """
    return read_with_source_files(spark, path).drop("source_file")


def read_with_source_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the same rows as ``read_till_files``, with an additional ``source_file`` column."""
    with reporting_unreadable(path):
        return _parse_till_lines(spark.read.text(path, recursiveFileLookup=True))


def fingerprint_delivery(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at ``path`` is added, removed or modified."""
    with reporting_unreadable(path):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return f"files-{files.select(F.hex(F.zeroifnull(digest))).first()[0]}"


@contextmanager
def reporting_unreadable(path: str) -> Iterator[None]:
    """Re-raise Spark errors for missing or corrupt files as an ``InputError`` naming the path."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_class = next(
            (name for name in _READ_ERROR_CLASSES if f"[{name}" in str(error)), None
        )
        if error_class is None:
            raise
        raise InputError(
            f"cannot read the till files at {path}: {error_class}"
        ) from error


def read_till_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int
) -> DataFrame:
    """Read the same rows as ``read_with_source_files``, as a streaming DataFrame."""
    reader = spark.readStream.options(maxBytesPerTrigger=batch_bytes, **ANY_FILE_AGE)
    return _parse_till_lines(reader.text(input_dir, recursiveFileLookup=True))


def restore_till_files(
    lines: DataFrame, output_dir: str, by_file: bool = False
) -> None:
    """Write archived data lines back to CSV files, each with the standard header.

    By default each task writes its own partition, which avoids a shuffle. With ``by_file``, the
    output is partitioned by archived file, and a large file may be split into several part files.
    """
    partition_columns = ["file_id"] if by_file else []
    data_lines = lines.filter("line_no != 1")
    if by_file:
        data_lines = data_lines.hint("rebalance", *partition_columns)
    (
        data_lines.select(*partition_columns, F.col("line").alias(TILL_HEADER))
        .write.partitionBy(*partition_columns)
        .options(**_VERBATIM_OPTIONS)
        .csv(output_dir, header=True)
    )


def extract_restored_file_id(path: str) -> Column:
    """Extract the archive file id from a path written by ``restore_till_files`` with ``by_file``."""
    return F.regexp_extract(path, r"/file_id=(-?\d+)/[^/]+\z", 1).try_cast("bigint")


def _parse_till_lines(lines: DataFrame) -> DataFrame:
    """Parse text lines as CSV. Spark's CSV reader would skip some and fail on very wide ones."""
    split_expr = f"""IF(
        contains(line, '"'),
        regexp_extract_all(',' || line, r'{_CELL}', 1),
        split(line, ',', {len(TILL_TYPES) + 1}))"""
    field_exprs = (
        f"nullif(get(cells, {index}), '') AS {name}"
        for index, name in enumerate(TILL_TYPES)
    )
    return (
        lines.select(
            F.make_valid_utf8("value").alias("line"),
            F.col("_metadata.file_path").alias("source_file"),
            _is_first_line().alias("is_header"),
        )
        .filter(~F.col("is_header") & ~is_blank("line"))
        # The generator blocks predicate pushdown, so each line is split once, not once per filter.
        .selectExpr("source_file", f"explode(array({split_expr})) AS cells")
        .selectExpr("source_file", *field_exprs)
        .select(
            *(_cast_column(*column) for column in RETAINED_TYPES.items()), "source_file"
        )
    )


def _is_first_line() -> Column:
    """Flag the first line of each file, which no built-in function can do without a shuffle.

    A task reads its file splits in order. The UDF receives one number per line: a nonzero hash of
    the path in a file's first split, otherwise 0. It flags each change to a nonzero value.
    """

    @F.arrow_udf("boolean")
    def flag_file_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            hashes = np.append(previous_hash, batch.to_numpy())
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))
            previous_hash = hashes[-1]

    hash_expr = (
        "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    return flag_file_starts.asNondeterministic()(F.expr(hash_expr))


def _cast_column(name: str, sql_type: str) -> Column:
    if sql_type == TEXT:
        return F.expr(f"""replace({name}, '""', '"') AS {name}""")
    return parse_strict_number(name, sql_type).alias(name)
