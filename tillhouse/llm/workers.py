"""Helpers for running this package's Python code on executors in size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import filesystem
from tillhouse.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]

# Arrow batch size limit, applied unless the session sets its own. The UDFs need roughly a dozen
# times their input size in memory, so Spark's default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


@lru_cache(maxsize=1)
def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to executors, which need not install it."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    location = f"{new_scratch_path(spark, 'code')}.zip"
    file_system, path = filesystem.resolve_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(path)
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())


def map_texts(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    sql_type: str,
    text_col: str,
) -> Column:
    """Return a column that applies ``batch_fn`` to ``text_col`` as an Arrow UDF.

    Nulls are passed as empty strings, and invalid UTF-8 is replaced with U+FFFD. The function is
    broadcast together with its model, so each worker deserializes the model only once.
    """
    prepare_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    @F.arrow_udf(sql_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_fn.value, batches)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return map_batches.asNondeterministic()(
        F.make_valid_utf8(F.coalesce(text_col, F.lit("")))
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, for which ``split`` and ``lower`` are ASCII-only."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


class WordCache(dict):
    """Per-word cache of ``compute``, cleared when its estimated size exceeds ``most_bytes``."""

    _BYTES_PER_ENTRY = 140
    _BYTES_PER_CHARACTER = 4

    def __init__(self, compute: Callable, most_bytes: int = 64 * 2**20):
        super().__init__()
        self.compute = compute
        self.most_bytes = most_bytes
        self.used_bytes = 0

    def __missing__(self, word: bytes):
        if self.used_bytes > self.most_bytes:
            self.clear()
            self.used_bytes = 0
        self.used_bytes += self._BYTES_PER_ENTRY + self._BYTES_PER_CHARACTER * len(word)
        value = self[word] = self.compute(word)
        return value
