"""Run streaming jobs with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema import Table
from tillhouse.sources.folders import FolderStore
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.till_files import ANY_FILE_AGE, read_till_stream

# Maximum input size per micro-batch. A larger backlog is processed in several batches.
BATCH_BYTES = 256 * 2**30

# Maximum number of uncompacted batches that a table's readers may have to open or merge on read.
MAX_PARTS = 200


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over the ``source`` table's Parquet files, or over till files if it is None.

    ``prepare`` applies row-level transformations to the stream itself, so column pruning and
    predicate pushdown reach the file scan. ``write`` takes the store, a prepared micro-batch and
    the batch's load name, which it must pass to every write. ``updates`` is the table that the job
    upserts into, if any, and ``appends`` lists its append-only tables.
    """

    name: str
    source: Table | None
    prepare: Callable[[DataFrame], DataFrame]
    write: Callable[[FolderStore, DataFrame, str], object]
    updates: Table | None = None
    appends: tuple[Table, ...] = ()


def start(
    job: StreamJob,
    input_path: str,
    store: FolderStore,
    trigger_interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    most_parts: int = MAX_PARTS,
) -> StreamingQuery:
    """Start a streaming query that runs the job on the files at ``input_path``.

    The query runs every ``trigger_interval`` or, without one, stops once all available files are
    processed. Its checkpoint is kept in the store under the job's name. On restart, Spark replays
    the unfinished batch with the same rows and batch id, and the store skips committed writes.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            job.write(store, batch_df, f"{job.name}-{batch_id}")
        if job.updates:
            store.compact_changed_days(job.updates, most_parts)
        for table in job.appends:
            store.gather_appends(table, most_parts)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        job.prepare(
            _read_parquet_stream(store.spark, job.source, input_path, batch_bytes)
        )
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{job.name}")
        .trigger(**trigger)
        .start()
    )


def _read_parquet_stream(
    spark: SparkSession, table: Table | None, path: str, batch_bytes: int
) -> DataFrame:
    if table is None:
        return read_till_stream(spark, path, batch_bytes)
    reader = spark.readStream.options(maxBytesPerTrigger=batch_bytes, **ANY_FILE_AGE)
    return reader.schema(table.schema).parquet(path)
