"""Aggregate repeated hashes across a corpus and join the results back to each document.

A corpus has nearly as many *entries* (document, hash, value) as words, and the overhead of one row
per entry would exceed the cost of extracting them. Entries are therefore packed into arrays and
processed in three grouping stages:

1. Documents are hash-partitioned into tiles, and each tile pre-aggregates its entries by hash.
2. The subtotals are repartitioned into buckets by hash and merged. However frequent a hash is, its
   bucket receives at most one subtotal for it per tile, which limits skew.
3. The totals for repeated hashes are joined back to the tiles that contain them.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import splitmix64
from tillhouse.sources.scratch import materialize, temporary_table

Columns = dict[str, np.ndarray]

# Bounds on the average entries per tile or bucket. Within them, use one per shuffle partition.
_FEWEST_ENTRIES, _MOST_ENTRIES = 2**12, 2**18

_ENTRIES_SCHEMA = pa.schema(
    {"doc": pa.int64(), "count": pa.int64(), "packed": pa.binary()}
)
_TOTALS_SCHEMA = pa.schema(
    {"tile": pa.int64(), "bucket": pa.int64(), "packed": pa.binary()}
)
_INT64_MAX = np.iinfo(np.int64).max


def aggregate_repeated_hashes(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    finalize: Callable[[Columns], list],
    schema: pa.Schema,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Apply ``finalize`` to each tile's entries with repeated hashes and return its output columns.

    ``extract_entries`` returns an array of (hash, value) rows for each ``doc`` in a batch.
    ``finalize`` receives each document's entries in that order as ``doc``, ``hash`` and ``value``,
    along with the hash's entry count (``holders``) and minimum document id (``earliest``).

    ``measures`` selects additional aggregates per hash:

    - ``smallest``: the minimum value.
    - ``earliest_value``: the minimum value in the earliest document.
    - ``company``: a signature shared by hashes with the same documents and values. Requires
      ``smallest``.
    """
    column_names = ["hash", "holders", "earliest", *measures]

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = extract_entries(batch)
            columns = [
                batch["doc"],
                list(map(len, entries)),
                [arr.tobytes() for arr in entries],
            ]
            yield pa.record_batch(columns, schema=_ENTRIES_SCHEMA)

    def aggregate_tile(tile: pa.Table) -> pa.Table:
        doc_ids, hashes, values = _unpack_entries(tile).values()
        initial = {"hash": hashes, "holders": np.ones_like(hashes), "earliest": doc_ids}
        initial |= {
            "smallest": values,
            "earliest_value": values,
            "company": np.zeros_like(hashes),
        }
        subtotals, _ = _aggregate_by_hash(
            {name: initial[name] for name in column_names}
        )
        buckets = (subtotals[:, 0] % num_groups).astype(np.min_scalar_type(num_groups))
        counts = np.bincount(buckets)
        nonempty = np.flatnonzero(counts)
        packed = _pack_rows(
            subtotals.take(buckets.argsort(kind="stable"), axis=0), counts[nonempty]
        )
        return pa.table(
            [pa.repeat(tile["tile"][0], len(nonempty)), nonempty, packed],
            schema=_TOTALS_SCHEMA,
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        subtotals, counts = _unpack_rows(bucket, column_names)
        totals, group_indices = _aggregate_by_hash(subtotals)
        repeated = np.flatnonzero((totals[:, 1] > 1)[group_indices])
        counts = np.diff(repeated.searchsorted(counts.cumsum()), prepend=0)
        packed = _pack_rows(totals.take(group_indices[repeated], axis=0), counts)
        tile_totals = pa.table(
            [bucket["tile"], bucket["bucket"], packed], schema=_TOTALS_SCHEMA
        )
        return tile_totals.filter(counts > 0)

    def join_totals(tile: pa.Table, tile_totals: pa.Table) -> pa.Table:
        if not len(tile_totals):
            return schema.empty_table()
        entries, (totals, _) = _unpack_entries(tile), _unpack_rows(
            tile_totals, column_names
        )
        positions = pc.index_in(entries["hash"], pa.array(totals.pop("hash")))
        entry_indices = np.flatnonzero(positions.is_valid())
        total_indices = positions.drop_null().to_numpy().astype(np.int64)
        joined = {name: column[entry_indices] for name, column in entries.items()}
        joined |= {name: column[total_indices] for name, column in totals.items()}
        return pa.table(finalize(joined), schema=schema)

    packed_df = docs.mapInArrow(pack_entries, from_arrow_schema(_ENTRIES_SCHEMA)).where(
        "count > 0"
    )
    with temporary_table(packed_df) as entries_df:
        num_groups = _choose_group_count(entries_df)
        tile_id = F.pmod(F.xxhash64("doc"), F.lit(num_groups)).alias("tile")
        subtotals = (
            entries_df.select(tile_id, "doc", "packed")
            .groupBy("tile")
            .applyInArrow(aggregate_tile, from_arrow_schema(_TOTALS_SCHEMA))
        )
        totals = subtotals.groupBy("bucket").applyInArrow(
            aggregate_bucket, subtotals.schema
        )
        cogrouped = (
            entries_df.select(tile_id, "doc", "packed")
            .groupBy("tile")
            .cogroup(totals.groupBy("tile"))
        )
        return materialize(
            cogrouped.applyInArrow(join_totals, from_arrow_schema(schema))
        )


def _choose_group_count(entries_df: DataFrame) -> int:
    num_entries = entries_df.agg(F.sum("count")).first()[0] or 1
    num_partitions = int(
        entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        ceil(num_entries / _MOST_ENTRIES),
        min(num_partitions, ceil(num_entries / _FEWEST_ENTRIES)),
    )


def _unpack_entries(tile: pa.Table) -> Columns:
    entries, counts = _unpack_rows(tile, ["hash", "value"])
    return {"doc": tile["doc"].to_numpy().repeat(counts)} | entries


def _aggregate_by_hash(partials: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return one merged row per hash, with the same columns, and each input row's group index."""
    hashes, group_indices = np.unique(partials["hash"], return_inverse=True)

    def reduce_by_hash(values: np.ndarray, ufunc: np.ufunc) -> np.ndarray:
        result = np.full(len(hashes), 0 if ufunc is np.add else _INT64_MAX)
        ufunc.at(result, group_indices, values)
        return result

    totals = {
        "hash": hashes,
        "holders": reduce_by_hash(partials["holders"], np.add),
        "earliest": reduce_by_hash(partials["earliest"], np.minimum),
    }
    if "smallest" in partials:
        totals["smallest"] = reduce_by_hash(partials["smallest"], np.minimum)
    if "earliest_value" in partials:
        is_earliest = partials["earliest"] == totals["earliest"][group_indices]
        values = np.where(is_earliest, partials["earliest_value"], _INT64_MAX)
        totals["earliest_value"] = reduce_by_hash(values, np.minimum)
    if "company" in partials:
        signatures = splitmix64(
            splitmix64(partials["earliest"])
            + partials["smallest"]
            + partials["company"]
        )
        # The other columns fully describe a single entry, so store 0 to reduce shuffle size.
        totals["company"] = reduce_by_hash(signatures, np.add) * (totals["holders"] > 1)
    return np.column_stack([totals[name] for name in partials]), group_indices


def _pack_rows(rows: np.ndarray, counts: np.ndarray) -> list[bytes]:
    ends = counts.cumsum().tolist()
    return [rows[start:end].tobytes() for start, end in zip([0, *ends], ends)]


def _unpack_rows(
    table: pa.Table, column_names: Sequence[str]
) -> tuple[Columns, np.ndarray]:
    """Deserialize ``packed`` into columns, and return them with the record count per table row."""
    packed = table["packed"].to_numpy().tolist()
    rows = np.frombuffer(b"".join(packed), np.int64).reshape(-1, len(column_names))
    counts = np.fromiter(map(len, packed), np.int64) // (
        rows.itemsize * len(column_names)
    )
    return dict(zip(column_names, rows.T.copy())), counts
