"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Convert each text to compact windows (``compact_windows.py``) and group them by min-hash.
2. Pair each window with the earliest one in its group, so the number of pairs grows linearly, not
   quadratically, with the number of documents that contain a passage.
3. Run an interval join per document pair to find the passages that share enough min-hashes.
4. Fetch short excerpts of the earlier document and compute the exact similarity.
5. The earliest window in a group may come from a text that contains only part of the passage. If
   that leaves a candidate unresolved, compare all passages in the group for equality. This
   guarantees that no exact duplicate is missed.
6. Compare each passage that shares enough min-hashes but is not fully removed with the other
   distinct texts in its groups (``near_passages.py``). Start with a small sample and grow it until
   the passage is removed or no possible match remains.

Windows, passages and tokens all use the same hash aggregation (``tallies.py``).
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import lookup_sorted_indices, concat_ranges
from tillhouse.llm.compact_windows import (
    PassageRule,
    Segments,
    Windows,
    batch_shingle_hashes,
    compact_windows,
    fully_matched,
    join_intervals,
    partly_matched,
    passage_hashes,
    fast_shingle_hashes,
    find_similar_spans,
    merge_intervals,
)
from tillhouse.llm.near_passages import (
    TokenStats,
    SourceIndex,
    choose_probes,
    get_window_tokens,
    find_new_spans,
    interval_mask,
)
from tillhouse.llm.spans import let, drop_nested_spans
from tillhouse.llm.tallies import Columns, aggregate_repeated_hashes
from tillhouse.llm.words import SPACE, WORD, words
from tillhouse.llm.workers import as_bytes, prepare_workers
from tillhouse.operators.joins import join_alike
from tillhouse.sources.scratch import materialize, releasing_shuffles

# Block size in words. An excerpt covers all passages whose min-hash falls in one block.
_BLOCK_SIZE = 256

_INT64_LIST = pa.list_(pa.int64())
_PASSAGE_COLUMNS = ("doc", "source", "start", "end")

# Per-document lists of ``shared`` windows (those with a repeated min-hash) and of candidates. A
# candidate is a word span to check, either against its whole ``min_hash`` group for ``equal`` or
# ``near`` passages, or ``paired`` with the excerpt of a source block at word offset ``facing``.
_CANDIDATE_LIST_TYPES = {
    name: pa.list_(pa.struct(dict.fromkeys(fields, pa.int64())))
    for name, fields in {
        "shared": ("min_hash", "window"),
        "equal": ("start", "end", "min_hash"),
        "near": ("start", "end", "min_hash"),
        "paired": ("start", "end", "source", "block", "facing"),
    }.items()
}
_CANDIDATE_SCHEMA = pa.schema({"doc": pa.int64()} | _CANDIDATE_LIST_TYPES)

# ``company`` identifies a token group: all tokens that occur in the same texts, in passages of the
# same sizes. Each text lists its token groups. ``known`` holds the tokens seen in earlier texts,
# and is set only if there are enough of them to match a passage.
_TOKEN_STAT_COLUMNS = ("company", "size", "holders")
_TOKEN_SCHEMA = pa.schema(
    {"doc": pa.int64(), "known": pa.binary()}
    | dict.fromkeys(_TOKEN_STAT_COLUMNS, _INT64_LIST)
)

# Each row is an unresolved range: a text's tokens from offset ``first``, its probes, and their
# maximum document frequency (``holders``). If a pass will not check all of those documents, one
# row per text also carries the input for the next pass.
_UNRESOLVED_DOC_SCHEMA = pa.schema(
    dict.fromkeys(("doc", "first", "holders"), pa.int64())
    | dict.fromkeys(("text", "known", "tokens", "is_cut"), pa.binary())
    | dict.fromkeys(("company", "size"), _INT64_LIST)
)

# Approximate number of documents checked per probe in the first pass, and its growth per pass.
_INITIAL_DOC_FREQUENCY_LIMIT = 8
_LIMIT_GROWTH_FACTOR = 32


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages``; add ``passages`` and ``removed_words``.

    Each word is removed with its trailing whitespace. All rows are kept, even if their text becomes
    empty, and null text stays null. Existing columns with either new name are overwritten.
    """
    passages = find_repeated_passages(docs, rule, id_column, text_column)
    sorted_passages = F.sort_array(
        F.collect_list(F.struct("start", "end", "source_id"))
    )
    by_doc = passages.groupBy(F.col(id_column).alias("doc")).agg(
        sorted_passages.alias("passages")
    )
    rows = docs.select(F.col(id_column).alias("doc"), F.struct("*").alias("row"))
    original = F.col("row")[text_column]
    cleaned = F.when(
        F.isnotnull("passages"), _remove_spans(original, F.col("passages"))
    )
    row = (
        F.col("row")
        .withField(f"`{text_column}`", F.coalesce("cut.text", original))
        .withField("passages", F.coalesce("passages", F.array()))
        .withField("removed_words", F.zeroifnull("cut.removed").cast("bigint"))
    )
    # The explode stops the optimiser from re-evaluating the span removal at each reference.
    joined = join_alike(rows, by_doc, ["doc"], "left").withColumn(
        "cut", F.explode(F.array(cleaned))
    )
    return joined.select(row.alias("row")).select("row.*")


def find_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return spans duplicated from a lower-id document: id, ``source_id``, ``start`` and ``end``.

    Positions are zero-based word offsets with an exclusive end. A span has at least ``rule.words``
    words, each in a passage that meets the similarity threshold against a source passage. Words
    are compared exactly. Duplicates within a document are ignored, and null, empty or short texts
    produce no spans. Duplicate rows count as one document. Rows are skipped if their id is null or
    has conflicting texts. Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    with releasing_shuffles(docs.sparkSession):
        texts = _deduplicate_by_id(docs, id_column, text_column)
        list_windows = partial(_list_windows, rule=rule)
        candidates = aggregate_repeated_hashes(
            texts,
            list_windows,
            partial(_find_candidates, rule=rule),
            _CANDIDATE_SCHEMA,
            ["earliest_value"],
        )
        shared, exact, near, paired = (
            candidates.select("doc", F.inline(name)) for name in _CANDIDATE_LIST_TYPES
        )
        verified = _verify_candidates(texts, paired, rule)
        candidate_windows = _get_candidate_windows(shared, exact, verified)
        passages = materialize(
            _merge_overlapping_passages(
                verified.union(
                    _find_exact_duplicate_passages(texts, candidate_windows, rule)
                )
            )
        )
        # An already removed passage can extend a match on adjacent words to the minimum length.
        candidate_windows = _get_candidate_windows(
            shared, near, _trim_to_core_spans(passages, rule)
        )
        passages = _merge_overlapping_passages(
            _add_near_duplicate_passages(texts, candidate_windows, passages, rule)
        )
        return materialize(passages).toDF(id_column, "source_id", "start", "end")


def _deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per valid id, shuffling only the texts of duplicate ids."""
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text")
    )
    duplicate_ids = materialize(texts.groupBy("doc").count().where("count > 1"))
    if duplicate_ids.isEmpty():
        return texts.dropna()
    versions = materialize(
        join_alike(texts, duplicate_ids, ["doc"], "left_semi").distinct()
    )
    consistent_ids = versions.groupBy("doc").count().where("count = 1")
    unique_docs = join_alike(texts, duplicate_ids, ["doc"], "left_anti")
    return unique_docs.union(
        join_alike(versions, consistent_ids, ["doc"], "left_semi")
    ).dropna()


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    source_blocks = candidates.groupBy("source").agg(
        F.collect_set("block").alias("blocks")
    )

    def extract_excerpts(all_words: Column) -> Column:
        def extract_block(block: Column) -> Column:
            start = F.greatest(block * _BLOCK_SIZE - rule.tokens, F.lit(0)).cast("int")
            excerpt_words = F.slice(
                all_words, start + 1, rule.tokens + _BLOCK_SIZE + rule.words
            )
            return F.struct(
                block.alias("block"), F.array_join(excerpt_words, " ").alias("excerpt")
            )

        return F.transform("blocks", extract_block)

    sources = texts.withColumnRenamed("doc", "source").join(source_blocks, "source")
    excerpts = sources.select(
        "source", F.inline_outer(let(words(F.col("text")), extract_excerpts))
    )
    excerpts_by_doc = (
        candidates.groupBy("doc", "source", "block")
        .agg(
            F.flatten(F.collect_list(F.array("start", "end", "facing"))).alias("leads")
        )
        .join(excerpts, ["source", "block"])
        .groupBy("doc")
        .agg(F.collect_list(F.struct("source", "excerpt", "leads")).alias("blocks"))
    )
    return materialize(
        _map_batches(
            texts.join(excerpts_by_doc, "doc"), _verify_batch, _PASSAGE_COLUMNS, rule
        )
    )


def _trim_to_core_spans(passages: DataFrame, rule: PassageRule) -> DataFrame:
    """Trim from each span the words that could share a passage with a word outside the span."""
    start = F.col("start")
    end = F.col("end")
    margin = rule.words - 1
    core_start = F.when(start > 0, start + margin).otherwise(start)
    return passages.withColumns({"start": core_start, "end": end - margin}).where(
        "start < end"
    )


def _filter_uncovered_candidates(
    candidates: DataFrame, passages: DataFrame
) -> DataFrame:
    covering_spans = passages.selectExpr(
        "doc", "start AS cover_start", "end AS cover_end"
    )
    is_covered = "cover_start <= start AND end <= cover_end"
    return join_alike(candidates, covering_spans, ["doc"], "left_anti", is_covered)


def _get_candidate_windows(
    shared: DataFrame, candidates: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return each document's ``windows`` that share a min-hash with an uncovered candidate."""
    unresolved_hashes = (
        _filter_uncovered_candidates(candidates, passages).select("min_hash").distinct()
    )
    # The distinct hashes are narrow and unskewed, and a shuffle hash join avoids sorting windows.
    windows = join_alike(
        shared, unresolved_hashes.hint("shuffle_hash"), ["min_hash"], "left_semi"
    )
    return windows.groupBy("doc").agg(F.collect_list("window").alias("windows"))


def _find_exact_duplicate_passages(
    texts: DataFrame, candidate_windows: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the passages in the candidate windows that appear verbatim in an earlier document."""
    schema = pa.schema(dict.fromkeys(_PASSAGE_COLUMNS, pa.int64()))
    list_digests = partial(_list_digests, rule=rule)
    return aggregate_repeated_hashes(
        texts.join(candidate_windows, "doc"),
        list_digests,
        partial(_find_exact_match_runs, rule=rule),
        schema,
    )


def _add_near_duplicate_passages(
    texts: DataFrame,
    candidate_windows: DataFrame,
    passages: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Add near duplicates of earlier candidates. ``passages`` must include all exact duplicates."""
    shared_tokens = _find_shared_tokens(texts, candidate_windows, rule)
    postings = shared_tokens.select("doc", F.inline(F.arrays_zip(*_TOKEN_STAT_COLUMNS)))
    pending = texts.join(shared_tokens.select("doc", "known").dropna(), "doc")
    # Hash each document to a rank in [0, holders) to avoid sorting a whole group in one task.
    sample_rank = F.pmod(F.xxhash64("doc"), F.lit(2**32)) / 2**32 * F.col("holders")
    sample_limit = _INITIAL_DOC_FREQUENCY_LIMIT
    while True:
        removed_spans = passages.groupBy("doc").agg(
            F.collect_list(F.struct("start", "end")).alias("cuts")
        )
        rows = pending.join(removed_spans, "doc", "left").withColumn(
            "cuts", F.coalesce("cuts", F.array())
        )
        find_unresolved = partial(_find_unresolved_docs, tried=sample_limit, rule=rule)
        unresolved = materialize(
            rows.mapInArrow(find_unresolved, from_arrow_schema(_UNRESOLVED_DOC_SCHEMA))
        )
        if unresolved.isEmpty():
            return passages
        passages = passages.union(
            _match_unresolved_docs(
                texts, unresolved, postings.where(sample_rank < sample_limit), rule
            )
        )
        pending = unresolved.select("doc", "text", "known").dropna()
        if pending.isEmpty():
            return passages
        sample_limit *= _LIMIT_GROWTH_FACTOR


def _find_shared_tokens(
    texts: DataFrame, candidate_windows: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the tokens that occur in the windows of multiple distinct texts, one row per text."""
    digests = [F.xxhash64(F.lit(seed), "text") for seed in range(2)]
    distinct_ids = texts.groupBy(*digests).agg(F.min("doc").alias("doc")).select("doc")
    candidate_docs = texts.join(
        candidate_windows.join(distinct_ids, "doc", "left_semi"), "doc"
    )
    list_tokens = partial(_list_tokens, rule=rule)
    aggregate_stats = partial(_aggregate_token_stats, rule=rule)
    return aggregate_repeated_hashes(
        candidate_docs,
        list_tokens,
        aggregate_stats,
        _TOKEN_SCHEMA,
        ["smallest", "company"],
    )


def _match_unresolved_docs(
    texts: DataFrame, unresolved: DataFrame, postings: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return new spans that unresolved ranges share with earlier texts containing their probes."""
    probes = unresolved.select(
        "doc", "first", F.inline(F.arrays_zip("company", "size"))
    )
    source_postings = postings.select("company", "size", F.col("doc").alias("source"))
    probe_hits = join_alike(
        probes, source_postings, ["company", "size"], also="doc > source"
    )
    pairs = materialize(probe_hits.select("doc", "first", "source").distinct())
    source_ids = materialize(pairs.select("source").distinct())
    sources = texts.withColumnRenamed("doc", "source").join(
        source_ids, "source", "left_semi"
    )
    pairs_with_tokens = join_alike(
        pairs, unresolved.select("doc", "first", "tokens", "is_cut"), ["doc", "first"]
    )
    matches = _map_batches(
        join_alike(pairs_with_tokens, sources, ["source"]),
        _compare_batch,
        _PASSAGE_COLUMNS,
        rule,
    )
    earliest = matches.groupBy("doc", "start", "end").agg(
        F.min("source").alias("source")
    )
    return materialize(earliest.select(*_PASSAGE_COLUMNS))


def _merge_overlapping_passages(passages: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc", "source").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("opens").over(window_spec))
        .groupBy("doc", "source", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def _remove_spans(text: Column, passages: Column) -> Column:
    """Return a struct of the ``text`` without the passages and the ``removed`` word count."""

    def remove_words(all_words: Column, sorted_spans: Column) -> Column:
        gap_starts = F.array_prepend(sorted_spans["end"], 0)
        gap_ends = F.array_append(sorted_spans["start"], F.size(all_words))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(
                all_words, start + 1, F.greatest(end, start) - start
            ),
        )
        return let(
            F.flatten(gaps),
            lambda remaining_words: F.struct(
                F.array_join(remaining_words, "").alias("text"),
                (F.size(all_words) - F.size(remaining_words)).alias("removed"),
            ),
        )

    words_with_spaces = F.regexp_extract_all(
        text, F.lit(f"{SPACE}*+{WORD}{SPACE}*+"), 0
    )
    return let(
        words_with_spaces,
        lambda all_words: let(
            drop_nested_spans(passages), lambda spans: remove_words(all_words, spans)
        ),
    )


def _map_batches(
    df: DataFrame, batch_fn: Callable, columns: Sequence[str], rule: PassageRule
) -> DataFrame:
    """Apply ``batch_fn`` to each batch. It must yield row blocks: one scalar or array per column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if blocks := [
                np.broadcast_arrays(*block) for block in batch_fn(batch, rule)
            ]:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*blocks))), list(columns)
                )

    return df.mapInArrow(
        process_batches, ", ".join(f"{name} bigint" for name in columns)
    )


def _hash_shingles(texts: pa.Array, rule: PassageRule) -> list[np.ndarray]:
    return fast_shingle_hashes(as_bytes(texts), rule.shingle_words)


def _find_doc_boundaries(doc_ids: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ids, followed by the end of the last run."""
    return np.flatnonzero(np.concatenate([[True], doc_ids[1:] != doc_ids[:-1], [True]]))


def _list_windows(batch: pa.RecordBatch, rule: PassageRule) -> list[np.ndarray]:
    tokens = batch_shingle_hashes(as_bytes(batch["text"]), rule.shingle_words)
    chunks = [np.empty((0, 3), np.int64)]
    for row_indices, min_hashes, windows in compact_windows(tokens, rule):
        chunks.append(np.column_stack([min_hashes, windows.pack(), row_indices]))
    rows = np.concatenate(chunks)
    rows = rows.take(
        rows[:, 2].astype(np.min_scalar_type(len(batch))).argsort(kind="stable"), 0
    )
    entries = rows[:, :2].copy()
    boundaries = rows[:, 2].searchsorted(np.arange(len(batch) + 1))
    return [entries[start:end] for start, end in pairwise(boundaries)]


def _find_candidates(entries: Columns, rule: PassageRule) -> list:
    boundaries = _find_doc_boundaries(entries["doc"])
    doc_ids = entries["doc"][boundaries[:-1]]
    list_columns = {
        name: pa.nulls(len(doc_ids), list_type)
        for name, list_type in _CANDIDATE_LIST_TYPES.items()
    }
    row_indices = np.arange(len(doc_ids)).repeat(np.diff(boundaries))
    for name, item_rows, *fields in _iter_candidate_lists(row_indices, entries, rule):
        order, counts = item_rows.argsort(kind="stable"), np.bincount(
            item_rows + 1, minlength=len(boundaries)
        )
        columns = [field[order] for field in fields]
        items = pa.StructArray.from_arrays(
            columns, fields=list(_CANDIDATE_LIST_TYPES[name].value_type)
        )
        list_columns[name] = pa.ListArray.from_arrays(counts.cumsum(), items)
    return [doc_ids, *list_columns.values()]


def _iter_candidate_lists(
    row_indices: np.ndarray, entries: Columns, rule: PassageRule
) -> Iterator[tuple]:
    """Yield each list column's name, the row indices of its items, and their field arrays."""
    yield "shared", row_indices, entries["hash"], entries["value"]

    duplicate_idx = np.flatnonzero(entries["doc"] > entries["earliest"])
    if not len(duplicate_idx):
        return
    row_indices = row_indices[duplicate_idx]
    min_hashes = entries["hash"][duplicate_idx]
    source_ids = entries["earliest"][duplicate_idx]
    doc_windows, source_windows = (
        Windows.unpack(entries[name][duplicate_idx])
        for name in ("value", "earliest_value")
    )

    for name, match_fn in (("equal", fully_matched), ("near", partly_matched)):
        start, end, idx = match_fn(row_indices, doc_windows, rule).joined(
            row_indices, min_hashes
        )
        yield name, row_indices[idx], start, end + rule.words - 1, min_hashes[idx]

    pair_ids = np.unique_inverse(np.unique_inverse(source_ids)[1] << 32 | row_indices)[
        1
    ]
    blocks = source_windows.centre // _BLOCK_SIZE
    shifts = (
        source_windows.centre
        - doc_windows.centre
        - np.maximum(blocks * _BLOCK_SIZE - rule.tokens, 0)
    )
    start, end, idx = join_intervals(
        pair_ids, doc_windows, source_windows, rule
    ).joined(pair_ids, blocks, shifts)
    excerpt_starts = start + shifts[idx]
    yield "paired", row_indices[idx], start, end + rule.words - 1, source_ids[
        idx
    ], blocks[idx], excerpt_starts


def _verify_batch(batch: pa.RecordBatch, rule: PassageRule) -> Iterator[tuple]:
    source_ids, excerpts, candidates = batch["blocks"].flatten().flatten()
    source_ids = source_ids.to_numpy()
    row_indices = batch["blocks"].value_parent_indices().to_numpy()
    tokens = _hash_shingles(batch["text"], rule)
    offsets = np.cumsum([0, *map(len, tokens)])[row_indices]
    source_tokens, excerpt_idx, starts, source_starts = _align_excerpts(
        excerpts, candidates, rule
    )
    doc_tokens = np.concatenate(tokens)
    starts = offsets[excerpt_idx] + starts
    is_similar, spans = find_similar_spans(
        doc_tokens, source_tokens, starts, source_starts, rule
    )

    # Put the document pair index in the high bits so that spans merge only within the same pair.
    pairs = np.unique_all(np.unique_inverse(source_ids)[1] * len(batch) + row_indices)
    shifts = (pairs.inverse_indices << 32) - offsets
    merged = merge_intervals(spans + shifts[excerpt_idx[is_similar], None])
    start, end = merged[merged[:, 1] - merged[:, 0] >= rule.words].T
    idx = pairs.indices[start >> 32]
    yield batch["doc"].to_numpy()[row_indices[idx]], source_ids[
        idx
    ], start % 2**32, end % 2**32


def _align_excerpts(
    excerpts: pa.Array, candidates: pa.Array, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Return the flattened excerpt tokens and each passage's excerpt index, start and source start."""
    tokens = _hash_shingles(excerpts, rule)
    boundaries = np.cumsum([0, *map(len, tokens)])
    starts, ends, excerpt_starts = candidates.flatten().to_numpy().reshape(-1, 3).T
    counts = ends - starts - rule.words + 1
    excerpt_idx = candidates.value_parent_indices().to_numpy()[::3].repeat(counts)
    # Clamp out-of-bounds alignments to the first or last passage of the source.
    source_starts = boundaries[excerpt_idx] + np.maximum(
        concat_ranges(excerpt_starts, counts), 0
    )
    source_starts = np.minimum(source_starts, boundaries[excerpt_idx + 1] - rule.tokens)
    return (
        np.concatenate(tokens),
        excerpt_idx,
        concat_ranges(starts, counts),
        source_starts,
    )


def _list_digests(batch: pa.RecordBatch, rule: PassageRule) -> list[np.ndarray]:
    entries = []
    windows = batch["windows"].to_numpy(zero_copy_only=False)
    for tokens, packed in zip(_hash_shingles(batch["text"], rule), windows):
        _, starts = Windows.unpack(np.sort(packed)).passages()
        digests = passage_hashes(tokens, starts, rule).view(np.int64)
        entries.append(np.column_stack([digests, starts]))
    return entries


def _find_exact_match_runs(entries: Columns, rule: PassageRule) -> list:
    doc_ids, source_ids, starts = (
        entries[name] for name in ("doc", "earliest", "value")
    )
    duplicate_idx = np.flatnonzero(doc_ids > source_ids)
    start, end, idx = Segments(
        starts[duplicate_idx], starts[duplicate_idx] + 1, duplicate_idx
    ).joined(doc_ids, source_ids)
    return [doc_ids[idx], source_ids[idx], start, end + rule.words - 1]


def _list_tokens(batch: pa.RecordBatch, rule: PassageRule) -> list[np.ndarray]:
    windows = batch["windows"].to_numpy(zero_copy_only=False)
    return [
        np.column_stack(
            get_window_tokens(tokens.view(np.int64), Windows.unpack(packed), rule)
        )
        for tokens, packed in zip(_hash_shingles(batch["text"], rule), windows)
    ]


def _aggregate_token_stats(entries: Columns, rule: PassageRule) -> list:
    doc_ids = entries["doc"]
    sizes = entries["value"]
    boundaries = _find_doc_boundaries(entries["doc"])
    duplicate_idx = np.flatnonzero(doc_ids > entries["earliest"])
    stats = np.column_stack(
        [entries[name][duplicate_idx] for name in ("hash", *TokenStats._fields)]
    )
    packed_stats = [None] * (len(boundaries) - 1)
    for row, (start, end) in enumerate(
        pairwise(duplicate_idx.searchsorted(boundaries).tolist())
    ):
        if (
            start < end
            and (end - start) / sizes[duplicate_idx[start:end]].min() >= rule.similarity
        ):
            packed_stats[row] = stats[start:end].tobytes()

    row_indices = np.arange(len(packed_stats)).repeat(np.diff(boundaries))
    _, idx = np.unique(
        row_indices << 32 | np.unique_inverse(entries["company"])[1], return_index=True
    )
    offsets = row_indices[idx].searchsorted(np.arange(len(boundaries)))
    group_columns = (entries[name][idx] for name in ("company", "value", "holders"))
    return [
        doc_ids[boundaries[:-1]],
        packed_stats,
        *(pa.ListArray.from_arrays(offsets, column) for column in group_columns),
    ]


def _find_unresolved_docs(
    batches: Iterator[pa.RecordBatch], tried: int, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_bytes(batch["text"])
        packed_stats = as_bytes(batch["known"])
        unresolved = []
        tokens = fast_shingle_hashes(texts, rule.shingle_words)
        rows = zip(batch["doc"].to_numpy(), tokens, packed_stats, batch["cuts"])
        for row, text, stats in zip(rows, texts, packed_stats):
            for doc_id, start, max_doc_frequency, *rest in _find_uncertain_ranges(
                *row, rule
            ):
                next_pass_input = None, None
                if max_doc_frequency > tried:
                    next_pass_input = (text, stats)
                    text = None
                    stats = None
                unresolved.append(
                    (doc_id, start, max_doc_frequency, *next_pass_input, *rest)
                )
        if unresolved:
            yield pa.record_batch(
                list(map(list, zip(*unresolved))), schema=_UNRESOLVED_DOC_SCHEMA
            )


def _find_uncertain_ranges(
    doc_id: int,
    tokens: np.ndarray,
    packed_stats: bytes,
    removed_spans: pa.ListScalar,
    rule: PassageRule,
) -> Iterator[tuple]:
    tokens = tokens.view(np.int64)
    shingle_overlap = rule.shingle_words - 1
    is_removed = interval_mask(
        *(field.to_numpy() for field in removed_spans.values.flatten()),
        len(tokens) + shingle_overlap,
    )
    if is_removed.all():
        return
    hashes, *stat_columns = (
        np.frombuffer(packed_stats, np.int64).reshape(-1, 1 + len(TokenStats._fields)).T
    )
    stat_idx = lookup_sorted_indices(hashes, tokens)
    doc_frequencies, min_sizes, group_ids = stats = TokenStats(
        *(np.append(column, 0)[stat_idx] for column in stat_columns)
    )
    ranges, max_sizes = choose_probes(tokens, stats, is_removed, rule)
    for start, end in ranges:
        idx = start + np.flatnonzero(
            max_sizes[start:end] >= np.maximum(min_sizes[start:end], 1)
        )
        if len(idx):
            # Keep one representative token per group: the one with the largest allowed size.
            idx = idx[(-max_sizes[idx]).argsort()]
            idx = idx[np.unique(group_ids[idx], return_index=True)[1]]
            size_counts = max_sizes[idx] - min_sizes[idx] + 1
            excerpt = (
                tokens[start:end].tobytes(),
                is_removed[start : end + shingle_overlap].tobytes(),
            )
            probes = group_ids[idx].repeat(size_counts), concat_ranges(
                min_sizes[idx], size_counts
            )
            yield doc_id, start, doc_frequencies[idx].max(), *excerpt, *probes


def _compare_batch(batch: pa.RecordBatch, rule: PassageRule) -> Iterator[tuple]:
    doc_ids, offsets, source_ids = (
        batch[name].to_numpy() for name in ("doc", "first", "source")
    )
    pairs = zip(
        doc_ids,
        offsets,
        source_ids,
        as_bytes(batch["tokens"]),
        as_bytes(batch["is_cut"]),
    )
    boundaries = _find_doc_boundaries(source_ids)
    for hashes, count in zip(
        _hash_shingles(batch["text"].take(boundaries[:-1]), rule), np.diff(boundaries)
    ):
        source_index = SourceIndex.of(hashes, rule)
        for doc_id, offset, source_id, token_bytes, mask_bytes in islice(pairs, count):
            doc_tokens = np.frombuffer(token_bytes, np.uint64)
            is_removed = np.frombuffer(mask_bytes, bool)
            for start, end in find_new_spans(
                doc_tokens, is_removed, source_index, rule
            ):
                yield doc_id, source_id, [offset + start], [offset + end]
