"""Synthetic corpora and reference implementations shared across tests."""

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_query_plan

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two  Words",
    "🛒 ÀÉ\xa0中文 x\x1c y\0z",
    "one",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *("id", "row", "key", "node", "doc", "size", "count", "cut", "spans", "candidates"),
    *(
        "vector",
        "score",
        "weight",
        "original",
        "component_id",
        "start",
        "c",
        "with.dot",
    ),
)


def make_document_table(
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    sources: Sequence | None = None,
) -> pa.Table:
    ids = range(len(texts)) if ids is None else ids
    lengths = [text and len(text) or 0 for text in texts]
    return pa.table(
        [list(ids), texts, sources or ["web"] * len(texts), lengths],
        schema=DOCUMENT_SCHEMA,
    )


def documents(spark: SparkSession, texts: Sequence[str | None], **columns) -> DataFrame:
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS``; ``ids`` default to 0, 1, 2, ..."""
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(texts, **columns))
    )


def embeddings(
    spark: SparkSession, vectors: Sequence, ids: Sequence | None = None
) -> DataFrame:
    ids = range(len(vectors)) if ids is None else ids
    table = pa.table([list(ids), list(vectors)], schema=EMBEDDING_SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(count)
    ]


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def assert_no_shuffle(df: DataFrame, python_steps: int = 0) -> None:
    plan_tree = get_query_plan(df).split("\n\n")[0]
    assert "Exchange" not in plan_tree and plan_tree.count("Python") == python_steps
