"""Queries that run the operators on the tables in a data directory, using production settings.

The directory contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id,
toxic) and ``embeddings.parquet`` (vec_id, embedding). Vocabularies are read from ``$TOKENIZER_DIR``.
"""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.llm import (
    byte_pairs,
    embedding_dedup,
    mixing,
    multi_index,
    passages,
    personal_data,
    secret_scan,
    simhash,
    toxicity,
    word_pieces,
)
from tillhouse.llm.spans import format_spans

SOURCE_WEIGHTS = (1, 2, 3)
BYTE_PAIR_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"

_IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return multi_index.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), count=5
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential counts by known pattern, and all suspected secret spans."""
    scanned = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = secret_scan.PATTERN_KINDS
    return _span_report(
        scanned, "secrets", kinds, lambda span: span["kind"].isin(*kinds)
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix whose source weights cycle through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).shares()


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component.

    Two documents are linked if their fingerprints are within a Hamming distance of 2.
    """
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_texts(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        F.expr(_IS_HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train(docs, labels.filter(f"NOT {_IS_HELD_OUT}"))


def count_word_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's greedy WordPiece tokens, words and unknown words."""
    vocabulary = word_pieces.read_vocabulary(vocabulary_path(WORD_PIECE_FILE))
    token_counts = word_pieces.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return token_counts.select("doc_id", "n_tokens", "n_words", "n_unknown")


def group_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at a 0.9 cosine threshold, its group and a first-in-group flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.9
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near duplicate in an earlier document."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        (F.col("removed_words") > 0).alias("has_repeats"),
        "removed_words",
        F.array_distinct("passages.source_id").alias("source_doc_ids"),
        "passages",
        "text",
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts of standard-format PII by kind, and all spans to redact."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = personal_data.find_personal_data(
        docs, personal_data.PiiDetector.default(spark)
    )
    return _span_report(
        scanned,
        "personal_data",
        personal_data.PII_KINDS,
        lambda span: span["is_certain"],
    )


def round_trip_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = byte_pairs.BytePairTokenizer.from_file(vocabulary_path(BYTE_PAIR_FILE))
    encoded = byte_pairs.encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return count and digest columns to compare encodings without full ``ids`` or ``decoded``."""
    return [
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _span_report(
    df: DataFrame,
    spans_column: str,
    kinds: Sequence[str],
    is_rule_based: Callable[[Column], Column],
) -> DataFrame:
    """Report per-kind counts and a digest of the rule-based spans, plus a list of all spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return df.withColumn("base", F.filter(spans_column, is_rule_based)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col(spans_column)).alias("spans"),
    )
