"""From raw documents to the token ids of a training mix.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All but the
last preserve the input columns, recomputing ``n_chars`` where the text has changed. Null text is
treated as empty but remains null, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import byte_pairs, mixing, personal_data, queries, simhash, toxicity
from tillhouse.session import get_spark_session
from tillhouse.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace emails, IPs, card numbers and phone numbers with placeholders, keeping all rows."""
    detector = personal_data.PiiDetector.default(spark)
    return _unwrap_with_updated_text(
        personal_data.redact_personal_data(_wrap_original_row(docs), detector)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving document ids."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return _unwrap_with_updated_text(
        mixing.plan_mix(_wrap_original_row(docs), weights).documents()
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids`` and flag whether they decode to the original text."""
    vocab_path = queries.vocabulary_path(queries.BYTE_PAIR_FILE)
    tokenizer = byte_pairs.BytePairTokenizer.from_file(vocab_path)
    return byte_pairs.encode_and_decode(docs, tokenizer).select(
        "doc_id",
        "source",
        "ids",
        *queries.token_digests(),
        F.expr("decoded = coalesce(text, '') AS round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    args = parser.parse_args()
    run(get_spark_session("corpus pipeline"), args.data).write.parquet(args.output)


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``original`` to avoid name collisions."""
    return docs.select("doc_id", "source", "text", F.struct("*").alias("original"))


def _unwrap_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in wrapped_df.schema["original"].dataType.names:
        n_chars_expr = "IF(text <=> original.text, original.n_chars, length(text))"
        updated_row = updated_row.withField("n_chars", F.expr(n_chars_expr))
    return wrapped_df.select(F.inline(F.array(updated_row)))


if __name__ == "__main__":
    main()
