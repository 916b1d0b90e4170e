"""Mix sources to target weights using only DataFrame operations.

Each source has a word budget. It contributes as many full epochs as fit, then documents in hash
order up to the exact word that exhausts the budget. The prefix sums that locate this word are
range-partitioned, so a large source is spread evenly across many tasks. Only keys and sizes are
sorted: the result is one cutoff per source, which each document is compared against independently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import first_words, word_count
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.joins import join_alike
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that specifies how much of each document goes into the mix.

    ``keyed`` holds each document as a ``row`` struct with its ``source`` and sort ``key``.
    ``sizes`` holds ``id`` and ``size`` in place of the struct. ``cuts`` holds, per source, the
    number of full ``epochs``, the ``cut_key`` of the document where the partial epoch ends, and the
    number of words sampled from that document (``cut_words``).
    """

    keyed: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    id_column: str
    text: str

    def shares(self) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        partial_epoch_words = "IF(key < cut_key, size, IF(key = cut_key, cut_words, 0))"
        return join_alike(self.sizes, self.cuts, ["source"]).select(
            F.col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            F.expr(f"epochs * size + {partial_epoch_words} AS taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per document and ``epoch`` that samples it.

        Epochs are numbered from 1. The copy that exhausts a budget is truncated after the last
        sampled word. An existing ``epoch`` column is replaced and all other columns are unchanged.
        """
        is_truncated = F.expr(
            "epoch > epochs AND key = cut_key AND cut_words < cut_size"
        )
        text = F.col("row")[self.text]
        text = F.when(is_truncated, first_words(text, F.col("cut_words"))).otherwise(
            text
        )
        row = (
            F.col("row")
            .withField(f"`{self.text}`", text)
            .withField("epoch", F.col("epoch"))
        )
        copies = "epochs + IF(key < cut_key OR key = cut_key AND cut_words > 0, 1, 0)"
        return (
            join_alike(self.keyed, self.cuts, ["source"])
            .withColumn(
                "epoch",
                F.expr(f"explode(IF({copies} > 0, sequence(1, {copies}), NULL))"),
            )
            .select(row.alias("row"))
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Allocate ``total_words`` (default: the corpus word count) across sources by weight.

    ``weights`` is a mapping from source to weight, or a DataFrame with ``source`` and ``weight``
    columns. Null is a valid source. Sources with no words or no positive weight contribute nothing.
    Each source is capped at ``max_epochs`` times its word count, and the excess is redistributed
    to the other sources by weight.

    Null or blank text has size 0. Documents are ordered by a hash of id and text, so reruns are
    deterministic and ids may be null or duplicated. Rows with the same id and text are treated
    identically: if the cutoff falls among them, each contributes the same whole number of words.
    Empty input produces an empty mix.
    """
    if isinstance(weights, Mapping):
        schema = {"source": "string", "weight": "double"}
        weights = literal_rows(docs.sparkSession, schema, list(weights.items()))
    key = F.xxhash64(F.lit(seed), id_column, text)
    keyed = docs.select(
        F.col(source).alias("source"), key.alias("key"), F.struct("*").alias("row")
    )
    id_and_size = F.col("row")[id_column].alias("id"), word_count(
        F.col("row")[text]
    ).alias("size")
    sizes = materialize(keyed.select("source", "key", *id_and_size))
    budgets = _allocate_budgets(sizes, weights, total_words, max_epochs)
    return MixPlan(
        keyed,
        sizes,
        materialize(_find_cutoff_documents(sizes, budgets)),
        id_column,
        text,
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = (
        docs.select(F.col(source).alias("source"))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    ranked = with_running_totals(sources, [], [F.asc_nulls_last("source")], ["one"])
    cycle_index = ((F.col("running_one") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


def _allocate_budgets(
    sizes: DataFrame, weights: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count as full ``epochs`` plus a ``remainder``."""
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_alike(sources, weights, ["source"], "left").withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "most": F.col("source_size") * max_epochs,
            }
        )
    )
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    scale = _solve_words_per_weight(sources.filter("weight > 0"), total_words)
    return (
        sources.withColumn(
            "target", F.least(F.col("weight") * scale, F.col("most").cast("double"))
        )
        .withColumn("budget", F.round("target").cast("bigint"))
        .selectExpr(
            "source",
            "source_size",
            "target",
            "budget DIV greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS remainder",
        )
    )


def _solve_words_per_weight(sources: DataFrame, total_words: int) -> float:
    """Compute the words per unit of weight by water-filling, without iterative redistribution.

    Sources reach their caps in order of ``most / weight``. For each source, assume that only the
    preceding ones are capped and divide the remaining words by the remaining weight. The largest
    such ratio is the solution.
    """
    ordered = sources.withColumn("full_at", F.expr("most / weight"))
    ordered = with_running_totals(
        ordered, [], [F.desc("full_at"), "source"], ["most", "weight"]
    )
    words_per_weight = (total_words - F.expr("all_most - running_most")) / F.col(
        "running_weight"
    )
    return ordered.agg(F.max(words_per_weight)).first()[0] or 0.0


def _find_cutoff_documents(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Join each source's budget to the cutoff document that exhausts its remainder."""
    key_totals = sizes.groupBy("source", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    cutoffs = (
        join_alike(
            with_running_totals(key_totals, ["source"], ["key"], ["words"]),
            budgets,
            ["source"],
        )
        .filter("running_words - words < remainder AND remainder <= running_words")
        .selectExpr(
            "source",
            "key AS cut_key",
            "(remainder - running_words + words) DIV copies AS cut_words",
            "words DIV copies AS cut_size",
        )
    )
    return join_alike(budgets, cutoffs, ["source"], "left")
