"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_alike
from tillhouse.sources.scratch import materialize


def build_single_edit_edges(texts_df: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) between distinct strings, given as ``node`` and ``text``.

    Two strings are in the same connected component if and only if they are linked by a chain of
    single code point insertions, deletions or substitutions.

    Each string is expanded into patterns, with a wildcard either replacing one code point or
    inserted at one position. Strings are at edit distance 1 if and only if they share a pattern, so
    it suffices to link each to the pattern's minimum node. Patterns are hashed to reduce the
    shuffle size for long strings.
    """
    pattern_sql = (
        "concat(gap, ':', substring(text, 1, gap), substring(text, gap + width + 1))"
    )
    patterns_df = materialize(
        texts_df.selectExpr("node", "text", "explode(sequence(0, length(text))) AS gap")
        .selectExpr(
            "*", "explode(IF(gap < length(text), array(0, 1), array(0))) AS width"
        )
        .selectExpr("node", f"unhex(sha2({pattern_sql}, 256)) AS pattern")
    )
    shared_patterns_df = (
        patterns_df.groupBy("pattern")
        .agg(F.min("node").alias("other"), F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    return join_alike(
        patterns_df, shared_patterns_df, ["pattern"], also="node > other"
    ).select("node", "other")
