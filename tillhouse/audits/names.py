"""Audits of the names in a delivery: new values, misspellings and branch-city conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import stack_rows, union_all
from tillhouse.operators.joins import join_alike
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.spelling import build_single_edit_edges
from tillhouse.plans.intake import filter_complete_rows
from tillhouse.plans.views import read_with_lookup_names
from tillhouse.schema import BRANCH, LOOKUP_TABLES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Source


def find_new_names(df: DataFrame, store: Source) -> DataFrame:
    """Return the branch and lookup names that loading ``df`` would add to the store.

    ``variant_of`` holds a stored name that differs only in case or surrounding spaces. Such
    variants are usually till errors and are easier to fix before they are assigned an ID.
    """
    name_columns = {BRANCH: "branch"} | {
        table: table.natural_key[0] for table in LOOKUP_TABLES
    }
    join_keys = ["column_name", "name"]
    normalized_name = F.lower(F.trim("name")).alias("plain")
    stored_df = union_all(
        store.read(table).selectExpr(f"'{column}' AS column_name", f"{column} AS name")
        for table, column in name_columns.items()
    )
    variants_df = stored_df.groupBy("column_name", normalized_name).agg(
        F.min("name").alias("variant_of")
    )
    return (
        stack_rows(
            filter_complete_rows(df),
            join_keys,
            [(f"'{column}'", column) for column in name_columns.values()],
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
        .join(stored_df, join_keys, "left_anti")
        .select("*", normalized_name)
        .join(variants_df, ["column_name", "plain"], "left")
        .drop("plain")
    )


def find_city_conflicts(df: DataFrame, store: Source) -> DataFrame:
    """Return all delivered or stored (branch, city) pairs for branches with multiple cities."""
    delivered_df = filter_complete_rows(df).selectExpr(
        "branch", "city", "false AS stored"
    )
    stored_df = read_with_lookup_names(store, BRANCH).filter("city IS NOT NULL")
    branch_cities_df = materialize(
        union_all(
            [delivered_df, stored_df.selectExpr("branch", "city", "true AS stored")]
        )
        .groupBy("branch", "city")
        .agg(
            F.expr("count_if(NOT stored) AS row_count"),
            F.bool_or("stored").alias("stored"),
        )
    )
    city_counts_df = branch_cities_df.groupBy("branch").agg(
        F.count("*").alias("city_count")
    )
    return join_alike(
        branch_cities_df, city_counts_df.filter("city_count > 1"), ["branch"]
    )


def cluster_branch_spellings(df: DataFrame) -> DataFrame:
    """Map each branch spelling to its ``canonical`` form, the most frequent one in its cluster.

    Two spellings share an edge if their edit distance is at most one, ignoring case and
    surrounding spaces. Clusters are the connected components of that graph.
    """
    spellings_df = materialize(
        df.filter("branch IS NOT NULL")
        .groupBy("branch")
        .agg(F.count("*").alias("row_count"))
        .withColumn("text", F.lower(F.trim("branch")))
    )
    # Misspellings cluster around a frequent name, so giving it the lowest ID speeds up convergence.
    frequencies_df = spellings_df.groupBy("text").agg(F.sum("row_count").alias("uses"))
    nodes_df = (
        number_rows(frequencies_df, order_by=[F.desc("uses"), "text"])
        .with_ids("node")
        .drop("uses")
    )
    components_df = connected_components(build_single_edit_edges(nodes_df))

    members_df = (
        spellings_df.join(nodes_df, "text")
        .join(components_df, "node", "left")
        .selectExpr("branch", "row_count", "coalesce(component, node) AS component")
    )
    clusters_df = members_df.groupBy("component").agg(
        F.expr("min(struct(-row_count, branch)).branch AS canonical"),
        F.count("*").alias("group_size"),
    )
    return join_alike(members_df, clusters_df, ["component"]).drop("component")
