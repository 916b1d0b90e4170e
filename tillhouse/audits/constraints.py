"""Generic constraint checks: unique keys, foreign keys, not-null columns and text lengths."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_rows, stack_rows, union_all
from tillhouse.operators.parallel import map_parallel
from tillhouse.operators.references import find_parents
from tillhouse.operators.rules import filter_invalid_rows
from tillhouse.schema import TEXT, MAX_TEXT_LENGTH, Table
from tillhouse.sources.store import Source, Store


def build_duplicate_key_report(
    store: Source, keys_by_table: Mapping[Table, Sequence[tuple[str, ...]]]
) -> DataFrame:
    """Count duplicated key values and surplus rows for each table and key.

    Each table is scanned once for all of its keys, and all checks share one shuffle.
    """
    checks = [
        (table, key)
        for table, table_keys in keys_by_table.items()
        for key in table_keys
    ]
    key_values_df = union_all(
        stack_rows(
            store.read(table),
            ["check_number", "value"],
            [
                (index, _serialize_key_sql(key))
                for index, (key_table, key) in enumerate(checks)
                if key_table is table
            ],
        )
        for table in keys_by_table
    )
    duplicate_counts_df = (
        key_values_df.groupBy("check_number", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy("check_number")
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("count_if(copies > 1) AS repeated_values"),
            F.expr("sum(copies - 1) AS surplus_rows"),
        )
    )
    labels = [
        (index, table.flat_name, ",".join(key))
        for index, (table, key) in enumerate(checks)
    ]
    label_schema = {"check_number": "int", "table_name": TEXT, "key_columns": TEXT}
    return (
        literal_rows(store.spark, label_schema, labels)
        .join(duplicate_counts_df, "check_number", "left")
        .drop("check_number")
        .fillna(0)
    )


def build_constraint_report(
    store: Source, keys_by_table: Mapping[Table, Sequence[tuple[str, ...]]]
) -> DataFrame:
    """Count uniqueness violations per key, and not-null and length violations per column."""
    reports = [
        build_duplicate_key_report(store, keys_by_table).selectExpr(
            "table_name",
            "'unique' AS rule",
            "key_columns AS columns",
            "surplus_rows AS violations",
        )
    ]
    for table in keys_by_table:
        text_columns = [
            name for name, sql_type in table.types.items() if sql_type == TEXT
        ]
        checks = [("not_null", name, f"{name} IS NULL") for name in table.columns]
        checks += [
            ("width", name, f"length({name}) > {MAX_TEXT_LENGTH}")
            for name in text_columns
        ]
        count_exprs = [
            (f"'{table.flat_name}'", f"'{rule}'", f"'{name}'", f"count_if({condition})")
            for rule, name, condition in checks
        ]
        reports.append(stack_rows(store.read(table), reports[0].columns, count_exprs))
    return union_all(reports)


def find_orphans(store: Source, table: Table) -> DataFrame:
    """Return rows with foreign keys missing from a direct parent; ``reasons`` lists the columns."""
    parent_dfs = {parent: store.read(parent) for parent in table.parents}
    joined_df, rules = find_parents(store.read(table), table, parent_dfs)
    return filter_invalid_rows(joined_df, rules).select(*table.columns, "reasons")


def get_orphan_table(table: Table) -> Table:
    """Return the table where the output of ``find_orphans`` is stored for inspection."""
    return table.set_aside_in("orphans")


def build_foreign_key_report(
    store: Source, tables: Sequence[Table], audit_store: Store
) -> DataFrame:
    """Write each table's orphan rows to ``audit_store`` and count violations per foreign key."""
    child_tables = [table for table in tables if table.references]
    map_parallel(
        store.spark,
        lambda table: audit_store.replace(
            get_orphan_table(table), find_orphans(store, table)
        ),
        child_tables,
    )

    row_count_dfs, orphan_id_dfs = [], []
    join_keys = ["table_name", "column_name"]
    for table in child_tables:
        labels = {
            column: (f"'{table.flat_name}'", f"'{column}'")
            for column in table.references
        }
        count_exprs = [(*label, "count(*)") for label in labels.values()]
        orphan_id_exprs = [
            (
                *label,
                f"IF(find_in_set('{column}', reasons) > 0, bigint({column}), NULL)",
            )
            for column, label in labels.items()
        ]
        row_count_dfs.append(
            stack_rows(store.read(table), [*join_keys, "row_count"], count_exprs)
        )
        orphan_id_dfs.append(
            stack_rows(
                audit_store.read(get_orphan_table(table)),
                [*join_keys, "id"],
                orphan_id_exprs,
            )
        )
    violations_df = (
        union_all(orphan_id_dfs)
        .groupBy(*join_keys)
        .agg(
            F.count("id").alias("violations"),
            F.count_distinct("id").alias("missing_ids"),
        )
    )
    return union_all(row_count_dfs).join(violations_df, join_keys, "left").fillna(0)


def _serialize_key_sql(key: tuple[str, ...]) -> str:
    """Return SQL that serializes a key so that two strings match if and only if their keys do."""
    return (
        f"string({key[0]})" if len(key) == 1 else f"to_json(struct({', '.join(key)}))"
    )
