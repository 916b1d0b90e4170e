"""Reference DuckDB SQL that defines each query's result, independently of the Spark implementation.

The files live in a ``sql`` directory next to the code they describe. A ``-- uses: a, b`` line
declares dependencies on other files, which the definition reads as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def build_sql_definition(name: str) -> str:
    """Build a self-contained statement over a data folder's tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql_file(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(name)})"
        if ctes
        else _read_sql_file(name)
    )


def _read_sql_file(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no SQL definition of {name}")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql_file(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )
