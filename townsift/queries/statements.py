"""Assemble the DuckDB reference statements from the SQL files kept alongside the queries."""

import re
from pathlib import Path

_NEEDS_DIRECTIVE = re.compile(r"^-- needs: (.+)$", re.MULTILINE)
_APART_DIRECTIVE = re.compile(r"^-- apart: (.+)$", re.MULTILINE)

# Queries whose reference statement has a different name.
_STATEMENT_ALIASES = {
    "scan_table": "given_addresses",
    "append_raw": "given_and_landed_addresses",
    "publish_view": "stage_addresses",
    "publish_table": "spend_by_city",
    "order_by_spend": "spend_mart",
}


def _files() -> dict[str, Path]:
    files = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
    return files | {
        alias: files[target] for alias, target in _STATEMENT_ALIASES.items()
    }


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return name in _files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables.

    The directive ``-- needs: a, b as c`` adds statements ``a`` and ``b`` as CTEs after their own
    dependencies, with ``b`` aliased to ``c``. The directive ``-- apart: d`` adds ``d`` with its dependencies
    in a nested scope, so they can shadow outer CTE names.
    """
    files, ctes = _files(), {}

    def load_with_dependencies(statement_name: str) -> str:
        sql = files[statement_name].read_text(encoding="utf-8")
        for spec in (
            spec for line in _NEEDS_DIRECTIVE.findall(sql) for spec in line.split(", ")
        ):
            dependency, _, alias = spec.partition(" as ")
            ctes.setdefault(alias or dependency, load_with_dependencies(dependency))
        ctes.update(
            {
                isolated_name: build_statement(isolated_name)
                for line in _APART_DIRECTIVE.findall(sql)
                for isolated_name in line.split(", ")
            }
        )
        return sql

    sql = load_with_dependencies(name)
    clauses = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{cte_sql})" for alias, cte_sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{sql})" if ctes else sql
