"""Reference SQL for each query's expected result, runnable in DuckDB over the landing tables.

The statements in ``sql/`` favour clarity over performance and share no code with the Spark jobs
that are tested against them. A statement can reference another by name, and can parse raw source
text with macros such as ``$text(column)``, ``$day(column)`` and ``$money(column)``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_IS_NUMBER_SQL = (
    r"regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)

_CAST_TEMPLATES = {
    "text": (
        "CASE WHEN {0} NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',"
        " 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
        " THEN {0} END"
    ),
    "day": (
        "CASE WHEN regexp_matches({0}, '^ *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]|$)')"
        " AND ltrim({0}) NOT LIKE '0000%' THEN TRY_CAST(left(ltrim({0}), 10) AS DATE) END"
    ),
    "money": f"CASE WHEN {_IS_NUMBER_SQL} THEN TRY_CAST(trim({{0}}) AS DECIMAL(12, 2)) END",
    "quantity": f"CASE WHEN {_IS_NUMBER_SQL} THEN TRY_CAST(trim({{0}}) AS DECIMAL(12, 3)) END",
    "whole": f"CASE WHEN {_IS_NUMBER_SQL} THEN TRY_CAST(TRY_CAST(trim({{0}}) AS DECIMAL(10)) AS INT) END",
}


@cache
def _load_statements() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in sql_dir.iterdir()
    }


def inline_dependencies(statement: str) -> str:
    """Return the statement with its dependencies prepended as CTEs and its macros expanded."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _load_statements() and name not in ctes:
                collect_dependencies(_load_statements()[name])
                ctes[name] = _load_statements()[name]

    collect_dependencies(statement)
    ctes["answer"] = statement
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return re.sub(
        r"\$(\w+)\((\w+)\)",
        lambda match: _CAST_TEMPLATES[match[1]].format(match[2]),
        f"WITH {cte_sql}\nSELECT * FROM answer",
    )


def has_sql_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates, samples and models cannot have any."""
    return name in _load_statements()


def get_sql_definition(name: str) -> str:
    """Return the self-contained reference SQL for the named query."""
    return inline_dependencies(_load_statements()[name])
