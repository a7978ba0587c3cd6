"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

There is a folder per query module and a file per query, holding one ``SELECT`` over the input tables.
Its first line may declare dependencies as ``-- uses: a, b``; those files become common table expressions.
Macros such as ``@day(x)`` expand to the definitions below, and ``@some_part(x)`` expands to the contents of
that file in ``parts``, with ``x`` substituted for ``$1``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

_TRIMMED = "trim($1, ' ' || chr(9) || chr(13) || chr(10))"
_IN_YEAR_RANGE = f"left({_TRIMMED}, 4) BETWEEN '1678' AND '2261'"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MACROS = {
    "trimmed": _TRIMMED,
    "text": (
        "CASE WHEN $1 NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',"
        " '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN $1 END"
    ),
    "day": (
        f"CASE WHEN regexp_full_match({_TRIMMED}, '(?s){_DATE_PATTERN}([ T].*)?') AND {_IN_YEAR_RANGE}"
        f" THEN try_cast(left({_TRIMMED}, 10) AS DATE) END"
    ),
    "time": (
        f"CASE WHEN regexp_full_match({_TRIMMED}, '{_DATE_PATTERN}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')"
        f" AND {_IN_YEAR_RANGE} THEN try_cast({_TRIMMED} AS TIMESTAMP) END"
    ),
    "number": (
        f"CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND isfinite(try_cast({_TRIMMED} AS DOUBLE)) THEN try_cast({_TRIMMED} AS DOUBLE) END"
    ),
    "flagged": f"coalesce(lower({_TRIMMED}) IN ('1', 'true', 'yes', 'y'), false)",
    "finite": "CASE WHEN isfinite($1) THEN $1 END",
    "or_zero": "greatest(coalesce($1, 0), 0)",
    "clipped": "if($1 < 0, 0, $1)",
    "rms": "sqrt(avg($1 * $1))",
    "month": "CAST(date_trunc('month', $1) AS DATE)",
    "whole": "CAST(round_even(greatest(coalesce($1, 0), 0), 0) AS BIGINT)",
    "nearly_whole": "CAST(round_even(round(greatest(coalesce($1, 0), 0), 9), 0) AS BIGINT)",
}


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        path.stem for path in _SQL_DIR.glob("*/*.sql") if path.parent.name != "parts"
    )


def _read_sql(name: str) -> str:
    [path] = _SQL_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")


def expand_macros(sql: str) -> str:
    """Recursively expand every ``@name(argument)`` macro in a SQL string."""

    def expand_match(match: re.Match) -> str:
        name, argument = match.groups()
        return expand_macros(
            (_MACROS.get(name) or _read_sql(name)).replace("$1", argument)
        )

    return re.sub(r"@(\w+)\(([\w.]+)\)", expand_match, sql)


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    sql = _read_sql(name)
    if uses_match := re.match(r"-- uses: (.*)", sql):
        for dependency in uses_match[1].split(", "):
            _collect_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(name, expand_macros(sql))


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
