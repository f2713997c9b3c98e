"""DuckDB reference queries for validating the Spark jobs against a second engine.

Each statement is a ``.sql`` file next to the Spark query's code, named for what it computes. It reads the landing
tables as views and favours readability over speed. A ``-- uses: a, b`` line includes other statements as named CTEs.
"""

import re
from pathlib import Path
from string import Template

_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"

# Shared regular expressions, substituted for $NAME placeholders in the statements.
PATTERNS = {
    "SPACES": f"'{_WHITESPACE_PATTERN}+'",
    "PADDING": f"'^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$'",
    "NUMBER": rf"'^{_WHITESPACE_PATTERN}*([+-]?[0-9]+(\.[0-9]+)?){_WHITESPACE_PATTERN}*$'",
    "BEYOND_LATIN1": r"'[^\x00-\xFF]'",
}


def build_statement(name: str) -> str:
    """Build the named SQL statement, including its transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql(dep)})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql(name)})" if ctes else _load_sql(name)
    )


def _load_sql(name: str) -> str:
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return Template(path.read_text(encoding="utf-8")).safe_substitute(PATTERNS)


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", _load_sql(name), re.MULTILINE)
        for dep in line.split(", ")
    ]
    return [
        dep
        for direct_dep in direct_deps
        for dep in (*_resolve_dependencies(direct_dep), direct_dep)
    ]
