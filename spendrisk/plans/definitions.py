"""Reference implementations of the exact reports in plain DuckDB SQL.

The queries in `sql/` favor clarity over scalability, and the tests compare each report with its
reference query. A query may read the input tables, other queries and the shared steps in
`sql/steps/`. A `-- use a for b` directive replaces step `b` with step `a`, for example to score
quarterly snapshots instead of current data.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_reports() -> list[str]:
    """Return the names of the reports that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_report_sql(report: str) -> str:
    """Build a self-contained query for the report, with its dependencies included as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }
    for replacement, step in re.findall(r"-- use (\w+) for (\w+)", queries[report]):
        queries[step] = queries[replacement]

    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[name]):
            if dependency in queries and dependency not in ctes:
                add_cte(dependency)
        ctes[name] = f"{name} AS MATERIALIZED (\n{queries[name]})"

    add_cte(report)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {report}"
