"""Reference implementations of each job's output in plain DuckDB SQL.

`<job>.sql` lives in the `sql` directory of the job's package and reads the input tables by name. It
is written for clarity rather than scale, and the tests compare the job's output against it. A file
that covers only some of a job's columns is named after those columns. A first line of the form
`-- uses: a, b` lists shared relations, which are defined in `trendlake/sql` and inlined as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _inline_shared_relations(sql: str) -> str:
    uses_match = re.match(r"-- uses: (.*)\n", sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{load_shared_relation(name)})"
        for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql[uses_match.end() :]})\n"


def load_shared_relation(name: str) -> str:
    """Load the SQL for a shared relation, with its dependencies inlined."""
    return _inline_shared_relations((_PACKAGE_DIR / "sql" / f"{name}.sql").read_text())


def load_sql_definitions() -> dict[str, str]:
    """Load each reference query with its dependencies inlined, keyed by file stem."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {file.stem: _inline_shared_relations(file.read_text()) for file in files}
