"""Reference DuckDB SQL that the tests use to compute each query's expected result.

Each statement is a file in the ``sql`` folder next to its query, written for clarity rather than
scale. It reads a dataset's tables and may reference another statement by name as a table.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def statement_names() -> list[str]:
    """Return the sorted names of all reference statements."""
    return sorted(_load_statements())


def expected_sql(name: str) -> str:
    """Build the SQL for the named statement, including its dependencies as CTEs."""
    statements, ctes = _load_statements(), {}

    def add_cte(cte_name: str) -> None:
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements[cte_name]):
            if table in statements and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
