"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each package has one file per result in its ``sql`` folder. The SQL favours readability over scalability:
it documents each metric for analysts, and the tests validate the Spark jobs against it.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_definitions(*folders: Path) -> dict[str, str]:
    """Load every SQL definition under `folders` (default: this package) as a query over the source tables.

    A file may reference other definitions by name; these are prepended as CTEs in dependency order.
    """
    sql_paths = (
        path
        for folder in folders or [PACKAGE_DIR]
        for path in sorted(folder.rglob("*.sql"))
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}
    dependencies = {
        name: sorted(sql_by_name.keys() & set(_TABLE_REFERENCE_PATTERN.findall(sql)))
        for name, sql in sql_by_name.items()
    }
    required_ctes: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        required_ctes[name] = [
            *dict.fromkeys(
                cte
                for dependency in dependencies[name]
                for cte in required_ctes[dependency]
            ),
            name,
        ]
    return {
        name: "WITH "
        + ",\n".join(f"{cte} AS (\n{sql_by_name[cte]})" for cte in ctes)
        + f"\nSELECT * FROM {name}"
        for name, ctes in required_ctes.items()
    }
