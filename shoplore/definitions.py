"""Reference implementations in DuckDB SQL, used by tests to validate the Spark jobs.

Each definition is stored as `sql/<name>.sql` next to the code it validates. It can query the exports as tables of the
same name, as well as other definitions declared as dependencies in a `-- uses: a, b` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(resolved for dep in deps for resolved in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


def list_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_files())


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the definition `name`, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
