"""Reference DuckDB SQL for each query, used by tests to verify the Spark results.

A query is defined in `sql/<name>.sql` next to its module. A first line such as
`-- uses: air_readings` declares dependencies on steps in the `sql/steps` directories, which are
prepended as CTEs.
"""

from __future__ import annotations

from pathlib import Path
from types import ModuleType

_USES_PREFIX = "-- uses:"


def load_sql_definitions(*modules: ModuleType) -> dict[str, str]:
    """Return the complete SQL for each query in the given modules, keyed by query name."""
    steps = _read_sql_files(Path(__file__).parent, "*/sql/steps/*.sql")
    return {
        name: _prepend_ctes(sql, steps)
        for module in modules
        for name, sql in _read_sql_files(
            Path(module.__file__).parent, "sql/*.sql"
        ).items()
    }


def _read_sql_files(directory: Path, pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(directory.glob(pattern))
    }


def _prepend_ctes(sql: str, steps: dict[str, str]) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{steps[name]})" for name in _resolve_dependencies(sql, steps)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str, steps: dict[str, str]) -> list[str]:
    """Return the direct and transitive step dependencies of `sql` in topological order."""
    first_line = sql.partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(steps[name], steps), name)
        )
    )
