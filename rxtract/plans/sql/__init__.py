"""DuckDB SQL reference implementations for independently verifying the jobs' results.

``<job>.sql`` reads the input tables as views with the same names. An ``-- include: a, b`` directive
expands to the common table expressions in ``shared/a.sql`` and ``shared/b.sql``. The statements are
written to be easy to verify on small data and are not intended to scale.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include: (.+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Return the expanded SQL statement for each job that has one, keyed by job name."""
    scripts = sorted(files(__name__).iterdir(), key=lambda script: script.name)
    return {
        script.name.removesuffix(".sql"): expand_includes(script.read_text("utf-8"))
        for script in scripts
        if script.name.endswith(".sql")
    }


def expand_includes(sql: str) -> str:
    """Recursively replace include directives with the shared SQL they reference."""
    return _INCLUDE_PATTERN.sub(
        lambda match: ",\n".join(map(_load_shared_sql, match[1].split(", "))), sql
    )


def _load_shared_sql(name: str) -> str:
    return expand_includes(
        (files(__name__) / "shared" / f"{name}.sql").read_text("utf-8")
    ).rstrip()
