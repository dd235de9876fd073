"""DuckDB reference queries used to independently validate Spark job output.

Queries live in the ``sql`` directory next to the jobs. A ``{name}`` placeholder expands to ``name.sql`` as a subquery.
"""

import re
from importlib.resources import files

_PACKAGES = ("haulcast.plans", "haulcast.streaming")


def load_sql_sources() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    sql_files = (
        path for package in _PACKAGES for path in (files(package) / "sql").iterdir()
    )
    return {path.name.removesuffix(".sql"): path.read_text() for path in sql_files}


def build_check_sql(name: str) -> str:
    """Expand placeholders into a self-contained query that reads from views named after the input tables."""
    sources = load_sql_sources()

    def expand(statement: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}",
            lambda match: f"(\n{expand(sources[match[1]])})",
            statement,
        )

    return expand(sources[name])
