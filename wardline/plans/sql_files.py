"""Load the DuckDB SQL files stored alongside the plans."""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable


def list_sql_names() -> list[str]:
    """List the plans that have a SQL file, excluding shared subqueries (names starting with an underscore)."""
    return sorted(name for name in _find_sql_files() if not name.startswith("_"))


def read_sql(name: str) -> str:
    """Read a plan's SQL, replacing each ``{{other}}`` placeholder with that file's query in parentheses."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{read_sql(match[1])})", template)


@cache
def _find_sql_files() -> dict[str, Traversable]:
    resources = (
        file
        for subdir in files(__package__).iterdir()
        if subdir.is_dir()
        for file in subdir.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file
        for file in resources
        if file.name.endswith(".sql")
    }
