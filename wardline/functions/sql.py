"""Safe quoting for Spark SQL expressions generated from rule files and lookup tables."""

from collections.abc import Iterable, Mapping


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a value as a SQL literal. Dollar signs are escaped because Spark expands ``${...}`` even in strings."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(value)


def literals(values: Iterable[str | float]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def constant_map(mapping: Mapping[str, str | float]) -> str:
    """Format a small mapping as a SQL map literal."""
    return f"map({literals(item for pair in mapping.items() for item in pair)})"


def lookup(mapping: Mapping[str, str | float], key: str) -> str:
    """Build SQL that looks up the expression ``key`` in a small mapping, returning null if it is missing."""
    return f"try_element_at({constant_map(mapping)}, {key})" if mapping else "NULL"
