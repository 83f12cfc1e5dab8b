"""Parse blanks, numbers and lists from the raw text cells of a form."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.vocabulary import NULL_MARKERS

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Group 1 captures the full number, group 2 its integer part.
_NUMBER = r"\A\p{IsWhite_Space}*+(([+-]?[0-9]++)(?:\.[0-9]++)?)\p{IsWhite_Space}*+\z"


def null_if_blank(column: str, blanks: Sequence[str] = NULL_MARKERS) -> Column:
    """Return the cell as a string, or null if it exactly matches one of ``blanks``."""
    cell = f"string({sql.name(column)})"
    return F.expr(
        f"if({cell} IN ({sql.literals(blanks)}), NULL, {cell})" if blanks else cell
    )


def whole_number(column: str) -> Column:
    """Parse a plain decimal number and truncate it toward zero, returning null if it is invalid.

    The result is a double, so that a number of any length still compares correctly with a bound.
    """
    return _extract_number(column, 2)


def decimal_number(column: str) -> Column:
    """Parse a plain decimal number. Return null for anything else, including exponents, units and decimal commas."""
    return _extract_number(column, 1)


def _extract_number(column: str, group: int) -> Column:
    cell = f"string({sql.name(column)})"
    # Fast path: empty or short digit-only cells skip the regex and avoid the exception overhead of a failed cast.
    use_fast_path = (
        f"octet_length({cell}) <= 9 AND trim(LEADING '0123456789' FROM {cell}) = ''"
    )
    digits = f"regexp_extract({cell}, {sql.literal(_NUMBER)}, {group})"
    return F.expr(
        f"if({use_fast_path}, if({cell} = '', NULL, try_cast({cell} AS int)), try_cast({digits} AS double))"
    )


def remove_empty_items(items: Column | str) -> Column:
    """Remove nulls and empty strings from an array. A null array becomes empty."""
    return F.coalesce(F.array_remove(F.array_compact(items), ""), F.array())


def split_pipe_delimited(cell: Column) -> Column:
    """Trim an ``a|b|c`` cell and split it into non-empty items. Individual items are not trimmed."""
    return F.coalesce(
        F.array_remove(F.split(F.btrim(cell, F.lit(WHITE_SPACE)), r"\|"), ""), F.array()
    )


def build_failure_reasons(*checks: Mapping[str, str]) -> Column:
    """Build an array with at most one failure reason per check, in check order.

    Each check maps SQL conditions to reasons, and its first true condition supplies the reason.
    """
    cases = (
        " ".join(
            f"WHEN {condition} THEN {sql.literal(reason)}"
            for condition, reason in check.items()
        )
        for check in checks
        if check
    )
    items = "".join(f", CASE {case} ELSE '' END" for case in cases)
    # Use a placeholder because array_remove supports codegen, whereas filtering out nulls does not.
    return F.expr(f"array_remove(array(''{items}), '')")
