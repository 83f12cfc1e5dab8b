"""Helpers that prevent repeated evaluation of expensive expressions and slow generated code."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, so downstream filters reuse it instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expressions, once per reference and projection.
    It never pushes a filter below the generator that produces its input.
    """
    return F.explode(F.array(value))


def non_null_pushdown_barrier(value: Column) -> Column:
    """Like ``pushdown_barrier``, but drop rows where ``value`` is null."""
    return F.explode(F.array_compact(F.array(value)))


def codegen_barrier(value: Column) -> Column:
    """Wrap a cheap ``value`` to exclude its projection from whole-stage codegen, so it compiles into smaller methods.

    Fused with adjacent operators, a very wide projection becomes one method that is too large to JIT-compile.
    """
    return let(value, lambda x: x)
