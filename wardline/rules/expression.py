"""Compile cross-field rules, written as Python boolean expressions, to Spark SQL.

An expression is never executed by Python. It may use field names, constants, arithmetic, comparisons, ``in``,
``is None``, ``and``, ``or`` and ``not``; anything else is rejected. A missing value equals only ``None``. The SQL
evaluates to null where Python would raise, e.g. for an unknown field or an ordering comparison on a missing value.
"""

import ast
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from wardline.functions import sql

TEXT = "text"
NUMBER = "number"
BOOLEAN = "boolean"
NONE = "none"

_ORDERING_OPERATORS = {ast.Lt: "<", ast.LtE: "<=", ast.Gt: ">", ast.GtE: ">="}
_ARITHMETIC_FUNCTIONS = {
    ast.Add: "try_add",
    ast.Sub: "try_subtract",
    ast.Mult: "try_multiply",
    ast.Div: "try_divide",
}
_FAILURE = "boolean(NULL)"


class RuleError(ValueError):
    """A rule file or one of its rules is malformed."""


class Operand(NamedTuple):
    """A typed SQL expression. Null means "missing" for a field and "cannot be evaluated" for a computed value."""

    sql: str
    kind: str
    computed: bool = False


def to_sql(rule: str, fields: Mapping[str, Operand]) -> str:
    """Compile a rule over the given fields to a SQL condition."""
    try:
        tree = ast.parse(rule.strip(), mode="eval")
    except (SyntaxError, ValueError) as error:
        raise RuleError(f"{rule!r} is not an expression") from error
    return _compile_truthiness(_compile_operand(tree.body, fields))


def _compile_operand(node: ast.expr, fields: Mapping[str, Operand]) -> Operand:
    match node:
        case ast.Name(id=name):
            return fields.get(name, _boolean_operand(_FAILURE))
        case ast.Constant(value=None):
            return Operand("NULL", NONE)
        case ast.Constant(value=bool(flag)):
            return Operand(str(flag), BOOLEAN)
        case ast.Constant(value=str(text)):
            return Operand(sql.literal(text), TEXT)
        case ast.Constant(value=int(number) | float(number)):
            return Operand(sql.literal(float(number)), NUMBER)
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            return _boolean_operand(
                f"NOT {_compile_truthiness(_compile_operand(inner, fields))}"
            )
        case ast.UnaryOp(op=ast.USub(), operand=inner):
            return _compile_operand(
                ast.BinOp(ast.Constant(0), ast.Sub(), inner), fields
            )
        case ast.BinOp(left=left, op=op, right=right) if (
            type(op) in _ARITHMETIC_FUNCTIONS
        ):
            lhs = _compile_operand(left, fields)
            rhs = _compile_operand(right, fields)
            result = (
                f"{_ARITHMETIC_FUNCTIONS[type(op)]}({lhs.sql}, {rhs.sql})"
                if lhs.kind == rhs.kind == NUMBER
                else "double(NULL)"
            )
            return Operand(result, NUMBER, computed=True)
        case ast.BoolOp(op=op, values=values):
            return _compile_short_circuit(
                [
                    _compile_truthiness(_compile_operand(value, fields))
                    for value in values
                ],
                isinstance(op, ast.Or),
            )
        case ast.Compare(left=left, ops=ops, comparators=comparators):
            comparisons = zip([left, *comparators], ops, comparators)
            return _compile_short_circuit(
                [
                    _compile_comparison(lhs, op, rhs, fields)
                    for lhs, op, rhs in comparisons
                ],
                stop_at=False,
            )
    raise RuleError(f"{ast.unparse(node)!r} is not allowed in a rule")


def _compile_comparison(
    left: ast.expr, op: ast.cmpop, right: ast.expr, fields: Mapping[str, Operand]
) -> str:
    lhs = _compile_operand(left, fields)
    negation = "NOT " if isinstance(op, ast.NotIn | ast.NotEq | ast.IsNot) else ""
    if isinstance(op, ast.In | ast.NotIn) and isinstance(
        right, ast.Tuple | ast.List | ast.Set
    ):
        matches = [
            _compile_equality(lhs, _compile_operand(item, fields))
            for item in right.elts
        ]
        return f"({negation}({' OR '.join(matches) or 'false'}))"
    rhs = _compile_operand(right, fields)
    if isinstance(op, ast.In | ast.NotIn):
        return (
            f"({negation}contains({rhs.sql}, {lhs.sql}))"
            if lhs.kind == rhs.kind == TEXT
            else _FAILURE
        )
    if type(op) in _ORDERING_OPERATORS:
        return (
            f"({lhs.sql} {_ORDERING_OPERATORS[type(op)]} {rhs.sql})"
            if lhs.kind == rhs.kind != NONE
            else _FAILURE
        )
    return f"({negation}{_compile_equality(lhs, rhs)})"


def _compile_equality(lhs: Operand, rhs: Operand) -> str:
    if NONE in (lhs.kind, rhs.kind):
        equality_sql = f"({lhs.sql} IS NULL AND {rhs.sql} IS NULL)"
    else:
        equality_sql = (
            f"coalesce({lhs.sql} = {rhs.sql}, false)"
            if lhs.kind == rhs.kind
            else "false"
        )
    failure_sql = " OR ".join(
        f"{operand.sql} IS NULL" for operand in (lhs, rhs) if operand.computed
    )
    return f"if({failure_sql}, NULL, {equality_sql})" if failure_sql else equality_sql


def _compile_short_circuit(conditions: list[str], stop_at: bool) -> Operand:
    """Compile a left-to-right ``or`` (if ``stop_at``) or ``and``. Unlike in SQL, a null on the left always propagates."""

    def combine(left: str, right: str) -> str:
        return (
            f"get(array({right}, true), int({left}))"
            if stop_at
            else f"get(array(false, {right}), int({left}))"
        )

    return _boolean_operand(reduce(combine, conditions))


def _compile_truthiness(operand: Operand) -> str:
    if operand.kind == BOOLEAN:
        return operand.sql
    if operand.kind == NONE:
        return "false"
    truthy_sql = f"({operand.sql} != {sql.literal('' if operand.kind == TEXT else 0)})"
    return truthy_sql if operand.computed else f"coalesce({truthy_sql}, false)"


def _boolean_operand(condition: str) -> Operand:
    return Operand(f"({condition})", BOOLEAN, computed=True)
