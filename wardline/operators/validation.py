"""Row validation against an entity's rules. Rules compile to column expressions, so no shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.functions.binding import pushdown_barrier
from wardline.functions.cells import (
    decimal_number,
    null_if_blank,
    build_failure_reasons,
    whole_number,
)
from wardline.rules.expression import NUMBER, TEXT, Operand, to_sql
from wardline.rules.rulebook import CrossFieldRule, EntityRules, FieldRule
from wardline.vocabulary import NULL_MARKERS

_NUMBER_PARSERS = {"int": whole_number, "float": decimal_number}


def validate(
    df: DataFrame, rules: EntityRules, blanks: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Add ``reasons``, ``is_valid`` and ``warnings``, leaving the input columns unchanged.

    ``reasons`` lists missing required fields, then one entry for each other invalid field. Cross-field rules apply
    only to rows with no field errors: violated error rules go in ``reasons``, and ``warnings`` holds the 1-based
    indexes of violated warning rules. A value is missing if it is null, is in ``blanks``, or its column is absent.
    """
    checks = _RuleExpressions(rules, df.columns)
    return (
        df.withColumns(checks.cells(blanks))
        .withColumns(checks.numbers())
        .withColumn("_field_reasons", pushdown_barrier(checks.field_reasons()))
        .select(
            *map(sql.name, df.columns),
            checks.reasons().alias("reasons"),
            checks.warnings().alias("warnings"),
        )
        .withColumn("is_valid", F.size("reasons") == 0)
    )


def split_valid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into valid and invalid DataFrames. Every row appears in exactly one."""
    return validated_df.where("is_valid"), validated_df.where("NOT is_valid")


class _RuleExpressions:
    """Builds the validation expressions for an entity's rules over a table with the given columns."""

    def __init__(self, rules: EntityRules, columns: Sequence[str]):
        self.rules = rules
        self.columns = columns
        fields = dict.fromkeys(
            [
                *columns,
                *rules.required_fields,
                *(rule.name for rule in rules.field_rules),
            ]
        )
        self.cell = {field: f"_cell_{index}" for index, field in enumerate(fields)}
        numeric_rules = [
            rule for rule in rules.field_rules if rule.type in _NUMBER_PARSERS
        ]
        self.number = {
            rule.name: f"_number_{index}" for index, rule in enumerate(numeric_rules)
        }

    def cells(self, blanks: Sequence[str]) -> dict[str, Column]:
        null_value = F.expr("string(NULL)")
        return {
            alias: null_if_blank(field, blanks) if field in self.columns else null_value
            for field, alias in self.cell.items()
        }

    def numbers(self) -> dict[str, Column]:
        return {
            self.number[rule.name]: _NUMBER_PARSERS[rule.type](self.cell[rule.name])
            for rule in self.rules.field_rules
            if rule.name in self.number
        }

    def field_reasons(self) -> Column:
        required_checks = [
            {f"{self.cell[field]} IS NULL": f"missing_field:{field}"}
            for field in self.rules.required_fields
        ]
        field_checks = [self._failures(rule) for rule in self.rules.field_rules]
        return build_failure_reasons(*required_checks, *field_checks)

    def reasons(self) -> Column:
        error_rules = [
            rule for rule in self.rules.cross_field_rules if rule.severity == "error"
        ]
        if not error_rules:
            return F.col("_field_reasons")
        violations = build_failure_reasons(
            *(
                {self._is_broken(rule): f"cross_field:{rule.rule}"}
                for rule in error_rules
            )
        )
        return F.when(F.size("_field_reasons") > 0, F.col("_field_reasons")).otherwise(
            violations
        )

    def warnings(self) -> Column:
        indexes_sql = "".join(
            f", if(size(_field_reasons) = 0 AND {self._is_broken(rule)}, {index}, 0)"
            for index, rule in enumerate(self.rules.cross_field_rules, start=1)
            if rule.severity == "warning"
        )
        return F.expr(f"array_remove(array(0{indexes_sql}), 0)")

    def _failures(self, rule: FieldRule) -> dict[str, str]:
        """Map a field rule's SQL failure conditions to reasons. The first matching condition takes precedence."""
        text_col = self.cell[rule.name]
        numeric_col = self.number.get(rule.name)
        failures = {}
        if not rule.nullable and rule.name not in self.rules.required_fields:
            failures[f"{text_col} IS NULL"] = "missing_value"
        if numeric_col:
            failures[f"{numeric_col} IS NULL AND {text_col} IS NOT NULL"] = (
                f"type_{rule.type}"
            )
        if rule.type == "int" and rule.min is not None:
            failures[f"{numeric_col} < {sql.literal(rule.min)}"] = f"min:{rule.min}"
        if rule.type == "int" and rule.max is not None:
            failures[f"{numeric_col} > {sql.literal(rule.max)}"] = f"max:{rule.max}"
        if rule.type == "enum":
            failures[f"{text_col} NOT IN ({sql.literals(rule.values)})"] = "enum"
        if rule.type == "string" and rule.pattern:
            anchored_pattern = (
                rf"{'(?iu)' if rule.case_insensitive else ''}\A(?:{rule.pattern})\z"
            )
            failures[
                f"NOT regexp_like({text_col}, {sql.literal(anchored_pattern)})"
            ] = "pattern"
        return {
            condition: f"{rule.name}:{reason}" for condition, reason in failures.items()
        }

    def _is_broken(self, rule: CrossFieldRule) -> str:
        operands = {
            field: (
                Operand(self.number[field], NUMBER)
                if field in self.number
                else Operand(self.cell[field], TEXT)
            )
            for field in self.columns
        }
        return f"({to_sql(rule.rule, operands)} IS NOT TRUE)"
