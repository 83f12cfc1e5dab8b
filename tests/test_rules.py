import json
from itertools import product

import pytest

from tests.support import records, table, values
from wardline.operators.validation import split_valid, validate
from wardline.rules.expression import RuleError
from wardline.rules.rulebook import load_rules, parse_rules
from wardline.vocabulary import BOUNDS, CODES

EXPRESSIONS = [
    "a == 'x'",
    "a != 'x'",
    "not (a == 'x' and n == 1)",
    "a in ('x', None)",
    "a not in ['x', 'y']",
    "a in ()",
    "'x' in a",
    "a is None or a < 'y'",
    "n > 0 or a == 'x'",
    "a == 'x' or n > 0",
    "not (n > 0 and a == 'x')",
    "not (a == 'x' and n > 0)",
    "0 <= n < 2",
    "10 / n > 6",
    "n * 2 - 1 != -1",
    "n != '1'",
    "not n < 'x'",
    "a and not n",
    "unknown != 1",
    "a == 'x' or unknown == 1",
    "(n > 0) == True",
    'a != "it\'s ${env:HOME} \\\\"',
]


def entity(**config):
    return parse_rules({"entities": {"thing": config}}, "thing")


def evaluate_in_python(expression, row):
    try:
        return bool(eval(expression, {"__builtins__": {}}, row))
    except (TypeError, NameError, ZeroDivisionError):
        return False


def test_expressions_match_python_semantics(spark):
    rows = list(product(["x", "y", None, "it's ${env:HOME} \\"], [0, 1, 2, None]))
    rules = entity(
        field_rules={"n": {"type": "int", "nullable": True}},
        cross_field_rules=[{"rule": rule} for rule in EXPRESSIONS],
    )
    for row in records(validate(spark.createDataFrame(rows, "a string, n int"), rules)):
        assert row["reasons"] == [
            f"cross_field:{rule}"
            for rule in EXPRESSIONS
            if not evaluate_in_python(rule, row)
        ]


@pytest.mark.parametrize(
    "declared",
    [
        {"cross_field_rules": [{"rule": "__import__('os').getcwd()"}]},
        {"cross_field_rules": [{"rule": "a.__class__"}]},
        {"cross_field_rules": [{"rule": "a in (len(a),)"}]},
        {"cross_field_rules": [{"rule": "a =="}]},
        {"cross_field_rules": [{"rule": "a", "severity": "fatal"}]},
        {"cross_field_rules": ["a"]},
        {"field_rules": {"a": {"type": "date"}}},
        {"field_rules": {"a": {"type": "enum", "values": [False, "si"]}}},
        {"field_rules": {"a": {"type": "int", "min": 2, "max": 1}}},
        {"field_rules": {"a": {"type": "int", "min": "0"}}},
        {"field_rules": {"a": {"pattern": "("}}},
        {"field_rules": {"a": {"nulable": True}}},
        {"field_rules": ["a"]},
        {"required_fields": "a"},
        {"deduplication": {"key": "a", "policy": "random"}},
    ],
)
def test_rejects_malformed_rules(declared):
    with pytest.raises(RuleError):
        entity(**declared)


def test_rejects_unknown_entities_and_unparseable_files(tmp_path):
    with pytest.raises(RuleError, match="unknown entity"):
        load_rules(entity="nobody")
    (tmp_path / "rules.toml").write_text("entities = [")
    with pytest.raises(RuleError, match="cannot parse"):
        load_rules(tmp_path / "rules.toml")


def test_yaml_and_json_files_load_same_rules(tmp_path):
    pytest.importorskip("yaml")
    config = {
        "entities": {
            "paciente": {"field_rules": {"tos": {"type": "enum", "values": ["no"]}}}
        }
    }
    (tmp_path / "a.json").write_text(json.dumps(config))
    (tmp_path / "a.yaml").write_text(
        "entities:\n paciente:\n  field_rules:\n   tos: {type: enum, values: ['no']}"
    )
    assert load_rules(str(tmp_path / "a.json")) == load_rules(tmp_path / "a.yaml")


def test_default_rules_match_vocabulary(rules):
    assert {
        rule.name: (rule.min, rule.max)
        for rule in rules.field_rules
        if rule.type == "int"
    } == BOUNDS
    assert {
        rule.name: tuple(rule.values)
        for rule in rules.field_rules
        if rule.type == "enum"
    } == CODES


def test_validation_reports_missing_fields_first_and_preserves_all_rows(spark, rules):
    df = table(
        spark,
        "intake_rows",
        {"edad": "120.9"},
        {"edad": "150.0", "sexo": "m", "hora_envio": "NA"},
    )
    valid_df, rejected_df = split_valid(validate(df, rules))
    assert values(valid_df, "edad") == ["120.9"]
    assert values(rejected_df, "reasons") == [
        ["missing_field:hora_envio", "edad:max:120", "sexo:enum"]
    ]


def test_validation_reports_missing_columns_and_quotes_special_column_names(spark):
    rules = entity(
        required_fields=["gone"],
        field_rules={"a.b `c`": {"type": "float"}, "also_gone": {}},
    )
    df = spark.createDataFrame([("x",)], ["a.b `c`"])
    expected = ["missing_field:gone", "a.b `c`:type_float", "also_gone:missing_value"]
    assert values(validate(df, rules), "reasons") == [expected]
    assert values(validate(df, entity()), "reasons") == [[]]
