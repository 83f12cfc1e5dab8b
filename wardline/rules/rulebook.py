"""Load and validate rule files (TOML, JSON or YAML) before any data is read."""

import json
import re
import tomllib
from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from wardline.operators.dedup import POLICIES
from wardline.rules.expression import RuleError, to_sql

DEFAULT_RULES = files(__package__) / "intake.toml"
RETURNING_PATIENT_RULES = files(__package__) / "returning_patient.toml"

FIELD_TYPES = ("int", "float", "enum", "string")
SEVERITIES = ("error", "warning")


@dataclass(frozen=True)
class FieldRule:
    """Constraints on a single field. Bounds apply to ``int``, values to ``enum`` and a pattern to ``string``."""

    name: str
    type: str = "string"
    nullable: bool = False
    min: int | None = None
    max: int | None = None
    values: list[str] | None = None
    pattern: str | None = None
    case_insensitive: bool = False

    def __post_init__(self) -> None:
        bounds = [bound for bound in (self.min, self.max) if bound is not None]
        _require(
            self.type in FIELD_TYPES, f"{self.name}: type must be one of {FIELD_TYPES}"
        )
        _require(
            isinstance(self.nullable, bool),
            f"{self.name}: nullable must be true or false",
        )
        _require(
            all(type(bound) in (int, float) for bound in bounds),
            f"{self.name}: bounds must be numbers",
        )
        _require(bounds == sorted(bounds), f"{self.name}: min is above max")
        if self.type == "enum":
            # YAML parses an unquoted no or yes as a boolean, which would never match a cell.
            _require(
                _is_string_list(self.values) and bool(self.values),
                f"{self.name}: values must be quoted texts",
            )
        if self.pattern is not None:
            try:
                re.compile(self.pattern)
            except re.error as error:
                raise RuleError(f"{self.name}: bad pattern: {error}") from error


@dataclass(frozen=True)
class CrossFieldRule:
    """A row-level expression. Violating an ``error`` rule rejects the row; a ``warning`` is only reported."""

    rule: str
    severity: str = "error"

    def __post_init__(self) -> None:
        _require(
            self.severity in SEVERITIES,
            f"{self.rule}: severity must be one of {SEVERITIES}",
        )
        to_sql(self.rule, {})


@dataclass(frozen=True)
class EntityRules:
    """All rules for one entity type. Violations are reported in rule order."""

    name: str
    required_fields: tuple[str, ...] = ()
    field_rules: tuple[FieldRule, ...] = ()
    cross_field_rules: tuple[CrossFieldRule, ...] = ()
    dedup_key: tuple[str, ...] = ()
    dedup_policy: str = "first_wins"


def load_rules(
    path: str | Path | Traversable = DEFAULT_RULES, entity: str = "paciente"
) -> EntityRules:
    """Load an entity's rules from a rule file. Raises ``RuleError`` if the file is malformed or lacks the entity."""
    source = Path(path) if isinstance(path, str) else path
    return parse_rules(
        _parse_rule_file(source.name, source.read_text(encoding="utf-8")), entity
    )


def parse_rules(document: Any, entity: str) -> EntityRules:
    """Validate every entity in a parsed rule file and return the rules for ``entity``."""
    _require(
        isinstance(document, dict) and isinstance(document.get("entities"), dict),
        "no entities are declared",
    )
    try:
        entities = {
            name: _parse_entity_rules(name, **config)
            for name, config in document["entities"].items()
        }
    except (TypeError, AttributeError) as error:
        raise RuleError(f"malformed rule file: {error}") from error
    _require(
        entity in entities,
        f"unknown entity {entity!r}; the file declares {', '.join(entities)}",
    )
    return entities[entity]


def _parse_entity_rules(
    name: str,
    required_fields: Any = None,
    field_rules: Any = None,
    cross_field_rules: Any = None,
    deduplication: Any = None,
) -> EntityRules:
    dedup_key = (deduplication or {}).get("key", [])
    dedup_key = [dedup_key] if isinstance(dedup_key, str) else dedup_key
    policy = (deduplication or {}).get("policy", "first_wins")
    _require(
        _is_string_list(required_fields or []),
        f"{name}: required_fields must list names",
    )
    _require(
        _is_string_list(dedup_key),
        f"{name}: the deduplication key must be a name or a list of names",
    )
    _require(policy in POLICIES, f"{name}: policy must be one of {tuple(POLICIES)}")
    return EntityRules(
        name,
        tuple(required_fields or ()),
        tuple(FieldRule(field, **rule) for field, rule in (field_rules or {}).items()),
        tuple(CrossFieldRule(**rule) for rule in cross_field_rules or ()),
        tuple(dedup_key),
        policy,
    )


def _parse_rule_file(file_name: str, text: str) -> Any:
    if file_name.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise RuleError(
                "reading YAML rule files needs the pyyaml package"
            ) from error
        parse, error_type = yaml.safe_load, yaml.YAMLError
    else:
        parse = json.loads if file_name.endswith(".json") else tomllib.loads
        error_type = ValueError
    try:
        return parse(text)
    except error_type as error:
        raise RuleError(f"cannot parse {file_name}: {error}") from error


def _is_string_list(value: Any) -> bool:
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise RuleError(message)
