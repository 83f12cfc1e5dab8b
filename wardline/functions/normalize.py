"""Normalize free-text form fields to the canonical values that the models accept."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.functions.binding import let
from wardline.functions.cells import WHITE_SPACE, whole_number
from wardline.vocabulary import (
    BOUNDS,
    CODES,
    CONDITIONS,
    CONDITIONS_FIELD,
    DEFAULT_CODES,
    FORM_FIELDS,
    NO_CONDITION,
    DISPLAY_LABELS,
)

# Lowercase aliases accepted in place of a code. Each also matches without its accents.
ALIASES = {
    "sexo": {"masculino": "M", "hombre": "M", "femenino": "F", "mujer": "F"},
    "fumador": {
        "sí": "si",
        "fumador": "si",
        "ex-fumador": "exfumador",
        "ex fumador": "exfumador",
    },
    "embarazo": {"sí": "si"},
    "motivo_principal": {
        "dolor torácico": "dolor_toracico",
        "dificultad respiratoria": "dificultad_respiratoria",
        "dolor abdominal": "dolor_abdominal",
        "síntomas neurológicos": "sintomas_neurologicos",
    },
    "duracion_sintomas": {
        "1-3 días": "1-3d",
        "4-7 días": "4-7d",
        "más de 1 semana": ">1sem",
    },
    "tos": {"con flema": "con_flema"},
    "contacto_covid_reciente": {"sí": "si"},
}
# The only accented spellings of chronic conditions that are recognised.
CONDITION_ALIASES = {"hipertensión": "hipertension", "cardiopatía": "cardiopatia"}

# Measurements are never clamped or defaulted; missing values stay null.
MEASUREMENTS = ("peso_kg", "altura_cm")

_ACCENT_TRANSLATION = str.maketrans("áéíóú", "aeiou")


def normalize_code(field: str) -> Column:
    """Map a code or alias to its canonical code, ignoring case and padding. Fall back to the field's default."""
    code_map = {value.lower(): value for value in CODES[field]}
    for alias, value in ALIASES.get(field, {}).items():
        code_map[alias] = code_map[alias.translate(_ACCENT_TRANSLATION)] = value
    cell = sql.name(field)
    matched_code = sql.lookup(
        code_map, f"lower(btrim({cell}, {sql.literal(WHITE_SPACE)}))"
    )
    default = sql.literal(DEFAULT_CODES[field])
    return F.expr(
        f"if({cell} IN ({sql.literals(CODES[field])}), {cell}, coalesce({matched_code}, {default}))"
    )


def normalize_integer(field: str, number: Column, default: Column | int = 0) -> Column:
    """Fill nulls with ``default`` and clamp to the field's bounds. Measurements are only cast to int."""
    if field in MEASUREMENTS:
        return number.try_cast("int")
    low, high = BOUNDS[field]
    return F.least(
        F.greatest(F.coalesce(number, F.lit(default)), F.lit(low)), F.lit(high)
    ).cast("int")


def normalize_text_field(field: str, default: Column | int = 0) -> Column:
    """Normalize a categorical or integer field from its raw text."""
    return (
        normalize_code(field)
        if field in CODES
        else normalize_integer(field, whole_number(field), default)
    )


def condition_items(cell: Column) -> Column:
    """Split a delimited string on pipes if it contains any, otherwise on commas."""
    return F.when(cell.contains("|"), F.split(cell, r"\|")).otherwise(
        F.split(cell, ",")
    )


def conditions(items: Column) -> Column:
    """Return the recognised conditions, deduplicated in input order. Keep ``ninguna`` only if there are no others."""
    code_map = {item: item for item in (*CONDITIONS, NO_CONDITION)} | CONDITION_ALIASES
    lookup = F.expr(sql.constant_map(code_map))

    def normalize_item(item: Column) -> Column:
        return F.try_element_at(
            lookup, F.translate(F.lower(F.btrim(item, F.lit(WHITE_SPACE))), " -", "__")
        )

    def drop_conflicting_none(codes: Column) -> Column:
        return F.when(F.size(codes) > 1, F.array_remove(codes, NO_CONDITION)).otherwise(
            codes
        )

    cleaned = F.coalesce(
        let(
            F.array_distinct(F.array_compact(F.transform(items, normalize_item))),
            drop_conflicting_none,
        ),
        F.array(),
    )
    # The higher-order functions above are interpreted, so short arrays that are already clean take a codegen fast path.
    size = F.size(items)
    first = F.get(items, 0)
    second = F.get(items, 1)
    is_clean_pair = (
        (size == 2)
        & first.isin(*CONDITIONS)
        & second.isin(*CONDITIONS)
        & (first != second)
    )
    return (
        F.when(items.isNull() | ((size == 1) & (first == "")), F.array())
        .when(
            ((size == 1) & first.isin(*CONDITIONS, NO_CONDITION)) | is_clean_pair, items
        )
        .otherwise(cleaned)
    )


def build_model_input(raw_conditions: Column) -> Column:
    """Build the scorer input struct from a row's typed form columns and its ``raw_conditions`` array."""
    fields = {field: normalize_code(field) for field in CODES}
    fields |= {field: normalize_integer(field, F.col(field)) for field in BOUNDS}
    fields[CONDITIONS_FIELD] = conditions(raw_conditions)
    return F.struct(*(fields[field].alias(field) for field in FORM_FIELDS))


def screen_label_to_code(field: str) -> Column:
    """Map an exact display label to its code, leaving other values unchanged."""
    cell = sql.name(field)
    return F.expr(
        f"coalesce({sql.lookup(dict(zip(DISPLAY_LABELS[field], CODES[field])), cell)}, {cell})"
    )
