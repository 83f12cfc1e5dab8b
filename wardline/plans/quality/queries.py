"""Validation, normalisation and audits."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import clock, normalize
from wardline.jobs import audits, gates, quality
from wardline.operators.validation import validate
from wardline.plans.common import AS_OF, open_or_create_store
from wardline.rules.rulebook import RETURNING_PATIENT_RULES, load_rules
from wardline.sources.tables import read_table, read_tables
from wardline.sources.web_forms import decode_display_labels
from wardline.vocabulary import (
    CONDITIONS_FIELD,
    PATIENT_FIELDS,
    ROW_KEY,
    SYMPTOM_FIELDS,
)


def form_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate each staged form against the default rules and list all its rejection reasons."""
    forms = read_table(spark, data_dir, "intake_rows")
    accepted, rejected = quality.write_validation_results(
        open_or_create_store(spark, data_dir, at=store_dir), forms, load_rules()
    )
    return accepted.union(rejected).select(*ROW_KEY, "is_valid", "reasons")


def custom_rule_validation(
    spark: SparkSession,
    data_dir: str,
    rule_file: str | None = None,
    entity: str = "returning_patient",
) -> DataFrame:
    """Validate each staged form against a custom rule file, defaulting to the returning-patient rules."""
    rules = load_rules(rule_file or RETURNING_PATIENT_RULES, entity)
    validated_forms = validate(read_table(spark, data_dir, "intake_rows"), rules)
    return validated_forms.select(*ROW_KEY, "is_valid", "reasons").distinct()


def cross_field_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted forms with inconsistent sex and pregnancy values."""
    return quality.form_warnings(
        read_table(spark, data_dir, "intake_rows"), load_rules()
    )


def reject_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine each rejected form with its raw values, rejection reasons and source."""
    forms = read_table(spark, data_dir, "intake_rows")
    return quality.quarantine_invalid_rows(
        open_or_create_store(spark, data_dir, at=store_dir), forms, load_rules()
    )


def reject_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejections by failed rule, by source file, by day and overall."""
    return quality.summarize_quality(
        read_table(spark, data_dir, "intake_rows"), load_rules()
    )


def intake_dedup_first_wins(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate forms by patient ID, keeping the first and quarantining the rest."""
    forms = read_table(spark, data_dir, "intake_rows")
    dedup_results = quality.quarantine_duplicates(
        open_or_create_store(spark, data_dir, at=store_dir), forms, load_rules()
    )
    return dedup_results.select(*ROW_KEY, "pseudo_id", "kept", "reject_reason")


def patient_fields_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each staged form's patient fields for model input."""
    fields = [
        normalize.normalize_text_field(field).alias(field)
        for field in PATIENT_FIELDS
        if field != CONDITIONS_FIELD
    ]
    return (
        read_table(spark, data_dir, "intake_rows").select(*ROW_KEY, *fields).distinct()
    )


def symptom_fields_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each staged form's symptom fields for model input. A missing hour defaults to the UTC hour received."""
    defaults = {"hora_envio": clock.utc_hour("received_at")}
    fields = [
        normalize.normalize_text_field(field, defaults.get(field, 0)).alias(field)
        for field in SYMPTOM_FIELDS
    ]
    return (
        read_table(spark, data_dir, "intake_rows").select(*ROW_KEY, *fields).distinct()
    )


def chronic_list_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged form's free-text chronic conditions into a normalised list."""
    conditions = normalize.conditions(
        normalize.condition_items(F.col(CONDITIONS_FIELD))
    )
    raw_conditions = (
        read_table(spark, data_dir, "intake_rows")
        .select(*ROW_KEY, CONDITIONS_FIELD)
        .distinct()
    )
    return raw_conditions.select(*ROW_KEY, conditions.alias("conditions"))


def web_form_label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map web form display labels to codes, treating a weight or height of 0 as missing."""
    return decode_display_labels(read_table(spark, data_dir, "web_forms")).distinct()


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constraint and referential integrity violations in stored patients and admissions."""
    return audits.find_constraint_violations(
        *read_tables(spark, data_dir, "patients", "admissions")
    )


def provenance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records with missing provenance (source, timestamp or process)."""
    tables = ("patients", "admissions", "form_scores", "radiograph_scores")
    return audits.count_missing_provenance(
        {table: read_table(spark, data_dir, table) for table in tables}
    )


def timestamp_sanity_audit(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Quarantine admissions, events and images with future or implausibly old timestamps."""
    tables = {
        table: read_table(spark, data_dir, table)
        for table in audits.AUDITED_TIMESTAMP_COLUMNS
    }
    return audits.quarantine_invalid_timestamps(
        open_or_create_store(spark, data_dir, at=store_dir), tables, now
    )


def service_quality_summary(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
    service: str | None = None,
) -> DataFrame:
    """Summarise rejections at each ingestion gate by service, source and failed rule, per day or over a time range."""
    rules = load_rules(), load_rules(entity="radiografia")
    return gates.summarize_gates(
        partial(read_table, spark, data_dir), *rules, since, until, service
    )
