"""Schemas and readers for the intake system's tables, stored as Parquet files or folders named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.sources.files import escape_glob
from wardline.vocabulary import (
    BOUNDS,
    CONDITIONS_FIELD,
    FORM_FIELDS,
    PATIENT_FIELDS,
    SYMPTOM_FIELDS,
)

# Jobs write these tables to a store under the same names, with additional job-specific columns.
STAGING_TABLE = "intake_rows"
PATIENTS_TABLE = "patients"
ADMISSIONS_TABLE = "admissions"
SCORES_TABLE = "form_scores"
EVENTS_TABLE = "system_events"
LOGS_TABLE = "container_logs"
IMAGES_TABLE = "radiographs"
IMAGE_SCORES_TABLE = "radiograph_scores"

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

_FIELD_TYPES = {field: "int" if field in BOUNDS else "string" for field in FORM_FIELDS}
_STORED_TYPES = _FIELD_TYPES | {CONDITIONS_FIELD: "array<string>"}
_PROVENANCE = "source string, ingested_at timestamp, processed_by string"


def _columns(fields: tuple[str, ...], types: dict[str, str]) -> str:
    return ", ".join(f"{field} {types[field]}" for field in fields)


FORM_TYPE = f"struct<{_columns(FORM_FIELDS, _STORED_TYPES)}>"
TRIAGE_PROBABILITIES_TYPE = "struct<alta double, media double, baja double>"
DISEASE_PROBABILITIES_TYPE = "array<struct<label string, probability double>>"

SCHEMAS = {
    "landing_files": "file_key string, uploaded_at timestamp, content binary",
    "intake_rows": f"""
        source_file string, row_index bigint, run_id string, received_at timestamp, pseudo_id string,
        {_columns(FORM_FIELDS, dict.fromkeys(FORM_FIELDS, "string"))},
        motivo string, nombre string, dni string, email string""",
    "web_forms": "correlation_id string, received_at timestamp, body string",
    "patients": f"pseudo_id string, {_columns(PATIENT_FIELDS, _STORED_TYPES)}, {_PROVENANCE}, created_at timestamp",
    "admissions": f"""
        admission_id bigint, paciente_pseudo_id string, fecha_ingreso timestamp, motivo string,
        {_columns(SYMPTOM_FIELDS, _STORED_TYPES)}, {_PROVENANCE}""",
    "form_scores": f"""
        score_id bigint, patient_pseudo_id string, admission_id bigint, status string, ficha_snapshot {FORM_TYPE},
        triage_probabilities {TRIAGE_PROBABILITIES_TYPE}, disease_probabilities {DISEASE_PROBABILITIES_TYPE},
        triage_version string, disease_version string, inference_time_ms int, reconciliation_status string,
        correlation_id string, {_PROVENANCE}""",
    "system_events": """
        event_id bigint, ts timestamp, service string, event string, level string, correlation_id string,
        message string, payload string""",
    "container_logs": """
        container string, compose_project string, compose_service string, logstream string, logged_at timestamp,
        collected_at timestamp, line string""",
    "labelled_forms": f"form_id bigint, {_columns(FORM_FIELDS, _FIELD_TYPES)}, target string, disease_target string",
    "radiographs": """
        radiograph_id bigint, filepath string, patient_pseudo_id string, uploaded_at timestamp, content binary""",
    "radiograph_scores": f"""
        score_id bigint, radiograph_id bigint, patient_pseudo_id string, model_version string,
        logits array<double>, inference_time_ms int, {_PROVENANCE}""",
    "model_files": "filepath string, content string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{escape_glob(data_dir)}/{table}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def add_missing_columns(df: DataFrame, table: str) -> DataFrame:
    """Add any missing columns of the table's schema as nulls, so that all downstream jobs can read the result."""
    missing = (
        column
        for column in StructType.fromDDL(SCHEMAS[table])
        if column.name not in df.columns
    )
    return df.withColumns(
        {column.name: F.lit(None).cast(column.dataType) for column in missing}
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving files.

    Micro-batches are limited to ``files_per_batch`` files or, by default, to a few scan tasks per core.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{table}.parquet}}")
