"""Export printable patient sheets. Spark assembles and formats each record; the PDF sink only handles page layout."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clock, display
from wardline.functions.cells import remove_empty_items
from wardline.jobs.patient_lists import HISTORY_CHUNK_SIZE, details
from wardline.sources import keyed
from wardline.sources.pdf import HEADING, NOTE, TEXT, TITLE, write_pdfs
from wardline.sources.store import Store
from wardline.vocabulary import (
    CONDITIONS_FIELD,
    NO_CONDITION,
    SYMPTOM_FIELDS,
    TRIAGE_SUFFIXES,
)

SHEETS_TABLE = "patient_sheets"

_DISCLAIMER = "Hoja automática de apoyo: no reemplaza la valoración clínica. El paciente figura solo por su seudónimo."


def export_sheets(
    store: Store,
    patients: DataFrame,
    admissions: DataFrame,
    form_scores: DataFrame,
    pseudo_id: str | None = None,
    volume_size: int = HISTORY_CHUNK_SIZE,
) -> DataFrame:
    """Write PDF sheets with patient details, latest predictions and all admissions, for one patient or all of them.

    Histories longer than ``volume_size`` admissions are split into one file per ``volume``. Returns one row per
    ``file`` with its full ``path``. The sheet index is updated only after all files have been written.
    """
    output_dir = f"{store.folder.uri}/sheets/export-{uuid.uuid4().hex}"
    # IDs are free text, so sanitize the file name. A hash keeps it unique and distributes files across directories.
    path_sql = """format_string('%1$.2s/%2$.40s-%1$.20s-%3$d.pdf',
                            sha2(pseudo_id, 256), regexp_replace(pseudo_id, '[^A-Za-z0-9-]', '-'), volume)"""
    documents = details(
        patients, admissions, form_scores, pseudo_id, volume_size
    ).select(
        "pseudo_id",
        "volume",
        F.size("admissions").alias("admissions"),
        "triage_class",
        "disease",
        F.expr(path_sql).alias("file"),
        _build_sheet_lines().alias("lines"),
    )
    written_df = write_pdfs(documents, output_dir).withColumn(
        "path", F.concat(F.lit(f"{output_dir}/"), "file")
    )
    with store.commit() as commit:
        return keyed.upsert(commit, SHEETS_TABLE, written_df, ["pseudo_id", "volume"])


def _format_line(style: str, template: str, *values: Column | str) -> Column:
    """Format a styled line of text, replacing null values with a dash."""
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    return F.format_string(
        style + template,
        *(F.coalesce(column.cast("string"), F.lit("-")) for column in columns),
    )


def _build_sheet_lines() -> Column:
    conditions = F.nullif(
        F.array_join(remove_empty_items(CONDITIONS_FIELD), ", "), F.lit("")
    )
    patient_lines = F.array(
        _format_line(TITLE, "Paciente %s", "pseudo_id"),
        _format_line(
            NOTE,
            "Fecha de registro: %s UTC · Tomo %s de %s",
            clock.format_utc("ingested_at"),
            "volume",
            "volumes",
        ),
        _format_line(HEADING, "Datos del paciente"),
        _format_line(
            TEXT,
            "Edad: %s · Sexo: %s · Peso (kg): %s · Altura (cm): %s",
            "edad",
            "sexo",
            "peso_kg",
            "altura_cm",
        ),
        _format_line(TEXT, "Fumador: %s · Embarazo: %s", "fumador", "embarazo"),
        _format_line(
            TEXT,
            "Enfermedades crónicas: %s",
            F.coalesce(conditions, F.lit(NO_CONDITION)),
        ),
    )
    history_heading = F.array(
        _format_line(
            HEADING,
            "Ingresos (%s en total), del más reciente al más antiguo",
            "admissions_total",
        )
    )
    disclaimer_lines = F.array(
        _format_line(HEADING, "Aviso"), _format_line(NOTE, _DISCLAIMER)
    )
    admission_lines = F.flatten(F.transform("admissions", _build_admission_lines))
    return F.array_compact(
        F.concat(
            patient_lines,
            _build_triage_lines(),
            _build_disease_lines(),
            history_heading,
            admission_lines,
            disclaimer_lines,
        )
    )


def _build_triage_lines() -> Column:
    percentages = (
        display.percent(F.col("triage_probabilities")[suffix])
        for suffix in TRIAGE_SUFFIXES
    )
    return F.array(
        _format_line(
            HEADING, "Triaje: %s", F.coalesce("triage_class", F.lit("sin resultado"))
        ),
        F.when(
            F.col("triage_class").isNotNull(),
            _format_line(
                TEXT,
                "Alta %s · Media %s · Baja %s · Modelo %s",
                *percentages,
                "triage_version",
            ),
        ),
        F.when(
            F.col("triage_low_confidence"),
            _format_line(NOTE, "Triaje de baja confianza."),
        ),
    )


def _build_disease_lines() -> Column:
    title = F.coalesce(
        display.differential_title(F.col("differential")),
        F.lit("Sospecha: sin resultado"),
    )
    return F.concat(
        F.array(_format_line(HEADING, "%s", title)),
        F.transform(
            "differential",
            lambda entry: _format_line(
                TEXT, "%s", display.format_differential_entry(entry)
            ),
        ),
        F.array(
            F.when(
                F.col("disease_low_confidence"),
                _format_line(NOTE, "Sospecha de baja confianza."),
            )
        ),
    )


def _build_admission_lines(admission: Column) -> Column:
    reason, *symptoms = (admission[field] for field in SYMPTOM_FIELDS)
    admitted_at = clock.format_utc(admission["fecha_ingreso"])
    return F.array(
        _format_line(
            TEXT, "%s UTC · n.º %s · %s", admitted_at, admission["admission_id"], reason
        ),
        _format_line(
            NOTE,
            "Duración %s · Dolor %s · Fiebre %s · Disnea %s · Tos %s · Contacto COVID %s · Hora %s",
            *symptoms,
        ),
    )
