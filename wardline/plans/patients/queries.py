"""Patient lists, searches, records and PDF sheets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import body_mass_index
from wardline.jobs import patient_lists, purge, sheets
from wardline.jobs.patient_lists import PatientFilter
from wardline.plans.common import (
    AS_OF,
    SEARCH_SINCE,
    run_available_now,
    open_or_create_store,
)
from wardline.sources.tables import read_table, read_tables
from wardline.streaming import board
from wardline.vocabulary import PATIENT_FIELDS

URGENT_ADULT_WOMEN = PatientFilter(
    min_age=18,
    max_age=120,
    sex="F",
    admitted_since=SEARCH_SINCE,
    admitted_until=AS_OF,
    triage_class="Alta",
)

_RECORD_TABLES = ("patients", "admissions", "form_scores")


def patient_list_page(
    spark: SparkSession, data_dir: str, limit: int = 50, offset: int = 0
) -> DataFrame:
    """Return a page of patients, newest first, with their latest admission, triage class and top suspected disease."""
    return patient_lists.get_patient_page(
        *read_tables(spark, data_dir, *_RECORD_TABLES), limit, offset
    ).selectExpr(
        "pseudo_id",
        "position",
        "total",
        "ingested_at",
        "edad",
        "sexo",
        "enfermedades_cronicas",
        "fecha_ingreso",
        "motivo_principal",
        "status AS triage_status",
        "triage_class",
        "disease AS disease_top_label",
        "disease_probability AS disease_top_probability",
    )


def patient_page_triage_filter(
    spark: SparkSession,
    data_dir: str,
    triage_class: str = "Alta",
    limit: int = 100,
    offset: int = 100,
) -> DataFrame:
    """Filter one page of the patient list by latest triage class."""
    patients, scores = read_tables(spark, data_dir, "patients", "form_scores")
    page = patient_lists.filter_page_by_triage_class(
        patients, scores, triage_class, limit, offset
    )
    return page.select(
        "pseudo_id", "position", "total", "edad", "score_id", "triage_class"
    )


def patient_search(
    spark: SparkSession,
    data_dir: str,
    filters: PatientFilter = URGENT_ADULT_WOMEN,
    page: int | None = None,
) -> DataFrame:
    """Search patients by age, sex, admission date and triage class, and paginate the results."""
    return patient_lists.search(
        *read_tables(spark, data_dir, *_RECORD_TABLES), filters, page
    )


def patient_latest_admission_view(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the materialised view of patients with their latest admission."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    patients, admissions = read_tables(spark, data_dir, "patients", "admissions")
    return patient_lists.refresh_latest_admission_view(store, patients, admissions)


def patient_board_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream patients, admissions and scores into a board with each patient's latest admission and prediction."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    return board.read_board(
        run_available_now(board.keep_board, store, data_dir, *_RECORD_TABLES)
    )


def patient_purge(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SEARCH_SINCE,
    store_dir: str | None = None,
) -> DataFrame:
    """Purge patients ingested before the cutoff from a copy of the tables, unless they have been admitted since."""
    tables = ("patients", *purge.PURGE_COUNTS.values())
    store = open_or_create_store(spark, data_dir, *tables, at=store_dir)
    patients = store.read("patients")
    admissions = store.read("admissions")
    recent_admissions = admissions.where(F.col("fecha_ingreso") >= F.lit(cutoff))
    active_patients = recent_admissions.selectExpr(
        "paciente_pseudo_id AS pseudo_id", "false AS authorised"
    ).distinct()
    purge_candidates = patients.where(F.col("ingested_at") < F.lit(cutoff)).select(
        "pseudo_id"
    )
    purge_results = purge.purge_patients(
        store,
        purge_candidates.join(active_patients, "pseudo_id", "left").fillna(True),
        AS_OF,
    )
    remaining_counts = purge.count_rows_per_patient(store, **dict(zip(tables, tables)))
    outcomes = (
        patients.select("pseudo_id")
        .join(purge_results, "pseudo_id", "left")
        .join(remaining_counts, "pseudo_id", "left")
    )
    return outcomes.fillna(0).selectExpr(
        "pseudo_id",
        "coalesce(outcome, 'kept') AS outcome",
        *purge.PURGE_COUNTS,
        f"{' + '.join(tables)} AS rows_left",
    )


def patient_detail(
    spark: SparkSession, data_dir: str, pseudo_id: str | None = None
) -> DataFrame:
    """Return each patient's fields, provenance, admissions, radiographs and latest predictions."""
    *tables, images = read_tables(spark, data_dir, *_RECORD_TABLES, "radiographs")
    return patient_lists.details(*tables, pseudo_id, radiographs=images).select(
        "pseudo_id",
        "volume",
        *PATIENT_FIELDS,
        "source",
        "ingested_at",
        "created_at",
        "admissions_total",
        "admissions",
        "radiographs_total",
        "radiographs",
        "status",
        "triage_class",
        "triage_probabilities",
        "triage_version",
        "triage_low_confidence",
        "differential",
        "disease_version",
        "disease_low_confidence",
    )


def patient_sheet_export(
    spark: SparkSession,
    data_dir: str,
    pseudo_id: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Export each patient's PDF sheet, splitting very long histories into volumes, and return one row per file."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    files = sheets.export_sheets(
        store, *read_tables(spark, data_dir, *_RECORD_TABLES), pseudo_id
    )
    return files.drop("path")


def patient_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's body mass index."""
    patients = read_table(spark, data_dir, "patients")
    return patients.select(
        "pseudo_id", "peso_kg", "altura_cm", body_mass_index().alias("imc")
    )
