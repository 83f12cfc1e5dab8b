"""Patient list, search and detail queries, including each patient's latest admission and predictions."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.functions.cells import remove_empty_items
from wardline.jobs.decisions import (
    SCORE_ORDER,
    get_latest_triage,
    with_differential,
    with_triage_decision,
)
from wardline.operators.groups import latest_per_key
from wardline.operators.ordering import with_running_sums
from wardline.operators.paging import DEFAULT_PAGE_SIZE, paginate, take_page
from wardline.session import run_concurrently, materialize, get_shuffle_partitions
from wardline.sources import keyed
from wardline.sources.store import Commit, Store
from wardline.sources.tables import (
    ADMISSIONS_TABLE,
    PATIENTS_TABLE,
    SCHEMAS,
    SCORES_TABLE,
)
from wardline.vocabulary import CONDITIONS_FIELD, SYMPTOM_FIELDS, TRIAGE_CLASSES

LATEST_ADMISSION_VIEW = "patient_latest_admission"

# Maximum number of admissions in one chunk of a patient's history.
HISTORY_CHUNK_SIZE = 1000

# The tables that make up a patient record, mapped to their patient ID column.
_RECORD_TABLES = {
    PATIENTS_TABLE: "pseudo_id",
    ADMISSIONS_TABLE: "paciente_pseudo_id",
    SCORES_TABLE: "patient_pseudo_id",
}
_ADMISSION_ORDER = ("fecha_ingreso", "admission_id")
_MODEL_OUTPUTS = (
    "status",
    "triage_probabilities",
    "disease_probabilities",
    "triage_version",
    "disease_version",
)


@dataclass(frozen=True)
class PatientFilter:
    """Patient search criteria, all optional. Age bounds are inclusive and the time range is half-open."""

    min_age: int | None = None
    max_age: int | None = None
    sex: str | None = None
    admitted_since: datetime | None = None
    admitted_until: datetime | None = None
    triage_class: str | None = None


def get_latest_admissions(admissions: DataFrame) -> DataFrame:
    """Return each patient's most recent ``admission_id``, ``fecha_ingreso`` and ``motivo_principal``."""
    projected = admissions.selectExpr(
        "paciente_pseudo_id AS pseudo_id", *_ADMISSION_ORDER, "motivo_principal"
    )
    return latest_per_key(projected, ["pseudo_id"], _ADMISSION_ORDER)


def get_latest_predictions(form_scores: DataFrame) -> DataFrame:
    """Return each patient's latest score row, regardless of status, with its triage decision and differential."""
    projected = form_scores.selectExpr(
        "patient_pseudo_id AS pseudo_id", *SCORE_ORDER, *_MODEL_OUTPUTS
    )
    latest = latest_per_key(projected, ["pseudo_id"], SCORE_ORDER).withColumnRenamed(
        "ingested_at", "scored_at"
    )
    return with_differential(with_triage_decision(latest))


def refresh_latest_admission_view(
    store: Store, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Overwrite the materialized view that joins every patient to their most recent admission."""
    view = patients.join(
        get_latest_admissions(admissions), "pseudo_id", "left"
    ).selectExpr(
        "pseudo_id",
        "edad",
        "sexo",
        CONDITIONS_FIELD,
        "admission_id",
        "fecha_ingreso AS ultimo_ingreso",
        "motivo_principal AS ultimo_motivo",
    )
    with store.commit() as commit:
        return commit.replace(LATEST_ADMISSION_VIEW, view)


def get_patient_page(
    patients: DataFrame,
    admissions: DataFrame,
    form_scores: DataFrame,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return a page of the newest patients with their latest admission and predictions, and the ``total`` count."""
    page = _get_latest_patients(patients, limit, offset)
    latest_admissions = get_latest_admissions(
        _filter_to_page(admissions, "paciente_pseudo_id", page)
    )
    predictions = get_latest_predictions(
        _filter_to_page(form_scores, "patient_pseudo_id", page)
    )
    # Safe to broadcast: each side has at most one row per patient on the page.
    joined = page.join(F.broadcast(latest_admissions), "pseudo_id", "left").join(
        F.broadcast(predictions), "pseudo_id", "left"
    )
    return joined.withColumn(CONDITIONS_FIELD, remove_empty_items(CONDITIONS_FIELD))


def filter_page_by_triage_class(
    patients: DataFrame,
    form_scores: DataFrame,
    triage_class: str,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Filter a page of patients by latest triage class. The page may be short; ``search`` filters before paginating."""
    _validate_triage_class(triage_class)
    page = _get_latest_patients(patients, limit, offset)
    latest = get_latest_triage(_filter_to_page(form_scores, "patient_pseudo_id", page))
    return page.join(
        F.broadcast(latest.where(F.col("triage_class") == triage_class)), "pseudo_id"
    )


def search(
    patients: DataFrame,
    admissions: DataFrame,
    form_scores: DataFrame,
    filters: PatientFilter,
    page: int | None = None,
) -> DataFrame:
    """Paginate matching patients, most recently admitted first. ``fecha_ingreso`` is their latest within the range."""
    matches = patients
    if filters.min_age is not None:
        matches = matches.where(F.col("edad") >= filters.min_age)
    if filters.max_age is not None:
        matches = matches.where(F.col("edad") <= filters.max_age)
    if filters.sex is not None:
        matches = matches.where(F.col("sexo") == filters.sex)
    if filters.triage_class is not None:
        _validate_triage_class(filters.triage_class)
        triage_matches = get_latest_triage(form_scores).where(
            F.col("triage_class") == filters.triage_class
        )
        matches = matches.join(triage_matches, "pseudo_id", "left_semi")

    in_range = admissions.where(
        clock.in_half_open_range(
            F.col("fecha_ingreso"), filters.admitted_since, filters.admitted_until
        )
    )
    latest_admissions = in_range.groupBy(
        F.col("paciente_pseudo_id").alias("pseudo_id")
    ).agg(F.max("fecha_ingreso").alias("fecha_ingreso"))
    has_time_filter = (
        filters.admitted_since is not None or filters.admitted_until is not None
    )
    joined = matches.select("pseudo_id", "edad").join(
        latest_admissions, "pseudo_id", "inner" if has_time_filter else "left"
    )
    return paginate(joined, [F.desc("fecha_ingreso"), F.asc("pseudo_id")], page)


def details(
    patients: DataFrame,
    admissions: DataFrame,
    form_scores: DataFrame,
    pseudo_id: str | None = None,
    chunk_size: int = HISTORY_CHUNK_SIZE,
    radiographs: DataFrame | None = None,
) -> DataFrame:
    """Return one or all patient records: patient fields, latest predictions and all ``admissions``, newest first.

    Also includes ``radiographs`` if provided. Each record is one row, unless a history exceeds ``chunk_size``. It is
    then split across rows numbered by ``volume`` to keep the row size bounded.
    """
    admission_columns = (*_ADMISSION_ORDER, *SYMPTOM_FIELDS, "source")
    histories = {
        "admissions": admissions.selectExpr(
            "paciente_pseudo_id AS pseudo_id", *admission_columns
        )
    }
    if radiographs is not None:
        image_columns = ("uploaded_at", "radiograph_id", "filepath")
        histories["radiographs"] = radiographs.selectExpr(
            "patient_pseudo_id AS pseudo_id", *image_columns
        )
    id_filter = (
        F.col("pseudo_id").isNotNull()
        if pseudo_id is None
        else F.col("pseudo_id") == pseudo_id
    )

    # Generate the chunk rows first, then join on patient and chunk, so a long history is never gathered in one task.
    records = patients.where(id_filter).join(
        get_latest_predictions(form_scores).where(id_filter), "pseudo_id", "left"
    )
    for name, entries in histories.items():
        totals = (
            entries.where(id_filter)
            .groupBy("pseudo_id")
            .agg(F.count("*").alias(f"{name}_total"))
        )
        records = records.join(totals, "pseudo_id", "left").fillna({f"{name}_total": 0})
    max_entries = F.greatest(F.lit(1), *(f"{name}_total" for name in histories))
    records = (
        records.withColumn("volumes", F.ceil(max_entries / chunk_size).cast("int"))
        .withColumn("volume", F.explode(F.sequence(F.lit(1), "volumes")))
        .repartition(
            get_shuffle_partitions(patients.sparkSession), "pseudo_id", "volume"
        )
    )
    for name, entries in histories.items():
        records = records.join(
            _chunk_entries(entries.where(id_filter), name, chunk_size),
            ["pseudo_id", "volume"],
            "left",
        )
    return records.withColumns(
        {name: F.coalesce(name, F.array()) for name in (*histories, "differential")}
    )


def bucket_by_patient(store: Store) -> None:
    """Bucket the patients, admissions and scores tables by patient ID. Subsequent loads preserve the bucketing."""

    def bucket_tables(commit: Commit) -> None:
        run_concurrently(
            store.spark,
            *(
                partial(keyed.arrange, commit, *table)
                for table in _RECORD_TABLES.items()
            ),
        )

    store.transact(bucket_tables)


def read_patient_tables(store: Store, pseudo_id: str | None = None) -> list[DataFrame]:
    """Read patients, admissions and scores, optionally for one patient. A missing scores table is read as empty.

    After ``bucket_by_patient``, a single-patient lookup reads only one bucket per table.
    """

    def read_table(table: str, id_column: str) -> DataFrame:
        if table == SCORES_TABLE and not store.has(table):
            return store.spark.createDataFrame([], SCHEMAS[table])
        return (
            store.read(table)
            if pseudo_id is None
            else keyed.lookup(store, table, **{id_column: pseudo_id})
        )

    return [read_table(*table) for table in _RECORD_TABLES.items()]


def _chunk_entries(
    entries: DataFrame, output_column: str, chunk_size: int
) -> DataFrame:
    """Collect each patient's entries into one array per chunk, newest first. Entries must start with time and ID."""
    fields = entries.drop("pseudo_id").columns
    return (
        with_running_sums(entries, ["pseudo_id"], fields[:2], place=F.lit(1))
        .groupBy(
            "pseudo_id",
            F.expr(f"int((place_total - place) div {chunk_size} + 1) AS volume"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias(
                output_column
            )
        )
    )


def _get_latest_patients(patients: DataFrame, limit: int, offset: int) -> DataFrame:
    projected = patients.select(
        "pseudo_id", "ingested_at", "edad", "sexo", CONDITIONS_FIELD
    )
    page = materialize(
        take_page(projected, [F.desc("ingested_at"), F.asc("pseudo_id")], limit, offset)
    )
    return page.withColumn("total", patients.select(F.count("*")).scalar())


def _filter_to_page(df: DataFrame, id_column: str, page: DataFrame) -> DataFrame:
    """Filter to the page's patients during the scan with a semi join. ``take_page`` bounds the broadcast size."""
    return df.join(
        F.broadcast(page.select(F.col("pseudo_id").alias(id_column))),
        id_column,
        "left_semi",
    )


def _validate_triage_class(triage_class: str) -> None:
    if triage_class not in TRIAGE_CLASSES:
        raise ValueError(
            f"unknown triage class {triage_class!r}; choose from {', '.join(TRIAGE_CLASSES)}"
        )
