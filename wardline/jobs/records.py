"""Transform valid forms into patient and admission rows, and load forms that already have a patient ID."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.cells import split_pipe_delimited, null_if_blank, whole_number
from wardline.jobs.quality import processed_by
from wardline.jobs.serials import ADMISSION_IDS, PATIENT_IDS
from wardline.operators.groups import first_per_key
from wardline.operators.joins import find_hot_keys, salted_join
from wardline.operators.meter import RowMetrics
from wardline.operators.validation import validate
from wardline.rules.rulebook import EntityRules
from wardline.session import materialize
from wardline.sources import keyed
from wardline.sources.store import Commit, Store
from wardline.sources.tables import ADMISSIONS_TABLE, PATIENTS_TABLE
from wardline.vocabulary import (
    ARRIVAL_ORDER,
    NULL_MARKERS,
    BOUNDS,
    CODES,
    CONDITIONS_FIELD,
    NOTE_FIELD,
    PATIENT_FIELDS,
    ROW_KEY,
    SYMPTOM_FIELDS,
)

LAST_MERGE_VALUE = "last_patient_merge"


@dataclass(frozen=True)
class MergeResult:
    """The patient rows inserted by a merge, with counts of attempted and successful inserts."""

    added: DataFrame
    attempted: int
    inserted: int


def build_typed_columns(
    null_markers: tuple[str, ...] = NULL_MARKERS,
) -> dict[str, Column]:
    """Build expressions that parse integer fields and convert missing values to null. Excludes the conditions field."""
    integer_columns = {field: whole_number(field).try_cast("int") for field in BOUNDS}
    return integer_columns | {
        field: null_if_blank(field, null_markers) for field in (*CODES, NOTE_FIELD)
    }


def cast_csv_forms(valid_df: DataFrame) -> DataFrame:
    """Cast the fields of validated CSV rows to their storage types and add a ``source`` column."""
    conditions = split_pipe_delimited(null_if_blank(CONDITIONS_FIELD))
    source = F.concat(F.lit("csv_batch:"), "source_file")
    return valid_df.withColumns(
        build_typed_columns() | {CONDITIONS_FIELD: conditions, "source": source}
    )


def provenance_columns() -> list[Column]:
    """Return the provenance columns of a typed form: source, ingestion time and processing run."""
    return [F.col("source"), F.col("received_at").alias("ingested_at"), processed_by()]


def to_patient_rows(forms: DataFrame) -> DataFrame:
    """Project typed forms with a ``pseudo_id`` onto the patient table schema."""
    return forms.select(
        "pseudo_id",
        *PATIENT_FIELDS,
        *provenance_columns(),
        F.col("received_at").alias("created_at"),
    )


def to_admission_rows(forms: DataFrame) -> DataFrame:
    """Project typed forms with assigned IDs onto the admission table schema, including the source record key."""
    return forms.select(
        *ROW_KEY,
        "admission_id",
        F.col("pseudo_id").alias("paciente_pseudo_id"),
        F.col("received_at").alias("fecha_ingreso"),
        NOTE_FIELD,
        *SYMPTOM_FIELDS,
        *provenance_columns(),
    )


def join_admissions_to_patients(
    admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Join admissions to patients to rebuild full forms: ``admission_id``, ``pseudo_id`` and the 15 form fields."""
    symptoms = admissions.select(
        "admission_id", F.col("paciente_pseudo_id").alias("pseudo_id"), *SYMPTOM_FIELDS
    )
    joined_df = salted_join(
        symptoms,
        patients.select("pseudo_id", *PATIENT_FIELDS),
        "pseudo_id",
        ["admission_id"],
    )
    return joined_df.select(
        "admission_id", "pseudo_id", *PATIENT_FIELDS, *SYMPTOM_FIELDS
    )


def merge_patients(store: Store, raw_df: DataFrame, rules: EntityRules) -> MergeResult:
    """Insert patients with new IDs, using the first valid form for each. Existing patients are never overwritten.

    The first merge buckets the patient table by ID, so later merges only shuffle the incoming forms.
    """
    forms = _get_valid_forms_with_id(raw_df, rules).select(
        *ARRIVAL_ORDER, "run_id", "source", "pseudo_id", *PATIENT_FIELDS
    )
    deduplicated_df = first_per_key(
        forms.distinct(), ["pseudo_id"], ARRIVAL_ORDER, F.count("*").alias("forms")
    )
    attempt_metrics = RowMetrics(forms="sum(forms)")
    first_forms = materialize(attempt_metrics.on(deduplicated_df))

    def merge(commit: Commit) -> MergeResult:
        insert_metrics = RowMetrics()
        layout = keyed.bucketed_layout(commit, "pseudo_id")
        keyed.arrange(commit, PATIENTS_TABLE, "pseudo_id")
        inserted_df = keyed.append_new(
            commit,
            PATIENTS_TABLE,
            to_patient_rows(first_forms),
            ["pseudo_id"],
            insert_metrics,
            **layout,
        )
        PATIENT_IDS.continue_after(commit, inserted_df)
        counts = {
            "attempted": attempt_metrics["forms"] or 0,
            "inserted": insert_metrics["rows"],
        }
        commit.set(LAST_MERGE_VALUE, counts)
        return MergeResult(inserted_df, **counts)

    return store.transact(merge)


def append_admissions(store: Store, raw_df: DataFrame, rules: EntityRules) -> DataFrame:
    """Append valid forms of existing patients as admissions, skipping those already loaded. Return the new rows."""
    forms = _get_valid_forms_with_id(raw_df, rules)
    admissions = forms.select(
        *ARRIVAL_ORDER, "run_id", "source", "pseudo_id", NOTE_FIELD, *SYMPTOM_FIELDS
    ).distinct()

    def append(commit: Commit) -> DataFrame:
        patient_ids = commit.read(PATIENTS_TABLE).select("pseudo_id")
        new_admissions = keyed.unseen(commit, ADMISSIONS_TABLE, admissions, ROW_KEY)
        matched_df = salted_join(
            new_admissions,
            patient_ids,
            "pseudo_id",
            ROW_KEY,
            hot=find_hot_keys(raw_df, "pseudo_id"),
        )
        numbered_df = ADMISSION_IDS.assign(
            commit, matched_df, ARRIVAL_ORDER, "admission_id"
        )
        return commit.append(ADMISSIONS_TABLE, to_admission_rows(numbered_df))

    return store.transact(append)


def _get_valid_forms_with_id(raw_df: DataFrame, rules: EntityRules) -> DataFrame:
    forms_with_id = raw_df.where(~F.col("pseudo_id").isin(*NULL_MARKERS))
    return cast_csv_forms(validate(forms_with_id, rules).where("is_valid"))
