"""Ingestion of staged rows and web forms."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions import clock
from wardline.jobs import intake, records, runs
from wardline.jobs.gates import WEB_SOURCE
from wardline.jobs.loading import LOAD_METRICS_TABLE
from wardline.operators.dedup import flag_duplicates
from wardline.plans.common import run_available_now, open_or_create_store
from wardline.rules.rulebook import load_rules
from wardline.session import run_concurrently, clone_session
from wardline.sources.tables import (
    ADMISSIONS_TABLE,
    PATIENTS_TABLE,
    SCORES_TABLE,
    read_table,
)
from wardline.streaming import progress, replay, web_forms
from wardline.vocabulary import ROW_KEY

# Default start of the simulated online intake outage in a recovery drill.
OUTAGE_START = datetime(2026, 3, 1, tzinfo=UTC)


def intake_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the backlog of valid staged forms by urgency and suspected disease."""
    return intake.case_mix(read_table(spark, data_dir, "intake_rows"), load_rules())


def batch_intake_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate, pseudonymise, load and score the staged forms, and return the accepted records."""
    staged_df = read_table(spark, data_dir, "intake_rows")
    load_result = intake.ingest_rows(
        open_or_create_store(spark, data_dir, "patients", at=store_dir),
        staged_df,
        load_rules(),
    )
    return load_result.scores.selectExpr(
        *ROW_KEY,
        "patient_pseudo_id AS pseudo_id",
        "ficha_snapshot.edad",
        "triage_class",
        "disease",
        "source",
        "ingested_at",
        "processed_by",
    )


def intake_run_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the staged forms without scoring, and return the counts of rows read, rejected and written per run."""
    store = open_or_create_store(spark, data_dir, "patients", at=store_dir)
    intake.ingest_rows(
        store, read_table(spark, data_dir, "intake_rows"), load_rules(), scorer=None
    )
    return store.read(runs.RUNS_TABLE).select(
        "run_id", "file_key", "started_at", *runs.SUMMARY_COUNTERS
    )


def online_intake_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream web forms through the intake pipeline, and return the response to each request."""
    store = open_or_create_store(spark, data_dir, "patients", at=store_dir)
    run_available_now(
        web_forms.process_forms, store, data_dir, "web_forms", rules=load_rules()
    )
    return store.read(web_forms.RESPONSES_TABLE).select(
        "correlation_id",
        "status",
        "reasons",
        "pseudo_id",
        "hora_envio",
        "triage_class",
        "disease",
    )


def web_form_raw_archive(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream web forms into the date-partitioned raw layer, and return the archived documents."""
    store = run_available_now(
        web_forms.archive_forms,
        open_or_create_store(spark, data_dir, at=store_dir),
        data_dir,
        "web_forms",
    )
    archive_df = store.read(web_forms.RAW_FORMS_TABLE)
    return archive_df.select(
        "correlation_id", "raw_key", "document", "field_names", "hour_filled"
    )


def intake_load_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load staged rows and stream web forms, then return per-channel totals of the metrics recorded at write time."""
    store = open_or_create_store(spark, data_dir, PATIENTS_TABLE, at=store_dir)
    rules = load_rules()
    intake.ingest_rows(store, read_table(spark, data_dir, "intake_rows"), rules)
    with progress.recording_progress(store):
        run_available_now(
            web_forms.process_forms, store, data_dir, "web_forms", rules=rules
        )
    batches_df = progress.read_progress(store).where(
        F.col("stream") == web_forms.ONLINE_INTAKE
    )
    deliveries_df = batches_df.selectExpr(
        "'online' AS channel", "rows_read AS deliveries"
    )
    metrics_df = store.read(LOAD_METRICS_TABLE).unionByName(
        deliveries_df, allowMissingColumns=True
    )
    return metrics_df.groupBy("channel").agg(
        *(F.sum(name).alias(name) for name in ("deliveries", *runs.SUMMARY_COUNTERS))
    )


def patient_upsert_first_wins(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge forms that include a patient id into the patients table (first write wins), and return the merged table."""
    store = open_or_create_store(spark, data_dir, PATIENTS_TABLE, at=store_dir)
    existing_df = store.read(PATIENTS_TABLE).withColumn("inserted", F.lit(False))
    merge_result = records.merge_patients(
        store, read_table(spark, data_dir, "intake_rows"), load_rules()
    )
    return existing_df.unionByName(
        merge_result.added.withColumn("inserted", F.lit(True))
    ).drop("created_at")


def admission_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append admissions for returning patients with the next sequential ids, and return the new rows."""
    store = open_or_create_store(
        spark, data_dir, "patients", "admissions", at=store_dir
    )
    appended_df = records.append_admissions(
        store, read_table(spark, data_dir, "intake_rows"), load_rules()
    )
    return appended_df.drop("ingested_at")


def admission_dedup_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first-wins, last-wins and error policies for deduplicating admissions by patient and date."""
    admissions_df = read_table(spark, data_dir, "admissions").select(
        "admission_id",
        "paciente_pseudo_id",
        clock.utc_date("fecha_ingreso").alias("admission_date"),
        "ingested_at",
    )
    flagged_df = flag_duplicates(
        admissions_df,
        ["paciente_pseudo_id", "admission_date"],
        ["ingested_at", "admission_id"],
    )
    return flagged_df.drop("ingested_at")
