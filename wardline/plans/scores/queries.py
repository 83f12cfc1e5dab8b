"""Rule-based labels, decisions from stored probabilities, and score table maintenance."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import clinical, clock, display
from wardline.jobs import decisions, predictions, records, scoring
from wardline.jobs.outside_scorer import TIMEOUT, ScorerResponse, ExternalScorer
from wardline.ml.serving import score_visits
from wardline.plans.common import AS_OF, run_available_now, open_or_create_store
from wardline.plans.scores.drill import unreliable_service
from wardline.sources.tables import read_table, read_tables
from wardline.streaming.monitoring import LATEST_SCORES_TABLE, track_latest_scores

_SCORE_TABLES = ("form_scores", "radiograph_scores")


def triage_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visit with a triage class using the clinical rules."""
    visits = records.join_admissions_to_patients(
        *read_tables(spark, data_dir, "admissions", "patients")
    )
    return visits.select(
        "admission_id", "pseudo_id", clinical.triage_by_rules().alias("triage_class")
    )


def disease_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visit with a suspected disease using the clinical rules."""
    visits = records.join_admissions_to_patients(
        *read_tables(spark, data_dir, "admissions", "patients")
    )
    return visits.select(
        "admission_id", "pseudo_id", clinical.disease_by_rules().alias("disease")
    )


def triage_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the class and confidence from each stored triage score, breaking ties by higher severity."""
    return decisions.with_triage_decision(
        read_table(spark, data_dir, "form_scores")
    ).selectExpr(
        "score_id",
        "patient_pseudo_id",
        "triage_class",
        "confidence",
        "triage_low_confidence AS low_confidence",
    )


def disease_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a differential diagnosis of one to three suspected diseases from each stored disease score."""
    return decisions.with_differential(
        read_table(spark, data_dir, "form_scores")
    ).selectExpr(
        "score_id",
        "patient_pseudo_id",
        "differential",
        "disease AS top_label",
        "disease_low_confidence AS low_confidence",
    )


def suspicion_display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each score's differential diagnosis for display."""
    return decisions.with_differential(
        read_table(spark, data_dir, "form_scores")
    ).select(
        "score_id",
        display.differential_title(F.col("differential")).alias("title"),
        display.format_differential_entry(F.get("differential", 0)).alias("cell"),
        clock.format_utc("ingested_at").alias("scored_at"),
    )


def latest_score_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the scores into a table of each patient's latest prediction."""
    store = run_available_now(
        track_latest_scores,
        open_or_create_store(spark, data_dir, at=store_dir),
        data_dir,
        "form_scores",
    )
    return store.read(LATEST_SCORES_TABLE).select(
        "patient_pseudo_id",
        "score_id",
        "ingested_at",
        "status",
        "triage_version",
        "triage_class",
        "scores_seen",
    )


def pending_rescore(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Retry scoring for forms left pending by an outage, and return each outcome."""
    return scoring.rescore_pending(
        open_or_create_store(spark, data_dir, "form_scores", at=store_dir), now
    ).selectExpr(
        "retry_of AS score_id",
        "patient_pseudo_id",
        "attempts_before",
        "attempts",
        "status",
        "triage_class",
        "disease",
    )


def external_scorer_run(
    spark: SparkSession,
    data_dir: str,
    score_fn: Callable[[dict[str, Any]], ScorerResponse] | None = None,
    timeout: timedelta = TIMEOUT,
    store_dir: str | None = None,
) -> DataFrame:
    """Score every stored visit with ``score_fn``, defaulting to a stub that simulates errors and hangs.

    Only the forms that fail or time out are left pending.
    """
    visits = records.join_admissions_to_patients(
        *read_tables(spark, data_dir, "admissions", "patients")
    )
    score_fn = score_fn or partial(
        unreliable_service, hangs_on=visits.agg(F.min("admission_id")).first()[0]
    )
    scores = score_visits(
        open_or_create_store(spark, data_dir, at=store_dir),
        visits,
        ExternalScorer(score_fn, timeout),
        AS_OF,
    )
    return scores.selectExpr(
        "admission_id",
        "patient_pseudo_id AS pseudo_id",
        "status",
        "failure",
        "triage_class",
        "disease",
    )


def orphan_reconciliation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Relink scores written before their patient record, and alert on those orphaned for over a day."""
    store = open_or_create_store(spark, data_dir, "form_scores", at=store_dir)
    return scoring.reconcile_orphans(
        store, read_table(spark, data_dir, "patients"), now
    ).select(
        "score_id",
        "patient_pseudo_id",
        "outcome",
        "reconciliation_status",
        "reconciled_at",
        "alert_type",
    )


def cross_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the triage class predicted from a patient's form with the severity predicted from their radiograph."""
    return predictions.compute_model_agreement(
        *read_tables(spark, data_dir, *_SCORE_TABLES)
    )


def prediction_class_distribution(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute the daily class distribution of triage and image predictions."""
    return predictions.class_distribution(
        *read_tables(spark, data_dir, *_SCORE_TABLES), first_day, last_day
    )


def inference_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's inference latency percentiles with its service-level objective."""
    return predictions.latency_percentiles(
        *read_tables(spark, data_dir, *_SCORE_TABLES)
    )


def undertriage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each triage model version's undertriage rate for vulnerable patients, relative to the clinical rules."""
    return predictions.compute_undertriage_rates(
        read_table(spark, data_dir, "form_scores")
    )
