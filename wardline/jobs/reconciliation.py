"""Reconcile each run's stored row counts against the counts reported in its summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.binding import non_null_pushdown_barrier
from wardline.functions.json_text import parse_json_object
from wardline.jobs.quality import RUN_ID_EXPR
from wardline.operators.groups import latest_per_key, union_all

_ENTITY_TYPES = ("patients", "admissions", "forms")
_BATCH_END = "pipeline.run.end"
_ONLINE_END = "pipeline.online.end"
_SUMMARY_FIELDS = """
    pacientes_insertados bigint, ingresos_insertados bigint, triage_completed bigint, triage_pending bigint,
    ml_status string"""


def reconcile_runs(
    events: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    form_scores: DataFrame,
    run_id: str | None = None,
) -> DataFrame:
    """Compare reported and stored counts of patients, admissions and scored forms for one run or all runs.

    ``outcome`` is ``consistent``, ``mismatch``, or ``unreported`` if the run has no summary with all three counts.
    Retries of a form count once. Rows that belong to no run are excluded.
    """
    run_filter = (F.col("run_id") != "-") & (
        F.lit(True) if run_id is None else F.col("run_id") == run_id
    )

    def extract_run_ids(df: DataFrame) -> DataFrame:
        return df.where(F.col("processed_by").startswith("pipeline:")).selectExpr(
            f"{RUN_ID_EXPR} AS run_id"
        )

    forms = form_scores.selectExpr(
        "correlation_id AS run_id", "patient_pseudo_id", "admission_id"
    ).distinct()
    tables = zip(
        _ENTITY_TYPES, (extract_run_ids(patients), extract_run_ids(admissions), forms)
    )
    rows = union_all(
        table.where(run_filter).select("run_id", F.lit(entity).alias("kind"))
        for entity, table in tables
    )
    stored = rows.groupBy("run_id").agg(
        *(
            F.expr(f"count_if(kind = '{entity}') AS stored_{entity}")
            for entity in _ENTITY_TYPES
        )
    )
    joined = (
        _get_reported_counts(events)
        .where(run_filter)
        .join(stored, "run_id", "full")
        .fillna(0, stored.columns[1:])
    )
    is_unreported = " OR ".join(
        f"reported_{entity} IS NULL" for entity in _ENTITY_TYPES
    )
    counts_match = " AND ".join(
        f"reported_{entity} = stored_{entity}" for entity in _ENTITY_TYPES
    )
    outcome_sql = f"CASE WHEN {is_unreported} THEN 'unreported' WHEN {counts_match} THEN 'consistent' ELSE 'mismatch' END"
    return joined.withColumn("outcome", F.expr(outcome_sql))


def _get_reported_counts(events: DataFrame) -> DataFrame:
    """Return the counts from each run's latest end event with a parseable payload. An online run handles one form."""
    end_events = events.where(F.col("event").isin(_BATCH_END, _ONLINE_END))
    summaries = end_events.select(
        "*",
        non_null_pushdown_barrier(parse_json_object("payload", _SUMMARY_FIELDS)).alias(
            "summary"
        ),
    )
    is_online = f"event = '{_ONLINE_END}'"
    scored_count = "try_add(triage_completed, triage_pending)"
    reported_counts = summaries.select("*", "summary.*").selectExpr(
        "correlation_id AS run_id",
        "ts",
        "event_id",
        f"if({is_online}, 1, pacientes_insertados) AS reported_patients",
        f"if({is_online}, 1, ingresos_insertados) AS reported_admissions",
        f"if({is_online}, int(ml_status IS DISTINCT FROM 'skipped'), {scored_count}) AS reported_forms",
    )
    return latest_per_key(reported_counts, ["run_id"], ["ts", "event_id"]).drop(
        "ts", "event_id"
    )
