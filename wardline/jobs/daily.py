"""Daily aggregates: batch run metrics, the daily report and dashboard distributions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clock, sql
from wardline.functions.binding import non_null_pushdown_barrier
from wardline.functions.json_text import parse_json_object
from wardline.jobs.alerts import filter_alert_events
from wardline.jobs.decisions import with_image_decision, with_triage_decision
from wardline.operators.groups import latest_per_key, union_all
from wardline.operators.metrics import with_share
from wardline.operators.validation import validate
from wardline.rules.rulebook import EntityRules
from wardline.session import get_shuffle_partitions
from wardline.sources import upkeep
from wardline.sources.store import Commit, Store
from wardline.vocabulary import (
    IMAGE_CLASSES,
    IMAGE_SUFFIXES,
    ROW_KEY,
    RUN_COUNTERS,
    TRIAGE_CLASSES,
    TRIAGE_SUFFIXES,
)

AGGREGATES_TABLE = "aggregates_daily"
REPORTS_TABLE = "daily_reports"

REPORT_ZONE = "Europe/Madrid"
# Inclusive bounds of each age band.
AGE_BANDS = ((0, 17), (18, 39), (40, 64), (65, 120))

_TRIAGE_COUNTS = {
    label: f"triage_{suffix}" for label, suffix in zip(TRIAGE_CLASSES, TRIAGE_SUFFIXES)
}
_IMAGE_COUNTS = {
    label: f"image_{suffix}" for label, suffix in zip(IMAGE_CLASSES, IMAGE_SUFFIXES)
}
REPORT_COUNTS = (
    "radiographs_ingested",
    "clinical_records_ingested",
    "rejects_count",
    *_TRIAGE_COUNTS.values(),
    *_IMAGE_COUNTS.values(),
    "alerts_emitted",
)

# 2**14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def get_finished_runs(events: DataFrame) -> DataFrame:
    """Return the batch run end events that have a parseable payload, with their UTC ``report_date`` and counters."""
    counters = parse_json_object(
        "payload", ", ".join(f"{name} bigint" for name in RUN_COUNTERS)
    )
    end_events = events.where(F.col("event") == "pipeline.run.end").select(
        "*", non_null_pushdown_barrier(counters).alias("counters")
    )
    return end_events.select(
        "*", clock.utc_date("ts").alias("report_date"), "counters.*"
    ).drop("counters")


def upsert_latest_runs(commit: Commit, events: DataFrame) -> None:
    """Upsert the metrics of each day's latest finished run. The upsert is idempotent and order-independent."""
    runs = get_finished_runs(events).selectExpr(
        "report_date",
        "correlation_id AS run_id",
        "ts AS generated_at",
        *RUN_COUNTERS,
        "event_id",
    )
    if commit.has(AGGREGATES_TABLE):
        runs = runs.unionByName(commit.read(AGGREGATES_TABLE))
    # With one row per day, the table is too small to benefit from partitioning or bucketing.
    commit.replace(
        AGGREGATES_TABLE,
        latest_per_key(runs, ["report_date"], ["generated_at", "event_id"]),
    )


def daily_report(
    read_table: Callable[[str], DataFrame],
    rules: EntityRules,
    start_date: date | None = None,
    end_date: date | None = None,
    time_zone: str = REPORT_ZONE,
) -> DataFrame:
    """Compute activity counts per local day from ``start_date`` to ``end_date``, both inclusive and optional.

    ``read_table`` reads one of the system's tables by name. Days with no activity are omitted.
    """

    def to_metric_rows(
        df: DataFrame, timestamp_column: str, metric_expr: str
    ) -> DataFrame:
        """Map each row in the date range to its report date and the name of the metric it counts towards."""
        in_range = df.where(
            clock.in_date_range(timestamp_column, start_date, end_date, time_zone)
        )
        return in_range.select(
            clock.local_date(timestamp_column, time_zone).alias("report_date"),
            F.expr(metric_expr).alias("figure"),
        )

    rejects = (
        validate(read_table("intake_rows"), rules)
        .where("NOT is_valid")
        .select(*ROW_KEY, "received_at")
        .distinct()
    )
    triage = with_triage_decision(read_table("form_scores"))
    images = with_image_decision(read_table("radiograph_scores"))
    alerts = (
        filter_alert_events(read_table("system_events"))
        .groupBy("dedup_key")
        .agg(F.min("ts").alias("first_seen_at"))
    )
    sources = [
        to_metric_rows(
            read_table("radiographs"), "uploaded_at", "'radiographs_ingested'"
        ),
        to_metric_rows(
            read_table("admissions"), "ingested_at", "'clinical_records_ingested'"
        ),
        to_metric_rows(rejects, "received_at", "'rejects_count'"),
        to_metric_rows(
            triage, "ingested_at", sql.lookup(_TRIAGE_COUNTS, "triage_class")
        ),
        to_metric_rows(
            images, "ingested_at", sql.lookup(_IMAGE_COUNTS, "predicted_class")
        ),
        to_metric_rows(alerts, "first_seen_at", "'alerts_emitted'"),
    ]
    counts = union_all(sources).groupBy("report_date", "figure").count()
    metric_columns = (
        F.expr(f"sum(if(figure = '{name}', count, 0)) AS {name}")
        for name in REPORT_COUNTS
    )
    return (
        counts.groupBy("report_date")
        .agg(*metric_columns)
        .where(F.greatest(*REPORT_COUNTS) > 0)
    )


def publish_reports(
    store: Store,
    reports: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Write one JSON report per day, replacing all stored reports in the date range they were computed for.

    A day in the range that no longer has any activity has its report deleted. Days outside the range are unchanged.
    """
    repartitioned = reports.repartition(
        get_shuffle_partitions(store.spark), "report_date"
    )
    with store.commit() as commit:
        if store.has(REPORTS_TABLE):
            upkeep.delete(
                commit, REPORTS_TABLE, report_date_in_range(start_date, end_date)
            )
        return commit.append(
            REPORTS_TABLE, repartitioned, format="json", partition_by=["report_date"]
        )


def report_date_in_range(start_date: date | None, end_date: date | None) -> Column:
    """Check whether ``report_date`` is within a date range. Both bounds are inclusive and optional."""
    report_date = F.col("report_date")
    return report_date.between(
        F.lit(start_date or report_date), F.lit(end_date or report_date)
    )


def age_sex_distribution(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Count admissions and distinct patients by UTC day, age band and sex, using ``unknown`` if no patient matches."""
    # Pre-aggregate to one row per patient per day so that frequently admitted patients do not skew the join.
    patient_days = admissions.groupBy(
        clock.utc_date("ingested_at").alias("report_date"),
        F.col("paciente_pseudo_id").alias("pseudo_id"),
    ).count()
    age_band_cases = " ".join(
        f"WHEN edad BETWEEN {low} AND {high} THEN '{low}-{high}'"
        for low, high in AGE_BANDS
    )
    grouped = patient_days.join(patients, "pseudo_id", "left").groupBy(
        "report_date",
        F.expr(f"CASE {age_band_cases} ELSE 'unknown' END AS age_band"),
        F.expr("ifnull(sexo, 'unknown') AS sexo"),
    )
    counts = grouped.agg(
        F.sum("count").alias("admissions"), F.count("*").alias("patients")
    )
    return with_share(counts, "admissions", within=["report_date"])


def estimate_distinct_patients(admissions: DataFrame) -> DataFrame:
    """Count admissions and estimate distinct patients per reason, for each UTC day, each month and ``all`` time.

    HyperLogLog sketches are built once per day and merged for the longer periods.
    """
    day = clock.utc_date("ingested_at").alias("day")
    reason = F.expr("ifnull(motivo_principal, 'unknown') AS reason")
    sketch = F.hll_sketch_agg(F.xxhash64("paciente_pseudo_id"), _HLL_LG_CONFIG_K)
    daily_sketches = admissions.groupBy(day, reason).agg(
        F.count("*").alias("count"), sketch.alias("sketch")
    )
    period_sketches = daily_sketches.selectExpr(
        "*",
        "explode(array(string(day), substring_index(string(day), '-', 2), 'all')) AS period",
    )
    return period_sketches.groupBy("period", "reason").agg(
        F.sum("count").alias("admissions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients_estimate"),
    )


def detect_volume_drops(
    df: DataFrame, timestamp_column: str, window_days: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Return the ``count`` for every UTC ``day`` in the data's date range, with an ``alert`` flag for low volume.

    ``usual`` is the mean count over the preceding ``window_days`` days, or null until a full window is available.
    A day is flagged when its count is below ``min_ratio`` times that mean.
    """
    counts = df.groupBy(clock.utc_date(timestamp_column).alias("day")).count()
    date_bounds = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    date_spine = date_bounds.select(
        F.posexplode(F.sequence("first", "last")).alias("age", "day")
    )
    # Each day's count contributes to that day (lag 0) and to the trailing windows of the following days.
    lagged_counts = counts.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(window_days)))
    )
    contributions = lagged_counts.withColumn(
        "day", F.date_add("day", "lag")
    ).unionByName(date_spine, allowMissingColumns=True)
    daily_stats = contributions.groupBy("day").agg(
        F.max("age").alias("age"),
        F.expr("sum(if(lag = 0, count, 0)) AS count"),
        F.expr(f"sum(if(lag > 0, count, 0)) / {window_days} AS usual"),
    )
    with_baseline = daily_stats.where("age IS NOT NULL").selectExpr(
        "day", "count", f"if(age >= {window_days}, usual, NULL) AS usual"
    )
    return with_baseline.withColumn(
        "alert", F.coalesce(F.col("count") < F.col("usual") * min_ratio, F.lit(False))
    )
