"""Reports across the triage and image predictions: class distributions, agreement and latency."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import clinical, clock, sql
from wardline.jobs.decisions import (
    SCORE_ORDER,
    get_classified_image_scores,
    with_image_decision,
    with_triage_decision,
)
from wardline.operators.groups import latest_per_key
from wardline.operators.metrics import (
    compute_class_metrics,
    confusion_matrix,
    with_share,
)
from wardline.vocabulary import (
    CONDITIONS,
    CONDITIONS_FIELD,
    IMAGE_CLASSES,
    TRIAGE_CLASSES,
)

# Target p95 latency for each model.
LATENCY_TARGETS_MS = {"triage": 200, "radiography": 3000}

# Patient groups for whom undertriage is most dangerous, as SQL predicates on form fields.
VULNERABLE_GROUPS = {
    "elderly": "edad >= 65",
    "pregnant": "embarazo = 'si'",
    "chronic": f"arrays_overlap({CONDITIONS_FIELD}, array({sql.literals(CONDITIONS)}))",
}


def class_distribution(
    form_scores: DataFrame,
    image_scores: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return each class's prediction count and ``share`` per model and UTC day. Unclassified rows are ``pending``."""
    triage = with_triage_decision(form_scores).selectExpr(
        "'triage' AS model", "ingested_at", "triage_class AS label"
    )
    images = with_image_decision(image_scores).selectExpr(
        "'radiography'", "ingested_at", "predicted_class"
    )
    in_range = triage.union(images).where(
        clock.in_date_range("ingested_at", start_date, end_date)
    )
    day = clock.utc_date("ingested_at").alias("score_date")
    groups = in_range.groupBy(
        "model", day, F.expr("ifnull(label, 'pending') AS predicted_class")
    )
    return with_share(
        groups.agg(F.count("*").alias("predictions")),
        "predictions",
        within=["model", "score_date"],
    )


def compute_model_agreement(
    form_scores: DataFrame, image_scores: DataFrame
) -> DataFrame:
    """Count patients by latest triage class and latest image class, and compute how often the two agree on severity."""
    classes_by_severity = IMAGE_CLASSES[::-1]

    def get_latest_labels(scores: DataFrame, label_column: str) -> DataFrame:
        classified = scores.select(
            "patient_pseudo_id", *SCORE_ORDER, label_column
        ).dropna()
        return latest_per_key(classified, ["patient_pseudo_id"], SCORE_ORDER).select(
            "patient_pseudo_id", label_column
        )

    pairs = get_latest_labels(with_triage_decision(form_scores), "triage_class").join(
        get_latest_labels(get_classified_image_scores(image_scores), "predicted_class"),
        "patient_pseudo_id",
    )
    image_urgency = F.expr(
        sql.lookup(dict(zip(classes_by_severity, TRIAGE_CLASSES)), "predicted_class")
    )
    matrix = confusion_matrix(
        pairs.withColumn("urgency", image_urgency),
        "triage_class",
        "urgency",
        TRIAGE_CLASSES,
    )
    cells = compute_class_metrics(matrix, TRIAGE_CLASSES).selectExpr(
        "*", "posexplode(predicted_counts) AS (place, patients)"
    )
    return cells.selectExpr(
        "label AS triage_class",
        f"array({sql.literals(classes_by_severity)})[place] AS image_class",
        "patients",
        f"label = array({sql.literals(TRIAGE_CLASSES)})[place] AS agrees",
        "if(rows > 0, accuracy, NULL) AS agreement",
    )


def latency_percentiles(form_scores: DataFrame, image_scores: DataFrame) -> DataFrame:
    """Return call counts and approximate latency percentiles per model version, compared with the model's target."""
    triage = form_scores.selectExpr(
        "'triage' AS model",
        "triage_version AS model_version",
        "inference_time_ms AS ms",
    )
    images = image_scores.selectExpr(
        "'radiography'", "model_version", "inference_time_ms"
    )
    calls = (
        triage.union(images)
        .dropna()
        .withColumn("target_ms", F.expr(sql.lookup(LATENCY_TARGETS_MS, "model")))
    )
    version_stats = calls.groupBy("model", "model_version", "target_ms").agg(
        F.count("*").alias("calls"),
        F.expr("count_if(ms >= target_ms) AS slow_calls"),
        F.max("ms").alias("max_ms"),
        F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy=2000).alias(
            "percentiles"
        ),
    )
    return version_stats.selectExpr(
        "model",
        "model_version",
        "calls",
        "slow_calls",
        "target_ms",
        "max_ms",
        "percentiles[0] AS p50_ms",
        "percentiles[1] AS p95_ms",
        "percentiles[2] AS p99_ms",
        "percentiles[1] < target_ms AS meets_target",
    )


def compute_undertriage_rates(form_scores: DataFrame) -> DataFrame:
    """Measure undertriage and overtriage against the clinical rules, per triage version and patient group.

    Each prediction counts towards ``all`` and each of its ``VULNERABLE_GROUPS``, or ``other`` if it has none.
    Predictions are pre-aggregated to a few counts per version before being exploded into their groups.
    """
    classified = with_triage_decision(form_scores).where(
        "triage_class IS NOT NULL AND ficha_snapshot IS NOT NULL"
    )
    labeled = classified.select(
        "*",
        "ficha_snapshot.*",
        clinical.triage_by_rules("ficha_snapshot").alias("rule_class"),
    )
    urgency_ranks = {label: rank for rank, label in enumerate(TRIAGE_CLASSES)}
    case_counts = labeled.groupBy(
        F.expr("ifnull(triage_version, 'unknown') AS triage_version"),
        F.expr(f"{sql.lookup(urgency_ranks, 'triage_class')} AS given"),
        F.expr(f"{sql.lookup(urgency_ranks, 'rule_class')} AS due"),
        "triage_low_confidence",
        *(
            F.expr(f"({condition}) <=> true AS {name}")
            for name, condition in VULNERABLE_GROUPS.items()
        ),
    ).count()
    groups_sql = ", ".join(f"if({name}, '{name}', NULL)" for name in VULNERABLE_GROUPS)
    other_sql = f"if({' OR '.join(VULNERABLE_GROUPS)}, NULL, 'other')"
    count_conditions = {
        "predictions": "true",
        "under_triaged": "given > due",
        "over_triaged": "given < due",
        "rule_alta": "due = 0",
        "missed_alta": "due = 0 AND given > 0",
        "missed_unflagged": "due = 0 AND given > 0 AND NOT triage_low_confidence",
    }
    return (
        case_counts.withColumn(
            "patient_group",
            F.expr(f"explode(array_compact(array('all', {groups_sql}, {other_sql})))"),
        )
        .groupBy("triage_version", "patient_group")
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("under_rate", F.expr("under_triaged / predictions"))
        .withColumn(
            "recall_alta", F.expr("try_divide(rule_alta - missed_alta, rule_alta)")
        )
    )
