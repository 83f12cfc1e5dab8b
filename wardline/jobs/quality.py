"""Data quality for staged forms: validation, quarantine and rejection summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.functions.cells import null_if_blank
from wardline.jobs import events
from wardline.operators.dedup import deduplicate
from wardline.operators.validation import split_valid, validate
from wardline.rules.rulebook import EntityRules
from wardline.session import materialize
from wardline.sources import keyed
from wardline.sources.store import Commit, Store
from wardline.vocabulary import (
    ARRIVAL_ORDER,
    FORM_FIELDS,
    PII_COLUMNS,
    NOTE_FIELD,
    ROW_KEY,
)

CHECKED_TABLE = "checked_forms"
REJECTS_TABLE = "ingestion_rejects"

# SQL expression that extracts the run ID from a stored row's ``processed_by``.
RUN_ID_EXPR = "substr(processed_by, length('pipeline:') + 1)"

_RAW_RECORD_FIELDS = ("pseudo_id", *FORM_FIELDS, NOTE_FIELD)


def find_pii_columns(df: DataFrame) -> list[str]:
    """Return the columns whose names mark them as personally identifiable information (PII)."""
    return [column for column in df.columns if column.lower() in PII_COLUMNS]


def drop_pii_columns(df: DataFrame) -> DataFrame:
    """Return the DataFrame without its PII columns."""
    return df.drop(*find_pii_columns(df))


def processed_by() -> Column:
    """Build the provenance column that identifies a row's pipeline run."""
    return F.concat(F.lit("pipeline:"), "run_id").alias("processed_by")


def write_validation_results(
    store: Store, df: DataFrame, rules: EntityRules
) -> tuple[DataFrame, DataFrame]:
    """Write valid and rejected rows to separate partitions in one pass, and return both."""
    validated = drop_pii_columns(validate(df.distinct(), rules))
    with store.commit() as commit:
        return split_valid(
            commit.replace(CHECKED_TABLE, validated, partition_by=["is_valid"])
        )


def form_warnings(df: DataFrame, rules: EntityRules) -> DataFrame:
    """Return one row per valid form and violated warning rule. ``rule_number`` is its position in the rule file."""
    rule_number = F.explode(F.when(F.col("is_valid"), F.col("warnings"))).alias(
        "rule_number"
    )
    return (
        validate(df, rules)
        .select(*ROW_KEY, rule_number)
        .distinct()
        .withColumn("severity", F.lit("warning"))
    )


def raw_record(df: DataFrame) -> Column:
    """Serialize a form's raw values to JSON so it can be corrected and resubmitted. PII columns are excluded."""
    return F.to_json(
        F.struct(*(field for field in _RAW_RECORD_FIELDS if field in df.columns))
    ).alias("raw_record")


def to_quarantine_records(rejected: DataFrame, entity: str) -> DataFrame:
    """Convert rows with ``reasons`` and ``raw_record`` columns to the quarantine schema."""
    return rejected.select(
        *ROW_KEY,
        F.lit(entity).alias("entity"),
        "raw_record",
        F.coalesce(F.get("reasons", 0), F.lit("unknown")).alias("reject_reason"),
        F.col("reasons").alias("reject_reasons"),
        F.lit("error").alias("severity"),
        F.col("run_id").alias("correlation_id"),
        F.col("received_at").alias("ingested_at"),
        processed_by(),
    )


def quarantine_invalid_rows(
    store: Store, df: DataFrame, rules: EntityRules
) -> DataFrame:
    """Quarantine staged rows that fail validation, and return only the newly quarantined records."""
    rejected = validate(df, rules).where("NOT is_valid").select("*", raw_record(df))
    with store.commit() as commit:
        return _append_to_quarantine(
            commit, to_quarantine_records(rejected, rules.name).distinct()
        )


def quarantine_duplicates(store: Store, df: DataFrame, rules: EntityRules) -> DataFrame:
    """Deduplicate in arrival order using the rule file's key and policy, and quarantine the dropped rows.

    Returns the ID, key, ``kept`` and ``reject_reason`` of each distinct row. Blank keys become null and compare equal.
    """
    keys = {
        key: null_if_blank(key)
        for key in rules.dedup_key
        if key in df.columns and key not in ARRIVAL_ORDER
    }
    row_keys = df.withColumns(keys).select(*ARRIVAL_ORDER, *keys).distinct()
    dedup_results = materialize(
        deduplicate(row_keys, rules.dedup_key, ARRIVAL_ORDER, rules.dedup_policy)
    )
    # Deduplication uses only the ID and key columns. Full rows are shuffled once, to join with the results.
    duplicates = dedup_results.where("NOT kept").select(
        *ROW_KEY, F.array("reject_reason").alias("reasons")
    )
    full_rows = df.select(*ARRIVAL_ORDER, "run_id", raw_record(df)).dropDuplicates(
        list(ROW_KEY)
    )
    with store.commit() as commit:
        _append_to_quarantine(
            commit,
            to_quarantine_records(
                full_rows.join(duplicates, list(ROW_KEY)), rules.name
            ),
        )
    return dedup_results


def build_quarantine_event(count: Column) -> Column:
    """Build the warning event for a run that quarantined ``count`` rows, emitted only if the count is positive."""
    message = "Rejected rows quarantined"
    return events.event(
        "pipeline.rejects.persisted",
        message,
        count.alias("count"),
        level="warning",
        when=count > 0,
    )


def _append_to_quarantine(commit: Commit, records: DataFrame) -> DataFrame:
    inserted = keyed.append_new(
        commit, REJECTS_TABLE, records, [*ROW_KEY, "entity", "reject_reason"]
    )
    runs = inserted.groupBy("correlation_id").agg(
        F.count("*").alias("count"), F.max("ingested_at").alias("at")
    )
    events.record(
        commit,
        events.build_events(
            runs, build_quarantine_event(F.col("count")), run="correlation_id", at="at"
        ),
    )
    return inserted


def summarize_quality(df: DataFrame, rules: EntityRules) -> DataFrame:
    """Aggregate rejections by ``dimension``: per violated rule, per source file, per UTC day and in total.

    Rows are validated once and pre-aggregated by file, day and reasons before being exploded into dimensions.
    """
    day = clock.utc_date("received_at").cast("string").alias("day")
    validated = validate(df, rules).select(*ROW_KEY, day, "reasons").distinct()
    members_sql = """concat(
        array(('source' AS dimension, source_file AS member), ('day' AS dimension, day AS member),
              ('total' AS dimension, 'all' AS member)),
        transform(reasons, reason -> ('rule' AS dimension, reason AS member)))"""
    counts = (
        validated.groupBy("source_file", "day", "reasons")
        .count()
        .selectExpr("count", "size(reasons) AS broken", f"inline({members_sql})")
        .groupBy("dimension", "member")
        .agg(
            F.expr("sum(count) AS rows_in"),
            F.expr("sum(if(broken > 0, count, 0)) AS rejected"),
            F.expr("sum(if(dimension = 'rule', count, count * broken)) AS violations"),
        )
    )
    # Rule rates are relative to all rows, so rules share a window partition with the total. The rule file bounds it.
    total_window = Window.partitionBy(
        F.expr("if(dimension IN ('rule', 'total'), NULL, (dimension, member))")
    )
    return counts.withColumn("rows_in", F.max("rows_in").over(total_window)).withColumn(
        "reject_rate", F.col("rejected") / F.col("rows_in")
    )
