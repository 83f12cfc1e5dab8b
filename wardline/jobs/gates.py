"""Summarize validation results across the ingestion quality gates: CSV rows, web forms, uploaded files and images."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.jobs.radiographs import validate_images
from wardline.operators.groups import union_all
from wardline.operators.validation import validate
from wardline.rules.rulebook import EntityRules
from wardline.sources import landing, web_forms
from wardline.vocabulary import ROW_KEY

SERVICES = ("pipeline", "api")
WEB_SOURCE = "formulario_web"
MALFORMED = "malformed_json"
# JSON has a native null, so the empty string is the only string treated as missing.
WEB_BLANKS = ("",)

_GATE_KEY_COLUMNS = ("window_date", "service", "entity")


def validate_web_forms(deliveries: DataFrame, rules: EntityRules) -> DataFrame:
    """Parse and validate each delivery's form fields, adding ``is_valid`` and ``reasons``.

    A body that is not a JSON object gets ``MALFORMED`` as its only reason.
    """
    reasons = F.when(F.col("is_object"), F.col("reasons")).otherwise(F.lit([MALFORMED]))
    validated = validate(web_forms.parse_form_fields(deliveries), rules, WEB_BLANKS)
    return validated.withColumns({"reasons": reasons, "is_valid": F.size(reasons) == 0})


def summarize_gates(
    read_table: Callable[[str], DataFrame],
    form_rules: EntityRules,
    image_rules: EntityRules,
    since: datetime | None = None,
    until: datetime | None = None,
    service: str | None = None,
) -> DataFrame:
    """Count checked and rejected items by service and entity: in total, per source and per failed rule.

    ``read_table`` reads one of the system's tables by name. Counts are grouped by UTC day. A half-open time range
    forms a single window instead, dated by its start or, if it has none, its end. Duplicates and redeliveries
    are counted once.
    """
    if service not in (None, *SERVICES):
        raise ValueError(
            f"unknown service {service!r}; choose from {', '.join(SERVICES)}"
        )

    def count_results(
        df: DataFrame,
        gate: tuple[str, str],
        time_column: str,
        source: Column,
        *dedup_keys: str,
    ) -> DataFrame:
        window_date = clock.utc_date(
            F.lit(since or until) if since or until else time_column
        )
        group_columns = [window_date, *map(F.lit, gate), source, F.col("reasons")]
        rows = df.where(
            clock.in_half_open_range(F.col(time_column), since, until)
        ).select(*group_columns, *dedup_keys)
        rows = rows.toDF(*_GATE_KEY_COLUMNS, "source", "reasons", *dedup_keys)
        return (
            (rows.distinct() if dedup_keys else rows)
            .groupBy(*_GATE_KEY_COLUMNS, "source", "reasons")
            .count()
        )

    gate_counts = []
    if service != "api":
        rows = validate(read_table("intake_rows"), form_rules)
        files = landing.validate_csv_files(read_table("landing_files")).withColumn(
            "reasons", F.array_compact(F.array("reason"))
        )
        images = validate_images(read_table("radiographs"), image_rules)
        gate_counts += [
            count_results(
                rows,
                ("pipeline", form_rules.name),
                "received_at",
                F.col("source_file"),
                *ROW_KEY,
            ),
            count_results(
                files, ("pipeline", "fichero"), "uploaded_at", _parent_dir("file_key")
            ),
            count_results(
                images,
                ("pipeline", image_rules.name),
                "uploaded_at",
                _parent_dir("filepath"),
            ),
        ]
    if service != "pipeline":
        forms = validate_web_forms(read_table("web_forms"), form_rules)
        gate_counts.append(
            count_results(
                forms,
                ("api", form_rules.name),
                "received_at",
                F.lit(WEB_SOURCE),
                "correlation_id",
            )
        )
    return _aggregate_by_dimension(union_all(gate_counts))


def _parent_dir(path: str) -> Column:
    return F.expr(
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )


def _aggregate_by_dimension(counts: DataFrame) -> DataFrame:
    members_sql = """concat(
        array(('total' AS dimension, 'all' AS member), ('source' AS dimension, source AS member)),
        transform(array_distinct(reasons), reason -> ('rule' AS dimension, reason AS member)))"""
    sums = F.expr("sum(count) AS items"), F.expr(
        "sum(if(size(reasons) > 0, count, 0)) AS rejected"
    )
    aggregated = (
        counts.selectExpr("*", f"inline({members_sql})")
        .groupBy(*_GATE_KEY_COLUMNS, "dimension", "member")
        .agg(*sums)
    )
    # A rule's reject rate uses all items as its denominator, so the rule rows share a window partition with the
    # total row. The partition size is bounded by the number of rules in the rule file.
    denominator_window = Window.partitionBy(
        *_GATE_KEY_COLUMNS, F.expr("if(dimension = 'source', member, NULL)")
    )
    with_totals = aggregated.withColumn(
        "items", F.max("items").over(denominator_window)
    )
    return with_totals.withColumn("reject_rate", F.col("rejected") / F.col("items"))
