"""Web form submissions: parse JSON bodies into string fields, build archive documents and decode display labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.functions.binding import non_null_pushdown_barrier
from wardline.functions.json_text import (
    json_entry,
    parse_json_object,
    extract_raw_literals,
    number_value,
    parse_object_entries,
    entries_to_json,
)
from wardline.functions.normalize import screen_label_to_code
from wardline.sources.files import escape_glob
from wardline.sources.tables import SCHEMAS
from wardline.vocabulary import CODES, CONDITIONS_FIELD, FORM_FIELDS, NOTE_FIELD

HOUR_FIELD = "hora_envio"


def stream_json_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder of JSON Lines files with ``correlation_id``, ``received_at`` and the form as ``body``."""
    submissions = spark.readStream.schema(SCHEMAS["web_forms"]).json(
        escape_glob(folder)
    )
    return submissions.where("correlation_id IS NOT NULL AND received_at IS NOT NULL")


def parse_form_fields(submissions: DataFrame) -> DataFrame:
    """Replace ``body`` with ``is_object`` and a string column per form field. Unknown keys are ignored.

    Conditions remain an array, and a missing hour defaults to the UTC hour of ``received_at``.
    """
    string_fields = [
        field for field in (*FORM_FIELDS, NOTE_FIELD) if field != CONDITIONS_FIELD
    ]
    schema = ", ".join(
        [
            *(f"{field} string" for field in string_fields),
            f"{CONDITIONS_FIELD} array<string>",
        ]
    )
    return (
        submissions.withColumn("form", parse_json_object("body", schema))
        .withColumn(
            "literals", F.when(F.col("form").isNotNull(), extract_raw_literals("body"))
        )
        .selectExpr(
            "*",
            "form IS NOT NULL AS is_object",
            f"form.{CONDITIONS_FIELD}",
            *map(_raw_field_sql, string_fields),
        )
        .withColumn(
            HOUR_FIELD,
            F.when(
                F.col("is_object"),
                F.coalesce(HOUR_FIELD, _hour_received().cast("string")),
            ),
        )
        .drop("form", "literals", "body")
    )


def _raw_field_sql(field: str) -> str:
    return f"coalesce(try_element_at(literals, '{field}'), form.{field}) AS {field}"


def raw_key() -> Column:
    """Return a submission's object key in the raw layer: ``online/YYYY/MM/DD/<correlation_id>.json``."""
    day = F.translate(clock.utc_date("received_at").cast("string"), "-", "/")
    return F.concat(F.lit("online/"), day, F.lit("/"), "correlation_id", F.lit(".json"))


def raw_documents(submissions: DataFrame) -> DataFrame:
    """Convert each JSON object body to an unvalidated ``document`` with sorted keys, filling in a missing hour."""
    parsed = submissions.select(
        "*",
        non_null_pushdown_barrier(
            parse_json_object("body", f"{HOUR_FIELD} string")
        ).alias("form"),
    )
    hour = json_entry(HOUR_FIELD, _hour_received().cast("string"))
    with_hour = F.array_append(
        F.filter("entries", lambda entry: entry["key"] != HOUR_FIELD), hour
    )
    return (
        parsed.withColumns(
            {
                "hour_filled": F.col("form")[HOUR_FIELD].isNull(),
                "entries": parse_object_entries("body"),
            }
        )
        .withColumn(
            "entries",
            F.sort_array(
                F.when(F.col("hour_filled"), with_hour).otherwise(F.col("entries"))
            ),
        )
        .select(
            "correlation_id",
            raw_key().alias("raw_key"),
            entries_to_json("entries").alias("document"),
            F.col("entries.key").alias("field_names"),
            "hour_filled",
            "received_at",
        )
    )


def decode_display_labels(submissions: DataFrame) -> DataFrame:
    """Normalize forms submitted with display values: map labels to codes, and a weight or height of 0 to null."""
    schema = ", ".join(
        [
            *(f"{field} string" for field in CODES),
            "peso_kg variant",
            "altura_cm variant",
        ]
    )
    parsed = submissions.select(
        "correlation_id",
        "body",
        non_null_pushdown_barrier(parse_json_object("body", schema)).alias("form"),
    )
    raw_fields = F.struct(
        *map(F.expr, map(_raw_field_sql, CODES)), "form.peso_kg", "form.altura_cm"
    )
    forms = parsed.withColumn("literals", extract_raw_literals("body")).select(
        "correlation_id", raw_fields.alias("form")
    )
    decoded = forms.select("*", "form.*").withColumns(
        {field: screen_label_to_code(field) for field in CODES}
    )
    return decoded.select(
        "correlation_id",
        *CODES,
        *(
            F.nullif(number_value(F.col(field)), F.lit(0.0)).alias(field)
            for field in ("peso_kg", "altura_cm")
        ),
        F.expr(
            " + ".join(f"int({field} IS DISTINCT FROM form.{field})" for field in CODES)
        ).alias("labels_decoded"),
    )


def _hour_received() -> Column:
    return clock.utc_hour("received_at")
