"""Read and parse container logs: labelled lines of plain text or JSON."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.functions.json_text import parse_json_object
from wardline.sources.files import escape_glob

PROJECT = "intake"
MAX_DELAY = timedelta(hours=2)

# Deduplication key for log lines that were collected more than once.
LINE_COLUMNS = ("container", "compose_service", "logstream", "logged_at", "line")


def stream_docker_logs(spark: SparkSession, root: str) -> DataFrame:
    """Stream completed Docker ``json-file`` logs, one folder per container, with the ``container_logs`` schema.

    Compose labels are only present if Docker is configured to log them. ``collected_at`` is when the file is read.
    """
    schema = "log string, stream string, time timestamp, attrs map<string, string>"
    lines = spark.readStream.schema(schema).json(f"{escape_glob(root)}/*")
    return lines.where("log IS NOT NULL AND time IS NOT NULL").select(
        F.regexp_extract("_metadata.file_path", "(/[^/]+)/[^/]+$", 1).alias(
            "container"
        ),
        F.col("attrs")["com.docker.compose.project"].alias("compose_project"),
        F.col("attrs")["com.docker.compose.service"].alias("compose_service"),
        F.col("stream").alias("logstream"),
        F.col("time").alias("logged_at"),
        F.current_timestamp().alias("collected_at"),
        F.regexp_replace("log", r"\r?\n\z", "").alias("line"),
    )


def is_within_max_delay(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether a line was collected within ``max_delay`` of being logged."""
    return clock.micros_between("logged_at", "collected_at") <= clock.to_micros(
        max_delay
    )


def line_digest() -> Column:
    """Return the SHA-256 digest of a line's deduplication key."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*LINE_COLUMNS, F.unix_micros("logged_at"))), 256)
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into structured log entries. Lines that are not JSON objects are kept with null fields."""
    fields = parse_json_object(
        "line", "level string, correlation_id string, event string, duration_ms bigint"
    )
    return lines.withColumn("fields", fields).select(
        F.regexp_replace("container", r"\A/", "").alias("container"),
        F.col("compose_service").alias("service_name"),
        "logstream",
        "logged_at",
        "line",
        "fields.*",
    )


def log_entries(
    logs: DataFrame, project: str = PROJECT, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Return the project's parsed, deduplicated entries for log shipping, excluding late arrivals."""
    filtered = logs.where(
        (F.col("compose_project") == project) & is_within_max_delay(max_delay)
    )
    return parse_log_lines(filtered.select(*LINE_COLUMNS).distinct())
