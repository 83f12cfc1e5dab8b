"""Archive one report per local calendar day, in both PDF and machine-readable JSON formats."""

import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions import clock
from wardline.jobs.alerts import upsert_operational_alerts
from wardline.jobs.daily import (
    REPORT_COUNTS,
    REPORT_ZONE,
    daily_report,
    report_date_in_range,
)
from wardline.operators.groups import union_all
from wardline.rules.rulebook import EntityRules
from wardline.session import materialize, get_shuffle_partitions
from wardline.sources import keyed
from wardline.sources.files import escape_glob
from wardline.sources.pdf import NOTE, TEXT, TITLE, write_pdfs
from wardline.sources.store import Commit, Store

ARCHIVE_TABLE = "report_archive"

_ARCHIVE_SCHEMA = f"""
    report_date date, version int, generated_at timestamp, {" bigint, ".join(REPORT_COUNTS)} bigint,
    pdf_path string, json_path string"""
_COUNT_LABELS = (
    "Radiografías recibidas",
    "Ingresos registrados",
    "Fichas rechazadas",
    "Triaje Alta",
    "Triaje Media",
    "Triaje Baja",
    "Radiografías sanas",
    "Radiografías con neumonía",
    "Radiografías con COVID-19",
    "Alertas emitidas",
)


def update_archive(
    archive: Store,
    table: Callable[[str], DataFrame],
    rules: EntityRules,
    first_day: date,
    now: datetime,
    regenerate: Sequence[date] = (),
) -> None:
    """Backfill missing reports for completed days since ``first_day``, and rebuild the days in ``regenerate``.

    ``table`` reads a source table by name. Regenerating a report increments its version; other stored reports are
    unchanged, so reruns are idempotent. If a PDF write still fails after retries, the report is published as JSON with
    a null ``pdf_path`` and an operational alert is raised. Later runs retry the PDF using the stored metrics.
    """
    today = now.astimezone(ZoneInfo(REPORT_ZONE)).date()
    if incomplete_days := [day for day in regenerate if day >= today]:
        raise ValueError(f"{incomplete_days[0]} has not ended yet")
    with archive.commit() as commit:
        # Safe to collect: the table has only one row per day of service.
        stored_reports = (
            archive.read(ARCHIVE_TABLE).collect() if archive.has(ARCHIVE_TABLE) else []
        )
        versions = {report.report_date: report.version for report in stored_reports}
        completed_days = {
            first_day + timedelta(days=offset)
            for offset in range((today - first_day).days)
        }
        export_id, pending_pdf_dfs = uuid.uuid4().hex, []
        if due_days := sorted(completed_days - versions.keys() | set(regenerate)):
            next_versions = [(day, versions.get(day, 0) + 1) for day in due_days]
            versions_df = archive.spark.createDataFrame(
                next_versions, "report_date date, version int"
            )
            metrics_df = daily_report(table, rules, due_days[0], due_days[-1])
            joined_df = (
                versions_df.withColumn("generated_at", F.lit(now))
                .join(metrics_df, "report_date", "left")
                .fillna(0)
            )
            reports = materialize(
                joined_df.repartition(
                    get_shuffle_partitions(archive.spark), "report_date"
                )
            )
            pending_pdf_dfs.append(
                reports.join(_write_json(archive, reports, export_id), "report_date")
            )
        if retry_days := [
            report.report_date
            for report in stored_reports
            if not report.pdf_path and report.report_date not in due_days
        ]:
            pending_pdf_dfs.append(
                _read_archive(archive)
                .where(F.col("report_date").isin(retry_days))
                .drop("pdf_path")
            )
        if pending_pdf_dfs:
            _publish_pdf_reports(commit, union_all(pending_pdf_dfs), export_id, now)


def list_reports(
    archive: Store, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return stored reports in a date range without recomputing them. ``position`` ranks them newest first."""
    reports = _read_archive(archive).where(report_date_in_range(first_day, last_day))
    position = (
        F.row_number()
        .over(Window.orderBy(F.desc("report_date")))
        .cast("bigint")
        .alias("position")
    )
    return reports.select("report_date", position, *reports.drop("report_date").columns)


def fetch_pdf(archive: Store, day: date) -> bytes:
    """Return the contents of the archived PDF for the given day."""
    report = list_reports(archive, day, day).first()
    if not report or not report.pdf_path:
        raise FileNotFoundError(f"the archive has no PDF for {day}")
    file_df = archive.spark.read.format("binaryFile").load(
        escape_glob(f"{archive.folder.uri}/{report.pdf_path}")
    )
    return bytes(file_df.first().content)


def _read_archive(archive: Store) -> DataFrame:
    return (
        archive.read(ARCHIVE_TABLE)
        if archive.has(ARCHIVE_TABLE)
        else archive.spark.createDataFrame([], _ARCHIVE_SCHEMA)
    )


def _publish_pdf_reports(
    commit: Commit, reports: DataFrame, export_id: str, now: datetime
) -> None:
    """Write the PDFs and upsert the reports. A failed write leaves ``pdf_path`` null and opens an alert."""
    relative_path = F.concat(F.lit(f"pdf/{export_id}/"), "report_date", F.lit(".pdf"))
    documents = reports.withColumns(
        {"file": relative_path, "lines": _build_report_lines()}
    )
    write_results = materialize(write_pdfs(documents, commit.folder.uri, tolerant=True))
    archive_rows = write_results.withColumn(
        "pdf_path", F.when(F.col("sha256").isNotNull(), F.col("file"))
    )
    keyed.upsert(
        commit,
        ARCHIVE_TABLE,
        archive_rows.select(StructType.fromDDL(_ARCHIVE_SCHEMA).names),
        ["report_date"],
        buckets=1,
    )
    alert_rows = archive_rows.select("report_date", "version", "pdf_path")
    upsert_operational_alerts(
        commit,
        alert_rows,
        "report_pdf_failed",
        "report_date",
        F.lit(now),
        active=F.col("pdf_path").isNull(),
    )


def _write_json(archive: Store, reports: DataFrame, export_id: str) -> DataFrame:
    """Write one JSON file per day, and return each ``report_date`` with its archive-relative ``json_path``."""
    output_dir = f"{archive.folder.uri}/json/{export_id}"
    reports.withColumn("day", F.col("report_date")).write.partitionBy("day").json(
        output_dir
    )
    written_df = archive.spark.read.schema("report_date date").json(
        escape_glob(output_dir)
    )
    return written_df.select(
        "report_date",
        F.substring_index("_metadata.file_path", "/", -4).alias("json_path"),
    )


def _build_report_lines() -> Column:
    labeled_columns = zip(_COUNT_LABELS, REPORT_COUNTS, strict=True)
    return F.array(
        F.concat(F.lit(f"{TITLE}Informe diario del "), "report_date"),
        F.format_string(
            f"{NOTE}Versión %d, generada el %s UTC",
            "version",
            clock.format_utc("generated_at"),
        ),
        *(
            F.format_string(f"{TEXT}{label}: %d", name)
            for label, name in labeled_columns
        ),
    )
