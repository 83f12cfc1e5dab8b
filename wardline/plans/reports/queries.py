"""Daily aggregates, reports and distributions."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs import daily, report_archive
from wardline.plans.common import AS_OF, run_available_now, open_or_create_store
from wardline.rules.rulebook import load_rules
from wardline.sources.tables import read_table, read_tables
from wardline.streaming.monitoring import DAILY_TOTALS_TABLE, total_days

SERVICE_START = date(2026, 1, 1)
_APRIL_RUN = datetime(2026, 4, 1, tzinfo=UTC)


def daily_aggregate_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert one metrics record per day with the counters from that day's last finished batch run."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    with store.commit() as commit:
        daily.upsert_latest_runs(commit, read_table(spark, data_dir, "system_events"))
    return store.read(daily.AGGREGATES_TABLE).drop("event_id")


def daily_totals_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the end events of batch runs into running totals per day."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    return run_available_now(total_days, store, data_dir, "system_events").read(
        DAILY_TOTALS_TABLE
    )


def daily_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write a JSON report per local day covering images, admissions, rejections, prediction classes and alerts."""
    reports = daily.daily_report(
        partial(read_table, spark, data_dir), load_rules(), first_day, last_day
    )
    return daily.publish_reports(
        open_or_create_store(spark, data_dir, at=store_dir),
        reports,
        first_day,
        last_day,
    )


def daily_age_sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily admissions by age band and sex."""
    return daily.age_sex_distribution(
        *read_tables(spark, data_dir, "admissions", "patients")
    )


def distinct_patients_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts by admission reason, per day, per month and overall."""
    return daily.estimate_distinct_patients(read_table(spark, data_dir, "admissions"))


def report_archive_list(
    spark: SparkSession,
    data_dir: str,
    first_day: date = SERVICE_START,
    now: datetime = AS_OF,
    regenerate: Sequence[date] = (date(2026, 3, 31),),
    earlier_runs: Sequence[datetime] = (_APRIL_RUN,),
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill the daily PDF and JSON reports as of each run, regenerate the given days, and list the archive."""
    archive = open_or_create_store(spark, data_dir, at=store_dir)
    table_reader = partial(read_table, spark, data_dir)
    update_archive = partial(
        report_archive.update_archive, archive, table_reader, load_rules(), first_day
    )
    for run_time in earlier_runs:
        update_archive(run_time)
    update_archive(now, regenerate)
    return report_archive.list_reports(archive)
