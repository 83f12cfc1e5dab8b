"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import append_table_file, largest_task_share, physical_plan
from wardline.jobs import loading, records
from wardline.jobs.serials import IdSequence
from wardline.operators.validation import validate
from wardline.plans.catalog import get_plan
from wardline.plans.common import open_or_create_store
from wardline.sources.tables import read_table


@pytest.fixture(autouse=True)
def whole_plan_text(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


def test_validation_parses_each_number_once_without_shuffle_or_python_udf(
    spark, data_dir, rules
):
    plan = physical_plan(
        validate(read_table(spark, data_dir, "intake_rows"), rules)
        .where("is_valid")
        .select("run_id")
    )
    assert plan.count("regexp_extract") == 5
    assert not re.search("Exchange|Python|nombre", plan)


@pytest.mark.parametrize(
    "name",
    ["triage_decisions", "suspicion_display_text", "radiograph_decisions"],
)
def test_row_wise_plans_do_not_shuffle(spark, data_dir, name):
    assert not re.search(
        "Exchange|Python", physical_plan(get_plan(name)(spark, data_dir))
    )


@pytest.mark.parametrize(
    ("name", "options", "pushed"),
    [
        ("log_search", {}, "StringContains(line,pipeline.run.end)"),
        ("recent_event_lookup", {}, "EqualTo(level,warning)"),
        (
            "patient_detail",
            {"pseudo_id": "PAT-000001"},
            "EqualTo(patient_pseudo_id,PAT-000001)",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, name, options, pushed):
    assert pushed in physical_plan(get_plan(name)(spark, data_dir, **options))


@pytest.mark.parametrize(
    "name", ["radiographs_awaiting_score", "radiograph_volume_alerts"]
)
def test_listing_plans_prune_image_content_column(spark, data_dir, name):
    assert "content" not in physical_plan(get_plan(name)(spark, data_dir))


def test_batch_intake_shuffles_rows_once(spark, data_dir, monkeypatch):
    plans = []
    original_number_ranges = loading.number_ranges

    def capture_plan(rows, *args, **kwargs):
        plans.append(physical_plan(rows))
        return original_number_ranges(rows, *args, **kwargs)

    monkeypatch.setattr(loading, "number_ranges", capture_plan)
    get_plan("batch_intake_run")(spark, data_dir)
    assert re.findall(r"Exchange \w+", *plans) == ["Exchange rangepartitioning"]


@pytest.fixture
def hot_patient_dir(spark, settings, like_a_cluster, tmp_path):
    """Write tables in which one patient has half of the rows, and disable AQE skew join handling."""
    patient_ids = [f"PAT-{1 if n % 2 else n:06d}" for n in range(1, 4001)]
    append_table_file(
        tmp_path,
        "admissions",
        *({"paciente_pseudo_id": patient_id} for patient_id in patient_ids),
    )
    append_table_file(
        tmp_path,
        "intake_rows",
        *({"pseudo_id": patient_id} for patient_id in patient_ids),
    )
    append_table_file(tmp_path, "patients", *[{}] * 4000)
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    return str(tmp_path)


def test_admissions_join_distributes_hot_key_across_tasks(spark, hot_patient_dir):
    assert (
        largest_task_share(get_plan("triage_rule_labels")(spark, hot_patient_dir)) < 0.3
    )


def test_append_admissions_distributes_hot_key_across_tasks(
    spark, hot_patient_dir, rules, monkeypatch
):
    def fake_assign(self, commit, rows, order, name):
        assert largest_task_share(rows) < 0.3
        return rows.withColumn(name, F.lit(0))

    monkeypatch.setattr(IdSequence, "assign", fake_assign)
    store = open_or_create_store(spark, hot_patient_dir, "patients")
    assert (
        records.append_admissions(
            store, read_table(spark, hot_patient_dir, "intake_rows"), rules
        ).count()
        == 4000
    )
