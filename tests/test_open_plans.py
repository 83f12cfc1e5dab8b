"""Test the invariants of plans whose results involve randomness, models or files."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import BASE_TIME, at, append_table_file, records, run_sql, values
from wardline.jobs.daily import REPORT_COUNTS
from wardline.plans.catalog import get_plan
from wardline.plans.sql_files import read_sql


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def result(spark, small_dir):
    """Return a function that runs a plan and collects its rows, sorted by the first column."""

    def run_plan(plan_name, **options):
        df = get_plan(plan_name)(spark, small_dir, **options)
        return records(df, df.columns[0])

    return run_plan


def columns(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]


def test_streaming_image_inference_matches_training_probabilities(result, small_dir):
    predictions_by_id = {
        row["radiograph_id"]: row for row in result("radiograph_inference_stream")
    }
    assert len(predictions_by_id) == len(
        run_sql(small_dir, "SELECT 1 FROM radiographs")
    )
    for row in result("radiograph_head_train"):
        assert predictions_by_id[row["radiograph_id"]]["p_covid"] == pytest.approx(
            row["p_covid"], abs=1e-6
        )


def test_training_set_matches_rule_labels_except_for_injected_noise(result, small_dir):
    training_rows = result("training_dataset_build")
    labelled_visits = run_sql(
        small_dir, f"{read_sql('_labelled_visits')} ORDER BY admission_id"
    )
    assert columns(training_rows, "rule_target", "rule_disease") == columns(
        labelled_visits, "triage_class", "disease"
    )
    for row, visit in zip(training_rows, labelled_visits):
        assert row["enfermedades_cronicas"] == "|".join(
            filter(None, visit["conditions"])
        )
        assert (row["target"] != row["rule_target"]) == (row["noise"] == "label")


def test_chi_square_matches_dense_contingency_table(result, small_dir):
    forms = pd.read_parquet(f"{small_dir}/labelled_forms.parquet")
    for row in result("hour_independence_test"):
        observed = pd.crosstab(
            forms["hora_envio"], forms[row["label_column"]]
        ).to_numpy()
        expected = np.outer(observed.sum(1), observed.sum(0)) / len(forms)
        assert row["chi2"] == pytest.approx(
            ((observed - expected) ** 2 / expected).sum()
        )
        assert row["dof"] == (observed.shape[0] - 1) * (observed.shape[1] - 1)


def test_sheet_export_includes_all_patients_and_admissions(result, small_dir):
    details = run_sql(small_dir, f"{read_sql('patient_detail')} ORDER BY pseudo_id")
    sheets = result("patient_sheet_export")
    assert columns(sheets, "pseudo_id", "admissions") == columns(
        details, "pseudo_id", "admissions_total"
    )


def test_label_and_symptom_noise_each_affect_five_percent_of_forms(result):
    rows = result("label_noise_injection")
    noisy_count = len(rows) // 20
    assert Counter(row["noise"] for row in rows) == {
        "label": noisy_count,
        "symptom": noisy_count,
        "none": len(rows) - 2 * noisy_count,
    }
    assert all(
        (row["disease_target"] != row["original_disease"]) == (row["noise"] == "label")
        for row in rows
    )


def test_dataset_splits_and_network_predictions_cover_labelled_images(
    result, small_dir
):
    dataset = result("radiograph_dataset_prepare")
    eligible = run_sql(
        small_dir, f"FROM ({read_sql('_labelled_images')}) ORDER BY radiograph_id"
    )
    assert columns(dataset, "radiograph_id", "class_target") == columns(
        eligible, "radiograph_id", "class_target"
    )
    split_counts = Counter(columns(dataset, "class_target", "split"))
    for label, class_count in Counter(row["class_target"] for row in dataset).items():
        assert (
            split_counts[label, "test"]
            == split_counts[label, "val"]
            == (15 * class_count + 50) // 100
        )
    predictions = result("radiograph_network_train")
    compare_cols = ("radiograph_id", "class_target", "split")
    assert columns(predictions, *compare_cols) == columns(
        result("radiograph_head_train"), *compare_cols
    )
    assert all(
        row["p_sana"] + row["p_neumonia"] + row["p_covid"] == pytest.approx(1)
        for row in predictions
    )


def test_archived_documents_match_submitted_forms(result, small_dir):
    query = "SELECT DISTINCT * FROM web_forms WHERE json_type(try_cast(body AS JSON)) = 'OBJECT' ORDER BY 1"
    for row, submission in zip(
        result("web_form_raw_archive"), run_sql(small_dir, query), strict=True
    ):
        form = json.loads(submission["body"])
        received_at = submission["received_at"].astimezone(BASE_TIME.tzinfo)
        assert row["hour_filled"] == (form.get("hora_envio") is None)
        form |= {"hora_envio": received_at.hour} if row["hour_filled"] else {}
        assert json.loads(row["document"]) == form and row["field_names"] == sorted(
            form
        )
        assert (
            row["raw_key"]
            == f"online/{received_at:%Y/%m/%d}/{submission['correlation_id']}.json"
        )


def test_every_event_becomes_a_log_line(result, small_dir):
    events = run_sql(small_dir, "FROM system_events ORDER BY event_id")
    for row, event in zip(result("event_log_lines"), events, strict=True):
        line = json.loads(row["line"])
        assert (line.get("event"), line["level"]) == (
            event["event"],
            (event["level"] or "info").upper(),
        )


def test_report_archive_contains_daily_reports(result):
    reports = {row.pop("report_date"): row for row in result("daily_report")}
    archived = result("report_archive_list")
    assert [row["position"] for row in archived] == list(range(120, 0, -1))
    assert [str(row["report_date"]) for row in archived if row["version"] != 1] == [
        "2026-03-31"
    ]
    assert Counter(row["generated_at"].month for row in archived) == {4: 89, 5: 31}
    assert (
        len(
            {
                row[path_col]
                for row in archived
                for path_col in ("pdf_path", "json_path")
            }
            - {None}
        )
        == 240
    )
    for row in archived:
        assert {n: row[n] for n in REPORT_COUNTS} == reports.get(
            row["report_date"], dict.fromkeys(REPORT_COUNTS, 0)
        )


def test_plans_filter_by_run_image_service_or_time_range(result, small_dir):
    run = result("run_load_reconciliation")[0]
    assert result("run_load_reconciliation", run_id=run["run_id"]) == [run]
    image, (source_row,) = result("radiograph_detail")[0], run_sql(
        small_dir, "FROM radiographs ORDER BY 1 LIMIT 1"
    )
    assert result("radiograph_detail", radiograph_id=image["radiograph_id"]) == [
        image | {"content": source_row["content"]}
    ]
    since = at(hours=-12)
    until = at(days=20, hours=-12)
    daily_rows = [
        row
        for row in result("service_quality_summary")
        if since.date() <= row["window_date"] < until.date()
    ]
    item_count = sum(
        row["items"]
        for row in daily_rows
        if (row["service"], row["member"]) == ("api", "all")
    )
    range_summary = result(
        "service_quality_summary", since=since, until=until, service="api"
    )
    assert set(columns(range_summary, "window_date", "service", "items")) == {
        (since.date(), "api", item_count)
    }


def test_sheet_export_splits_long_history_into_volumes(spark, tmp_path):
    for table_name, row_count in (
        ("patients", 1),
        ("admissions", 2500),
        ("form_scores", 0),
    ):
        append_table_file(tmp_path, table_name, *[{}] * row_count)
    files_df = get_plan("patient_sheet_export")(spark, str(tmp_path))
    assert values(files_df, "volume", "admissions") == [(1, 1000), (2, 1000), (3, 500)]
    assert (
        len(set(values(files_df, "file"))) == len(set(values(files_df, "sha256"))) == 3
    )
