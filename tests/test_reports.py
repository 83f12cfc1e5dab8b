"""Test table refresh jobs, approximate aggregates, and patient lists and sheets."""

import hashlib
import json
import re
from datetime import date
from pathlib import Path

import pytest

from tests.support import BASE_TIME, at, records, run_sql, table, values
from wardline.jobs import alerts, audits, monitoring, patient_lists, predictions, sheets
from wardline.jobs.events import to_log_lines
from wardline.jobs.patient_lists import PatientFilter
from wardline.plans.catalog import get_plan


def test_audit_finds_primary_key_and_not_null_violations(spark):
    patients_df = table(spark, "patients", {}, {"pseudo_id": "PAT-000001"})
    violations_df = audits.find_constraint_violations(
        patients_df, table(spark, "admissions", {"source": None})
    )
    assert values(violations_df, "row_key", "column_name", "kind") == [
        ("1", "source", "not_null"),
        ("PAT-000001", "pseudo_id", "primary_key"),
    ]


def test_log_search_applies_time_range_and_limit(spark):
    logs_df = table(
        spark, "container_logs", *({"logged_at": at(hours=hour)} for hour in range(5))
    )
    result_df = monitoring.search_logs(
        logs_df, {"logstream": "stdout"}, "line", at(hours=1), at(hours=4), limit=2
    )
    assert values(result_df, "line") == ["line 3", "line 4"]


def test_log_lines_include_only_scalar_payload_fields(spark):
    payload = '{"n": 1.50, "ok": true, "file": "a\\"ñ", "list": [1], "none": null, "level": "mine"}'
    events_df = table(
        spark,
        "system_events",
        {"payload": payload, "message": "two\nlines"},
        {"payload": payload[:-1]},
    )
    base_fields = {
        "ts": "2026-03-01T12:00:00Z",
        "level": "WARNING",
        "correlation_id": "r1",
        "event": "slow",
    }
    lines = [
        json.loads(row["line"]) for row in records(to_log_lines(events_df), "event_id")
    ]
    assert lines == [
        base_fields | {"message": "two\nlines", "n": 1.5, "ok": True, "file": 'a"ñ'},
        base_fields,
    ]


def test_class_distribution_filters_by_date_range(spark):
    scores_df = table(
        spark,
        "form_scores",
        *({"ingested_at": at(hours=hours)} for hours in (11, 12, 35, 36)),
    )
    result_df = predictions.class_distribution(
        scores_df, table(spark, "radiograph_scores"), *[date(2026, 3, 2)] * 2
    )
    assert values(result_df, "score_date", "predictions") == [(date(2026, 3, 2), 2)]


def test_distinct_patient_estimates_are_within_tolerance(spark, data_root):
    exact = run_sql(
        data_root / "sf0.1",
        """SELECT period, reason, count(*) AS admissions, count(DISTINCT paciente_pseudo_id) AS patients
           FROM (SELECT *, coalesce(motivo_principal, 'unknown') AS reason, ingested_at AT TIME ZONE 'UTC' AS utc,
                        unnest([strftime(utc, '%Y-%m-%d'), strftime(utc, '%Y-%m'), 'all']) AS period FROM admissions)
           GROUP BY ALL ORDER BY period, reason""",
    )
    estimates = records(
        get_plan("distinct_patients_estimate")(spark, str(data_root / "sf0.1")),
        "period",
        "reason",
    )
    for actual, expected in zip(estimates, exact, strict=True):
        assert actual.pop("patients_estimate") == pytest.approx(
            expected.pop("patients"), rel=0.03, abs=1
        )
        assert actual == expected


def test_latency_percentiles_are_within_tolerance(spark, data_root):
    exact = run_sql(
        data_root / "sf0.1",
        """SELECT model_version, list(ms ORDER BY ms) AS times
           FROM (SELECT triage_version AS model_version, inference_time_ms AS ms FROM form_scores
                 UNION ALL SELECT model_version, inference_time_ms FROM radiograph_scores)
           WHERE model_version IS NOT NULL AND ms IS NOT NULL GROUP BY ALL ORDER BY model_version""",
    )
    estimates = records(
        get_plan("inference_latency_percentiles")(spark, str(data_root / "sf0.1")),
        "model_version",
    )
    for actual, latencies in zip(
        estimates, (row["times"] for row in exact), strict=True
    ):
        slow_calls = sum(latency >= actual["target_ms"] for latency in latencies)
        assert (actual["calls"], actual["max_ms"], actual["slow_calls"]) == (
            len(latencies),
            latencies[-1],
            slow_calls,
        )
        for percentile in (50, 95, 99):
            low, high = (
                latencies[int(len(latencies) * (percentile + error) / 100)]
                for error in (-0.3, 0.3)
            )
            assert low <= actual[f"p{percentile}_ms"] <= high


def test_patient_search_filters_are_optional(spark):
    tables = (
        table(spark, "patients", {}, {"edad": 80}),
        table(spark, "admissions", {}),
        table(spark, "form_scores"),
    )
    all_patients = values(
        patient_lists.search(*tables, PatientFilter()),
        "position",
        "pseudo_id",
        "fecha_ingreso",
    )
    assert all_patients == [(1, "PAT-000001", BASE_TIME), (2, "PAT-000002", None)]
    assert values(
        patient_lists.search(*tables, PatientFilter(min_age=80), page=1),
        "edad",
        "total",
    ) == [(80, 1)]
    with pytest.raises(ValueError, match="unknown triage class"):
        patient_lists.search(*tables, PatientFilter(triage_class="alta"))


def extract_pdf_text(pdf_bytes):
    """Return the text of a PDF after validating its xref offsets and stream lengths."""
    xref = pdf_bytes[int(re.search(rb"startxref\n(\d+)\n%%EOF\n\Z", pdf_bytes)[1]) :]
    offsets = re.findall(rb"(\d{10}) 00000 n \n", xref)
    assert pdf_bytes.startswith(b"%PDF-") and xref.startswith(
        b"xref\n0 %d\n" % (len(offsets) + 1)
    )
    assert all(
        pdf_bytes[int(offset) :].startswith(b"%d 0 obj" % n)
        for n, offset in enumerate(offsets, start=1)
    )
    streams = re.findall(
        rb"/Length (\d+)>>\nstream\n(.*?)\nendstream", pdf_bytes, re.DOTALL
    )
    assert all(int(length) == len(content) for length, content in streams)
    return "\n".join(re.findall(r"\((.*)\) Tj", pdf_bytes.decode("cp1252")))
