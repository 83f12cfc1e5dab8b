"""Test external scorers that raise, hang, crash or return invalid output for some forms."""

import json
import os
import re
import uuid
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import at, records, table, values
from wardline.jobs.outside_scorer import ExternalScorer
from wardline.jobs.records import join_admissions_to_patients
from wardline.jobs.scoring import rescore_pending, score_forms

LOW_URGENCY_RESPONSE = ("Baja", "inespecifico")


def forms(spark, count):
    df = table(spark, "form_scores", *({"admission_id": n} for n in range(count)))
    return df.select("score_id", "admission_id", "ficha_snapshot")


def count_spark_jobs(spark, action):
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def test_failures_are_isolated_per_form_and_no_form_is_scored_twice(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def score(form):
        with call_log_path.open("a") as log:
            log.write(f"{form['admission_id']}\n")
        scenarios = {
            1: lambda: 1 / 0,
            # Catastrophic backtracking holds the GIL, so a thread-based timeout could not interrupt it.
            3: lambda: re.match("(a+)+$", "a" * 99 + "b"),
            4: lambda: os._exit(1),
            6: lambda: ("Urgentísima", "inespecifico"),
            7: lambda: ({"Alta": float("nan")}, "inespecifico"),
            8: lambda: (
                {"Alta": 0.25, "Media": 0.75},
                {"traumatismo": 0.5, "gastroenteritis": 0.4},
            ),
        }
        return scenarios.get(form["admission_id"], lambda: LOW_URGENCY_RESPONSE)()

    null_form_df = table(
        spark, "form_scores", {"admission_id": 10, "ficha_snapshot": None}, first=99
    )
    input_df = (
        forms(spark, 10)
        .union(null_form_df.select("score_id", "admission_id", "ficha_snapshot"))
        .coalesce(1)
    )
    scored_df = score_forms(
        input_df, ExternalScorer(score, timedelta(seconds=3), version="v7")
    )
    assert values(
        scored_df.where("status = 'pending_triage'"),
        "admission_id",
        "failure",
        "failure_cause",
    ) == [
        (1, "error", "ZeroDivisionError"),
        (3, "timeout", "no answer within 3 s"),
        (4, "error", "the process died"),
        (6, "error", "ValueError"),
        (7, "error", "ValueError"),
        (10, "error", "no form"),
    ]
    completed_df = scored_df.where(
        "status = 'completed' AND failure IS NULL AND triage_version = 'v7'"
    )
    assert values(completed_df.where("triage_class = 'Baja'"), "admission_id") == [
        0,
        2,
        5,
        9,
    ]
    assert values(completed_df.where("confidence = 0.75"), "differential.label") == [
        ["traumatismo", "gastroenteritis"]
    ]
    assert Counter(call_log_path.read_text().split()) == Counter(map(str, range(10)))


@pytest.mark.parametrize("batch_size", [None, 64])
def test_spark_job_count_is_independent_of_failure_count(spark, batch_size):
    def run_scoring(fail_every):
        def score_one(form):
            return (
                LOW_URGENCY_RESPONSE
                if (form["admission_id"] + 1) % fail_every
                else 1 / 0
            )

        score = (
            (lambda batch: list(map(score_one, batch.to_pylist())))
            if batch_size
            else score_one
        )
        scorer = ExternalScorer(score, batch_size=batch_size)
        results = []
        job_count = count_spark_jobs(
            spark, lambda: results.append(score_forms(input_df, scorer))
        )
        return job_count, values(
            results[0].where("status != 'completed'"), "admission_id"
        )

    input_df = forms(spark, 4000)
    assert run_scoring(fail_every=10_000) == (1, [])
    assert run_scoring(fail_every=100) == (1, list(range(99, 4000, 100)))
