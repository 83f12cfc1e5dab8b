"""Compare every plan expressible in SQL against DuckDB, on both sample tables and edge-case rows."""

import pytest

from tests import odd_rows
from tests.support import assert_matches_sql, append_table_file, run_sql, values
from wardline.plans.catalog import get_plan


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd_rows.TABLES.items():
        append_table_file(folder, table_name, *rows)
    return str(folder)


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_folder_ingest_persists_valid_and_rejected_rows_per_file(spark, tables):
    runs_df = get_plan("batch_folder_ingest")(spark, tables)
    outcomes_df = runs_df.select(
        "file_key", "status", "reason", "records_in", "valid", "rejected"
    )
    assert_matches_sql(outcomes_df, tables, "_file_outcomes")
    counts = values(
        runs_df,
        "rejects_persisted",
        "pacientes_insertados",
        "ingresos_insertados",
        "triage_completed",
    )
    assert counts == values(runs_df, "rejected", "valid", "valid", "valid")
    assert len(set(values(runs_df, "run_id"))) == len(counts)


def test_online_intake_responds_to_every_request_and_continues_id_sequence(
    spark, tables
):
    responses_df = get_plan("online_intake_stream")(spark, tables)
    assert_matches_sql(responses_df.drop("pseudo_id"), tables, "_web_form_answers")
    existing = run_sql(
        tables,
        "SELECT pseudo_id FROM patients WHERE regexp_full_match(pseudo_id, 'PAT-[0-9]{1,18}')",
    )
    max_id = max(int(row["pseudo_id"][4:]) for row in existing)
    assigned_ids = values(responses_df.where("status = 'completed'"), "pseudo_id")
    assert assigned_ids == sorted(
        f"PAT-{max_id + n:06d}" for n in range(1, len(assigned_ids) + 1)
    )
    assert responses_df.where("status = 'rejected' AND pseudo_id IS NOT NULL").isEmpty()
