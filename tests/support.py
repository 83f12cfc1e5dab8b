"""Helpers for building test tables and comparing Spark results against DuckDB."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.plans.sql_files import read_sql
from wardline.sources.tables import SCHEMAS

BASE_TIME = datetime(2026, 3, 1, 12, tzinfo=UTC)

VALID_FORM = {
    "edad": 30,
    "sexo": "F",
    "peso_kg": 60,
    "altura_cm": 165,
    "enfermedades_cronicas": [],
    "fumador": "no",
    "embarazo": "no",
    "motivo_principal": "otro",
    "duracion_sintomas": "<24h",
    "intensidad_dolor": 0,
    "fiebre_subjetiva": "no",
    "dificultad_respiratoria_subjetiva": "no",
    "tos": "no",
    "contacto_covid_reciente": "no",
    "hora_envio": 9,
}
VALID_TEXT_FORM = {field: str(value) for field, value in VALID_FORM.items()} | {
    "enfermedades_cronicas": ""
}

_PROVENANCE = {
    "source": "csv_batch:a.csv",
    "ingested_at": BASE_TIME,
    "processed_by": "pipeline:run-0",
}
_DEFAULTS = {
    "landing_files": lambda n: {
        "file_key": f"patients/{n}.csv",
        "uploaded_at": BASE_TIME,
    },
    "intake_rows": lambda n: VALID_TEXT_FORM
    | {
        "source_file": "a.csv",
        "row_index": n,
        "run_id": "r1",
        "received_at": BASE_TIME,
    },
    "web_forms": lambda n: {
        "correlation_id": f"online-{n}",
        "received_at": BASE_TIME,
        "body": json.dumps(VALID_FORM),
    },
    "patients": lambda n: VALID_FORM
    | _PROVENANCE
    | {"pseudo_id": f"PAT-{n:06d}", "created_at": BASE_TIME},
    "admissions": lambda n: (
        VALID_FORM
        | _PROVENANCE
        | {
            "admission_id": n,
            "paciente_pseudo_id": "PAT-000001",
            "fecha_ingreso": BASE_TIME,
        }
    ),
    "form_scores": lambda n: (
        _PROVENANCE
        | {
            "score_id": n,
            "patient_pseudo_id": "PAT-000001",
            "status": "completed",
            "ficha_snapshot": VALID_FORM,
        }
    ),
    "system_events": lambda n: (
        {
            "event_id": n,
            "ts": BASE_TIME,
            "event": "slow",
            "level": "warning",
            "correlation_id": "r1",
        }
    ),
    "container_logs": lambda n: {
        "container": "/api-1",
        "compose_project": "intake",
        "compose_service": "pipeline",
        "logstream": "stdout",
        "logged_at": BASE_TIME,
        "collected_at": BASE_TIME,
        "line": f"line {n}",
    },
    "labelled_forms": lambda n: (
        VALID_FORM
        | {
            "form_id": n,
            "enfermedades_cronicas": None,
            "target": "Baja",
            "disease_target": "inespecifico",
        }
    ),
    "radiographs": lambda n: {
        "radiograph_id": n,
        "filepath": f"uploads/{n}.png",
        "uploaded_at": BASE_TIME,
        "content": b"",
    },
    "radiograph_scores": lambda n: _PROVENANCE
    | {"score_id": n, "radiograph_id": 1, "model_version": "rx-1"},
    "model_files": lambda n: {},
}
_JSON_COLUMNS = ("raw_record",)


def at(**offset):
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(**offset)


def arrow_table(table_name, *rows, first=1):
    """Build a source table as an Arrow table. Each row overrides the valid defaults; IDs start at ``first``."""
    full_rows = [
        _DEFAULTS[table_name](row_id) | row
        for row_id, row in enumerate(rows, start=first)
    ]
    return pa.Table.from_pylist(
        full_rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark, table_name, *rows, first=1):
    """Build a test table with ``arrow_table`` and return it as a DataFrame."""
    return spark.createDataFrame(arrow_table(table_name, *rows, first=first))


def append_table_file(data_dir, table_name, *rows, first=1):
    """Append rows built by ``arrow_table`` to a table in ``data_dir`` and return the new Parquet file's path."""
    path = Path(data_dir) / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, *rows, first=first), path)
    return path


def csv_file(*rows, extra=()):
    """Return a CSV file of forms as bytes. Each row overrides fields of ``VALID_TEXT_FORM``."""
    header = [*VALID_TEXT_FORM, *extra]
    lines = [
        header,
        *([(VALID_TEXT_FORM | row).get(name, "") for name in header] for row in rows),
    ]
    return "".join(",".join(line) + "\n" for line in lines).encode()


def records(df, *order_by):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def values(df, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [
        tuple(row.values())
        for row in records(df.select(*columns).toDF(*map(str, range(len(columns)))))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def largest_task_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        row["task"]
        for row in records(df.selectExpr("*", "spark_partition_id() AS task"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_partitions(df):
    """Return the leaf directory names of a DataFrame's input files, such as bucket or date partitions."""
    return {path.split("/")[-2] for path in df.inputFiles()}


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_matches_sql(df, data_dir, query_name):
    """Assert that the DataFrame has exactly the columns and rows returned by the named SQL file."""
    results = records(df), run_sql(data_dir, read_sql(query_name))
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_row_sort_key) for rows in results
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert actual_row == {
                k: pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for k, v in expected_row.items()
            }
    assert len(actual) == len(expected)


def assert_matches_sql_columns(df, data_dir, query_name):
    """Like ``assert_matches_sql``, but ignore extra columns in the DataFrame."""
    columns = run_sql(data_dir, f"DESCRIBE {read_sql(query_name)}")
    assert_matches_sql(
        df.select(*(column["column_name"] for column in columns)), data_dir, query_name
    )


def _normalize_row(row):
    timestamps = {
        name: value.astimezone(UTC)
        for name, value in row.items()
        if isinstance(value, datetime)
    }
    json_fields = {
        name: sorted(json.loads(row[name]).items())
        for name in _JSON_COLUMNS
        if name in row
    }
    return row | timestamps | json_fields


def _row_sort_key(row):
    return repr([value for value in row.values() if not isinstance(value, float)])
