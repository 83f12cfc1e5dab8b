"""Data quality audits of stored records: schema constraints, provenance and invalid timestamps."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clock, sql
from wardline.operators.groups import union_all
from wardline.operators.joins import salted_join
from wardline.session import materialize
from wardline.sources import keyed
from wardline.sources.store import Store
from wardline.vocabulary import BOUNDS, CODES, PATIENT_FIELDS, SYMPTOM_FIELDS

TIME_QUARANTINE_TABLE = "implausible_times"

PROVENANCE_COLUMNS = ("source", "ingested_at", "processed_by")

# Check constraints on form fields in the stored tables, where weight and height only have to be positive.
CHECK_CONSTRAINTS = (
    {field: f"{field} IN ({sql.literals(codes)})" for field, codes in CODES.items()}
    | {
        field: f"{field} BETWEEN {low} AND {high}"
        for field, (low, high) in BOUNDS.items()
    }
    | {"peso_kg": "peso_kg > 0", "altura_cm": "altura_cm > 0"}
)
REQUIRED_IN_PATIENTS = (
    "pseudo_id",
    "edad",
    "sexo",
    "enfermedades_cronicas",
    *PROVENANCE_COLUMNS,
    "created_at",
)
REQUIRED_IN_ADMISSIONS = (
    "admission_id",
    "paciente_pseudo_id",
    "fecha_ingreso",
    *PROVENANCE_COLUMNS,
)

MIN_VALID_TIMESTAMP = datetime(1900, 1, 1, tzinfo=UTC)
CLOCK_SKEW_TOLERANCE = timedelta(hours=24)
# The (id column, timestamp column) of each audited table.
AUDITED_TIMESTAMP_COLUMNS = {
    "admissions": ("admission_id", "fecha_ingreso"),
    "system_events": ("event_id", "ts"),
    "radiographs": ("radiograph_id", "uploaded_at"),
}


def find_constraint_violations(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return one row per record and violated constraint. ``kind`` is check, not_null, primary_key or foreign_key."""
    patient_ids = patients.selectExpr("pseudo_id AS paciente_pseudo_id")
    orphaned_admissions = salted_join(
        admissions, patient_ids, "paciente_pseudo_id", ["admission_id"], "left_anti"
    )
    return union_all(
        [
            *_find_table_violations(
                patients, "patients", PATIENT_FIELDS, REQUIRED_IN_PATIENTS
            ),
            *_find_table_violations(
                admissions, "admissions", SYMPTOM_FIELDS, REQUIRED_IN_ADMISSIONS
            ),
            _explode_violations(
                orphaned_admissions,
                "admissions",
                "admission_id",
                [("paciente_pseudo_id", "foreign_key", "true")],
            ),
        ]
    )


def _find_table_violations(
    df: DataFrame, table: str, fields: Sequence[str], required_columns: Sequence[str]
) -> list[DataFrame]:
    key = required_columns[0]
    checks = [
        (field, "check", f"NOT ({CHECK_CONSTRAINTS[field]})")
        for field in fields
        if field in CHECK_CONSTRAINTS
    ]
    checks += [(column, "not_null", f"{column} IS NULL") for column in required_columns]
    duplicate_key_check = (key, "primary_key", f"count > 1 AND {key} IS NOT NULL")
    return [
        _explode_violations(df, table, key, checks),
        _explode_violations(df.groupBy(key).count(), table, key, [duplicate_key_check]),
    ]


def _explode_violations(
    df: DataFrame, table: str, key: str, checks: list[tuple[str, str, str]]
) -> DataFrame:
    """Emit one row per matching ``(column, kind, condition)`` check. Valid rows are filtered out before exploding."""
    stack_args = ", ".join(
        f"'{column}', '{kind}', string({column}), {condition}"
        for column, kind, condition in checks
    )
    return (
        df.where(" OR ".join(condition for _, _, condition in checks))
        .selectExpr(
            f"'{table}' AS table_name",
            f"string({key}) AS row_key",
            f"stack({len(checks)}, {stack_args}) AS (column_name, kind, bad_value, broken)",
        )
        .where("broken")
        .drop("broken")
    )


def count_missing_provenance(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with missing provenance values per table. Empty and space-only strings count as missing."""
    missing_conditions = {
        "source": "ifnull(trim(source), '') = ''",
        "ingested_at": "ingested_at IS NULL",
        "processed_by": "ifnull(trim(processed_by), '') = ''",
    }
    count_exprs = [
        "count(*) AS total_rows",
        *(
            f"count_if({condition}) AS missing_{column}"
            for column, condition in missing_conditions.items()
        ),
        f"count_if({' OR '.join(missing_conditions.values())}) AS incomplete_rows",
    ]
    return union_all(
        df.selectExpr(f"{sql.literal(name)} AS table_name", *count_exprs)
        for name, df in tables.items()
    )


def invalid_timestamp_reason(timestamp: Column, now: datetime) -> Column:
    """Return ``future`` or ``too_old`` for an out-of-range timestamp, otherwise null."""
    return F.when(timestamp > F.lit(now + CLOCK_SKEW_TOLERANCE), "future").when(
        timestamp < F.lit(MIN_VALID_TIMESTAMP), "too_old"
    )


def quarantine_invalid_timestamps(
    store: Store, tables: Mapping[str, DataFrame], now: datetime
) -> DataFrame:
    """Find rows with out-of-range timestamps in the ``AUDITED_TIMESTAMP_COLUMNS`` tables and quarantine each once."""

    def find_invalid_rows(table: str, df: DataFrame) -> DataFrame:
        id_column, timestamp_column = AUDITED_TIMESTAMP_COLUMNS[table]
        non_binary_columns = [
            column for column, dtype in df.dtypes if dtype != "binary"
        ]
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(id_column).alias("row_id"),
            invalid_timestamp_reason(F.col(timestamp_column), now).alias("reason"),
            clock.format_utc(timestamp_column).alias("time_text"),
            F.to_json(F.struct(*non_binary_columns), {"timeZone": "UTC"}).alias(
                "raw_record"
            ),
        ).where("reason IS NOT NULL")

    invalid_rows = materialize(
        union_all(find_invalid_rows(table, df) for table, df in tables.items())
    )
    with store.commit() as commit:
        keyed.append_new(
            commit, TIME_QUARANTINE_TABLE, invalid_rows, ["table_name", "row_id"]
        )
    return invalid_rows.drop("raw_record")
