"""Streaming ingestion of web forms: raw archival and online intake."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.cells import remove_empty_items
from wardline.functions.json_text import is_json_object
from wardline.jobs import events, records
from wardline.jobs.decisions import COMPLETED
from wardline.jobs.gates import MALFORMED, WEB_BLANKS, WEB_SOURCE, validate_web_forms
from wardline.jobs.loading import (
    LoadResult,
    PreparedForms,
    prepare_forms,
    record_metrics,
    write_forms,
)
from wardline.jobs.quality import RUN_ID_EXPR, raw_record
from wardline.jobs.scoring import Scorer, rule_scorer
from wardline.operators.ordering import range_partition
from wardline.rules.rulebook import EntityRules
from wardline.session import run_concurrently
from wardline.sources import keyed, web_forms
from wardline.sources.store import Commit, Store
from wardline.streaming.runner import deduplicate_stream, materialize_batch, start
from wardline.vocabulary import CONDITIONS_FIELD

RAW_FORMS_TABLE = "online"
MALFORMED_FORMS_TABLE = "online_malformed"
RESPONSES_TABLE = "form_responses"
# Requests already replayed from the archive. The stream must skip these when it reaches them.
REPLAYED_TABLE = "replayed_requests"

ONLINE_INTAKE = "online_intake"
END_EVENT = "pipeline.online.end"
REJECTED_EVENT = "pipeline.online.rejected"

_DATE_PARTITION_COLUMNS = ("year", "month", "day")


def archive_forms(
    store: Store,
    deliveries: DataFrame,
    every: timedelta | None = None,
    horizon: timedelta | None = None,
) -> StreamingQuery:
    """Archive every submitted form, valid or not, as a JSON document partitioned by date received."""
    requests = _deduplicate_requests(deliveries, horizon)
    return start(
        requests,
        store,
        "raw_archive",
        lambda commit, batch_df: _archive_requests(
            commit, materialize_batch(batch_df, store)
        ),
        every,
    )


def find_raw_form(store: Store, raw_key: str) -> DataFrame:
    """Look up an archived form by its raw key, reading only the matching date partition."""
    _, *partition_values, _ = raw_key.split("/", len(_DATE_PARTITION_COLUMNS) + 1)
    form_df = store.read(RAW_FORMS_TABLE).where(F.col("raw_key") == raw_key)
    for column, value in zip(_DATE_PARTITION_COLUMNS, partition_values):
        form_df = form_df.where(F.col(column) == value)
    return form_df


def read_archived_forms(
    archive: Store, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Read archived forms in a UTC date range, pruning all other partitions. Both bounds are inclusive and optional."""
    partition_date = F.make_date(
        *(F.col(column).try_cast("int") for column in _DATE_PARTITION_COLUMNS)
    )
    documents = archive.read(RAW_FORMS_TABLE)
    documents = (
        documents.where(partition_date >= start_date) if start_date else documents
    )
    return documents.where(partition_date <= end_date) if end_date else documents


def _deduplicate_requests(
    deliveries: DataFrame, horizon: timedelta | None
) -> DataFrame:
    return deduplicate_stream(deliveries, ["correlation_id"], "received_at", horizon)


def _archive_requests(commit: Commit, requests: DataFrame) -> None:
    key_parts = F.split("raw_key", "/")
    partition_columns = {
        column: key_parts[index]
        for index, column in enumerate(_DATE_PARTITION_COLUMNS, start=1)
    }
    documents = web_forms.raw_documents(
        range_partition(requests, "received_at", "correlation_id")
    ).withColumns(partition_columns)
    commit.append(
        RAW_FORMS_TABLE, documents, format="json", partition_by=_DATE_PARTITION_COLUMNS
    )


def process_forms(
    store: Store,
    deliveries: DataFrame,
    rules: EntityRules,
    scorer: Scorer | None = rule_scorer,
    every: timedelta | None = None,
    horizon: timedelta | None = None,
) -> StreamingQuery:
    """Archive, validate, load and score web forms as the batch intake does, and write a response for each request.

    A body that is not a JSON object may still contain PII, so it is stored verbatim in a raw-layer table and its
    quarantine record holds only a reference to it.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        requests = keyed.unseen(
            commit,
            REPLAYED_TABLE,
            materialize_batch(batch_df, store),
            ["correlation_id"],
        )
        malformed_df = requests.where(~is_json_object("body")).withColumn(
            "raw_key", web_forms.raw_key()
        )
        _, is_archived, prepared_forms = run_concurrently(
            store.spark,
            lambda: events.try_write(
                "keep malformed forms",
                lambda: commit.append(MALFORMED_FORMS_TABLE, malformed_df),
            ),
            lambda: events.try_write(
                "archive raw forms", lambda: _archive_requests(commit, requests)
            ),
            lambda: prepare_requests(requests, rules, scorer),
        )
        load_requests(commit, prepared_forms, "online", is_archived)

    return start(
        _deduplicate_requests(deliveries, horizon),
        store,
        ONLINE_INTAKE,
        process_batch,
        every,
    )


def load_requests(
    commit: Commit,
    prepared_forms: PreparedForms,
    channel: str,
    is_archived: bool = True,
) -> LoadResult:
    """Load prepared requests and write their responses, events and metrics."""
    load_result = write_forms(commit, prepared_forms)
    responses = _build_responses(load_result)
    run_concurrently(
        commit.spark,
        lambda: commit.append(RESPONSES_TABLE, responses),
        lambda: events.record(
            commit,
            _build_request_events(
                responses, is_archived, scoring=load_result.scores is not None
            ),
        ),
        lambda: record_metrics(commit, load_result, channel),
    )
    return load_result


def prepare_requests(
    requests: DataFrame, rules: EntityRules, scorer: Scorer | None
) -> PreparedForms:
    """Validate and score deduplicated requests with ``correlation_id``, ``received_at`` and ``body`` columns."""

    def validate(df: DataFrame) -> DataFrame:
        validated_df = validate_web_forms(df, rules)
        raw_reference = F.expr(
            f"to_json(struct('{MALFORMED_FORMS_TABLE}' AS kept_in, source_file AS raw_key))"
        )
        return validated_df.withColumns(
            {
                **records.build_typed_columns(WEB_BLANKS),
                CONDITIONS_FIELD: remove_empty_items(CONDITIONS_FIELD),
                "raw_record": F.when(~F.col("is_object"), raw_reference).when(
                    ~F.col("is_valid"), raw_record(validated_df)
                ),
                "condition_items": F.col(CONDITIONS_FIELD),
                "source": F.lit(WEB_SOURCE),
            }
        )

    # Treat each request as a single-record run, uniquely identified by its raw key.
    lineage_columns = {
        "source_file": web_forms.raw_key(),
        "row_index": F.expr("0L"),
        "run_id": F.col("correlation_id"),
    }
    return prepare_forms(
        requests.withColumns(lineage_columns), validate, rules.name, scorer
    )


def _build_responses(load_result: LoadResult) -> DataFrame:
    """Build the response to each request from the rows written for it."""
    rejected_df = load_result.rejects.selectExpr(
        "correlation_id",
        "ingested_at AS received_at",
        "'rejected' AS status",
        "reject_reasons AS reasons",
    )
    if load_result.scores is None:
        result_exprs = [
            f"'{COMPLETED}' AS status",
            "string(NULL) AS triage_class",
            "string(NULL) AS disease",
        ]
        select_exprs = [
            f"{RUN_ID_EXPR} AS correlation_id",
            "paciente_pseudo_id AS pseudo_id",
            "hora_envio",
            *result_exprs,
        ]
    else:
        result_exprs = ["status", "triage_class", "disease"]
        select_exprs = [
            "correlation_id",
            "patient_pseudo_id AS pseudo_id",
            "ficha_snapshot.hora_envio",
            *result_exprs,
        ]
    accepted_df = (
        load_result.admissions if load_result.scores is None else load_result.scores
    ).selectExpr(
        *select_exprs,
        "ingested_at AS received_at",
        "admission_id",
        "cast(array() AS array<string>) AS reasons",
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def _build_request_events(
    responses: DataFrame, is_archived: bool, scoring: bool
) -> DataFrame:
    is_rejected = F.col("status") == "rejected"
    has_document = ~F.array_contains("reasons", MALFORMED)
    key = web_forms.raw_key().alias("key")
    if is_archived:
        archive_event = events.event(
            "pipeline.online.raw_persisted", "Raw form archived", key, when=has_document
        )
    else:
        archive_event = events.event(
            "pipeline.online.raw_persist_failed",
            "Raw form not archived",
            key,
            level="warning",
            when=has_document,
        )
    ml_status = (
        F.when(F.col("status") == COMPLETED, COMPLETED).otherwise("pending")
        if scoring
        else F.lit("skipped")
    )
    raw_key = F.when(F.lit(is_archived) & has_document, web_forms.raw_key()).alias(
        "raw_key"
    )
    outcome_columns = [
        "pseudo_id",
        "status",
        ml_status.alias("ml_status"),
        *([raw_key] if scoring else []),
    ]
    return events.build_events(
        responses,
        events.event(
            "pipeline.online.start",
            "Web form received",
            F.lit(WEB_SOURCE).alias("source"),
        ),
        archive_event,
        events.event(
            REJECTED_EVENT,
            "Web form rejected",
            "reasons",
            raw_key,
            level="warning",
            when=is_rejected,
        ),
        events.event(
            END_EVENT, "Web form processed", *outcome_columns, when=~is_rejected
        ),
        run="correlation_id",
        at="received_at",
    )
