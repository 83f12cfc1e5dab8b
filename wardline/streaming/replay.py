"""Recover from an online intake outage by replaying archived web forms that were never processed."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.json_text import parse_json_object
from wardline.jobs.scoring import Scorer, rule_scorer
from wardline.operators.meter import RowMetrics, build_metrics_row
from wardline.rules.rulebook import EntityRules
from wardline.session import materialize
from wardline.sources import keyed
from wardline.sources.store import Commit, Store, Tables
from wardline.sources.tables import EVENTS_TABLE
from wardline.streaming import web_forms
from wardline.streaming.web_forms import (
    END_EVENT,
    REJECTED_EVENT,
    REPLAYED_TABLE,
    RESPONSES_TABLE,
)

REPLAYS_TABLE = "replays"


@dataclass(frozen=True)
class ReplayStats:
    """Counts of the archived documents read by a replay, in total and by outcome."""

    documents_read: int
    already_answered: int
    loaded: int
    rejected: int


def replay_archive(
    archive: Store,
    store: Store,
    rules: EntityRules,
    scorer: Scorer | None = rule_scorer,
    first_day: date | None = None,
    last_day: date | None = None,
    correlation_id: str | None = None,
) -> ReplayStats:
    """Process each archived form that has no response in the store, as the online intake would have on arrival.

    ``archive`` may be the same as ``store``. Only the UTC date partitions from ``first_day`` to ``last_day`` are read,
    optionally filtered to one ``correlation_id``. All results are written in one commit, so reruns and retries load no
    duplicates, and the online intake skips replayed requests if it receives them later. The events table is then
    bucketed by request, so ``monitoring.read_run_timeline`` can look up a request's events without a full scan.
    """
    documents = web_forms.read_archived_forms(archive, first_day, last_day)
    if correlation_id is not None:
        documents = documents.where(F.col("correlation_id") == correlation_id)
    input_metrics = RowMetrics()
    deliveries = documents.selectExpr(
        "correlation_id", "received_at", "document AS body"
    )
    requests = materialize(
        input_metrics.on(deliveries.dropDuplicates(["correlation_id"]))
    )

    def process_pending_requests(commit: Commit) -> ReplayStats:
        # Events are written on a best-effort basis, so a stored response also marks a request as processed.
        pending_requests = keyed.unseen(
            commit, RESPONSES_TABLE, requests, ["correlation_id"]
        )
        if commit.has(EVENTS_TABLE):
            pending_requests = pending_requests.join(
                read_terminal_events(commit), "correlation_id", "left_anti"
            )
        load_result = web_forms.load_requests(
            commit,
            web_forms.prepare_requests(pending_requests, rules, scorer),
            "replay",
        )
        processed_ids = load_result.checked.select("correlation_id")
        commit.append(
            REPLAYED_TABLE,
            processed_ids,
            **keyed.bucketed_layout(commit, "correlation_id"),
        )
        counts = load_result.counts
        stats = ReplayStats(
            input_metrics["rows"],
            input_metrics["rows"] - counts["records_in"],
            counts["valid"],
            counts["rejected"],
        )
        commit.append(
            REPLAYS_TABLE, build_metrics_row(commit.spark, "replayed_at", **vars(stats))
        )
        return stats

    replay_stats = store.transact(process_pending_requests)
    store.transact(lambda commit: keyed.arrange(commit, EVENTS_TABLE, "correlation_id"))
    return replay_stats


def read_terminal_events(tables: Tables) -> DataFrame:
    """Return the ``status``, ``reasons``, ``pseudo_id`` and ``ml_status`` of each stored terminal request event."""
    payload = parse_json_object(
        "payload",
        "status string, reasons array<string>, pseudo_id string, ml_status string",
    )
    terminal_events = tables.read(EVENTS_TABLE).where(
        F.col("event").isin(END_EVENT, REJECTED_EVENT)
    )
    return terminal_events.withColumn("said", payload).selectExpr(
        "correlation_id",
        f"if(event = '{REJECTED_EVENT}', 'rejected', said.status) AS status",
        "coalesce(said.reasons, array()) AS reasons",
        "said.pseudo_id",
        "said.ml_status",
    )
