"""Writing the domain events by which jobs tell what they did."""

import logging
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.functions.json_text import (
    is_json_object,
    json_entry,
    json_string,
    parse_object_entries,
    entries_to_json,
)
from wardline.sources import keyed
from wardline.sources.store import Commit
from wardline.sources.tables import EVENTS_TABLE

log = logging.getLogger(__name__)


def event(
    name: str,
    message: str,
    *payload: Column | str,
    level: Column | str = "info",
    when: Column | None = None,
) -> Column:
    """One event about a row, with the given columns as its payload. It is emitted only ``when`` a condition holds."""
    described = F.struct(
        F.lit(name).alias("event"),
        F.lit(level).alias("level"),
        F.lit(message).alias("message"),
        F.to_json(F.struct(*payload)).alias("payload"),
    )
    return described if when is None else F.when(when, described)


def warning_if(condition: Column) -> Column:
    """The level ``warning`` where the condition holds, else ``info``."""
    return F.when(condition, "warning").otherwise("info")


def build_events(
    subjects: DataFrame, *events: Column, run: str, at: str, service: str = "pipeline"
) -> DataFrame:
    """The events of every row of ``subjects``, in the shape of the ``system_events`` table.

    ``run`` and ``at`` name the columns with the correlation id and the time. A row's events lie one microsecond
    apart, which keeps their order. Ids are content hashes, so a repeated job gives the same ones.
    """
    steps = subjects.select(
        run, at, F.posexplode(F.array(*events)).alias("step", "described")
    )
    return steps.where("described IS NOT NULL").selectExpr(
        f"shiftrightunsigned(xxhash64({run}, {at}, described), 1) AS event_id",
        f"timestamp_micros(unix_micros({at}) + step) AS ts",
        f"'{service}' AS service",
        "described.event",
        "described.level",
        f"{run} AS correlation_id",
        "described.message",
        "described.payload",
    )


def record(commit: Commit, events: DataFrame) -> None:
    """Append events to the store. Failing to do so never stops the job that they describe."""
    try_write("write domain events", lambda: commit.append(EVENTS_TABLE, events))


def record_if_absent(commit: Commit, events: DataFrame) -> None:
    """Like ``record``, for jobs that look at the same input again: events that are stored already are skipped."""
    # An event that two jobs record at once is stored twice, which is better than refusing one of the jobs.
    unseen = partial(
        keyed.unseen, commit.store, EVENTS_TABLE, events, ["event_id", "correlation_id"]
    )
    try_write("write domain events", lambda: commit.append(EVENTS_TABLE, unseen()))


def try_write(task: str, write: Callable[[], object]) -> bool:
    """Run a write that the job can do without, and tell whether it worked."""
    try:
        write()
    except (PySparkException, Py4JJavaError):
        log.warning("could not %s", task, exc_info=True)
        return False
    return True


def to_log_lines(events: DataFrame) -> DataFrame:
    """Each event as a structured JSON log ``line``: its own fields, then the scalar fields of its payload."""
    core = {
        "ts": F.concat(F.translate(clock.format_utc("ts"), " ", "T"), F.lit("Z")),
        "level": F.upper(F.coalesce("level", F.lit("info"))),
        **{
            name: F.col(name)
            for name in ("service", "correlation_id", "event", "message")
        },
    }

    def is_extra(entry: Column) -> Column:
        return ~entry["key"].isin(*core) & ~entry["value"].rlike(r"^(\{|\[|null)")

    own = F.array(
        *(
            F.when(text.isNotNull(), json_entry(name, json_string(text)))
            for name, text in core.items()
        )
    )
    extras = F.when(
        is_json_object("payload"), F.filter(parse_object_entries("payload"), is_extra)
    ).otherwise(F.array())
    return events.select(
        "event_id",
        entries_to_json(F.concat(F.array_compact(own), extras)).alias("line"),
    )
