"""Write streams to a store with exactly-once semantics."""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions import clock
from wardline.session import materialize, temporarily
from wardline.sources import keyed, upkeep
from wardline.sources.store import Commit, Store

_STATE = "spark.sql.streaming.stateStore"
_PROVIDERS = "org.apache.spark.sql.execution.streaming.state"

# Use RocksDB because keys are retained indefinitely and could outgrow the heap. Session settings take precedence.
STATE_SETTINGS = {
    f"{_STATE}.providerClass": f"{_PROVIDERS}.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition of each stateful operator preallocates megabytes of local disk, regardless of state size.
    f"{_STATE}.rocksdb.allowFAllocate": "false",
}

# Compressed input bytes per state partition: the minimum that justifies a task, and the target maximum.
_WORTH_A_TASK, _FULL_PARTITION = 2**18, 2**29

log = logging.getLogger(__name__)


def get_backlog_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that size state partitions for a total of ``input_bytes``, as Spark cannot adapt their count."""
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, input_bytes // _WORTH_A_TASK + 1),
        input_bytes // _FULL_PARTITION,
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def get_checkpoint_root(store: Store) -> str:
    """Return the checkpoint root for a store's streams. Each stream's checkpoint path is also its query name."""
    return f"{store.folder.uri}/_streams"


def start(
    df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Commit, DataFrame], object],
    every: timedelta | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a stream with one commit per micro-batch, triggered at interval ``every`` or else once on available data.

    The batch ID is stored in the commit, so batches replayed after a restart are idempotent. With output ``mode``
    "update" a batch contains an aggregation's changed rows; with "append" it contains the finalized rows.
    """
    last_batch_key = f"last_batch:{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.value(last_batch_key, -1):
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return

        def process_and_record_batch(commit: Commit) -> list[str]:
            folder_counts = {
                table: len(commit.folders(table)) for table in commit.tables()
            }
            process_batch(commit, batch_df)
            commit.set(last_batch_key, batch_id)
            return [
                table
                for table, count in folder_counts.items()
                if len(commit.folders(table)) > count
            ]

        upkeep.compact_small_folders(
            store, tables=store.transact(process_and_record_batch)
        )

    checkpoint_path = f"{get_checkpoint_root(store)}/{name}"
    trigger = (
        {"processingTime": clock.to_interval_string(every)}
        if every
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.queryName(checkpoint_path)
        .outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    spark = df.sparkSession
    with temporarily(
        spark,
        {key: spark.conf.get(key, default) for key, default in STATE_SETTINGS.items()},
    ):
        return writer.start(checkpointLocation=checkpoint_path)


def run_with_restarts(
    start_stream: Callable[[], StreamingQuery], pause: timedelta
) -> None:
    """Run a stream until it is stopped. If a batch fails, restart after ``pause`` and retry that batch."""
    while True:
        try:
            start_stream().awaitTermination()
            return
        except StreamingQueryException:
            log.exception("a batch failed; trying again in %s", pause)
            time.sleep(pause.total_seconds())


def materialize_batch(batch_df: DataFrame, store: Store) -> DataFrame:
    """Materialize a stateful stream's micro-batch and bind it to the store's Spark session.

    Adaptive query execution is disabled in the stream's session. A union inherits the session of its left side.
    """
    return (
        store.spark.range(0)
        .select()
        .unionByName(materialize(batch_df), allowMissingColumns=True)
    )


def start_upsert_stream(
    df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a keyed table. Each batch writes only the keys that changed."""
    return start(
        df,
        store,
        table,
        lambda commit, batch_df: keyed.upsert(commit, table, batch_df, keys),
        every,
    )


def deduplicate_stream(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    watermark_delay: timedelta | None = None,
) -> DataFrame:
    """Deduplicate a stream by ``keys``.

    By default every key stays in state, which is exact however late a row arrives. Setting ``watermark_delay`` bounds
    the state, at the cost of dropping rows whose ``time_col`` lags the latest event time by more than that delay.
    """
    # Streaming deduplication has no map-side step. Salt the first pass to avoid skew from heavily duplicated keys.
    salted_df = df.withColumn("_salt", F.spark_partition_id())
    salted_keys = [*keys, "_salt"]
    if watermark_delay is None:
        return (
            salted_df.dropDuplicates(salted_keys)
            .drop("_salt")
            .dropDuplicates(list(keys))
        )
    first_pass_df = salted_df.withWatermark(
        time_col, clock.to_interval_string(watermark_delay)
    ).dropDuplicatesWithinWatermark(salted_keys)
    return first_pass_df.drop("_salt").dropDuplicatesWithinWatermark(list(keys))
