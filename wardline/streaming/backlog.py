"""Replay stored rows as a stream in event-time order, as required by jobs that use a watermark."""

from pyspark.sql import DataFrame

from wardline.sources.files import Folder, escape_glob
from wardline.sources.store import Store

# Maximum rows per backlog file, and maximum compressed bytes per micro-batch.
ROWS_PER_FILE = 1_000_000
BATCH_BYTES = 256 * 1024 * 1024


def stream_in_order(
    store: Store, table: str, df: DataFrame, *order_by: str
) -> DataFrame:
    """Stream ``df`` in size-limited micro-batches, where no row sorts before a row from an earlier batch.

    The rows are first range-partitioned into ``table`` in the store. An existing table is reused as is, so that a
    restarted stream sees the same files.
    """
    if not store.has(table):
        with store.commit() as commit:
            commit.replace(
                table, df.repartitionByRange(df.count() // ROWS_PER_FILE + 1, *order_by)
            )
            folder = Folder(store.spark, *commit.folders(table))
            # The file stream source reads the oldest files first, and each file name contains its range partition ID.
            names = sorted(
                folder.modified("part-*"), key=lambda name: int(name.split("-")[1])
            )
            for index, name in enumerate(names):
                folder.touch(name, seconds_ago=len(names) - index)
    reader = store.spark.readStream.schema(df.schema).options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge="36500d"
    )
    return reader.parquet(escape_glob(*store.folders(table)))
