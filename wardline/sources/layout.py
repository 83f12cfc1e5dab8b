"""Physical table layouts: partition directories by day and Spark buckets by key."""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions import clock, sql
from wardline.sources.files import Folder, escape_glob

# Partition directory names for date-partitioned and bucketed tables. They are not part of the table schema.
DAY, BUCKET = "day", "bucket"
MIN_BUCKETS = 16

_FORMAT_OPTIONS = {
    # By default the writer buffers 100 rows before its first page size check, which is too many for images.
    "parquet": {"parquet.page.size.row.check.min": "4"},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "false",
    },
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "1000000",
    },
}
# With the default null marker, a quoted empty string would also be read back as null.
_READ_OPTIONS = {"csv": {"nullValue": "\0"}}
# Readers get explicit paths to completed folders, so no _SUCCESS marker is needed. Paths are literal, not globs.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "__globPaths__": "false",
}


@dataclass(frozen=True)
class TableLayout:
    """A file format with either ``partition_by`` columns or individually replaceable partitions.

    Replaceable partitions use one folder per UTC day of the ``dated_by`` timestamp, one per hash bucket of the
    ``bucketed_by`` columns, or both. Bucketing is Spark-native, so joins and aggregations on the keys avoid a shuffle.
    """

    format: str = "parquet"
    partition_by: Sequence[str] = ()
    dated_by: str | None = None
    bucketed_by: Sequence[str] = ()
    buckets: int = 0

    def __post_init__(self) -> None:
        if (self.partition_by and (self.dated_by or self.buckets)) or bool(
            self.bucketed_by
        ) != (self.buckets > 0):
            raise ValueError(f"{self} is no possible layout")

    def levels(self, columns: Collection[str]) -> dict[str, Column]:
        """Return the ``DAY`` and ``BUCKET`` partition expressions that can be derived from ``columns``."""
        if (self.dated_by and DAY in columns) or (self.buckets and BUCKET in columns):
            raise ValueError(
                f"the names {DAY} and {BUCKET} are taken by the table's folders"
            )
        levels = (
            {DAY: clock.utc_date(self.dated_by)} if self.dated_by in columns else {}
        )
        if self.buckets and all(column in columns for column in self.bucketed_by):
            levels[BUCKET] = F.pmod(F.hash(*self.bucketed_by), F.lit(self.buckets))
        return levels

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by day and bucket to avoid small files. Skewed partitions are still written in parallel."""
        levels = self.levels(df.columns)
        return (
            df.withColumns(levels).hint("rebalance", *levels).drop(*levels)
            if levels
            else df
        )

    def write(self, df: DataFrame, folder: str) -> list[str]:
        """Write to a new folder without repartitioning. Return its day and bucket subfolders, or the folder itself."""
        spark = df.sparkSession
        levels = self.levels(df.columns)
        writer = (
            df.withColumns(levels)
            .write.format(self.format)
            .partitionBy([*self.partition_by, *levels])
        )
        writer = writer.options(
            **_FORMAT_OPTIONS[self.format], **_WRITE_OPTIONS, path=folder
        )
        if self.buckets:
            with _temporary_external_table(spark) as name:
                writer.bucketBy(self.buckets, list(self.bucketed_by)).sortBy(
                    list(self.bucketed_by)
                ).saveAsTable(name)
        else:
            writer.save()
        return (
            Folder(spark, folder).subfolders("/".join(f"{level}=*" for level in levels))
            if levels
            else [folder]
        )

    def scan(
        self,
        spark: SparkSession,
        base_path: str,
        folders: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        """Read the given data folders under ``base_path``."""
        if not folders:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema.toNullable()
            )
            return spark.range(0).select(*nulls)
        options = _FORMAT_OPTIONS[self.format] | _READ_OPTIONS.get(self.format, {})
        if self.buckets:
            return self._scan_buckets(
                spark, Folder(spark, base_path).uri, folders, schema, options
            )
        if self.partition_by:
            options["basePath"] = base_path
        df = spark.read.load(
            [escape_glob(folder) for folder in folders], self.format, schema, **options
        )
        return df.select(*schema.names) if self.partition_by else df

    def _scan_buckets(
        self,
        spark: SparkSession,
        base_uri: str,
        folders: Sequence[str],
        schema: StructType,
        options: dict[str, str],
    ) -> DataFrame:
        pattern = f"{escape_glob(base_uri)}/{{{','.join(folder.removeprefix(f'{base_uri}/') for folder in folders)}}}"
        options_sql = ", ".join(
            f"{name} {sql.literal(value)}"
            for name, value in (options | {"path": pattern}).items()
        )
        keys = ", ".join(map(sql.name, self.bucketed_by))
        with _temporary_external_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING {self.format} OPTIONS ({options_sql}) "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS"
            )
            return spark.table(name).select("*")


def initial_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count for a new table that is at least the cluster's default parallelism."""
    return max(MIN_BUCKETS, spark.sparkContext.defaultParallelism)


def get_partition_value(folder: str, level: str) -> str:
    """Extract the ``DAY`` or ``BUCKET`` partition value from a folder path."""
    return folder.rpartition(f"/{level}=")[2].partition("/")[0]


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield an external table name, as bucketing requires the catalog. Dropping the table on exit keeps its files."""
    name = f"wardline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
