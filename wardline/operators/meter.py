"""Row metrics collected during a write to avoid a second scan."""

from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class RowMetrics:
    """The row count (``rows``) and optional SQL aggregates observed at one point in a query plan.

    The metrics are computed as a side effect of an action. Attach them after the plan's last shuffle, where Spark
    counts a retried task only once. Each instance observes a single action.
    """

    def __init__(self, **aggregates: str):
        self._aggregates = {"rows": "count(1)"} | aggregates
        self._observation = Observation()

    def on(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached."""
        return df.observe(
            self._observation,
            *(F.expr(sql).alias(name) for name, sql in self._aggregates.items())
        )

    def __getitem__(self, name: str) -> Any:
        """Return a metric by name, blocking until the action completes."""
        return self._observation.get[name]


def build_metrics_row(spark: SparkSession, at: str, **counts: int) -> DataFrame:
    """Build a single-row DataFrame with the current timestamp in the column named by ``at``, followed by ``counts``."""
    count_cols = (
        F.lit(count).cast("long").alias(name) for name, count in counts.items()
    )
    return spark.range(1, numPartitions=1).select(
        F.current_timestamp().alias(at), *count_cols
    )
