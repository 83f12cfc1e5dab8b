"""Classification metrics per score threshold, and the exact area under the ROC curve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.metrics import ratio
from wardline.operators.ordering import with_running_sums

# Probabilities are rounded to 9 decimal places so that floating-point noise does not break ties.
_DECIMALS = 9
_PER_PERCENT = 10 ** (_DECIMALS - 2)


def roc_table(
    df: DataFrame, probability_col: str, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute confusion matrices per group and ``threshold_pct`` (1 to 99), predicting positive strictly above it.

    ``auc`` is the fraction of correctly ranked positive-negative pairs, with ties counting half, or null if there are
    no pairs. It is derived from a distributed running count of negatives, so the pairs are never enumerated.
    """
    score = F.round(F.col(probability_col) * 10**_DECIMALS).cast("long").alias("step")
    is_positive = F.col(label_col)
    counts_df = df.groupBy(*by, score).agg(
        F.count_if(is_positive).alias("yes"), F.count_if(~is_positive).alias("no")
    )
    cumulative_df = with_running_sums(counts_df, by, ["step"], no_so_far=F.col("no"))
    # A row is predicted positive at every threshold below its rounded-up percentage, giving at most 101 bins per group.
    percent = F.expr(f"(step + {_PER_PERCENT - 1}) div {_PER_PERCENT} AS percent")
    concordant_pairs = F.expr("sum(yes * (no_so_far - no / 2)) AS ordered_pairs")
    bins_df = cumulative_df.groupBy(*by, percent).agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no"), concordant_pairs
    )
    curves_df = bins_df.groupBy(*by).agg(
        F.collect_list(F.struct("percent", "yes", "no")).alias("bins"),
        F.sum("yes").alias("positives"),
        F.sum("no").alias("negatives"),
        F.expr("try_divide(sum(ordered_pairs), double(sum(yes)) * sum(no)) AS auc"),
    )
    count_above_sql = "aggregate(bins, 0L, (total, bin) -> total + if(bin.percent > threshold_pct, bin.{}, 0))"
    confusion_df = curves_df.withColumn(
        "threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99)))
    ).withColumns(
        {
            "true_positives": F.expr(count_above_sql.format("yes")),
            "false_positives": F.expr(count_above_sql.format("no")),
        }
    )
    return confusion_df.select(
        *by,
        "threshold_pct",
        "true_positives",
        "false_positives",
        F.expr("positives - true_positives AS false_negatives"),
        F.expr("negatives - false_positives AS true_negatives"),
        ratio("true_positives", "positives").alias("recall"),
        ratio("false_positives", "negatives").alias("false_positive_rate"),
        ratio("true_positives", F.expr("true_positives + false_positives")).alias(
            "precision"
        ),
        "auc",
    )
