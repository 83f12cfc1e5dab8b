"""Classification metrics, derived from a confusion matrix that is built in a single pass over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import sql


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def with_share(
    counts_df: DataFrame, count_col: str, within: Sequence[str]
) -> DataFrame:
    """Add a ``share`` column with each aggregated row's ``count_col`` as a fraction of its group total."""
    return counts_df.withColumn(
        "share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*within))
    )


def confusion_matrix(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with its ``matrix`` (true classes as rows, zero-filled) and its row count (``rows``).

    A row whose true or predicted class is not in ``classes`` counts towards ``rows`` only.
    """
    size = len(classes)
    label_to_index = {label: index for index, label in enumerate(classes)}
    cell_index = F.expr(
        f"coalesce({sql.lookup(label_to_index, label_col)} * {size} + {sql.lookup(label_to_index, prediction_col)}, -1)"
    )
    indexes = f"sequence(0, {size - 1})"
    return (
        df.groupBy(*by, cell_index.alias("cell"))
        .count()
        .groupBy(*by)
        .agg(
            F.expr("map_from_entries(collect_list((cell, count))) AS cells"),
            F.expr("sum(count) AS counted"),
        )
        .selectExpr(
            *by,
            f"transform({indexes}, i -> transform({indexes}, j -> coalesce(cells[i * {size} + j], 0L))) AS matrix",
            "coalesce(counted, 0L) AS rows",
        )
    )


def compute_class_metrics(matrices_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return one row of metrics per confusion matrix and class ``label``.

    Each row has the class's ``predicted_counts``, ``support``, ``precision``, ``recall`` and ``f1``, and the matrix's
    overall ``accuracy``, ``f1_macro`` and ``f1_weighted``. Division by zero yields 0.
    """

    def sum_array(values: str) -> str:
        return f"aggregate({values}, 0D, (total, value) -> total + value)"

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    counts_sql = f"""transform(matrix, (line, i) -> struct(
        array({sql.literals(classes)})[i] AS label, line AS predicted_counts, line[i] AS correct,
        bigint({sum_array("line")}) AS support, {sum_array("transform(matrix, other -> other[i])")} AS chosen))"""
    scores_sql = f"""transform(counts, c -> struct(
        c.label AS label, c.predicted_counts AS predicted_counts, c.support AS support,
        {safe_divide("c.correct", "c.chosen")} AS precision, {safe_divide("c.correct", "c.support")} AS recall,
        {safe_divide("2 * c.correct", "c.chosen + c.support")} AS f1))"""
    total_support = sum_array("counts.support")
    return (
        matrices_df.withColumn("counts", F.expr(counts_sql))
        .withColumn("scores", F.expr(scores_sql))
        .selectExpr(
            *(column for column in matrices_df.columns if column != "matrix"),
            "inline(scores)",
            f"{safe_divide(sum_array('counts.correct'), total_support)} AS accuracy",
            f"{sum_array('scores.f1')} / {len(classes)} AS f1_macro",
            f"{safe_divide(sum_array('transform(scores, s -> s.f1 * s.support)'), total_support)} AS f1_weighted",
        )
    )


def confusion_cells(matrices_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Convert matrices to long format: ``real_class``, ``predicted_class``, ``count``, ``row_share``, ``accuracy``."""
    group_cols = [
        column for column in matrices_df.columns if column not in ("matrix", "rows")
    ]
    cells_df = compute_class_metrics(matrices_df, classes).select(
        "*", F.posexplode("predicted_counts").alias("place", "count")
    )
    return cells_df.select(
        *group_cols,
        F.col("label").alias("real_class"),
        F.get(F.lit(list(classes)), "place").alias("predicted_class"),
        "count",
        ratio("count", "support").alias("row_share"),
        "accuracy",
    )


def predicted_count_columns(suffixes: Sequence[str]) -> list[Column]:
    """Expand ``predicted_counts`` into one ``predicted_<suffix>`` column per class."""
    return [
        F.col("predicted_counts")[index].alias(f"predicted_{suffix}")
        for index, suffix in enumerate(suffixes)
    ]


def chi_squared(df: DataFrame, col1: str, col2: str, by: Sequence[str]) -> DataFrame:
    """Run Pearson's chi-squared test of independence on two columns per group, using only observed categories.

    Return ``rows``, ``chi2``, ``dof``, ``p_value`` and ``cramers_v``. Empty contingency table cells are never
    generated: they contribute their expected counts to the statistic, and these are derived from the marginal totals.
    """
    cells_df = df.groupBy(*by, col1, col2).agg(
        F.count("*").cast("double").alias("observed")
    )
    marginals_df = cells_df.withColumns(
        {
            name: F.sum("observed").over(Window.partitionBy(*by, *columns))
            for name, columns in {
                "n": [],
                "row_total": [col1],
                "column_total": [col2],
            }.items()
        }
    ).withColumns(
        {
            "expected": F.expr("row_total * column_total / n"),
            "column_number": F.dense_rank().over(Window.partitionBy(*by).orderBy(col2)),
        }
    )
    nonempty_cells_chi2 = "sum(pow(observed - expected, 2) / expected)"
    empty_cells_chi2 = "max(row_total) * (n - sum(column_total)) / n"
    stats_df = (
        marginals_df.groupBy(*by, "n", col1)
        .agg(
            F.expr(f"{nonempty_cells_chi2} + {empty_cells_chi2} AS chi2"),
            F.max("column_number").alias("c"),
        )
        .groupBy(*by, "n")
        .agg(
            F.sum("chi2").alias("chi2"), F.count("*").alias("r"), F.max("c").alias("c")
        )
        .withColumn("dof", F.expr("int((r - 1) * (c - 1))"))
    )
    upper_tail = "java_method('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', dof / 2, chi2 / 2)"
    return stats_df.selectExpr(
        *by,
        "bigint(n) AS rows",
        "if(dof = 0, 0D, chi2) AS chi2",
        "dof",
        f"if(dof = 0, 1D, double({upper_tail})) AS p_value",
        "if(dof = 0, 0D, sqrt(chi2 / (n * (least(r, c) - 1)))) AS cramers_v",
    )
