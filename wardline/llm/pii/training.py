"""Span model training. Run ``python -m wardline.llm.pii.training FILE`` to rebuild the default model."""

import re
import sys
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.draws import DEFAULT_SEED, random_bits
from wardline.llm.expressions import struct_of
from wardline.llm.frames import checkpoint_and_cleanup
from wardline.llm.pii.candidates import FEATURES, GENERATORS, candidates, certain
from wardline.llm.pii.examples import generate_examples
from wardline.llm.pii.model import SpanModel, Tree, feature_struct
from wardline.session import build_session

# Cost of a false negative (missed span) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 3


def train_span_model(
    examples: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 4,
    seed: int = DEFAULT_SEED,
) -> SpanModel:
    """Fit a model on a seeded sample of at most ``max_examples`` rows of ``text`` and ground-truth ``spans``.

    A candidate is labeled positive if its ``start`` and ``stop`` match a ground-truth span. The trees are trained on
    75% of the texts. The holdout set is used to calibrate their margin with Platt scaling and to select the threshold
    that minimizes misclassification cost for each kind.
    """
    sample_df = (
        examples.withColumn("draw", random_bits("text", seed, "sample"))
        .orderBy("draw")
        .limit(max_examples)
    )
    span_fields = {field: f"found.{field}" for field in ("start", "stop", "generator")}
    candidate_struct = struct_of(**span_fields, features=feature_struct())
    candidates_sql = candidates(
        "text", f"if({certain()} IS NULL, {candidate_struct}, NULL)"
    )
    labeled_df = checkpoint_and_cleanup(
        sample_df.selectExpr(
            "draw", "spans", f"inline(array_compact({candidates_sql}))"
        ).selectExpr(
            "pmod(draw, 4) = 0 AS held_out",
            "double(exists(spans, true_span -> true_span.start = start AND true_span.stop = stop)) AS label",
            "generator",
            "features",
        )
    )
    train_df = labeled_df.where("NOT held_out")
    holdout_df = labeled_df.where("held_out")

    gbt = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=seed,
    )
    gbt_model = gbt.fit(
        train_df.withColumn("features", array_to_vector(F.array("features.*")))
    )
    tree_dumps = [iter(tree.toDebugString.splitlines()[1:]) for tree in gbt_model.trees]
    model = SpanModel(
        list(map(_parse_tree, tree_dumps, gbt_model.treeWeights)),
        slope=1,
        intercept=0,
        thresholds={},
    )

    margins_df = holdout_df.selectExpr(
        "label", "generator", f"{model.margin()} AS margin"
    )
    platt = LogisticRegression(regParam=1e-4).fit(
        margins_df.withColumn("features", array_to_vector(F.array("margin")))
    )
    slope = round(float(platt.coefficients[0]), 4)
    intercept = round(platt.intercept, 4)
    scored_df = margins_df.withColumn(
        "probability", 1 / (1 + F.exp(-(slope * F.col("margin") + intercept)))
    )
    return model._replace(
        slope=slope,
        intercept=intercept,
        thresholds=_select_min_cost_thresholds(scored_df),
    )


def _parse_tree(lines: Iterator[str], weight: float) -> Tree:
    """Parse a tree from its ``toDebugString`` lines, scaling the leaf values by ``weight``."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return round(weight * float(line.removeprefix("Predict:")), 4)
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (.+)\)", line
    ).groups()
    left = _parse_tree(lines, weight)
    next(lines)
    return [
        list(FEATURES)[int(feature_idx)],
        round(float(threshold), 4),
        left,
        _parse_tree(lines, weight),
    ]


def _select_min_cost_thresholds(scored_df: DataFrame) -> dict[str, float]:
    """Return the lowest-cost threshold for each kind.

    Ties go to the threshold closest to the Bayes-optimal one for perfectly calibrated probabilities.
    """
    bayes_threshold = 1 / (1 + FALSE_NEGATIVE_COST)
    grid_df = scored_df.withColumn(
        "threshold", F.explode(F.lit([step / 20 for step in range(1, 20)]))
    )
    cost = F.expr(
        f"sum(if(probability >= threshold, 1 - label, {FALSE_NEGATIVE_COST} * label)) AS cost"
    )
    costs_df = grid_df.groupBy("generator", "threshold").agg(cost)
    best_threshold = F.min_by(
        "threshold",
        F.struct("cost", F.abs(F.col("threshold") - bayes_threshold), "threshold"),
    )
    thresholds = dict(costs_df.groupBy("generator").agg(best_threshold).collect())
    return {
        generator.judged_kind: thresholds.get(i, bayes_threshold)
        for i, generator in enumerate(GENERATORS)
    }


if __name__ == "__main__":
    train_span_model(generate_examples(build_session(), 12_000)).save(sys.argv[1])
