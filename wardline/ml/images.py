"""Radiograph preprocessing, image classification models, and evaluation of their predictions."""

import sys
from dataclasses import dataclass
from datetime import date
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import pixels, sql
from wardline.functions.binding import let, pushdown_barrier
from wardline.functions.draws import DEFAULT_SEED
from wardline.imaging import jpeg, pictures, png
from wardline.jobs.decisions import (
    IMAGE_PROBABILITY_COLUMNS,
    SCORE_ORDER,
    get_classified_image_scores,
    with_image_decision,
)
from wardline.jobs.radiographs import content_type
from wardline.ml.datasets import labelled_images
from wardline.ml.labels import class_counts, class_index, class_weights
from wardline.ml.registry import (
    Registry,
    SavedModel,
    fingerprint_dataset,
    build_metrics_document,
    version_name,
)
from wardline.operators.groups import latest_per_key
from wardline.operators.metrics import compute_class_metrics, confusion_matrix
from wardline.operators.roc import roc_table
from wardline.operators.sampling import stratified_split
from wardline.session import (
    materialize,
    pickle_modules_by_value,
    repartition_small_scan,
)
from wardline.sources import keyed
from wardline.sources.files import Folder
from wardline.sources.store import Store
from wardline.vocabulary import IMAGE_CLASSES, IMAGE_SUFFIXES

FAMILY = "radiography"
METRICS_TABLE = "radiograph_metrics"

# Minimum width and height in pixels. Smaller images have too little detail to classify.
MIN_SIDE = 64
HEAD_SETTINGS = {"maxIter": 30, "regParam": 0.002}


@dataclass(frozen=True)
class LinearHead:
    """A linear layer on the fixed features. ``weights`` is a row-major feature-by-class matrix, then the intercepts."""

    backbone: ClassVar[str] = "linear_head"
    weights: list[float]

    def with_logits(self, decoded_df: DataFrame) -> DataFrame:
        """Add a ``logits`` column computed from ``thumbnail``."""

        def compute_logit(features: Column, weights: list[float]) -> Column:
            products = F.zip_with(
                features,
                F.expr(f"array({sql.literals(weights[:-1])})"),
                lambda x, w: x * w,
            )
            return F.aggregate(products, F.lit(weights[-1]), lambda acc, x: acc + x)

        weights_by_class = [
            self.weights[index :: len(IMAGE_CLASSES)]
            for index in range(len(IMAGE_CLASSES))
        ]
        features = pixels.fixed_features(F.col("thumbnail"))
        logits = let(
            features,
            lambda x: F.array(
                *(compute_logit(x, weights) for weights in weights_by_class)
            ),
        )
        return decoded_df.withColumn("logits", pushdown_barrier(logits))

    def save(self, folder: Folder) -> None:
        """Write the weights to ``weights.json`` in ``folder``."""
        folder.write_json("weights.json", self.weights)


@dataclass(frozen=True)
class Network:
    """A pipeline that scales the fixed features and applies a multilayer perceptron."""

    backbone: ClassVar[str] = "perceptron"
    pipeline: PipelineModel

    def with_logits(self, decoded_df: DataFrame) -> DataFrame:
        """Add a ``logits`` column computed from ``thumbnail``."""
        logits = F.when(
            F.col("thumbnail").isNotNull(), vector_to_array(F.col("rawPrediction"))
        )
        return self.pipeline.transform(with_features(decoded_df)).select(
            *decoded_df.columns, pushdown_barrier(logits).alias("logits")
        )

    def save(self, folder: Folder) -> None:
        """Save the pipeline under ``folder``."""
        self.pipeline.save(f"{folder.uri}/pipeline")


ImageModel = LinearHead | Network


def load_model(registry: Registry, saved_model: SavedModel) -> ImageModel:
    """Load a published image model."""
    if saved_model.metadata["config"]["backbone"] == LinearHead.backbone:
        return LinearHead(
            Folder(registry.spark, saved_model.weights_path).read_json("weights.json")
        )
    return Network(PipelineModel.load(f"{saved_model.weights_path}/pipeline"))


def score_images(model: ImageModel, decoded_df: DataFrame) -> DataFrame:
    """Replace ``thumbnail`` with class probabilities and the decision. A null thumbnail produces nulls."""
    return with_image_decision(model.with_logits(decoded_df)).drop(
        "thumbnail", "logits"
    )


def with_features(
    decoded_df: DataFrame, draw: pixels.RandomSampler | None = None
) -> DataFrame:
    """Add the fixed ``features`` of each ``thumbnail`` as a vector, zero-filling nulls because Spark ML rejects them.

    If a ``draw`` sampler is given, the features are computed from the augmented thumbnail.
    """
    zeros = F.array_repeat(F.lit(0.0), pixels.FEATURE_COUNT)
    features = F.coalesce(pixels.fixed_features(F.col("thumbnail"), draw), zeros)
    size_metadata = {"ml_attr": {"num_attrs": pixels.FEATURE_COUNT}}
    return decoded_df.select(
        "*", array_to_vector(features).alias("features", metadata=size_metadata)
    )


def decode_images(files_df: DataFrame) -> DataFrame:
    """Decode ``content`` into ``width``, ``height``, ``status`` and, for completed images, a greyscale ``thumbnail``.

    The status is ``invalid`` for anything but a complete PNG or JPEG image, and ``too_small`` below ``MIN_SIDE``.
    """

    @F.arrow_udf("struct<width: int, height: int, thumbnail: array<short>>")
    def decode(contents: pa.Array) -> pa.Array:
        count, area = len(contents), pixels.IMAGE_SIZE**2
        sizes = np.zeros((2, count), np.int32)
        levels = np.zeros((count, area), np.int16)
        failed = np.ones(count, bool)
        for row, content in enumerate(contents):
            if content.is_valid and (image := pictures.decode(content.as_py())):
                sizes[:, row], levels[row], failed[row] = (
                    image[:2],
                    np.frombuffer(image[2], np.uint8),
                    False,
                )
        thumbnails = pa.ListArray.from_arrays(
            np.arange(count + 1, dtype=np.int32) * area, levels.ravel()
        )
        return pa.StructArray.from_arrays(
            [*sizes, thumbnails],
            ["width", "height", "thumbnail"],
            mask=pa.array(failed),
        )

    # Content without an image signature is never sent to Python. Without ``pushdown_barrier``, a filter on the status
    # would decode every file again, in a second Python worker per task.
    decoded_df = files_df.withColumn(
        "content",
        pushdown_barrier(decode(F.when(content_type().isNotNull(), F.col("content")))),
    )
    is_too_small = F.least("width", "height") < MIN_SIDE
    status = (
        F.when(F.col("width").isNull(), "invalid")
        .when(is_too_small, "too_small")
        .otherwise("completed")
    )
    flattened_df = decoded_df.select("*", "content.*").drop("content")
    return flattened_df.withColumns(
        {"status": status, "thumbnail": F.when(~is_too_small, F.col("thumbnail"))}
    )


def prepare_training_images(
    radiographs_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the thumbnail, ``class_target`` and ``split`` of every valid labelled image, decoding each only once."""
    labelled_df = repartition_small_scan(
        labelled_images(radiographs_df).select(
            "radiograph_id", "class_target", "content"
        )
    )
    valid_df = (
        decode_images(labelled_df)
        .where("status = 'completed'")
        .select("radiograph_id", "class_target", "thumbnail")
    )
    return materialize(
        stratified_split(materialize(valid_df), "class_target", "radiograph_id", seed)
    )


def train_head(
    registry: Registry, images_df: DataFrame, day: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a class-weighted linear model on the train split, publish it, and score all images.

    ``images_df`` is the output of ``prepare_training_images``.
    """
    train_df = images_df.where("split = 'train'")
    weights = class_weights(class_counts(train_df, "class_target", IMAGE_CLASSES))
    examples_df = with_features(train_df).select(
        "features",
        class_index("class_target", IMAGE_CLASSES),
        F.expr(sql.lookup(weights, "class_target")).alias("weight"),
    )
    model = LogisticRegression(
        family="multinomial", weightCol="weight", **HEAD_SETTINGS
    ).fit(materialize(examples_df))
    # Spark returns an infinite intercept when all images belong to one class.
    intercepts = np.nan_to_num(model.interceptVector.toArray(), posinf=1e3, neginf=-1e3)
    weight_matrix = np.vstack([model.coefficientMatrix.toArray().T, intercepts])
    return publish(
        registry,
        LinearHead(weight_matrix.ravel().tolist()),
        images_df,
        HEAD_SETTINGS | {"seed": seed},
        day,
    )


def publish(
    registry: Registry,
    model: ImageModel,
    images_df: DataFrame,
    settings: dict[str, Any],
    day: date,
    history_csv: str | None = None,
) -> DataFrame:
    """Save a model with its held-out metrics, activate it, and return the scored images."""
    config = settings | {
        "backbone": model.backbone,
        "img_size": pixels.IMAGE_SIZE,
        "class_weight": "balanced",
    }
    scored_df = materialize(score_images(model, images_df))
    matrices_df = confusion_matrix(
        scored_df, "class_target", "predicted_class", IMAGE_CLASSES, by=["split"]
    )
    # Safe to collect: one row per split and class.
    class_metrics = compute_class_metrics(matrices_df, IMAGE_CLASSES).collect()
    fingerprint = (
        fingerprint_dataset(images_df.drop("split"))
        .select("*", version_name("rx", day, config))
        .first()
    )
    metadata = fingerprint.asDict() | {
        "version": fingerprint.model_version,
        "config": config,
        "class_names": IMAGE_CLASSES,
        "split_rows": {row.split: row.rows for row in class_metrics},
        "best_val_f1_macro": next(
            (row.f1_macro for row in class_metrics if row.split == "val"), None
        ),
    }

    def save_artifacts(saved_model: SavedModel) -> None:
        model.save(Folder(registry.spark, saved_model.weights_path))
        if history_csv:
            saved_model.folder.write_text("history.csv", history_csv, replace=True)
        if test_metrics := [row for row in class_metrics if row.split == "test"]:
            recalls = {
                f"recall_{suffix}": row.recall
                for suffix, row in zip(IMAGE_SUFFIXES, test_metrics)
            }
            saved_model.add_metrics(
                build_metrics_document(test_metrics)
                | recalls
                | {"backbone": model.backbone}
            )

    return scored_df.withColumn(
        "model_version",
        F.lit(registry.publish(FAMILY, metadata, save_artifacts).version),
    )


def evaluate_versions(
    store: Store, radiographs_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Evaluate each version's latest prediction per image against the folder labels and upsert the metrics as JSON."""
    labelled_df = _latest_predictions_with_labels(
        radiographs_df, scores_df, "predicted_class"
    )
    matrices_df = confusion_matrix(
        labelled_df,
        "class_target",
        "predicted_class",
        IMAGE_CLASSES,
        by=["model_version"],
    )
    per_class_df = materialize(compute_class_metrics(matrices_df, IMAGE_CLASSES))
    entry = F.struct(
        "label", F.struct("precision", "recall", "f1", "support", "predicted_counts")
    )
    documents_df = per_class_df.groupBy(
        "model_version", "accuracy", "f1_macro", F.col("rows").alias("test_rows")
    ).agg(F.map_from_entries(F.collect_list(entry)).alias("per_class"))
    with store.commit() as commit:
        keyed.upsert(
            commit,
            METRICS_TABLE,
            documents_df,
            ["model_version"],
            format="json",
            buckets=1,
        )
    return per_class_df


def compute_roc_by_version(
    radiographs_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Compute the ``roc_table`` per model version and class ``label`` from the predictions ``evaluate_versions`` uses."""
    labelled_df = _latest_predictions_with_labels(
        radiographs_df, scores_df, *IMAGE_PROBABILITY_COLUMNS
    )
    probability_cols = [
        F.col(column).alias(label)
        for label, column in zip(IMAGE_CLASSES, IMAGE_PROBABILITY_COLUMNS)
    ]
    per_class_df = labelled_df.unpivot(
        ["model_version", "class_target"], probability_cols, "label", "probability"
    )
    one_vs_rest_df = per_class_df.withColumn(
        "is_positive", F.col("label") == F.col("class_target")
    )
    return roc_table(
        one_vs_rest_df, "probability", "is_positive", by=["model_version", "label"]
    )


def _latest_predictions_with_labels(
    radiographs_df: DataFrame, scores_df: DataFrame, *prediction_cols: str
) -> DataFrame:
    """Return the latest ``prediction_cols`` per labelled image and model version, joined to ``class_target``."""
    keys = ["radiograph_id", "model_version"]
    predictions_df = get_classified_image_scores(scores_df).select(
        *keys, *SCORE_ORDER, *prediction_cols
    )
    return latest_per_key(predictions_df, keys, SCORE_ORDER).join(
        labelled_images(radiographs_df), "radiograph_id"
    )


def log_probability(probability: Column) -> Column:
    """Return the log probability for use as a logit, clamped so that it stays finite at 0."""
    return F.log(F.greatest(probability, F.lit(1e-300)))


pickle_modules_by_value(sys.modules[__name__], pictures, png, jpeg)
