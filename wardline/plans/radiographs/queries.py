"""Radiograph ingestion, search, model training and classification."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.draws import DEFAULT_SEED
from wardline.jobs import daily, radiographs
from wardline.jobs.decisions import IMAGE_PROBABILITY_COLUMNS, with_image_decision
from wardline.jobs.radiographs import ImageFilter
from wardline.ml import datasets, images, network
from wardline.operators.metrics import predicted_count_columns
from wardline.plans.common import (
    AS_OF,
    SEARCH_SINCE,
    run_available_now,
    open_or_create_registry,
    open_or_create_store,
)
from wardline.rules.rulebook import load_rules
from wardline.sources.tables import IMAGE_SCORES_TABLE, read_table, read_tables
from wardline.streaming.radiographs import REJECTED_IMAGES_TABLE, classify_radiographs
from wardline.vocabulary import IMAGE_SUFFIXES

ACTIVE_VERSION = "rx-netwide-20260327-3e9b54d8"
RECENT_COVID = ImageFilter(
    uploaded_since=SEARCH_SINCE, uploaded_until=AS_OF, predicted_class="COVID-19"
)

_FLAGS = ("low_confidence", "triggers_covid_alert")
_TRAINING_COLUMNS = (
    "radiograph_id",
    "class_target",
    "split",
    "predicted_class",
    *IMAGE_PROBABILITY_COLUMNS,
)


def radiograph_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate image files, quarantine the invalid ones, and deduplicate and store the rest."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    files = read_table(spark, data_dir, "radiographs")
    ingest_results = radiographs.ingest_images(
        store, files, load_rules(entity="radiografia")
    )
    return ingest_results.select(
        "radiograph_id",
        "size_bytes",
        "hash_sha256",
        "reasons",
        "duplicate_of",
        "stored",
    )


def radiograph_dataset_prepare(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    limit: int = datasets.IMAGES_PER_CLASS,
    store_dir: str | None = None,
) -> DataFrame:
    """List labelled images, excluding masks, and assign up to ``limit`` per class to dataset splits."""
    files = read_table(spark, data_dir, "radiographs")
    return datasets.prepare_image_dataset(
        open_or_create_store(spark, data_dir, at=store_dir), files, seed, limit
    )


def radiograph_split_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the images in the saved dataset manifests by class and split."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    files = read_table(spark, data_dir, "radiographs")
    with suppress(datasets.NoImagesError):
        datasets.prepare_image_dataset(store, files)
    return datasets.image_split_counts(store, files)


def radiograph_head_train(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Train and publish the linear image model, and return its prediction for every labelled image."""
    examples = images.prepare_training_images(
        read_table(spark, data_dir, "radiographs")
    )
    return images.train_head(
        open_or_create_registry(spark, models_dir), examples, AS_OF.date()
    ).select(*_TRAINING_COLUMNS)


def radiograph_network_train(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Train and publish the deep image model, and return its prediction for every labelled image."""
    examples = images.prepare_training_images(
        read_table(spark, data_dir, "radiographs")
    )
    predictions = network.train_network(
        open_or_create_registry(spark, models_dir), examples, AS_OF.date()
    )
    return predictions.select(*_TRAINING_COLUMNS, "model_version")


def radiograph_inference_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Stream files through the current image model, rejecting invalid ones. Train a linear model if none exists."""
    registry = open_or_create_registry(spark, models_dir)
    store = open_or_create_store(spark, data_dir, at=store_dir)
    if not registry.has(images.FAMILY):
        images.train_head(
            registry,
            images.prepare_training_images(read_table(spark, data_dir, "radiographs")),
            AS_OF.date(),
        )
    run_available_now(
        classify_radiographs, store, data_dir, "radiographs", registry=registry
    )
    output_columns = (
        "radiograph_id",
        "status",
        "width",
        "height",
        "predicted_class",
        *IMAGE_PROBABILITY_COLUMNS,
        *_FLAGS,
    )
    return (
        store.read(IMAGE_SCORES_TABLE)
        .select(*output_columns)
        .union(store.read(REJECTED_IMAGES_TABLE).select(*output_columns))
    )


def radiograph_model_evaluate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each image model version's confusion matrix and metrics, using folder labels as ground truth."""
    files, scores = read_tables(spark, data_dir, "radiographs", "radiograph_scores")
    return images.evaluate_versions(
        open_or_create_store(spark, data_dir, at=store_dir), files, scores
    ).select(
        "model_version",
        "label",
        "support",
        *predicted_count_columns(IMAGE_SUFFIXES),
        "precision",
        "recall",
        "f1",
        "accuracy",
        "f1_macro",
    )


def radiograph_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve and AUC per image model version and class, for comparing alert thresholds."""
    return images.compute_roc_by_version(
        *read_tables(spark, data_dir, "radiographs", "radiograph_scores")
    )


def radiograph_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive probabilities, a conservative predicted class and flags from each raw image score."""
    decisions = with_image_decision(read_table(spark, data_dir, "radiograph_scores"))
    return decisions.select(
        "score_id",
        "radiograph_id",
        *IMAGE_PROBABILITY_COLUMNS,
        "predicted_class",
        *_FLAGS,
    )


def radiographs_awaiting_score(
    spark: SparkSession, data_dir: str, version: str = ACTIVE_VERSION
) -> DataFrame:
    """Return the images that the active model version has not scored yet."""
    return radiographs.find_unscored_images(
        *read_tables(spark, data_dir, "radiographs", "radiograph_scores"), version
    )


def radiograph_search(
    spark: SparkSession,
    data_dir: str,
    filters: ImageFilter = RECENT_COVID,
    page: int | None = None,
) -> DataFrame:
    """Search radiographs by upload date and predicted class, and paginate the results."""
    matches = radiographs.search(
        *read_tables(spark, data_dir, "radiographs", "radiograph_scores"), filters, page
    )
    return matches.drop("predicted_class", "total")


def radiograph_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count radiographs per day and flag days below half the baseline volume."""
    daily_counts = daily.detect_volume_drops(
        read_table(spark, data_dir, "radiographs"), "uploaded_at"
    )
    return daily_counts.withColumnsRenamed({"day": "upload_date", "count": "images"})


def radiograph_detail(
    spark: SparkSession, data_dir: str, radiograph_id: int | None = None
) -> DataFrame:
    """Return each radiograph's file metadata and latest prediction with its provenance.

    Image bytes are included only when ``radiograph_id`` is given.
    """
    return radiographs.details(
        *read_tables(spark, data_dir, "radiographs", "radiograph_scores"), radiograph_id
    )
