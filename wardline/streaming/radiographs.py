"""Streaming radiograph classification."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.jobs.decisions import COMPLETED, IMAGE_PROBABILITY_COLUMNS
from wardline.jobs.serials import IMAGE_SCORE_IDS
from wardline.ml.images import (
    FAMILY,
    decode_images,
    load_model,
    log_probability,
    score_images,
)
from wardline.ml.registry import Registry
from wardline.operators.joins import broadcast_if_small
from wardline.session import run_concurrently, materialize, repartition_small_scan
from wardline.sources import keyed
from wardline.sources.store import Commit, Store
from wardline.sources.tables import IMAGE_SCORES_TABLE, add_missing_columns
from wardline.streaming.runner import start

REJECTED_IMAGES_TABLE = "unscorable_radiographs"


def classify_radiographs(
    store: Store, files: DataFrame, registry: Registry, every: timedelta | None = None
) -> StreamingQuery:
    """Score each incoming image once with the model version current for its batch. Quarantine unusable files."""
    keys = ["radiograph_id", "model_version"]
    # Fail fast if no model is registered, rather than on the first batch.
    registry.current(FAMILY)

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        saved_model = registry.current(FAMILY)
        images = batch_df.selectExpr(
            "radiograph_id",
            "patient_pseudo_id",
            "uploaded_at AS ingested_at",
            "content",
        )
        version = F.lit(saved_model.version).alias("model_version")
        # Identify new images by ID only, to avoid shuffling their bytes.
        new_ids = images.select("radiograph_id", version)
        for table in (IMAGE_SCORES_TABLE, REJECTED_IMAGES_TABLE):
            keyed.arrange(commit, table, *keys)
            new_ids = keyed.unseen(commit, table, new_ids, keys)
        ids_to_score = broadcast_if_small(materialize(new_ids.select("radiograph_id")))
        images = (
            repartition_small_scan(images)
            .join(ids_to_score, "radiograph_id", "left_semi")
            .select("*", version)
        )
        provenance = {
            "source": F.lit("image_stream"),
            "processed_by": F.lit(f"inference:{saved_model.version}"),
        }
        results = materialize(
            score_images(
                load_model(registry, saved_model), decode_images(images)
            ).withColumns(provenance)
        )
        scores = IMAGE_SCORE_IDS.assign(
            commit, results.where(F.col("status") == COMPLETED), keys, "score_id"
        )
        # Log-probabilities are valid logits, so any job that expects raw image scores can read this table.
        logits = F.array(
            *(log_probability(F.col(name)) for name in IMAGE_PROBABILITY_COLUMNS)
        )
        run_concurrently(
            store.spark,
            lambda: commit.append(
                IMAGE_SCORES_TABLE,
                add_missing_columns(
                    scores.withColumn("logits", logits), IMAGE_SCORES_TABLE
                ),
            ),
            lambda: commit.append(
                REJECTED_IMAGES_TABLE, results.where(F.col("status") != COMPLETED)
            ),
        )

    return start(files, store, IMAGE_SCORES_TABLE, process_batch, every)
