"""Ingest radiograph files, search images by prediction and find unscored images."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.jobs.decisions import (
    COMPLETED,
    IMAGE_PROBABILITY_COLUMNS,
    SCORE_ORDER,
    get_classified_image_scores,
)
from wardline.operators.groups import latest_per_key, with_group_aggregates
from wardline.operators.joins import broadcast_if_small
from wardline.operators.paging import paginate
from wardline.operators.validation import validate
from wardline.rules.rulebook import EntityRules
from wardline.session import run_concurrently, materialize
from wardline.sources import keyed
from wardline.sources.files import read_tree
from wardline.sources.store import Store
from wardline.sources.tables import IMAGES_TABLE

REJECTED_IMAGES_TABLE = "radiograph_rejects"

# Header and trailer bytes of complete PNG and JPEG files.
_FILE_SIGNATURES = {
    "image/png": ("89504E470D0A1A0A", "0000000049454E44AE426082"),
    "image/jpeg": ("FFD8", "FFD9"),
}
_SIZE_AND_HASH_EXPRS = (
    "bigint(octet_length(content)) AS size_bytes",
    "sha2(content, 256) AS hash_sha256",
)


@dataclass(frozen=True)
class ImageFilter:
    """Radiograph search criteria, all optional. The time range is half-open."""

    uploaded_since: datetime | None = None
    uploaded_until: datetime | None = None
    predicted_class: str | None = None
    patient: str | None = None


def read_image_folder(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Read a directory tree into the ``radiographs`` schema, extracting the ``PAT-`` patient ID from each file path."""
    return read_tree(spark, root, streaming=streaming).selectExpr(
        "shiftrightunsigned(xxhash64(path), 1) AS radiograph_id",
        "path AS filepath",
        "regexp_substr(path, 'PAT-[0-9]{6,}') AS patient_pseudo_id",
        "modified_at AS uploaded_at",
        "content",
    )


def ingest_images(
    store: Store, files: DataFrame, rules: EntityRules, run_id: str = "image-ingest"
) -> DataFrame:
    """Store each distinct valid image once, and quarantine the other files with their ``reasons``.

    Among identical files, the earliest upload is kept unless the hash is already stored. Deduplication uses only the
    hashes. File content goes directly from the scan to the store, anti-joined against the few excluded IDs.
    """
    provenance = {
        "source": F.concat(F.lit("image_store:"), "filepath"),
        "ingested_at": F.col("uploaded_at"),
        "processed_by": F.lit(f"pipeline:{run_id}"),
    }
    with store.commit() as commit:
        existing = store.read(IMAGES_TABLE) if store.has(IMAGES_TABLE) else None
        validated = materialize(validate_images(files, rules, existing))
        to_insert = keyed.unseen(
            commit, IMAGES_TABLE, validated.where("stored"), ["hash_sha256"]
        )
        excluded_ids = materialize(
            validated.join(to_insert, "radiograph_id", "left_anti").select(
                "radiograph_id"
            )
        )
        images = files.join(
            broadcast_if_small(excluded_ids), "radiograph_id", "left_anti"
        ).selectExpr("*", *_SIZE_AND_HASH_EXPRS)
        rejects = validated.where("NOT stored").drop("stored").withColumns(provenance)
        run_concurrently(
            store.spark,
            lambda: commit.append(IMAGES_TABLE, images.withColumns(provenance)),
            lambda: keyed.append_new(
                commit, REJECTED_IMAGES_TABLE, rejects, ["radiograph_id", "hash_sha256"]
            ),
        )
    return validated


def validate_images(
    files: DataFrame, rules: EntityRules, existing: DataFrame | None = None
) -> DataFrame:
    """Return each file's size, hash and rejection ``reasons``, with ``duplicate_of`` if it repeats an earlier file."""
    signatures = _FILE_SIGNATURES.values()
    is_complete = " OR ".join(
        f"startswith(content, X'{head}') AND endswith(content, X'{tail}')"
        for head, tail in signatures
    )
    filename = "substring_index(filepath, '/', -1) AS filename"
    metadata = files.selectExpr(
        "radiograph_id",
        "filepath",
        "uploaded_at",
        filename,
        *_SIZE_AND_HASH_EXPRS,
        f"{is_complete} AS is_whole",
    )
    validated = validate(metadata, rules, blanks=()).withColumn(
        "reasons", F.expr("if(is_valid AND NOT is_whole, array('corrupt'), reasons)")
    )
    return _mark_duplicates(materialize(validated), existing)


def content_type() -> Column:
    """Detect the MIME type from a file's magic bytes, ignoring its name. Null for anything but PNG and JPEG."""
    cases = (
        f"WHEN startswith(content, X'{head}') THEN '{mime}'"
        for mime, (head, _) in _FILE_SIGNATURES.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _mark_duplicates(validated: DataFrame, existing: DataFrame | None) -> DataFrame:
    candidates = validated.withColumn("is_new", F.lit(True))
    if existing is not None:
        existing_hashes = existing.selectExpr(
            "radiograph_id", "uploaded_at", "hash_sha256", "false AS is_new"
        )
        candidates = candidates.unionByName(existing_hashes, allowMissingColumns=True)
    first = F.expr(
        "min(struct(is_new, uploaded_at, radiograph_id)) FILTER (WHERE NOT is_new OR size(reasons) = 0)"
    )
    is_duplicate = "size(reasons) = 0 AND first.radiograph_id != radiograph_id"
    return (
        with_group_aggregates(
            candidates, ["hash_sha256"], ["radiograph_id"], first.alias("first")
        )
        .where("is_new")
        .withColumn(
            "duplicate_of", F.expr(f"if({is_duplicate}, first.radiograph_id, NULL)")
        )
        .withColumn(
            "reasons",
            F.expr(
                "if(duplicate_of IS NULL, reasons, array('duplicate_key:hash_sha256'))"
            ),
        )
        .select(
            "radiograph_id",
            "filepath",
            "uploaded_at",
            "size_bytes",
            "hash_sha256",
            "reasons",
            "duplicate_of",
        )
        .withColumn("stored", F.size("reasons") == 0)
    )


def find_unscored_images(
    radiographs: DataFrame, scores: DataFrame, active_version: str
) -> DataFrame:
    """Return images not scored by the active model version, with a summary of scoring by other versions."""
    # Two-stage partial aggregation counts distinct versions without collecting an image's rows.
    history = (
        scores.groupBy("radiograph_id", "model_version")
        .agg(F.max("ingested_at").alias("scored_at"))
        .groupBy("radiograph_id")
        .agg(
            F.bool_or(F.col("model_version") == active_version).alias("is_done"),
            F.count("*").alias("other_versions"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
    images = radiographs.select("radiograph_id", "filepath", "uploaded_at").join(
        history, "radiograph_id", "left"
    )
    return (
        images.where("is_done IS NOT TRUE")
        .drop("is_done")
        .fillna({"other_versions": 0})
    )


def search(
    radiographs: DataFrame,
    scores: DataFrame,
    filters: ImageFilter,
    page: int | None = None,
) -> DataFrame:
    """Paginate matching radiographs, newest first, each with its latest classified prediction."""
    images = radiographs.select(
        "radiograph_id", "patient_pseudo_id", "uploaded_at"
    ).where(
        clock.in_half_open_range(
            F.col("uploaded_at"), filters.uploaded_since, filters.uploaded_until
        )
    )
    classified = get_classified_image_scores(scores).select(
        "radiograph_id", *SCORE_ORDER, "model_version", "predicted_class", "p_covid"
    )
    latest = latest_per_key(classified, ["radiograph_id"], SCORE_ORDER).drop(
        *SCORE_ORDER
    )
    matches = images.join(latest, "radiograph_id", "left")
    if filters.patient is not None:
        matches = matches.where(F.col("patient_pseudo_id") == filters.patient)
    if filters.predicted_class is not None:
        matches = matches.where(F.col("predicted_class") == filters.predicted_class)
    return paginate(matches, [F.desc("uploaded_at"), F.asc("radiograph_id")], page)


def details(
    radiographs: DataFrame, scores: DataFrame, radiograph_id: int | None = None
) -> DataFrame:
    """Return each file's metadata with its latest classified prediction and that prediction's provenance.

    If ``radiograph_id`` is given, return only that radiograph and include its original ``content``.
    """
    if radiograph_id is not None:
        radiographs, scores = (
            df.where(F.col("radiograph_id") == radiograph_id)
            for df in (radiographs, scores)
        )
    decision_columns = [
        "score_id",
        "model_version",
        "predicted_class",
        *IMAGE_PROBABILITY_COLUMNS,
        "low_confidence",
    ]
    prediction_columns = [
        *decision_columns,
        "inference_time_ms",
        "source",
        "ingested_at",
        "processed_by",
    ]
    classified = get_classified_image_scores(scores).select(
        "radiograph_id", *prediction_columns
    )
    image_columns = ["radiograph_id", "filepath", "patient_pseudo_id", "uploaded_at"]
    files = radiographs.selectExpr(
        *image_columns, "content", *_SIZE_AND_HASH_EXPRS
    ).withColumn("content_type", content_type())
    return files.join(
        latest_per_key(classified, ["radiograph_id"], SCORE_ORDER),
        "radiograph_id",
        "left",
    ).selectExpr(
        *image_columns,
        "size_bytes",
        "hash_sha256 AS content_hash",
        "content_type",
        f"if(score_id IS NULL, 'pending', '{COMPLETED}') AS status",
        *prediction_columns,
        *([] if radiograph_id is None else ["content"]),
    )
