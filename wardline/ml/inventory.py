"""Inventory of saved and active model versions and their usage in stored predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.json_text import is_json_object, parse_json_object, string_value
from wardline.operators.groups import union_all
from wardline.sources.model_files import ALIAS_FOLDER, POINTER_FILE

FAMILIES = ("triage", "disease", "radiography")

_KEY = ["family", "model_version"]
_FLAGS = ["saved", "evaluated", "active"]


def list_saved_versions(files_df: DataFrame) -> DataFrame:
    """List each version in the model files with its folder and its ``saved``, ``evaluated`` and ``active`` flags.

    A folder's version comes from its metadata, falling back to the folder name. The active version is the one
    referenced by the family's alias folder or pointer file.
    """
    parts_df = files_df.selectExpr("split(filepath, '/') AS parts", "content")
    parsed_df = parts_df.selectExpr(
        "get(parts, 0) AS family",
        "get(parts, 1) AS folder",
        "get(parts, 2) AS name",
        "*",
    )
    is_pointer = (F.size("parts") == 2) & (F.col("folder") == POINTER_FILE)
    metadata = parse_json_object("content", "model_version variant, version variant")
    metadata_version = string_value(
        F.expr("if(family = 'radiography', metadata.version, metadata.model_version)")
    )
    declared_version = F.when(is_pointer, F.btrim("content", F.lit(" \r\n"))).otherwise(
        metadata_version
    )
    folders_df = (
        parsed_df.where(
            F.col("family").isin(*FAMILIES) & ((F.size("parts") == 3) | is_pointer)
        )
        .withColumn("metadata", F.when(F.col("name") == "metadata.json", metadata))
        .groupBy(
            "family",
            "folder",
            (is_pointer | (F.col("folder") == ALIAS_FOLDER)).alias("is_alias"),
        )
        .agg(
            F.min(declared_version).alias("stated"),
            F.bool_or(
                F.col("name").eqNullSafe("metrics.json") & is_json_object("content")
            ).alias("has_metrics"),
        )
    )
    return folders_df.groupBy(
        "family", F.coalesce("stated", "folder").alias("model_version")
    ).agg(
        F.expr("bool_or(NOT is_alias) AS saved"),
        F.expr("bool_or(NOT is_alias AND has_metrics) AS evaluated"),
        F.expr("bool_or(is_alias) AS active"),
        F.expr("min_by(folder, (is_alias, folder)) AS folder"),
    )


def find_version(
    files_df: DataFrame, family: str, version: str | None = None
) -> DataFrame:
    """Return the ``list_saved_versions`` row for a family's ``version``, defaulting to the active one."""
    versions_df = list_saved_versions(
        files_df.where(F.col("filepath").startswith(f"{family}/"))
    )
    return versions_df.where(
        "active" if version is None else F.col("model_version") == version
    )


def build_model_inventory(
    files_df: DataFrame, form_scores_df: DataFrame, image_scores_df: DataFrame
) -> DataFrame:
    """List every saved or used version with its ``predictions`` count and its first and last usage timestamps."""
    predictions_df = union_all(
        df.selectExpr(
            f"'{family}' AS family", f"{version_col} AS model_version", "ingested_at"
        ).dropna(subset=_KEY)
        for family, df, version_col in (
            ("triage", form_scores_df, "triage_version"),
            ("disease", form_scores_df, "disease_version"),
            ("radiography", image_scores_df, "model_version"),
        )
    )
    usage_df = predictions_df.groupBy(*_KEY).agg(
        F.count("*").alias("predictions"),
        F.min("ingested_at").alias("first_used_at"),
        F.max("ingested_at").alias("last_used_at"),
    )
    inventory_df = (
        list_saved_versions(files_df)
        .select(*_KEY, *_FLAGS)
        .join(usage_df, _KEY, "full")
    )
    return (
        inventory_df.fillna(False, _FLAGS)
        .fillna({"predictions": 0})
        .where("saved OR predictions > 0")
    )
