"""Queries that compare, review and list saved models without loading them."""

from pyspark.sql import DataFrame, SparkSession

from wardline.ml import inventory
from wardline.plans.common import open_or_create_store
from wardline.sources.model_files import read_model_folders, parse_training_histories
from wardline.sources.tables import read_table, read_tables


def model_registry_inventory(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """List every saved or used model version with its active status and predictions.

    Model files are read from ``models_dir`` if given, otherwise from the ``model_files`` table.
    """
    files = (
        read_model_folders(spark, models_dir)
        if models_dir
        else read_table(spark, data_dir, "model_files")
    )
    return inventory.build_model_inventory(
        files, *read_tables(spark, data_dir, "form_scores", "radiograph_scores")
    )
