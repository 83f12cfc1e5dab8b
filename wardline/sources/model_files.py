"""Read the text artifacts of saved models, stored as ``<family>/<folder>/<name>``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import csv_text
from wardline.functions.binding import non_null_pushdown_barrier
from wardline.functions.json_text import parse_json_object
from wardline.operators.groups import first_per_key
from wardline.sources.files import read_tree

# This folder duplicates the active version and is excluded from all comparisons.
ALIAS_FOLDER = "current"
# A registry instead identifies the active version with this file in each family's folder.
POINTER_FILE = "current.txt"

_FLOAT = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def read_model_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read a tree of model folders, such as a registry, with the ``model_files`` schema."""
    files = read_tree(
        spark, root, f"{{metrics.json,metadata.json,history.csv,{POINTER_FILE}}}"
    )
    return files.selectExpr("path AS filepath", "string(content) AS content")


def select_files_by_name(
    files: DataFrame, name: str, families: Sequence[str]
) -> DataFrame:
    """Return the ``family``, ``folder`` and ``content`` of each model file with the given name."""
    matches = files.where(F.col("filepath").endswith(f"/{name}")).withColumn(
        "parts", F.split("filepath", "/")
    )
    parsed = matches.where(F.size("parts") == 3).selectExpr(
        "get(parts, 0) family", "get(parts, 1) folder", "content"
    )
    return parsed.where(
        F.col("family").isin(*families) & (F.col("folder") != ALIAS_FOLDER)
    )


def parse_json_files(
    files: DataFrame, name: str, families: Sequence[str], schema: str
) -> DataFrame:
    """Parse each named file into ``family``, ``folder`` and the ``schema`` fields, skipping invalid JSON objects."""
    parsed = non_null_pushdown_barrier(parse_json_object("content", schema)).alias(
        "json"
    )
    return (
        select_files_by_name(files, name, families)
        .select("family", "folder", parsed)
        .select("family", "folder", "json.*")
    )


def parse_training_histories(files: DataFrame) -> DataFrame:
    """Parse each image model's training history into ``folder``, ``epoch``, ``phase`` and ``val_f1_macro``.

    Records without an integer epoch or a finite score are dropped. For duplicate epochs, the first record is kept.
    """
    text = csv_text.strip_bom(F.col("content"))
    columns = ("epoch", "phase", "val_f1_macro")
    cells = (
        select_files_by_name(files, "history.csv", ["radiography"])
        .select("folder", csv_text.records(text).alias("records"))
        .select(
            "folder", "records", csv_text.cells(F.get("records", 0)).alias("header")
        )
        .select(
            "folder", "header", F.posexplode_outer("records").alias("line", "record")
        )
        .withColumn("cells", csv_text.cells(F.col("record")))
        .selectExpr(
            "folder",
            "line",
            *(
                f"get(cells, int(array_position(header, '{c}')) - 1) AS {c}"
                for c in columns
            ),
        )
    )
    score = F.when(
        F.col("val_f1_macro").rlike(_FLOAT), F.col("val_f1_macro").try_cast("double")
    )
    typed = cells.withColumns(
        {
            "epoch": F.col("epoch").try_cast("int"),
            "phase": F.nullif("phase", F.lit("")),
            "val_f1_macro": score,
        }
    )
    valid = typed.where(
        "line > 0 AND epoch IS NOT NULL AND abs(val_f1_macro) < double('inf')"
    )
    return first_per_key(valid, ["folder", "epoch"], ["line"]).drop("line")
