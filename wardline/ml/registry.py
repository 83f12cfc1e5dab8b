"""Model versioning and publishing, with version names derived from the training data and settings.

A registry is a folder tree ``<family>/<version>/`` with each version's ``metadata.json`` and ``metrics.json``,
and a pointer file ``<family>/current.txt`` that is updated only after a version is fully saved.
"""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.sources.files import Folder
from wardline.sources.model_files import POINTER_FILE


def fingerprint_dataset(df: DataFrame) -> DataFrame:
    """Return a single row with the row count (``rows``) and an order-independent ``dataset_hash`` of all values."""
    # xxhash64 skips nulls. Without a null flag per column, moving a value to an adjacent null column would collide.
    hash_inputs = ", ".join(
        f"isnull({column}), {column}" for column in map(sql.name, sorted(df.columns))
    )
    hash_sum = f"sum(cast(xxhash64({hash_inputs}) AS decimal(20, 0)))"
    return df.selectExpr(
        "count(*) AS rows",
        f"left(sha2(concat_ws(':', count(*), {hash_sum}), 256), 8) AS dataset_hash",
    )


def version_name(prefix: str, day: date, settings: Mapping[str, Any]) -> Column:
    """Build the name ``<prefix>-<day>-<digest>``, where the digest hashes the row's ``dataset_hash`` and ``settings``."""
    digest = F.sha2(
        F.concat("dataset_hash", F.lit(json.dumps(settings, sort_keys=True))), 256
    )
    return F.concat(F.lit(f"{prefix}-{day:%Y%m%d}-"), F.substring(digest, 1, 8)).alias(
        "model_version"
    )


def build_metrics_document(metrics: list[Row]) -> dict[str, Any]:
    """Build the contents of ``metrics.json`` from the ``compute_class_metrics`` rows of one confusion matrix."""
    return {
        **{name: metrics[0][name] for name in ("accuracy", "f1_macro", "f1_weighted")},
        "test_rows": metrics[0].rows,
        "per_class": {
            row.label: {n: row[n] for n in ("precision", "recall", "f1", "support")}
            for row in metrics
        },
        "confusion_matrix": {
            "labels": [row.label for row in metrics],
            "values": [r.predicted_counts for r in metrics],
        },
    }


@dataclass(frozen=True)
class SavedModel:
    """A published model version."""

    folder: Folder
    metadata: dict[str, Any]

    @property
    def version(self) -> str:
        """The version name."""
        return self.metadata["model_version"]

    @property
    def weights_path(self) -> str:
        """The path of the folder containing the model weights."""
        return f"{self.folder.uri}/{self.metadata['weights']}"

    def add_metrics(self, metrics: Mapping[str, Any]) -> None:
        """Merge entries into the version's ``metrics.json``."""
        existing_metrics = (
            self.folder.read_json("metrics.json")
            if self.folder.exists("metrics.json")
            else {}
        )
        self.folder.write_json("metrics.json", existing_metrics | metrics, replace=True)


class Registry:
    """A file-based registry of the models saved under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def publish(
        self,
        family: str,
        metadata: Mapping[str, Any],
        save_fn: Callable[[SavedModel], None],
    ) -> SavedModel:
        """Save a version and activate it only after the save succeeds."""
        saved_model = self.save(family, metadata, save_fn)
        self.activate(family, saved_model.version)
        return saved_model

    def save(
        self,
        family: str,
        metadata: Mapping[str, Any],
        save_fn: Callable[[SavedModel], None],
    ) -> SavedModel:
        """Call ``save_fn`` to write the version's artifacts, then write its metadata."""
        version = metadata["model_version"]
        folder = Folder(self.spark, f"{self.folder.uri}/{family}/{version}")
        saved_model = SavedModel(
            folder, {**metadata, "weights": f"weights-{uuid.uuid4().hex}"}
        )
        save_fn(saved_model)
        folder.write_json("metadata.json", saved_model.metadata, replace=True)
        return saved_model

    def activate(self, family: str, version: str) -> None:
        """Set a saved version as the family's current version."""
        self.folder.write_text(
            f"{family}/{POINTER_FILE}",
            self.named(family, version).version,
            replace=True,
        )

    def has(self, family: str) -> bool:
        """Return whether the family has a published model."""
        return self.folder.exists(f"{family}/{POINTER_FILE}")

    def current(self, family: str) -> SavedModel:
        """Return the version referenced by the family's pointer file."""
        if not self.has(family):
            raise FileNotFoundError(
                f"no {family} model has been published in {self.folder.uri}"
            )
        return self.named(
            family, self.folder.read_text(f"{family}/{POINTER_FILE}").strip()
        )

    def named(self, family: str, version: str) -> SavedModel:
        """Look up a saved version by name, whether or not it is current."""
        folder = Folder(self.spark, f"{self.folder.uri}/{family}/{version}")
        if not folder.exists("metadata.json"):
            raise FileNotFoundError(
                f"{self.folder.uri} has no {family} model {version}"
            )
        return SavedModel(folder, folder.read_json("metadata.json"))
