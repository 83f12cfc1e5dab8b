"""Build the training datasets: labelled forms from stored visits, and lists of labelled images."""

from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clinical, draws, sql
from wardline.functions.cells import remove_empty_items
from wardline.functions.draws import DEFAULT_SEED
from wardline.operators.groups import union_all
from wardline.operators.metrics import with_share
from wardline.operators.ordering import number_rows
from wardline.operators.sampling import SPLITS, stratified_split
from wardline.session import run_concurrently, materialize
from wardline.sources.files import read_tree
from wardline.sources.store import Commit, Store
from wardline.vocabulary import (
    CONDITIONS_FIELD,
    DISEASE_CLASSES,
    FOLDER_CLASSES,
    FORM_FIELDS,
    IMAGE_CLASSES,
)

FORM_MANIFEST = "forms_manifest.json"
REJECTED_FORM_MANIFEST = "forms_refused.json"
IMAGE_MANIFEST = "images_manifest.json"

# Minimum share of rows per class, for each label column.
MIN_CLASS_SHARES = {"target": 0.10, "disease_target": 0.005}
LABELS = tuple(MIN_CLASS_SHARES)

# One in N forms gets an adjacent label, and another one in N gets contradictory symptoms.
NOISE_ONE_IN = 20
# Maps each class to the classes it could plausibly be confused with.
ADJACENT_CLASSES = {
    "target": {"Alta": ["Media"], "Media": ["Alta", "Baja"], "Baja": ["Media"]},
    "disease_target": {
        "gripe_resfriado": ["neumonia_sospecha", "covid_sospecha"],
        "neumonia_sospecha": ["gripe_resfriado", "covid_sospecha"],
        "covid_sospecha": ["gripe_resfriado", "neumonia_sospecha"],
        "asma_epoc_exacerbacion": ["neumonia_sospecha"],
        "cardiopatia_aguda_sospecha": ["inespecifico"],
        "gastroenteritis": ["apendicitis_sospecha", "inespecifico"],
        "apendicitis_sospecha": ["gastroenteritis"],
        "traumatismo": ["inespecifico"],
        "cefalea_migrana": ["ictus_sospecha", "inespecifico"],
        "ictus_sospecha": ["cefalea_migrana"],
        "inespecifico": [label for label in DISEASE_CLASSES if label != "inespecifico"],
    },
}

IMAGES_PER_CLASS = 1000
_MASK_FOLDER = "/masks/"


class NoImagesError(ValueError):
    """Raised when the image store has no labelled images to build a dataset from."""


def unpivot_labels(forms: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each form into two rows, one per ``label_column`` with its ``label``."""
    return forms.unpivot(list(id_cols), list(LABELS), "label_column", "label")


def class_balance(forms: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each class's ``forms`` count, ``share``, balancing ``weight`` and ``too_rare`` flag.

    A label column is ``balanced`` if none of its classes is too rare.
    """
    partition_cols = [*group_cols, "label_column"]
    counts = (
        unpivot_labels(forms, *group_cols)
        .groupBy(*partition_cols, "label")
        .agg(F.count("*").alias("forms"))
    )
    window = Window.partitionBy(*partition_cols)
    return (
        with_share(counts, "forms", within=partition_cols)
        .withColumn(
            "weight",
            F.sum("forms").over(window) / (F.col("forms") * F.count("*").over(window)),
        )
        .withColumn(
            "too_rare",
            F.expr(f"share < {sql.lookup(MIN_CLASS_SHARES, 'label_column')}"),
        )
        .withColumn("balanced", ~F.bool_or("too_rare").over(window))
    )


def add_noise(forms: DataFrame, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add noise to two disjoint samples of exactly 5% of the forms each, recording the type in ``noise``.

    ``label`` noise replaces both labels with an adjacent class. ``symptom`` noise keeps the labels, but flips pain
    intensity to the opposite extreme and clears fever. The input labels are preserved in ``original_target`` and
    ``original_disease``.
    """
    with_random_key = forms.withColumn(
        "_draw", draws.random_bits(id_col, seed, "noise")
    )
    shuffled, total = number_rows(with_random_key, ["_draw", id_col], "_place")
    sample_size = total // NOISE_ONE_IN
    noise = f"CASE WHEN _place <= {sample_size} THEN 'label' WHEN _place <= {2 * sample_size} THEN 'symptom' ELSE 'none' END"

    def perturb_label(label: str) -> Column:
        entries = ", ".join(
            f"'{name}', array({sql.literals(adjacent)})"
            for name, adjacent in ADJACENT_CLASSES[label].items()
        )
        choices = F.expr(
            f"if(noise = 'label', try_element_at(map({entries}), {label}), NULL)"
        )
        return F.coalesce(draws.random_choice(choices, id_col, seed, label), label)

    updates = {
        "original_target": F.col("target"),
        "original_disease": F.col("disease_target"),
        "intensidad_dolor": F.expr(
            "if(noise = 'symptom', if(intensidad_dolor > 5, 0, 10), intensidad_dolor)"
        ),
        "fiebre_subjetiva": F.expr("if(noise = 'symptom', 'no', fiebre_subjetiva)"),
        **{label: perturb_label(label) for label in LABELS},
    }
    return (
        shuffled.withColumn("noise", F.expr(noise))
        .withColumns(updates)
        .drop("_draw", "_place")
    )


def build_form_dataset(
    store: Store, forms: DataFrame, id_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Label typed forms using the clinical rules, add noise, split them, and flag whether each split is ``balanced``.

    The splits are published as the CSV tables ``forms_train``, ``forms_val`` and ``forms_test`` only if all are
    balanced. A manifest records the seed, each split's row count and class shares, and each published file's hash.
    """
    labelled = forms.select(id_col, *FORM_FIELDS).withColumns(
        {
            "target": clinical.triage_by_rules(),
            "disease_target": clinical.disease_by_rules(),
            CONDITIONS_FIELD: F.array_join(remove_empty_items(CONDITIONS_FIELD), "|"),
        }
    )
    dataset = materialize(
        stratified_split(add_noise(labelled, id_col, seed), "target", id_col, seed)
    )
    # The rules only produce known classes, so this collects at most 14 rows per split.
    class_stats = class_balance(dataset, "split").collect()
    unbalanced = sorted({row.split for row in class_stats if not row.balanced})
    splits: dict[str, dict[str, Any]] = {
        split: {
            "rows": sum(
                row.forms
                for row in class_stats
                if (row.split, row.label_column) == (split, "target")
            ),
            **{
                label: {
                    row.label: row.share
                    for row in class_stats
                    if (row.split, row.label_column) == (split, label)
                }
                for label in LABELS
            },
        }
        for split in SPLITS
    }
    manifest = {
        "seed": seed,
        "splits": splits,
        "unbalanced_splits": unbalanced,
        "sha256": {},
    }
    if class_stats and not unbalanced:
        with store.commit() as commit:
            _write_splits(commit, "forms", dataset, [*FORM_FIELDS, *LABELS])
        manifest["sha256"] = _compute_file_hashes(
            store, [f"forms_{split}" for split in SPLITS]
        )
        store.folder.write_json(FORM_MANIFEST, manifest, replace=True)
    else:
        store.folder.write_json(REJECTED_FORM_MANIFEST, manifest, replace=True)
    return dataset.withColumn("balanced", ~F.col("split").isin(unbalanced))


def read_form_dataset(store: Store) -> DataFrame:
    """Read the published forms with the ``labelled_forms`` schema, plus their ``split``."""
    forms = union_all(
        store.read(f"forms_{split}").withColumn("split", F.lit(split))
        for split in SPLITS
    )
    return number_rows(forms, forms.columns, "form_id").rows.select(
        "form_id", *forms.columns
    )


def labelled_images(radiographs: DataFrame) -> DataFrame:
    """Select PNG and JPEG files under each class's ``images`` folder, adding ``class_original`` and ``class_target``.

    Segmentation masks are excluded at any depth, since a model would learn their outlines instead of the lungs.
    """
    path = F.col("filepath")
    is_image = path.rlike(
        r"(?s)\A[^/]+/images/.*\.(?i:png|jpg|jpeg)\z"
    ) & ~path.contains(_MASK_FOLDER)
    return (
        radiographs.where(is_image)
        .withColumn("class_original", F.substring_index(path, "/", 1))
        .withColumn(
            "class_target", F.expr(sql.lookup(FOLDER_CLASSES, "class_original"))
        )
        .where("class_target IS NOT NULL")
    )


def prepare_image_dataset(
    store: Store,
    radiographs: DataFrame,
    seed: int = DEFAULT_SEED,
    limit: int = IMAGES_PER_CLASS,
) -> DataFrame:
    """Sample up to ``limit`` images per class (0 for all), split them, and publish the file lists with a manifest.

    The lists are written as the CSV tables ``images_train``, ``images_val`` and ``images_test``.
    """
    images = labelled_images(radiographs.select("radiograph_id", "filepath"))
    dataset = materialize(
        stratified_split(images, "class_target", "radiograph_id", seed, limit)
    )
    n_masks = F.count_if(F.col("filepath").contains(_MASK_FOLDER))
    # Collects only one row per image class and split.
    counts = (
        dataset.groupBy("class_target", "split")
        .agg(F.count("*").alias("files"), n_masks.alias("masks"))
        .collect()
    )
    if not counts:
        raise NoImagesError("no labelled image was found")
    if any(row.masks for row in counts):
        raise ValueError("a segmentation mask reached the image lists")

    def count_by_class(*splits: str) -> dict[str, int]:
        return {
            c: sum(r.files for r in counts if r.class_target == c and r.split in splits)
            for c in IMAGE_CLASSES
        }

    with store.commit() as commit:
        _write_splits(commit, "images", dataset, images.columns)
    manifest = {
        "seed": seed,
        "limit_per_class": limit,
        "class_mapping": FOLDER_CLASSES,
        "available": count_by_class(*SPLITS, "unused"),
        "used": count_by_class(*SPLITS),
        "splits": {split: count_by_class(split) for split in SPLITS},
    }
    store.folder.write_json(IMAGE_MANIFEST, manifest, replace=True)
    return dataset


def image_split_counts(store: Store, radiographs: DataFrame) -> DataFrame:
    """Count the available files and the files in each published split, per image class."""
    all_classes = store.spark.range(1).selectExpr(
        f"explode(array({sql.literals(IMAGE_CLASSES)})) AS class_target"
    )
    sources = {"none": all_classes, "available": labelled_images(radiographs)}
    sources |= {
        split: store.read(f"images_{split}")
        for split in SPLITS
        if store.has(f"images_{split}")
    }
    entries = union_all(
        df.select("class_target", F.lit(name).alias("list"))
        for name, df in sources.items()
    )
    counts = (
        entries.groupBy("class_target")
        .pivot("list", ["available", *SPLITS])
        .count()
        .fillna(0)
    )
    return counts.selectExpr(
        "class_target",
        "available",
        f"{' + '.join(SPLITS)} AS used",
        *(f"{split} AS {split}_rows" for split in SPLITS),
    )


def _write_splits(
    commit: Commit, prefix: str, dataset: DataFrame, columns: list[str]
) -> None:
    tables = {
        f"{prefix}_{split}": dataset.where(F.col("split") == split).select(*columns)
        for split in SPLITS
    }
    run_concurrently(
        commit.store.spark,
        *(partial(commit.replace, *table, format="csv") for table in tables.items()),
    )


def _compute_file_hashes(store: Store, tables: list[str]) -> dict[str, str]:
    """Compute the SHA-256 of each file in these CSV tables on the executors, keyed by path relative to the store."""
    file_hashes = union_all(
        read_tree(store.spark, folder, "*.csv").select(
            F.concat(
                F.lit(folder.removeprefix(f"{store.folder.uri}/") + "/"), "path"
            ).alias("file"),
            F.sha2("content", 256).alias("sha256"),
        )
        for table in tables
        for folder in store.folders(table)
    )
    return dict(sorted(file_hashes.collect()))
