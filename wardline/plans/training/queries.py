"""Dataset preparation, training and evaluation for the triage and disease models.

Plans that need a model use the current version in the ``models_dir`` registry, and train one only if none exists.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.draws import DEFAULT_SEED
from wardline.jobs import records
from wardline.jobs.decisions import TRIAGE_PROBABILITY_COLUMNS
from wardline.ml import datasets, serving
from wardline.ml.registry import Registry, fingerprint_dataset
from wardline.operators import sampling
from wardline.operators.groups import union_all
from wardline.operators.metrics import chi_squared, predicted_count_columns
from wardline.plans.common import AS_OF, open_or_create_registry, open_or_create_store
from wardline.session import run_concurrently
from wardline.sources.tables import read_table, read_tables
from wardline.vocabulary import FORM_FIELDS, TRIAGE_SUFFIXES

_SCORES = ("precision", "recall", "f1", "accuracy", "f1_macro")


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the labelled forms 70/15/15, stratified by triage class."""
    targets = read_table(spark, data_dir, "labelled_forms").select("form_id", "target")
    return sampling.stratified_split(targets, "target", "form_id", seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the training and validation forms to folds, stratified by triage class."""
    targets = read_table(spark, data_dir, "labelled_forms").select("form_id", "target")
    return sampling.stratified_folds(targets, "target", "form_id", folds, seed)


def label_noise_injection(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flip labels to an adjacent class on 5% of labelled forms and inject contradictory symptoms into another 5%."""
    return datasets.add_noise(
        read_table(spark, data_dir, "labelled_forms"), "form_id", seed
    ).select(
        "form_id",
        "original_target",
        "original_disease",
        "noise",
        "target",
        "disease_target",
        "intensidad_dolor",
        "fiebre_subjetiva",
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class proportions and balancing weights for both labels, and check for underrepresented classes."""
    return datasets.class_balance(read_table(spark, data_dir, "labelled_forms"))


def training_dataset_build(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    store_dir: str | None = None,
) -> DataFrame:
    """Label stored visits using the clinical rules, add noise, split, check class balance and export the dataset."""
    visits = records.join_admissions_to_patients(
        *read_tables(spark, data_dir, "admissions", "patients")
    )
    store = open_or_create_store(spark, data_dir, at=store_dir)
    return datasets.build_form_dataset(store, visits, "admission_id", seed).selectExpr(
        "admission_id",
        "enfermedades_cronicas",
        "original_target AS rule_target",
        "original_disease AS rule_disease",
        "noise",
        "target",
        "disease_target",
        "split",
        "balanced",
    )


def hour_independence_test(
    spark: SparkSession, data_dir: str, significance: float = 0.05
) -> DataFrame:
    """Run a chi-squared test of independence between the form submission hour and each label."""
    labels = datasets.unpivot_labels(
        read_table(spark, data_dir, "labelled_forms"), "hora_envio"
    )
    test_results = chi_squared(
        labels, "hora_envio", "label", by=["label_column"]
    ).withColumnRenamed("rows", "forms")
    return test_results.withColumn("significant", F.col("p_value") < significance)
