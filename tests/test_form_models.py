import hashlib
import re
import statistics

import pytest

from tests.support import records, table, values
from wardline.jobs.records import join_admissions_to_patients
from wardline.ml.registry import fingerprint_dataset
from wardline.sources.tables import read_table
from wardline.vocabulary import DISEASE_CLASSES

# Allowed replacements for each label when injecting label noise.
ADJACENT_CLASSES = {
    "Alta": {"Media"},
    "Media": {"Alta", "Baja"},
    "Baja": {"Media"},
    "gripe_resfriado": {"neumonia_sospecha", "covid_sospecha"},
    "neumonia_sospecha": {"gripe_resfriado", "covid_sospecha"},
    "covid_sospecha": {"gripe_resfriado", "neumonia_sospecha"},
    "asma_epoc_exacerbacion": {"neumonia_sospecha"},
    "cardiopatia_aguda_sospecha": {"inespecifico"},
    "gastroenteritis": {"apendicitis_sospecha", "inespecifico"},
    "apendicitis_sospecha": {"gastroenteritis"},
    "traumatismo": {"inespecifico"},
    "cefalea_migrana": {"ictus_sospecha", "inespecifico"},
    "ictus_sospecha": {"cefalea_migrana"},
    "inespecifico": set(DISEASE_CLASSES) - {"inespecifico"},
}


def test_current_version_updates_only_after_successful_save(registry):
    registry.publish("triage", {"model_version": "old"}, lambda _: None)
    with pytest.raises(ZeroDivisionError):
        registry.publish("triage", {"model_version": "new"}, lambda _: 1 / 0)
    assert registry.current("triage").version == "old"


def test_fingerprint_detects_content_changes_and_ignores_row_order(spark):
    def hash_rows(*rows):
        return (
            fingerprint_dataset(spark.createDataFrame(list(rows), "a string, b string"))
            .first()
            .dataset_hash
        )

    row1, row2 = ("x", None), ("y", "z")
    variants = [
        [row1, row2],
        [row1],
        [row1, row2, row2],
        [row1, row2, row2, row2],
        [("x", ""), row2],
        [(None, "x"), row2],
        [],
    ]
    assert hash_rows(row1, row2) == hash_rows(row2, row1)
    assert len({hash_rows(*rows) for rows in variants}) == len(variants)
