"""Test radiograph ingestion, search and model training. The corrupt files are synthetic test data."""

import numpy as np
import pytest

from tests.images import png_file
from tests.support import BASE_TIME, at, physical_plan, records, table, values
from wardline.jobs import radiographs
from wardline.ml import images, network
from wardline.ml.registry import Registry
from wardline.sources.model_files import read_model_folders, parse_training_histories
from wardline.sources.tables import read_table

SAMPLE_PNG = png_file(np.arange(64 * 80).reshape(64, 80) % 200)


@pytest.fixture(scope="module")
def examples(spark, data_root):
    return images.prepare_training_images(
        read_table(spark, str(data_root / "sf0.1"), "radiographs")
    )


@pytest.fixture(scope="module")
def head(spark, examples, tmp_path_factory):
    registry = Registry(spark, str(tmp_path_factory.mktemp("models")))
    return registry, images.train_head(registry, examples, BASE_TIME.date())


def assert_model_learned(scored_df):
    rows = records(scored_df.where("split = 'test'"))
    covid_rows = [row for row in rows if row["class_target"] == "COVID-19"]
    for group in (rows, covid_rows):
        assert (
            sum(row["predicted_class"] == row["class_target"] for row in group)
            / len(group)
            > 0.85
        )
    assert all(
        row["p_sana"] + row["p_neumonia"] + row["p_covid"] == pytest.approx(1, abs=1e-9)
        for row in rows
    )


def test_search_filters_are_optional(spark):
    images_df = table(
        spark, "radiographs", {"patient_pseudo_id": "P"}, {"uploaded_at": at(days=1)}
    )
    scores_df = table(spark, "radiograph_scores", {"logits": [1.0, 0.0, 0.0]})
    unfiltered_df = radiographs.search(images_df, scores_df, radiographs.ImageFilter())
    assert values(unfiltered_df, "position", "radiograph_id", "predicted_class") == [
        (1, 2, None),
        (2, 1, "Sana"),
    ]
    filtered_df = radiographs.search(
        images_df, scores_df, radiographs.ImageFilter(patient="P"), page=1
    )
    assert values(filtered_df, "radiograph_id") == [1]


def test_linear_model_meets_accuracy_threshold(head):
    assert_model_learned(head[1])


def test_single_class_linear_model_returns_probabilities(spark, registry):
    images_df = table(
        spark, "radiographs", {"filepath": "COVID/images/a.png", "content": SAMPLE_PNG}
    )
    scored_df = images.train_head(
        registry, images.prepare_training_images(images_df), BASE_TIME.date()
    )
    assert values(scored_df, "predicted_class", "p_covid") == [("COVID-19", 1)]


def test_training_stops_early_without_improvement(spark, registry):
    images_df = table(
        spark, "radiographs", {"filepath": "COVID/images/a.png", "content": SAMPLE_PNG}
    )
    network.train_network(
        registry,
        images.prepare_training_images(images_df),
        BASE_TIME.date(),
        network.Schedule(patience=3),
    )
    assert values(
        parse_training_histories(read_model_folders(spark, registry.folder.uri)),
        "epoch",
    ) == [1, 2, 3, 4]


def test_filtering_valid_images_does_not_decode_twice(spark):
    images_df = table(
        spark, "radiographs", {"content": SAMPLE_PNG[:-1]}, {"content": SAMPLE_PNG}
    )
    valid_df = images.decode_images(images_df).where("status = 'completed'")
    assert physical_plan(valid_df).count("ArrowEvalPython") == 1
    assert values(valid_df, "radiograph_id", "width", "height") == [(2, 80, 64)]
