import threading
import time
from unittest.mock import Mock

import pytest

from tests.support import values
from wardline.session import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from wardline.sources.files import Folder


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def test_write_text_overwrites_only_when_replace_is_set(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("a/b.txt", "uno")
    with pytest.raises(FileExistsError):
        folder.write_text("a/b.txt", "dos")
    folder.write_text("a/b.txt", "año", replace=True)
    assert folder.read_text("a/b.txt") == "año"


def test_materialize_checkpoints_to_configured_shared_folder(spark):
    materialize(spark.range(3))
    assert get_shared_folder(spark) == spark.conf.get(SHARED_FOLDER_SETTING)
    assert Folder(spark, get_shared_folder(spark)).subfolders("*/rdd-*")


def test_get_shared_folder_raises_when_unset_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)
