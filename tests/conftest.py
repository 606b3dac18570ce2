"""Shared pytest fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from gradelake.lake import Lake
from gradelake.ml.store import ModelStore
from gradelake.ml.training import train_and_save
from gradelake.operators import ordering
from gradelake.session import build_session
from gradelake.sources.paths import SharedPath
from gradelake.sources.warehouse import Warehouse
from tests import datasets
from tests.support import SMALL_FOREST_SETTINGS, make_exam_history_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_ranges():
    """Lower the range size limits so small inputs split into multiple ranges, like large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_RANGE_ROWS", 2)
        patch.setattr(ordering, "MAX_RANGE_ROWS", 2000)
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(samples, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample dataset, a smaller dirty dataset and an empty one."""
    return {
        "sample": str(samples / "sf0.01"),
        "rough": datasets.write_dirty_dataset(
            samples / "sf0.001", tmp_path_factory.mktemp("rough")
        ),
        "empty": datasets.write_empty_dataset(
            samples / "sf0.001", tmp_path_factory.mktemp("empty")
        ),
    }


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, tmp_path)


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse.create(folder / "gold")


@pytest.fixture(scope="session")
def model_store(spark, tmp_path_factory) -> ModelStore:
    """Return a store with one small model trained to flag students on free lunch as at risk."""
    store = ModelStore(SharedPath(spark, tmp_path_factory.mktemp("models")))
    train_and_save(make_exam_history_df(spark), store, settings=SMALL_FOREST_SETTINGS)
    return store


@pytest.fixture(scope="session")
def model(model_store):
    return model_store.load()


@pytest.fixture
def lake(spark, tmp_path, model_store) -> Lake:
    """Return a lake with an empty warehouse and the small test model."""
    new_lake = Lake(spark, tmp_path / "lake")
    Warehouse.create(new_lake.warehouse.root)
    new_lake.models = model_store
    return new_lake
