"""Model persistence, content-based versioning and training records."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.functions.model_metadata import UNKNOWN_VERSION, content_version
from gradelake.ml.lean_forest import load_forest_pipeline
from gradelake.ml.model import RiskModel
from gradelake.sources.literals import literal_frame
from gradelake.sources.paths import SharedPath

logger = logging.getLogger(__name__)

PIPELINE_FOLDER = "pipeline"
METADATA_FILE = "metadata.json"

RECORD_SCHEMA = """
    model_version string, trained_at_utc timestamp, library_version string,
    training_rows bigint, test_rows bigint, at_risk_rows bigint,
    label_rule string, at_risk_label_definition string, features array<string>,
    confusion struct<tp: bigint, fp: bigint, fn: bigint, tn: bigint>,
    metrics struct<roc_auc: double, at_risk_precision: double, at_risk_recall: double>
"""


class ModelStore:
    """Append-only model store with one ``<time>_<version>`` folder per saved model."""

    def __init__(self, root: SharedPath):
        self.root = root

    def save(
        self, model: RiskModel, build_record: Callable[[], Mapping[str, Any]]
    ) -> RiskModel:
        """Save the model and return it with its version set.

        ``build_record`` returns the training record and runs concurrently with the model write.
        """
        with self.root.temporary_folder() as staging_folder:
            tasks = [partial(_write_model, model, staging_folder), build_record]
            version, record = run_concurrently(self.root.spark, tasks)
            metadata = json.dumps({"model_version": version, **record}, indent=2)
            (staging_folder / METADATA_FILE).write_text(metadata)
            staging_folder.move_if_absent(
                self.root / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}_{version}"
            )
        logger.info("Saved model %s in %s", version, self.root)
        return replace(model, version=version)

    def load(self, version: str | None = None) -> RiskModel:
        """Load the given model version, defaulting to the latest."""
        return load_model(self.folder(version))

    def folder(self, version: str | None = None) -> SharedPath:
        """Return a version's folder (latest by default), or raise ``FileNotFoundError``."""
        names = [
            name
            for name in self.root.names()
            if version in (None, name.rpartition("_")[2])
        ]
        if not names:
            requested = f"model {version}" if version else "model"
            raise FileNotFoundError(f"No {requested} in {self.root}; train one first")
        return self.root / names[-1]

    def tree_nodes(self, version: str | None = None) -> DataFrame:
        """Read the nodes of a saved forest in MLlib's storage format."""
        return _read_nodes(self.folder(version))

    def training_records(self) -> DataFrame:
        """Return one row per saved model with its training metadata and test metrics."""
        if not self.root.names():
            return literal_frame(self.root.spark, [], RECORD_SCHEMA)
        reader = self.root.spark.read.schema(RECORD_SCHEMA).option("multiLine", True)
        return reader.json(f"{self.root.pattern}/[0-9]*/{METADATA_FILE}")


def load_model(folder: SharedPath) -> RiskModel:
    """Load the model saved in ``folder``.

    The version comes from the metadata, falling back to the content hash if the metadata cannot be
    read or parsed.
    """
    model = RiskModel(load_forest_pipeline(folder / PIPELINE_FOLDER))
    metadata = _read_metadata(folder)
    if metadata is None:
        logger.warning("No usable metadata in %s; hashing the model instead", folder)
        return replace(model, version=_hash_content(model, folder))
    return replace(model, version=metadata.get("model_version") or UNKNOWN_VERSION)


def _write_model(model: RiskModel, folder: SharedPath) -> str:
    model.pipeline.save(str(folder / PIPELINE_FOLDER))
    return _hash_content(model, folder)


def _read_metadata(folder: SharedPath) -> dict[str, Any] | None:
    path = folder / METADATA_FILE
    try:
        metadata = json.loads(path.read_text()) if path.exists() else None
    except (ValueError, Py4JJavaError):
        return None
    return metadata if isinstance(metadata, dict) else None


def _read_nodes(folder: SharedPath) -> DataFrame:
    stages = folder / f"{PIPELINE_FOLDER}/stages"
    return folder.spark.read.parquet((stages / f"{stages.names()[-1]}/data").pattern)


def _hash_content(model: RiskModel, folder: SharedPath) -> str:
    """Hash the model's terms and saved tree nodes, since the raw files differ on every save.

    The node count is bounded by the forest's hyperparameters, not by the data size.
    """
    node_hashes = F.sort_array(F.collect_list(F.xxhash64("treeID", "nodeData")))
    content = F.concat(F.lit(json.dumps(model.terms)), F.to_json(node_hashes))
    return _read_nodes(folder).agg(content_version(content)).first()[0]
