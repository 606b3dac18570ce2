"""MLlib random forest subclasses that avoid eagerly creating a Python wrapper for every tree.

PySpark 4 evaluates a cached property whenever it creates a model, which costs seconds per fit and
per load for hundreds of trees. These subclasses evaluate ``trees`` lazily instead.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.wrapper import JavaParams

from gradelake.sources.paths import SharedPath


class LeanForestModel(RandomForestClassificationModel):
    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return [
            DecisionTreeClassificationModel(tree) for tree in self._java_obj.trees()
        ]


class LeanForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: JavaObject) -> LeanForestModel:
        return LeanForestModel(java_model)


def load_forest_pipeline(path: SharedPath) -> PipelineModel:
    """Load a saved pipeline whose last stage is a random forest."""
    java_pipeline_class = getattr(path.spark._jvm, "org.apache.spark.ml.PipelineModel")
    *encoder_stages, java_forest = java_pipeline_class.load(str(path)).stages()
    forest = LeanForestModel(java_forest)
    forest._transfer_params_from_java()
    return PipelineModel([*map(JavaParams._from_java, encoder_stages), forest])
