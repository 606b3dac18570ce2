"""The trained at-risk model and its batch scoring logic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.measures import sum_or_zero
from gradelake.functions.model_metadata import UNKNOWN_VERSION
from gradelake.schema import CATEGORIES
from gradelake.sources.paths import SharedPath
from gradelake.sources.scratch import materialize_with_metrics

PROBABILITIES = "_probabilities"
PREDICTION_THRESHOLD = 0.5

# Maximum size of the broadcast profile lookup, and the overhead per entry on top of its text.
LOOKUP_BYTES = 64 * 2**20
ENTRY_BYTES = 128


@dataclass(frozen=True)
class RiskModel:
    """An MLlib pipeline combining the encoder and forest. The version is assigned on save."""

    pipeline: PipelineModel
    version: str = UNKNOWN_VERSION

    @property
    def terms(self) -> list[str]:
        """The encoder's vocabulary, in feature index order."""
        return self.pipeline.stages[-2].vocabulary

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self.pipeline.stages[-1]

    def score(
        self,
        df: DataFrame,
        max_lookup_bytes: int = LOOKUP_BYTES,
        folder: SharedPath | None = None,
    ) -> DataFrame:
        """Set ``risk_probability``, ``predicted_risk`` and ``model_version`` on every row.

        Evaluating hundreds of trees costs far more than reading a row, and most rows share a few
        profiles. Distinct profiles are therefore scored first, materialised (in scratch space by
        default) and broadcast-joined to the input to avoid a shuffle. If the lookup would exceed
        ``max_lookup_bytes``, rows with rare profiles are scored directly by the forest.
        """
        entry_size = F.octet_length(F.concat_ws("", *CATEGORIES)) + ENTRY_BYTES
        profiles, totals = materialize_with_metrics(
            self.score_profiles(df.groupBy(*CATEGORIES).count()),
            {"rows": sum_or_zero("count"), "bytes": sum_or_zero(entry_size)},
            folder,
        )
        if totals["bytes"] <= max_lookup_bytes:
            return self._finish(
                _join_profile_probabilities(df, profiles), F.col("_known"), df.columns
            )

        # Keep a profile only if its share of the lookup budget is at most its share of the rows.
        frequent = profiles.filter(
            entry_size <= F.col("count") / totals["rows"] * max_lookup_bytes
        )
        scored = self.pipeline.transform(_join_profile_probabilities(df, frequent))
        return self._finish(
            scored, F.coalesce("_known", _forest_probability()), df.columns
        )

    def score_profiles(self, profiles: DataFrame) -> DataFrame:
        """Repartition and score profiles, which are otherwise too small to use all cores."""
        num_partitions = profiles.sparkSession.sparkContext.defaultParallelism
        return self.score_each(
            profiles.repartition(num_partitions, F.xxhash64(*CATEGORIES))
        )

    def score_each(self, df: DataFrame) -> DataFrame:
        """Run the forest on every row, producing the same result as ``score``."""
        return self._finish(
            self.pipeline.transform(df), _forest_probability(), df.columns
        )

    def _finish(
        self, scored: DataFrame, probability: Column, columns: list[str]
    ) -> DataFrame:
        outputs = {
            "risk_probability": F.col("_risk"),
            "predicted_risk": (F.col("_risk") > PREDICTION_THRESHOLD).cast("int"),
            "model_version": F.lit(self.version),
        }
        with_risk = scored.select(*columns, probability.alias("_risk"))
        return with_risk.withColumns(outputs).drop("_risk")


def _forest_probability() -> Column:
    return vector_to_array(F.col(PROBABILITIES))[1]


def _join_profile_probabilities(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each row's precomputed probability as ``_known``, or null if no profile matches."""
    join_key = F.struct(*CATEGORIES).alias("_profile")
    lookup = profiles.select(join_key, F.col("risk_probability").alias("_known"))
    return df.select("*", join_key).join(F.broadcast(lookup), "_profile", "left")
