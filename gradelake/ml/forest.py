"""Random forest training on labelled data."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.errors import InvalidSourceError
from gradelake.functions.measures import sum_or_zero
from gradelake.ml.encoding import INDICATORS, build_one_hot_encoder, explode_terms
from gradelake.ml.labels import LABEL, split_by_class, with_class_weights
from gradelake.ml.lean_forest import LeanForestClassifier
from gradelake.ml.model import PROBABILITIES, RiskModel
from gradelake.ml.split import SEED
from gradelake.schema import CATEGORIES
from gradelake.sources.scratch import checkpoint_rows

logger = logging.getLogger(__name__)

# MLlib seeds its sampling per partition, so the partition count must depend only on the data.
# For each row, MLlib stores one integer per feature and two per tree.
PARTITION_BYTES = 256 * 2**20
MIN_PARTITIONS = 8

# Sample each tree's rows without replacement, at the in-bag fraction of a bootstrap sample.
# MLlib counts duplicate draws toward the minimum leaf size, allowing fewer distinct rows per leaf.
IN_BAG_SHARE = 0.632


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Balanced class weights are always applied.

    ``max_training_rows`` caps the training cost. Larger inputs are downsampled to about that size
    using ``seed``, stratified by class and profile. Nothing else depends on the input size.
    """

    trees: int = 300
    max_depth: int = 6
    min_leaf_rows: int = 5
    max_training_rows: int = 1_000_000
    seed: int = SEED


class ForestTrainer:
    """Trains forests using an encoder and class weights learned once from ``profile_counts``.

    The counts are expanded back to one training row per student. Training is deterministic: the
    same counts produce the same model, regardless of the cluster or row order.
    """

    def __init__(self, profiles: DataFrame, settings: ForestSettings):
        counts, sample_size = sample_training_counts(split_by_class(profiles), settings)
        self.settings = settings
        self.terms = _select_frequent_terms(counts, settings)
        self.rows = checkpoint_rows(
            _build_training_rows(counts, sample_size, self.terms, settings)
        )

    def fit(self, max_depth: int) -> RiskModel:
        """Fit a model with the given maximum tree depth."""
        classifier = LeanForestClassifier(
            featuresCol=INDICATORS,
            labelCol=LABEL,
            weightCol="weight",
            numTrees=self.settings.trees,
            maxDepth=max_depth,
            minInstancesPerNode=self.settings.min_leaf_rows,
            bootstrap=False,
            subsamplingRate=IN_BAG_SHARE,
            featureSubsetStrategy="sqrt",
            maxBins=2,
            seed=self.settings.seed,
            cacheNodeIds=True,
        )
        # Copying drops the training summary, so its SparkSession is not serialised into tasks.
        forest = classifier.fit(self.rows).copy()
        forest.setProbabilityCol(PROBABILITIES).setRawPredictionCol(
            ""
        ).setPredictionCol("")
        return RiskModel(
            PipelineModel([*build_one_hot_encoder(self.terms).stages, forest])
        )


def fit_forest(
    profiles: DataFrame, settings: ForestSettings = ForestSettings()
) -> RiskModel:
    """Fit encoder, class weights and forest on ``profile_counts``, which are read several times."""
    return ForestTrainer(profiles, settings).fit(settings.max_depth)


def sample_training_counts(
    counts: DataFrame, settings: ForestSettings
) -> tuple[DataFrame, int]:
    """Return the sampled ``rows`` count per profile and class, and the expected sample size."""
    total_rows = counts.agg(sum_or_zero("rows")).first()[0]
    sample_size = min(total_rows, settings.max_training_rows)
    if sample_size < 2:
        raise InvalidSourceError(f"A forest cannot be trained on {sample_size} rows")
    logger.info("Fitting the forest on %d of %d rows", sample_size, total_rows)
    # Use stochastic rounding for fractional counts so rare profiles can still be sampled.
    row_hash = F.xxhash64(F.to_json(F.array(*CATEGORIES)), LABEL, F.lit(settings.seed))
    sampled_count = F.floor(
        F.col("rows") * (sample_size / total_rows)
        + F.pmod(row_hash, F.lit(2**20)) / 2**20
    )
    return (
        counts.withColumn("rows", sampled_count).filter(F.col("rows") > 0),
        sample_size,
    )


def _select_frequent_terms(counts: DataFrame, settings: ForestSettings) -> list[str]:
    """Return the terms that occur in at least ``min_leaf_rows`` rows.

    No tree can split on a rarer value, so dropping those keeps free-text noise out of the
    vocabulary without losing any usable features.
    """
    term_counts = explode_terms(counts).groupBy("term").agg(F.sum("rows").alias("rows"))
    frequent_terms = term_counts.filter(
        F.col("rows") >= settings.min_leaf_rows
    ).collect()
    # MLlib requires at least one feature, even if the resulting model is constant.
    return sorted(row.term for row in frequent_terms) or [CATEGORIES[0]]


def _build_training_rows(
    counts: DataFrame, sample_size: int, terms: list[str], settings: ForestSettings
) -> DataFrame:
    """Expand counts to one encoded, weighted row per student, partitioned deterministically."""
    memory_bytes = sample_size * 4 * (len(terms) + 2 * settings.trees)
    num_partitions = MIN_PARTITIONS * math.ceil(
        memory_bytes / (MIN_PARTITIONS * PARTITION_BYTES)
    )
    # Quantise weights so floating-point sums are exact and independent of task completion order.
    weight_step = 2.0 ** (sample_size.bit_length() - 46)
    train_df = (
        build_one_hot_encoder(terms)
        .transform(with_class_weights(counts, F.col("rows")))
        .select(
            LABEL,
            INDICATORS,
            (F.rint(F.col("weight") / weight_step) * weight_step).alias("weight"),
            F.explode(F.sequence(F.lit(1), "rows")).alias("student"),
        )
        .repartition(num_partitions, INDICATORS, "student")
        .sortWithinPartitions(INDICATORS, LABEL)
        .drop("student")
    )
    return _with_binary_metadata(train_df, len(terms))


def _with_binary_metadata(df: DataFrame, num_features: int) -> DataFrame:
    """Mark the label and features as binary so MLlib skips inferring classes and thresholds."""
    label_metadata = {"type": "nominal", "num_vals": 2}
    attributes = [{"idx": index} for index in range(num_features)]
    vector_metadata = {"attrs": {"binary": attributes}, "num_attrs": num_features}
    annotated = df.withMetadata(LABEL, {"ml_attr": label_metadata})
    return annotated.withMetadata(INDICATORS, {"ml_attr": vector_metadata})
