"""Feature importances and tree structure summaries for a trained forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.columns import struct_array
from gradelake.ml.encoding import split_term
from gradelake.ml.model import RiskModel
from gradelake.operators.profiling import unpivot_categories
from gradelake.sources.literals import literal_frame


def feature_importance(model: RiskModel, profiles: DataFrame) -> DataFrame:
    """Rank categories (level ``category``) and their values (level ``value``) by importance.

    ``importance`` is the fraction of the forest's impurity reduction and sums to 1 per level.
    It is unsigned, so each row also includes the student count in ``profiles``, the observed
    at-risk rate and the mean predicted probability to show the direction of the effect.
    """
    importances = model.forest.featureImportances.toArray().tolist()
    importance_df = literal_frame(
        profiles.sparkSession,
        [
            (*split_term(term), importance)
            for term, importance in zip(model.terms, importances)
        ],
        "column_name string, category_value string, importance double",
    )
    row_count = F.col("positives") + F.col("negatives")
    term = F.struct("column_name", "category_value")
    scored = model.score_profiles(profiles)
    term_stats = (
        unpivot_categories(scored, ["positives", "negatives", "risk_probability"])
        .groupBy(term.alias("term"))
        .agg(
            F.sum(row_count).alias("students"),
            F.sum("positives").alias("at_risk"),
            F.sum(row_count * F.col("risk_probability")).alias("expected"),
        )
    )
    levels = struct_array(
        [
            {"level": F.lit("category"), "shown_value": F.lit(None).cast("string")},
            {"level": F.lit("value"), "shown_value": F.col("category_value")},
        ]
    )
    rank_window = Window.partitionBy("level").orderBy(F.desc("importance"), term)
    return (
        importance_df.join(term_stats, term == F.col("term"), "left")
        .fillna(0, ["students"])
        .select("*", F.inline(levels))
        .groupBy("level", "column_name", F.col("shown_value").alias("category_value"))
        .agg(
            F.sum("importance").alias("importance"),
            F.sum("students").alias("students"),
            F.try_divide(F.sum("at_risk"), F.sum("students")).alias("at_risk_rate"),
            F.try_divide(F.sum("expected"), F.sum("students")).alias(
                "mean_probability"
            ),
        )
        .withColumn("importance_rank", F.row_number().over(rank_window))
    )


def summarise_trees(nodes: DataFrame) -> DataFrame:
    """Count the nodes, leaves and distinct split features in each tree of a saved forest."""
    is_leaf = F.col("nodeData.leftChild") < 0
    split_feature = F.when(~is_leaf, F.col("nodeData.split.featureIndex"))
    return nodes.groupBy(F.col("treeID").alias("tree_id")).agg(
        F.count("*").alias("nodes"),
        F.count_if(is_leaf).alias("leaves"),
        F.count_distinct(split_feature).alias("indicators"),
    )
