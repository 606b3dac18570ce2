"""At-risk labelling, class balancing and per-profile aggregation of training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.columns import struct_array
from gradelake.functions.risk import MATH_OR_READING, WITH_WRITING, RiskRule, is_at_risk
from gradelake.schema import CATEGORIES

LABEL = "is_at_risk"


def with_label(records: DataFrame, rule: RiskRule = MATH_OR_READING) -> DataFrame:
    """Add the 0/1 label. No rows are dropped; a null score does not count as failing."""
    return records.withColumn(LABEL, is_at_risk(rule).cast("int"))


def select_features(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and the five categories. Scores are omitted to avoid label leakage."""
    return records.select(*extra_cols, *CATEGORIES)


def class_counts() -> list[Column]:
    """Return aggregates counting ``positives`` (at risk) and ``negatives`` (not at risk)."""
    return [
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    ]


def profile_counts(labelled: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and profile (combination of category values).

    For a model that uses only the categories, this is lossless and far smaller than the input.
    """
    return labelled.groupBy(*group_cols, *CATEGORIES).agg(*class_counts())


def split_by_class(profiles: DataFrame) -> DataFrame:
    """Unpivot class counts to one row per observed profile and label, with a ``rows`` count."""
    classes = struct_array(
        {LABEL: F.lit(label), "rows": F.col(count_col)}
        for label, count_col in enumerate(["negatives", "positives"])
    )
    return profiles.select(*CATEGORIES, F.inline(classes)).filter(F.col("rows") > 0)


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return a single row with both class counts and the at-risk rate."""
    return labelled.agg(*class_counts()).select(
        F.col("positives").alias("at_risk"),
        F.col("negatives").alias("not_at_risk"),
        F.try_divide("positives", F.col("positives") + F.col("negatives")).alias(
            "at_risk_rate"
        ),
    )


def class_weights(labelled: DataFrame, row_count: Column | None = None) -> DataFrame:
    """Compute each label's ``class_rows`` and the ``weight`` that balances the class totals.

    ``row_count`` is the number of records each input row represents, one by default.
    """
    class_size = F.count("*") if row_count is None else F.sum(row_count)
    global_window = Window.partitionBy()
    mean_class_size = F.sum("class_rows").over(global_window) / F.count("*").over(
        global_window
    )
    return (
        labelled.groupBy(LABEL)
        .agg(class_size.alias("class_rows"))
        .withColumn("weight", mean_class_size / F.col("class_rows"))
    )


def with_class_weights(
    labelled: DataFrame, row_count: Column | None = None
) -> DataFrame:
    """Join ``class_weights`` onto each row; the broadcast side has at most two rows."""
    return labelled.join(F.broadcast(class_weights(labelled, row_count)), LABEL)


def label_rule_impact(records: DataFrame) -> DataFrame:
    """Compare each batch's class balance under the current rule and with writing scores added."""
    current = is_at_risk()
    with_writing = is_at_risk(WITH_WRITING)
    row_count = F.count("*")
    return records.groupBy("batch_id").agg(
        F.count_if(current).alias("at_risk"),
        F.count_if(~current).alias("not_at_risk"),
        (F.count_if(current) / row_count).alias("at_risk_rate"),
        F.count_if(with_writing & ~current).alias("writing_only"),
        (F.count_if(with_writing) / row_count).alias("rate_with_writing"),
    )
