"""L2-regularised logistic regression, used as an interpretable baseline for the forest."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import named
from gradelake.functions.measures import sum_or_zero
from gradelake.functions.text import normalise_columns
from gradelake.ml.encoding import INDICATORS, TERMS, with_term_list
from gradelake.ml.labels import LABEL, profile_counts, split_by_class, with_label
from gradelake.schema import CATEGORIES
from gradelake.sources.scratch import materialize_with_metrics

# The objective is the mean log loss plus REG_PARAM / 2 times the sum of squared coefficients.
REG_PARAM = 0.01

# The variance ``_build_conditioning_rows`` adds to each indicator, and the feature value it uses.
ADDED_VARIANCE = 0.05
CONDITIONING_VALUE = 1e9


def fit_logistic_baseline(history: DataFrame) -> DataFrame:
    """Fit the baseline and return ``students``, ``at_risk`` and probability per normalised profile.

    Features are unscaled one-hot indicators of all normalised values, and the intercept is not
    penalised. With only one class there is no optimum, so the probability is null.
    """
    class_sums = {name: sum_or_zero(name) for name in ("positives", "negatives")}
    raw_profiles = profile_counts(with_label(history))
    profiles, class_totals = materialize_with_metrics(
        raw_profiles.groupBy(*normalise_columns(CATEGORIES)).agg(*named(class_sums)),
        class_sums,
    )
    if all(class_totals.values()):
        scored = _with_probability(profiles, sum(class_totals.values()))
    else:
        scored = profiles.withColumn("risk_probability", F.lit(None).cast("double"))
    return scored.select(
        *CATEGORIES,
        (F.col("positives") + F.col("negatives")).alias("students"),
        F.col("positives").alias("at_risk"),
        "risk_probability",
    )


def _with_probability(profiles: DataFrame, num_students: int) -> DataFrame:
    terms_df = with_term_list(profiles)
    encoder = CountVectorizer(
        inputCol=TERMS, outputCol=INDICATORS, vocabSize=2**31 - 1
    ).fit(terms_df)
    encoded_counts = encoder.transform(with_term_list(split_by_class(profiles)))
    regression = LogisticRegression(
        featuresCol=INDICATORS,
        labelCol=LABEL,
        weightCol="rows",
        regParam=REG_PARAM,
        standardization=False,
        tol=1e-13,
        maxIter=500,
    )
    train_df = encoded_counts.select(INDICATORS, LABEL, "rows")
    model = regression.fit(
        train_df.union(_build_conditioning_rows(terms_df, encoder, num_students))
    )
    # Clear the training summary so the SparkSession it references is not serialised into tasks.
    model._java_obj.setSummary(
        getattr(profiles.sparkSession._jvm, "scala.Option").empty()
    )
    scored = model.transform(encoder.transform(terms_df))
    return scored.withColumn("risk_probability", vector_to_array("probability")[1])


def _build_conditioning_rows(
    terms_df: DataFrame, encoder: CountVectorizerModel, num_students: int
) -> DataFrame:
    """Build one synthetic row per indicator, with a large feature value and a negligible weight.

    MLlib divides each feature by its standard deviation during optimisation. For rare values this
    inflates the penalty without bound, so convergence slows as the data grows. These rows keep the
    standard deviations similar, so the solver converges in a few dozen iterations at any size.
    They shift the optimum by less than 1e-6.
    """
    distinct_terms = terms_df.select(F.explode(TERMS).alias("term")).distinct()
    one_hot_df = encoder.transform(distinct_terms.select(F.array("term").alias(TERMS)))
    num_features = one_hot_df.schema[INDICATORS].metadata["ml_attr"]["num_attrs"]
    scaler = ElementwiseProduct(
        scalingVec=np.full(num_features, CONDITIONING_VALUE),
        inputCol=INDICATORS,
        outputCol="far_out",
    )
    weight = num_students * ADDED_VARIANCE / CONDITIONING_VALUE**2
    return scaler.transform(one_hot_df).select("far_out", F.lit(0), F.lit(weight))
