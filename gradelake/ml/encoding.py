"""One-hot encoding of categories. Null is a distinct value; unseen values encode as all zeros."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.schema import CATEGORIES
from gradelake.sources.scratch import materialize
from gradelake.sources.stored_rows import stored

TERMS = "_terms"
INDICATORS = "_indicators"

# Each indicator's vocabulary term is "column=value", or just the column name for null.
_TERMS_SQL = "array({})".format(
    ", ".join(f"coalesce(concat('{name}=', {name}), '{name}')" for name in CATEGORIES)
)


def split_term(term: str) -> tuple[str, str | None]:
    """Parse a vocabulary term into its column name and value."""
    column, separator, value = term.partition("=")
    return column, value if separator else None


def with_term_list(df: DataFrame) -> DataFrame:
    """Add an array column containing each row's five vocabulary terms."""
    return df.withColumn(TERMS, F.expr(_TERMS_SQL))


def explode_terms(df: DataFrame) -> DataFrame:
    """Explode each row into five rows, one per vocabulary ``term``."""
    return df.withColumn("term", F.explode(F.expr(_TERMS_SQL)))


def build_one_hot_encoder(terms: Sequence[str]) -> PipelineModel:
    """Build a pipeline that encodes the five categories as a sparse vector indexed by term."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {_TERMS_SQL} AS {TERMS} FROM __THIS__"
            ),
            CountVectorizerModel.from_vocabulary(
                list(terms), TERMS, INDICATORS, binary=True
            ),
        ]
    )


def build_category_index(records: DataFrame) -> DataFrame:
    """Index distinct raw values from 0, ordered by column ``position`` and ``value``, nulls last.

    Unlike a model's encoder, the index is a DataFrame, so it scales to high-cardinality free text.
    """
    values = records.select(
        F.posexplode(F.array(*CATEGORIES)).alias("position", "value")
    )
    with stored(
        values.distinct().orderBy("position", F.asc_nulls_last("value"))
    ) as sorted_values:
        category_index = sorted_values.numbered("slot", first_id=0)
        return materialize(category_index.withColumn("slot", F.col("slot").cast("int")))


def with_category_indices(df: DataFrame, category_index: DataFrame) -> DataFrame:
    """Add each ``<category>_slot`` index (null if unseen) and the index size as ``width``."""
    for position, name in enumerate(CATEGORIES):
        lookup = category_index.filter(F.col("position") == position).select(
            F.col("value").alias("_value"), F.col("slot").alias(f"{name}_slot")
        )
        df = df.join(lookup, F.col(name).eqNullSafe(F.col("_value")), "left").drop(
            "_value"
        )
    return df.withColumn("width", F.lit(category_index.count()))
