"""Finding documents with the same content, with built-in functions only.

Rows are grouped by a 128-bit hash, without their texts. Only the rows of groups with several
members have their content read again and compared byte for byte, so a collision, even a crafted
one, never merges two texts. Groups are reduced by partial aggregates and joined back, never
gathered in one task, and adaptive execution splits the join of a very large group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.corpus import (
    intermediate_tables,
    join_aggregate,
    drop_ids_and_deduplicate,
)
from gradelake.llm.id_filter import IdFilter
from gradelake.llm.words import text_or_empty
from gradelake.sources.scratch import materialize

Normaliser = Callable[[Column], Column]


def content_hash(content: Column) -> Column:
    """The 128-bit hash that contents are grouped by."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser | None = None,
    keep_largest_id: bool = False,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept)`` and the ``carry`` columns, for every row.

    Texts are equal if their bytes are, after ``normalise``; null equals empty. Of equal texts the
    smallest id stays, or the largest if so asked. Repeated rows each count and each get the same
    result. A row without an id is a group of its own, and stays.
    """
    content = (normalise(text_or_empty()) if normalise else text_or_empty()).cast(
        "binary"
    )
    described = [
        F.struct("doc_id", *carry).alias("carried"),
        content_hash(content).alias("hash"),
    ]
    keeper = F.max if keep_largest_id else F.min
    with intermediate_tables(documents.sparkSession) as store:
        hashed = store(documents.select("doc_id", *described))
        repeated = hashed.groupBy("hash").count().filter(F.col("count") > 1)
        suspects = store(
            join_aggregate(hashed, repeated, "hash", "left_semi").select("doc_id")
        )
        copies = store(
            IdFilter(suspects)
            .possible(documents)
            .join(suspects, "doc_id", "left_semi")
            .select("doc_id", *described, content.alias("content"))
        )
        groups = copies.groupBy("hash", "content").agg(
            keeper("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        compared = copies.join(store(groups), ["hash", "content"]).select(
            "carried", "keep_id", "group_size"
        )
        single = hashed.join(suspects, "doc_id", "left_anti").select(
            "carried", "doc_id", F.lit(1)
        )
        found = materialize(compared.union(single))

    names = found.schema["carried"].dataType.names
    doc_id, *carried = (F.col("carried")[name].alias(name) for name in names)
    kept = F.col("carried.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return found.select(doc_id, "keep_id", "group_size", kept, *carried)


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser | None = None,
    keep_largest_id: bool = False,
) -> DataFrame:
    """The documents that ``exact_duplicates`` keeps, with one row for each id."""
    found = find_exact_duplicates(documents, normalise, keep_largest_id)
    return drop_ids_and_deduplicate(documents, found.filter(~F.col("kept")))
