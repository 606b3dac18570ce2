"""Lookup, insertion and deduplication of dimension members.

Two natural keys identify the same member when they are equal after normalization (trimming and
lowercasing). The joins use no broadcast hints: Spark broadcasts a dimension automatically while
its files are small, and otherwise adaptive query execution (AQE) splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.measures import sum_or_zero
from gradelake.functions.text import folded, normalise_columns, trim_columns
from gradelake.schema import Table
from gradelake.sources.literals import literal_frame
from gradelake.sources.paths import SharedPath
from gradelake.sources.scratch import materialize
from gradelake.sources.stored_rows import StoredRows

Dimensions = Mapping[Table, DataFrame]

# Up to this many new members get their surrogate keys on the driver, without being materialized.
FEW_MEMBERS = 10_000


def member_join_key(dimension: Table) -> Column:
    """Return the normalized natural key as a struct column named ``_member``."""
    return F.struct(*normalise_columns(dimension.natural_key)).alias("_member")


def member_ids(members: DataFrame, dimension: Table) -> DataFrame:
    """Map each ``_member`` to its id, using the lowest if a legacy dimension has duplicates."""
    natural_key = dimension.natural_key
    primary_key = dimension.primary_key
    # Build the struct after aggregating so that a shuffle join gets its own exchange on this side.
    # Without that exchange, AQE would not split skewed partitions.
    return (
        members.groupBy(*normalise_columns(natural_key))
        .agg(F.min(primary_key).alias(primary_key))
        .select(F.struct(*natural_key).alias("_member"), primary_key)
    )


def with_member_ids(
    rows: DataFrame,
    dimensions: Dimensions,
    how: str = "inner",
    unique: Collection[Table] = (),
) -> DataFrame:
    """Add each dimension's surrogate key by joining on the normalized natural key.

    Unmatched rows are dropped, or get a null key if ``how`` is "left". Dimensions listed in
    ``unique`` are assumed to have no duplicates and skip deduplication.
    """
    for dimension, members in dimensions.items():
        if dimension in unique:
            ids = members.select(member_join_key(dimension), dimension.primary_key)
        else:
            ids = member_ids(members, dimension)
        rows = (
            rows.select("*", member_join_key(dimension))
            .join(ids, "_member", how)
            .drop("_member")
        )
    return rows


def with_member_attributes(
    facts: DataFrame, dimensions: Dimensions, how: str = "inner"
) -> DataFrame:
    """Add each dimension's attributes. Unmatched facts are dropped unless ``how`` is "left"."""
    for dimension, members in dimensions.items():
        facts = facts.join(members, dimension.primary_key, how)
    return facts


def normalize_dimensions(dimensions: Dimensions) -> dict[Table, DataFrame]:
    """Normalize each dimension's natural key columns for comparison and display in reports."""
    return {
        dimension: members.select(
            dimension.primary_key, *normalise_columns(dimension.natural_key)
        )
        for dimension, members in dimensions.items()
    }


def distinct_members(
    spellings: DataFrame, dimension: Table, order_by: str | None = None
) -> DataFrame:
    """Deduplicate raw natural keys, keeping the trimmed spelling that sorts first per member.

    If ``order_by`` is given, the row with the lowest value in that column supplies the spelling,
    and the column is included in the result.
    """
    order_cols = [order_by] if order_by else []
    spelling = F.struct(*order_cols, *trim_columns(dimension.natural_key))
    deduped = spellings.groupBy(member_join_key(dimension)).agg(
        F.min(spelling).alias("spelling")
    )
    return deduped.select("spelling.*")


def missing_members(
    spellings: DataFrame,
    members: DataFrame,
    dimension: Table,
    order_by: str | None = None,
) -> DataFrame:
    """Return the ``distinct_members`` of ``spellings`` that are not yet in the dimension."""
    order_cols = [order_by] if order_by else []
    spelling = F.struct(*order_cols, *trim_columns(dimension.natural_key)).alias(
        "spelling"
    )
    # Existing members get a null spelling, so one aggregation both deduplicates and anti-joins.
    return (
        spellings.select(member_join_key(dimension), spelling)
        .unionByName(
            members.select(member_join_key(dimension)), allowMissingColumns=True
        )
        .groupBy("_member")
        .agg(
            F.min("spelling").alias("smallest"),
            F.bool_or(F.isnull("spelling")).alias("present"),
        )
        .filter(~F.col("present"))
        .select("smallest.*")
    )


def assign_surrogate_keys(
    new_members: DataFrame,
    dimension: Table,
    highest_id: int,
    folder: SharedPath | None = None,
) -> DataFrame:
    """Assign consecutive ids from ``highest_id + 1``, ordered by normalized natural key.

    The assignment is deterministic. Inputs with more than ``FEW_MEMBERS`` rows are first sorted
    and materialized in ``folder``.
    """
    natural_key = dimension.natural_key
    ordered = new_members.select(*natural_key).orderBy(*normalise_columns(natural_key))
    head_rows = ordered.take(FEW_MEMBERS + 1)
    if len(head_rows) > FEW_MEMBERS:
        materialized = StoredRows(materialize(ordered, folder))
        return materialized.numbered(dimension.primary_key, highest_id + 1)
    keyed_rows = [
        (key, *member) for key, member in enumerate(head_rows, start=highest_id + 1)
    ]
    return literal_frame(new_members.sparkSession, keyed_rows, dimension.schema)


def find_member(members: DataFrame, **attributes: str) -> DataFrame:
    """Filter members by attribute values, ignoring case and surrounding spaces."""
    for name, value in attributes.items():
        members = members.filter(folded(name) == F.lower(F.trim(F.lit(value))))
    return members


def look_up_raw_keys(
    rows: DataFrame, members: DataFrame, dimension: Table
) -> DataFrame:
    """Return the member id (null if unmatched) and row count for each raw natural key."""
    natural_key = dimension.natural_key
    key_counts = rows.groupBy(*natural_key).agg(F.count("*").alias("row_count"))
    return with_member_ids(key_counts, {dimension: members}, "left").select(
        *natural_key, dimension.primary_key, "row_count"
    )


def with_fact_counts(
    members: DataFrame, facts: DataFrame, dimension: Table, name: str
) -> DataFrame:
    """Add the number of facts that reference each member, as column ``name``."""
    counts = facts.groupBy(dimension.primary_key).agg(F.count("*").alias(name))
    return members.join(counts, dimension.primary_key, "left").fillna(0, [name])


def unused_members(members: DataFrame, facts: DataFrame, dimension: Table) -> DataFrame:
    """Return unreferenced members, which accumulate as loads replace facts but only add members."""
    return (
        with_fact_counts(members, facts, dimension, "facts")
        .filter(F.col("facts") == 0)
        .select(
            F.lit(dimension.name).alias("table_name"),
            F.col(dimension.primary_key).alias("member_id"),
            F.concat_ws(" | ", *dimension.natural_key).alias("member_texts"),
        )
    )


def duplicate_members(
    members: DataFrame, facts: DataFrame, dimension: Table
) -> DataFrame:
    """Per natural key with several members: their number, and what a merge would repoint."""
    natural_key = dimension.natural_key
    primary_key = dimension.primary_key
    return (
        with_fact_counts(members, facts, dimension, "facts")
        .groupBy(member_join_key(dimension))
        .agg(
            F.count("*").alias("members"),
            F.count_distinct(*natural_key).alias("spellings"),
            F.min(primary_key).alias("lowest_id"),
            F.sum("facts").alias("fact_rows"),
            (F.sum("facts") - F.min_by("facts", primary_key)).alias("facts_to_repoint"),
        )
        .filter(F.col("members") > 1)
        .select(
            "_member.*",
            "members",
            "spellings",
            "lowest_id",
            "fact_rows",
            "facts_to_repoint",
        )
    )


def duplicate_summary(
    members: DataFrame, facts: DataFrame, dimension: Table
) -> DataFrame:
    """Return one row counting members, duplicate keys, affected facts and all linked facts."""
    is_duplicate = F.col("members") > 1
    return (
        with_fact_counts(members, facts, dimension, "facts")
        .groupBy(member_join_key(dimension))
        .agg(F.count("*").alias("members"), F.sum("facts").alias("facts"))
        .agg(
            sum_or_zero("members").alias("members"),
            F.count_if(is_duplicate).alias("duplicate_keys"),
            sum_or_zero(F.when(is_duplicate, F.col("facts"))).alias(
                "facts_on_duplicates"
            ),
            sum_or_zero("facts").alias("linked_facts"),
        )
    )


def with_survivor_id(members: DataFrame, dimension: Table) -> DataFrame:
    """Add ``survivor_id``, the lowest id among members with the same normalized natural key."""
    min_ids = member_ids(members, dimension).withColumnRenamed(
        dimension.primary_key, "survivor_id"
    )
    return (
        members.select("*", member_join_key(dimension))
        .join(min_ids, "_member")
        .drop("_member")
    )


def deduplicate_members(members: DataFrame, dimension: Table) -> DataFrame:
    """Deduplicate the dimension, keeping the member with the lowest id for each natural key."""
    is_survivor = F.col("survivor_id") == F.col(dimension.primary_key)
    return with_survivor_id(members, dimension).filter(is_survivor).drop("survivor_id")


def build_survivor_mapping(members: DataFrame, dimension: Table) -> DataFrame:
    """Map the id of each member removed by deduplication to its ``survivor_id``."""
    primary_key = dimension.primary_key
    mapping = with_survivor_id(members, dimension).select(primary_key, "survivor_id")
    return mapping.filter(F.col("survivor_id") != F.col(primary_key))


def remap_foreign_keys(
    facts: DataFrame, mapping: DataFrame, dimension: Table
) -> DataFrame:
    """Remap keys using a ``build_survivor_mapping`` result. Null or unmapped keys are unchanged."""
    key = dimension.primary_key
    remapped = facts.join(mapping, key, "left").withColumn(
        key, F.coalesce("survivor_id", key)
    )
    return remapped.select(*facts.columns)


def merge_summary(
    members: DataFrame,
    facts_before: DataFrame,
    facts_after: DataFrame,
    dimension: Table,
) -> DataFrame:
    """Count each surviving member's removed duplicates and its facts before and after the merge."""
    primary_key = dimension.primary_key
    removed_counts = (
        build_survivor_mapping(members, dimension)
        .groupBy(F.col("survivor_id").alias(primary_key))
        .agg(F.count("*").alias("members_removed"))
    )
    summary = deduplicate_members(members, dimension).join(
        removed_counts, primary_key, "left"
    )
    summary = with_fact_counts(summary, facts_before, dimension, "facts_before")
    summary = with_fact_counts(summary, facts_after, dimension, "facts_after")
    return summary.fillna(0, ["members_removed"])
