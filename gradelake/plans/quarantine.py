"""Load valid records and quarantine invalid ones instead of failing the batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.cleaning import (
    drop_null_scores,
    loadable_rows,
    unloadable_rows,
)
from gradelake.operators.lineage import Lineage
from gradelake.plans.star_load import LoadResult, load_star_schema
from gradelake.sources.paths import SharedPath
from gradelake.sources.stored_rows import StoredRows, stored
from gradelake.sources.warehouse import Warehouse


def load_with_quarantine(
    warehouse: Warehouse,
    records: DataFrame | StoredRows,
    quarantine_path: SharedPath,
    lineage: Lineage | None = None,
) -> LoadResult:
    """Overwrite the fact table with the valid records, dropping those with null exam scores.

    Invalid records are written unchanged to ``quarantine_path`` with a rejection reason,
    partitioned by ``load_id`` (the load's batch ID). Records not scored by the model get a null
    prediction. Student IDs are based on row position in the batch, so excluded records leave gaps.
    """
    lineage = lineage or Lineage()
    with stored(records) as batch:
        (
            unloadable_rows(drop_null_scores(batch.rows))
            .withColumn("load_id", F.lit(lineage.batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(str(quarantine_path))
        )
        return load_star_schema(
            warehouse, batch.transform(_get_loadable_records), lineage
        )


def _get_loadable_records(records: DataFrame) -> DataFrame:
    if "predicted_risk" not in records.columns:
        records = records.withColumn("predicted_risk", F.lit(None).cast("int"))
    return loadable_rows(drop_null_scores(records))
