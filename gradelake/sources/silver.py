"""The silver zone: cleaned rows stored as Parquet, partitioned by run date and batch."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelake.schema import SCORED_SCHEMA
from gradelake.sources.paths import SharedPath


class SilverZone:
    """A Parquet table with the given ``row_schema``, partitioned by ``dt`` and ``batch_id``."""

    def __init__(self, root: SharedPath, row_schema: str = SCORED_SCHEMA):
        self.root = root
        self.schema = StructType.fromDDL(f"{row_schema}, dt date, batch_id string")

    def write(self, rows: DataFrame) -> None:
        """Write any number of runs, overwriting only the partitions present in ``rows``."""
        (
            rows.select(*self.schema.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", "batch_id")
            .parquet(str(self.root))
        )

    def read(self) -> DataFrame:
        """Read all runs."""
        return self._scan([self.root])

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the runs for the given days without listing other date partitions."""
        return self._scan([self.root / f"dt={day}" for day in sorted(set(days))])

    def read_run(self, day: date, batch_id: str) -> DataFrame:
        """Read the rows of a single run."""
        return self.read_days([day]).filter(F.col("batch_id") == batch_id)

    def _scan(self, folders: list[SharedPath]) -> DataFrame:
        reader = self.root.spark.read.schema(self.schema).option(
            "basePath", str(self.root)
        )
        existing_paths = [folder.pattern for folder in folders if folder.exists()]
        if not existing_paths:
            return self.root.spark.createDataFrame([], self.schema)
        return reader.parquet(*existing_paths)
