"""Directory layout of a data lake."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import SparkSession

from gradelake.ml.store import ModelStore
from gradelake.sources.archive import BronzeArchive
from gradelake.sources.journal import RunJournal
from gradelake.sources.paths import SharedPath
from gradelake.sources.silver import SilverZone
from gradelake.sources.staging import Staging, StagingTable
from gradelake.sources.warehouse import Warehouse


class Lake:
    """Access to all zones under one root. Stateless, so any process can open the same root.

    Runs are staged in the session's catalog, unless another ``staging`` table is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike | SharedPath,
        staging: Staging | None = None,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.archive = BronzeArchive(self.root / "bronze")
        self.silver = SilverZone(self.root / "silver")
        self.quarantine = self.root / "quarantine"
        self.staging = staging or StagingTable.serving(self.root)
        self.warehouse = Warehouse(self.root / "gold")
        self.models = ModelStore(self.root / "models")
        self.streams = self.root / "streams"
        self.journal = RunJournal(self.root / "runs")
