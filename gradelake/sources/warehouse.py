"""The gold layer: four Parquet tables with atomic multi-table commits.

Table data is stored in immutable directories. A versioned manifest lists the directories of each
table, and a commit becomes visible when its manifest is renamed into place::

    <root>/versions/0000000007/manifest.json
    <root>/data/<transaction id>/fact_scores-2/part-*.parquet

Readers use the latest manifest, so they never block on a writer or see a partial load.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, ClassVar, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.errors import WriteConflictError
from gradelake.schema import DIMENSIONS, GOLD_TABLES, Table
from gradelake.sources.literals import literal_frame
from gradelake.sources.paths import SharedPath
from gradelake.sources.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

DATA_FOLDER = "data"
MAX_ATTEMPTS = 10

Result = TypeVar("Result")


@dataclass(frozen=True)
class TableFiles:
    """A table's data directories and its maximum primary key, if known.

    ``unique`` declares that a dimension has no duplicate natural keys.
    """

    folders: list[str] = field(default_factory=list)
    highest_id: int | None = 0
    unique: bool = False

    @classmethod
    def adopted(cls, location: SharedPath) -> TableFiles:
        """Reference external Parquet files, which are read in place and never modified."""
        if not location.exists():
            raise FileNotFoundError(f"No table to adopt at {location}")
        return cls([str(location)], highest_id=None)


@dataclass(frozen=True)
class Manifest:
    """Metadata for a warehouse version. ``progress`` maps each stream to its last micro-batch."""

    version: int
    description: str
    tables: dict[str, TableFiles]
    progress: dict[str, int]

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        payload = json.loads(text)
        tables = {
            name: TableFiles(**files) for name, files in payload.pop("tables").items()
        }
        return cls(tables=tables, **payload)


class Snapshot:
    """A view of all tables as of one version, isolated from later commits."""

    def __init__(self, root: SharedPath, manifest: Manifest):
        self.root = root
        self.manifest = manifest

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        paths = self._paths(table)
        if not paths:
            return literal_frame(self.root.spark, [], table.schema)
        return self.root.spark.read.schema(table.schema).parquet(*paths)

    def dimensions(self) -> dict[Table, DataFrame]:
        """Read both dimension tables."""
        return {dimension: self.read(dimension) for dimension in DIMENSIONS}

    def stored_columns(self, table: Table) -> list[str]:
        """Return the declared columns found in every directory; external data may predate some."""
        column_lists = [
            self.root.spark.read.parquet(path).columns for path in self._paths(table)
        ]
        return [
            name
            for name in table.columns
            if all(name in columns for columns in column_lists)
        ]

    def highest_id(self, table: Table) -> int:
        """Return the primary key high-water mark, above which new keys can be assigned."""
        recorded_max_id = self._files(table).highest_id
        if recorded_max_id is not None:
            return recorded_max_id
        return max(self.read(table).agg(F.max(table.primary_key)).first()[0] or 0, 0)

    def has_files(self, table: Table) -> bool:
        """Return whether the table has any data files."""
        return bool(self._files(table).folders)

    def is_declared_unique(self, dimension: Table) -> bool:
        """Return whether the dimension's natural key is declared unique.

        This holds if it was created empty or has been migrated. Loads preserve uniqueness.
        """
        return self._files(dimension).unique

    def _files(self, table: Table) -> TableFiles:
        return self.manifest.tables[table.name]

    def _locate(self, folder: str) -> SharedPath:
        is_managed = folder.startswith(f"{DATA_FOLDER}/")
        return self.root / folder if is_managed else SharedPath(self.root.spark, folder)

    def _paths(self, table: Table) -> list[str]:
        return [self._locate(folder).pattern for folder in self._files(table).folders]


class Transaction(Snapshot):
    """A snapshot plus pending changes, which other readers cannot see until commit."""

    def __init__(self, base: Snapshot, folder: SharedPath):
        super().__init__(base.root, base.manifest)
        self.folder = folder
        self.destination = f"{DATA_FOLDER}/{uuid.uuid4().hex}"
        self.changes: dict[str, TableFiles] = {}
        self.progress: dict[str, int] = {}
        self._consulted: set[str] = set()

    def append(
        self, table: Table, df: DataFrame, **extra_metrics: Column
    ) -> dict[str, Any]:
        """Append ``df``, whose primary keys must be greater than all existing keys.

        Returns the ``rows`` and ``highest_id`` metrics plus ``extra_metrics``, observed on write.
        """
        return self._write(table, df, self._files(table), extra_metrics)

    def replace(
        self, table: Table, df: DataFrame, **extra_metrics: Column
    ) -> dict[str, Any]:
        """Overwrite the table with ``df`` and return the same metrics as ``append``."""
        self.changes[table.name] = TableFiles()
        return self._write(table, df, TableFiles(), extra_metrics)

    def declare_unique(self, dimension: Table) -> None:
        """Record that the dimension's natural key has been verified as unique."""
        self.changes[dimension.name] = replace(self._files(dimension), unique=True)

    def is_outdated_by(self, latest: Manifest) -> bool:
        """Return whether any table this transaction read or wrote has changed since it began."""
        accessed_tables = self._consulted | set(self.changes)
        return any(
            latest.tables[name] != self.manifest.tables[name]
            for name in accessed_tables
        )

    def _files(self, table: Table) -> TableFiles:
        self._consulted.add(table.name)
        return self.changes.get(table.name) or super()._files(table)

    def _locate(self, folder: str) -> SharedPath:
        parent, _, name = folder.rpartition("/")
        return (
            self.folder / name
            if parent == self.destination
            else super()._locate(folder)
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        base_files: TableFiles,
        extra_metrics: Mapping[str, Column],
    ) -> dict[str, Any]:
        folder = f"{self.destination}/{table.name}-{uuid.uuid4().hex[:8]}"
        typed_df = df.selectExpr(
            *(
                f"CAST({col.name} AS {col.data_type}) AS {col.name}"
                for col in table.fields
            )
        )
        aggregates = {
            "rows": F.count("*"),
            "highest_id": F.max(table.primary_key),
            **extra_metrics,
        }
        _, metrics = materialize_with_metrics(
            typed_df, aggregates, self._locate(folder)
        )
        if metrics["rows"]:
            folders = [*base_files.folders, folder]
            self.changes[table.name] = TableFiles(
                folders, metrics["highest_id"], base_files.unique
            )
        return metrics


class Warehouse:
    """The versioned gold tables under one root directory."""

    _shared_listeners: ClassVar[set[Callable[[Snapshot], None]]] = set()

    def __init__(self, root: SharedPath):
        self.root = root
        self._versions = root / "versions"
        self._newest_seen = 0
        self._listeners: list[Callable[[Snapshot], None]] = []

    @classmethod
    def create(
        cls, root: SharedPath, external_paths: Mapping[Table, str] | None = None
    ) -> Warehouse:
        """Create the four tables, empty unless ``external_paths`` maps them to existing Parquet.

        Raises ``FileExistsError`` if a warehouse already exists at ``root``.
        """
        tables = {
            table.name: TableFiles(unique=table in DIMENSIONS) for table in GOLD_TABLES
        }
        for table, path in (external_paths or {}).items():
            tables[table.name] = TableFiles.adopted(SharedPath(root.spark, path))
        warehouse = cls(root)
        if not warehouse._claim(Manifest(0, "create", tables, {})):
            raise FileExistsError(f"There is a warehouse at {root} already")
        return warehouse

    def versions(self) -> list[int]:
        """Return all committed version numbers, oldest first."""
        return [int(name) for name in self._versions.names()]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest."""
        if version is None:
            version = self._newest_version()
        manifest_path = self._manifest_file(version)
        if not manifest_path.exists():
            raise FileNotFoundError(
                f"No version {version} of a warehouse at {self.root}"
            )
        return Snapshot(self.root, Manifest.from_json(manifest_path.read_text()))

    def on_publish(self, listener: Callable[[Snapshot], None]) -> None:
        """Register a listener called with each version committed through this instance."""
        self._listeners.append(listener)

    @classmethod
    def on_any_publish(cls, listener: Callable[[Snapshot], None]) -> None:
        """Register a listener called once per version this process commits to any warehouse."""
        cls._shared_listeners.add(listener)

    def change(
        self, description: str, operation: Callable[[Transaction], Result]
    ) -> Result:
        """Run ``operation`` in a transaction, commit its writes atomically and return its result.

        If ``operation`` raises, its files are discarded. If a concurrent writer changes a table
        that it read or wrote, it is retried against the new version (optimistic concurrency).
        """
        for _ in range(MAX_ATTEMPTS):
            base = self.snapshot()
            with self.root.temporary_folder() as temp_dir:
                txn = Transaction(base, temp_dir)
                result = operation(txn)
                if not (txn.changes or txn.progress) or self._publish(txn, description):
                    return result
            logger.info("Another writer came first; repeating '%s'", description)
        raise WriteConflictError(
            f"'{description}' lost to other writers {MAX_ATTEMPTS} times"
        )

    def _publish(self, txn: Transaction, description: str) -> bool:
        destination = self.root / txn.destination
        txn.folder.move_if_absent(destination)
        while not txn.is_outdated_by(latest := self.snapshot().manifest):
            manifest = replace(
                latest,
                version=latest.version + 1,
                description=description,
                tables={**latest.tables, **txn.changes},
                progress={**latest.progress, **txn.progress},
            )
            if self._claim(manifest):
                for listener in (*self._listeners, *self._shared_listeners):
                    listener(Snapshot(self.root, manifest))
                return True
        destination.move_if_absent(txn.folder)
        return False

    def _newest_version(self) -> int:
        """Return the latest version. Versions are consecutive, so list once, then probe forward."""
        version = self._newest_seen or max(self.versions(), default=0)
        while self._manifest_file(version + 1).exists():
            version += 1
        self._newest_seen = version
        return version

    def _manifest_file(self, version: int) -> SharedPath:
        return self._versions / f"{version:010d}/manifest.json"

    def _claim(self, manifest: Manifest) -> bool:
        text = json.dumps(asdict(manifest), indent=2)
        return self._manifest_file(manifest.version).publish_text(text)
