"""Path utilities for the cluster's shared file system, using the Hadoop FileSystem API."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A fully qualified file or directory path, for small metadata operations around Spark I/O."""

    def __init__(self, spark: SparkSession, path: str | PathLike | SharedPath):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text: str = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __repr__(self) -> str:
        return f"SharedPath({self._text!r})"

    def __truediv__(self, child: str) -> SharedPath:
        return self._with_text(f"{self._text.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return self._with_text(self._path.getParent().toString())

    @property
    def uri(self) -> str:
        """The path as Spark reports it in ``_metadata.file_path``."""
        return self._path.toUri().toString()

    @property
    def pattern(self) -> str:
        """The path with wildcards escaped, since Spark's readers treat every path as a glob."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names in this directory, excluding hidden entries that Spark skips."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> list[SharedPath]:
        """List this directory's non-hidden entries, or just this path if it is a file."""
        if self._fs.getFileStatus(self._path).isFile():
            return [self]
        return [self / name for name in self.names()]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def move_if_absent(self, target: SharedPath) -> bool:
        """Rename this path to ``target`` unless the target already exists.

        If concurrent writers race for the same target, exactly one gets ``True``, provided the
        file system supports atomic directory renames.
        """
        if target.exists():
            return False
        target.parent.make_folder()
        renamed = self._fs.rename(self._path, target._path)
        if not renamed and not target.exists():
            raise OSError(f"Could not rename {self} to {target}")
        # If the target was created concurrently, Hadoop moves the source *into* it. Roll that back.
        nested_path = target / self.name
        if nested_path.exists():
            self._fs.rename(nested_path._path, self._path)
            return False
        return renamed

    @contextmanager
    def temporary_folder(self) -> Iterator[SharedPath]:
        """Yield a new subdirectory hidden from readers; delete it on exit unless it was moved."""
        folder = OwnedFolder(self, "_temporary")
        folder.path.make_folder()
        try:
            yield folder.path
        finally:
            folder.remove()

    def publish_text(self, text: str) -> bool:
        """Atomically create this file and its parent directory, unless the directory exists."""
        folder = self.parent
        with folder.parent.temporary_folder() as temp_dir:
            (temp_dir / self.name).write_text(text)
            return temp_dir.move_if_absent(folder)

    @property
    def _path(self) -> JavaObject:
        return self._path_class(self._text)

    def _with_text(self, text: str) -> SharedPath:
        new_path = copy.copy(self)
        new_path._text = text
        return new_path


class OwnedFolder:
    """A directory with a new, unique name. This is the only kind of path the library deletes."""

    def __init__(self, parent: SharedPath, label: str):
        self.path = parent / f"{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        self.path._fs.delete(self.path._path, True)
