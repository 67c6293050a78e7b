"""Directory operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path with the file system operations that tables need. No operation deletes or overwrites data."""

    spark: SparkSession
    path: str
    _above: Folder | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rstrip("/").removesuffix(self.name) or ".")

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        entries = (
            self._listed(self._file_system.listStatus(self._location))
            if self.exists()
            else []
        )
        return [entry.name for entry in entries]

    def find(self, pattern: str) -> list[Folder]:
        """Return the paths under this folder that match a glob pattern."""
        escaped_base = Folder(
            self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        )
        depth = pattern.count("/") + 1
        matches = self._listed(
            self._file_system.globStatus((escaped_base / pattern)._location)
        )
        return [self / "/".join(entry.path.split("/")[-depth:]) for entry in matches]

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(
                f"could not create {target.path}; is another job writing to the same table?"
            )

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._location, epoch_millis, -1)

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file in the folder."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, write_fn: Callable[[Folder], None]) -> None:
        """Atomically create the subfolder ``name``.

        ``write_fn`` writes to a hidden staging folder, which is then renamed. Output of a failed attempt stays hidden.
        """
        staging = self / f"_staging-{uuid.uuid4().hex}"
        write_fn(staging)
        staging.move_to(self / name)

    def _listed(self, statuses) -> list[Folder]:
        """Fetch a whole listing from the JVM in one call, since it may have thousands of entries."""
        if statuses is None:
            return []
        paths = _java_class(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(statuses)
        path_seq = _java_class(
            self.spark._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return [
            Folder(self.spark, path)
            for path in path_seq.mkString("\n").split("\n")
            if path
        ]

    @cached_property
    def _location(self):
        return _java_class(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._above:
            return self._above._file_system
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)
