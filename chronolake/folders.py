"""Directory and metadata file operations on any file system supported by Spark."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path accessed through the Hadoop FileSystem API. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._file_system.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_json(self, name: str) -> Any:
        """Read a small JSON file."""
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> bool:
        """Serialize a value as JSON and write it with ``create``."""
        return self.create(name, json.dumps(content, indent=2).encode())

    def create(self, name: str, content: bytes) -> bool:
        """Atomically create a file if it does not exist. Among concurrent callers, exactly one gets ``True``."""
        with self.temporary(".draft") as temp_file:
            stream = self._file_system.create(temp_file._location, False)
            try:
                stream.write(content)
            finally:
                stream.close()
            return temp_file._take_name_of(self / name, os.link)

    def move_to(self, target: Folder) -> bool:
        """Rename this directory, unless the target exists."""
        self._file_system.mkdirs(target._location.getParent())
        return self._take_name_of(target, os.rename)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a unique temporary path in this directory and delete it recursively on exit."""
        temp_path = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            self._file_system.delete(temp_path._location, True)

    def _take_name_of(
        self, target: Folder, posix_call: Callable[[str, str], None]
    ) -> bool:
        """Rename or link without overwriting. Prefer POSIX on mounted file systems, where Hadoop rename overwrites."""
        if self._file_system.getUri().getScheme() == "file":
            with suppress(OSError):
                posix_call(
                    self._location.toUri().getPath(), target._location.toUri().getPath()
                )
                return True
        renamed = not target.exists() and self._file_system.rename(
            self._location, target._location
        )
        if not renamed and not target.exists():
            raise OSError(f"cannot rename {self.path} to {target.path}")
        return renamed

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )
