"""Path utilities for Hadoop-compatible file systems, and work directory resolution."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from eventfeat.session import get_shared_dir


@dataclass(frozen=True)
class Location:
    """A path or URI, with file system operations that the DataFrame API does not provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob metacharacters escaped so it matches literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the path."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def file_stamp(self) -> str:
        """Return the file's full path, size and modification time as a string."""
        status = self._file_system.getFileStatus(self._hadoop_path)
        return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"

    def subfolders_with(self, file_name: str, matching: str = "*") -> list[str]:
        """Return the sorted names of the matching subdirectories that contain `file_name`."""
        glob_path = Location(self.spark, self.pattern) / matching / file_name
        statuses = self._file_system.globStatus(glob_path._hadoop_path) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content, indent=1).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{generate_unique_name()}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_file._hadoop_path, self._hadoop_path):
            raise OSError(f"could not create {self.path}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[Location]:
        """Create a uniquely named subdirectory and delete only that subdirectory on exit."""
        temp_dir = self / uuid.uuid4().hex
        if temp_dir.exists() or not self._file_system.mkdirs(temp_dir._hadoop_path):
            raise OSError(f"could not create {temp_dir.path}")
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def short_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:12]


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> Location:
    """Return `work_dir`, defaulting to a per-application path under the shared directory."""
    if work_dir is not None:
        return Location(spark, str(work_dir))
    return (
        Location(spark, get_shared_dir(spark))
        / "eventfeat"
        / spark.sparkContext.applicationId
    )


def resolve_job_dir(
    spark: SparkSession, work_dir: str | None, job_name: str
) -> Location:
    """Return the directory for an incremental job's tables and progress state.

    Runs with the same `work_dir` resume from the previous run. Without one, each starts over.
    """
    job_dir = resolve_work_dir(spark, work_dir) / job_name
    return job_dir if work_dir is not None else job_dir / generate_unique_name()
