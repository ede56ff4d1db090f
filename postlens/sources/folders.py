"""Directory utilities for the cluster's shared file system."""

from __future__ import annotations

import atexit
import json
import posixpath
import tempfile
import uuid
from typing import Any

from pyspark.sql import SparkSession

from postlens.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RETIRED_FOLDER = "_retired"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives their loss.

    It must be configured unless the session runs on a single machine, where it defaults to a
    temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="postlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return posixpath.join(
        get_shared_folder(spark), "postlens", f"{prefix}-{uuid.uuid4().hex}"
    )


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers do not provide.

    An instance only deletes entries that it has written and published itself.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._as_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def child(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers other than Spark."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._as_path(self.child(name)))

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def visible_names(self) -> list[str]:
        """Return child names, excluding the hidden entries that Spark's readers ignore."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def file_bytes(self) -> int:
        """Return the size in bytes if the path is a file, otherwise 0."""
        return self._files.getFileStatus(self._root).getLen() if self.is_file() else 0

    def draft(self) -> str:
        """Return a unique staging path in this directory, hidden from Spark until published."""
        return self.child(f"_drafts/{uuid.uuid4().hex}")

    def publish(self, staging_path: str, name: str, is_own: bool = True) -> None:
        """Atomically rename fully staged output to ``name``, which must not already exist.

        ``is_own`` must be false for output staged by a previous run.
        """
        target = self.child(name)
        if self.has(name) or not self._files.rename(
            self._as_path(staging_path), self._as_path(target)
        ):
            raise OSError(f"could not publish {target}; is another job writing there?")
        if is_own:
            self._own.add(name)

    def owns(self, name: str) -> bool:
        return name in self._own

    def retire(self, name: str) -> None:
        """Delete an entry if this instance owns it, otherwise move it to ``_retired``."""
        if self.owns(name):
            self._files.delete(self._as_path(self.child(name)), True)
            self._own.remove(name)
        elif self.has(name):
            self._files.mkdirs(self._as_path(self.child(_RETIRED_FOLDER)))
            self.publish(
                self.child(name), f"{_RETIRED_FOLDER}/{uuid.uuid4().hex}", is_own=False
            )

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically."""
        staging_path = self.draft()
        stream = self._files.create(self._as_path(staging_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.publish(staging_path, name)

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a small JSON document atomically."""
        self.write_bytes(name, json.dumps(record).encode())

    def read_record(self, name: str) -> dict[str, Any]:
        stream = self._files.open(self._as_path(self.child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
