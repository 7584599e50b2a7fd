"""File operations that DataFrame readers and writers do not provide, for any Hadoop file system."""

import json
import posixpath
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._system = self._path(location).getFileSystem(self._configuration)

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._system.isFile(self._path(path))

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """List the sorted relative paths in ``folder`` that match a glob; empty if the directory is missing."""
        statuses = self._system.globStatus(self._path(folder, pattern))
        if not statuses:
            return []
        # Fetch all paths as one "{first,second}" string, since thousands of Py4J calls would take seconds.
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(
            self._hadoop.FileUtil.stat2Paths(statuses)
        )
        return sorted(
            name[:-1] for name in joined_paths.split(f"{self.qualified(folder)}/")[1:]
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory, which may be on any file system."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._configuration)
            .getContentSummary(hadoop_path)
            .getLength()
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str | None:
        """Read a small UTF-8 file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        return json.loads(self.read_text(path) or "null")

    def write_json(self, path: str, value: Any) -> None:
        """Create a small JSON file, failing if it already exists."""
        content = json.dumps(value).encode()
        if local_path := self._local(path):
            local_path.parent.mkdir(parents=True, exist_ok=True)
        stream = (
            local_path.open("xb")
            if local_path
            else self._system.create(self._path(path), False)
        )
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace_json(self, path: str, value: Any) -> None:
        """Atomically overwrite a small JSON file, so readers never see a partial write."""
        staging_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        self.write_json(staging_path, value)
        self.publish_over(staging_path, path)

    def publish(self, staging_path: str, target: str) -> bool:
        """Atomically rename the caller's complete, non-empty staging directory; return False if ``target`` exists.

        Only one concurrent writer succeeds, since a rename cannot overwrite a non-empty directory. Hadoop nests the
        other writer's directory inside it instead, so staging names must be unique and start with an underscore.
        """
        if self.exists(target):
            return False
        is_renamed = self._system.rename(self._path(staging_path), self._path(target))
        if self.exists(
            nested_path := posixpath.join(target, posixpath.basename(staging_path))
        ):
            self.discard_own(nested_path)
            return False
        if not is_renamed and not self.exists(target):
            raise OSError(f"could not rename {staging_path} to {target}")
        return is_renamed

    def publish_over(self, staging_path: str, target: str) -> None:
        """Rename a fully written staging file to ``target``, overwriting any existing file."""
        if local_path := self._local(staging_path):
            # Hadoop would delete a local target first, so a concurrent reader could find it missing.
            local_path.replace(self._local(target))
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._configuration
        )
        context.rename(self._path(staging_path), self._path(target), options)

    def move(self, source: str, target: str) -> None:
        """Move a directory to ``target``; a no-op if ``source`` no longer exists."""
        if self.exists(source):
            self.make_folder(posixpath.dirname(target))
            if not self._system.rename(
                self._path(source), self._path(target)
            ) and self.exists(source):
                raise OSError(f"could not move {source} to {target}")

    def discard_own(self, path: str) -> None:
        """Recursively delete a file or directory that the caller itself wrote during this run."""
        self._system.delete(self._path(path), True)

    def _local(self, path: str) -> Path | None:
        uri = self.qualified(path)
        return Path(uri.removeprefix("file:")) if uri.startswith("file:") else None
