"""File system operations for publishing output to any storage that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


class Folder:
    """A directory on one of the session's Hadoop file systems. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._java_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._java_path(self.path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the directory's absolute, percent-encoded URI."""
        return self._system.makeQualified(self._child("")).toUri().toASCIIString()

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` exists. Checks the directory itself by default."""
        return self._system.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in subdirectory ``name``, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._child(name)) if self.has(name) else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._child("")).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, file_name: str, text: str) -> bool:
        """Atomically publish directory ``name`` with a single file. Return False if another run has claimed it."""
        staging_name = _new_staging_name()
        self.write_text(f"{staging_name}/{file_name}", text)
        return self._claim(staging_name, name)

    def publish_revision(
        self, name: str, write_fn: Callable[[str], T]
    ) -> tuple[str, T]:
        """Run ``write_fn`` on a hidden staging directory, then publish it as the first unused revision.

        Revisions are ``name``, ``name_R1``, ``name_R2`` and so on, so nothing is overwritten, and an
        interrupted run exposes no partial output. Returns the published path and ``write_fn``'s result.
        """
        staging_name = _new_staging_name()
        result = write_fn(f"{self.path}/{staging_name}")
        revisions = (f"{name}_R{number}" if number else name for number in count())
        next_revision = next(
            revision for revision in revisions if not self.has(revision)
        )
        if not self._claim(staging_name, next_revision):
            raise FileExistsError(
                f"another run has just taken {self.path}/{next_revision}; run again"
            )
        return f"{self.path}/{next_revision}", result

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file written by the current job, failing if the destination exists."""
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only for intermediate tables written by the current job."""
        self._system.delete(self._child(""), True)

    def _claim(self, staging_name: str, name: str) -> bool:
        """Rename a staging directory to ``name``, returning False if the name is taken.

        If two runs race, the loser's staging directory ends up nested inside the winner's.
        """
        if self.has(name):
            return False
        if self._system.rename(self._child(staging_name), self._child(name)):
            return not self.has(f"{name}/{staging_name}")
        if self.has(name):
            return False
        raise OSError(f"could not publish {self.path}/{name}")

    def _child(self, name: str):
        return self._java_path(f"{self.path}/{name}")


def _new_staging_name() -> str:
    """Generate a unique staging name. The leading underscore hides it from Spark and Hadoop readers."""
    return f"_draft-{uuid.uuid4().hex}"
