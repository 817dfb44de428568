"""Hadoop FileSystem helpers for the folder operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def strip_credentials(path: str) -> str:
    """Remove the ``user:secret@`` credentials that some file systems allow in a path."""
    return re.sub(r"(?<=://)[^/@:]*:[^/@]*@", "", path)


class Folder:
    """A folder accessed with a Spark session's Hadoop client and credentials. It need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def address(self) -> str:
        """Return the fully qualified URI of the folder."""
        return self._files.makeQualified(self._location).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the folder is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"Another writer has created {name} in {self.path}")

    def move(self, name: str, destination: Folder) -> None:
        """Move a file or folder into ``destination``, which must not already contain that name."""
        destination_path = destination._child(name)
        self._files.mkdirs(destination_path.getParent())
        if self._files.exists(destination_path) or not self._files.rename(
            self._child(name), destination_path
        ):
            raise OSError(
                f"Cannot move {name} to {strip_credentials(destination.path)}"
            )

    def _child(self, name: str) -> Any:
        return self._path_class(self._location, name)


class ScratchFolder(Folder):
    """A temporary folder with a random name. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)
