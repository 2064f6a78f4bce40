"""Driver-side file operations: listing directories, reading and writing JSON metadata, and moving completed output.

All operations use the Hadoop FileSystem API, so they work on any storage that Spark can read and write.
"""

import hashlib
import json
import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")


class Store:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _full_names(self, statuses) -> list[str]:
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = paths is not None and getattr(
            self._jvm, "scala.Predef"
        ).genericWrapArray(paths).mkString("\0")
        return joined.split("\0") if joined else []

    def full_name(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        return self._files.getFileStatus(self._path(path)).getLen()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match ``pattern``, including hidden ones."""
        return sorted(self._full_names(self._files.globStatus(self._path(pattern))))

    def fingerprint(self, dir_pattern: str) -> str:
        """Hash the non-hidden file names in the matching directories. Names suffice as Spark never reuses them."""
        names = sorted(map(posixpath.basename, self.glob(f"{dir_pattern}/[^_.]*")))
        return hashlib.sha256("/".join(names).encode()).hexdigest()

    def visible(self, directory: str, at_most: int | None = None) -> list[str]:
        """Return the sorted entry names visible to Spark's readers, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        if at_most is None:
            names = map(
                posixpath.basename,
                self._full_names(self._files.listStatus(self._path(directory))),
            )
            return sorted(
                name for name in names if not name.startswith(HIDDEN_PREFIXES)
            )
        names, entries = [], self._files.listStatusIterator(self._path(directory))
        while len(names) < at_most and entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(
                HIDDEN_PREFIXES
            ):
                names.append(name)
        return sorted(names)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to ``target``, which must not already exist."""
        self._files.mkdirs(self._path(posixpath.dirname(target)))
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, path: str) -> dict:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/.{uuid4().hex}.tmp"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def latest_note(self, directory: str) -> tuple[int, dict]:
        """Return the version and content of the directory's latest metadata file, or ``(0, {})`` if there is none."""
        names = [name for name in self.visible(directory) if name.endswith(".json")]
        return (
            (
                int(names[-1].removesuffix(".json")),
                self.read_json(f"{directory}/{names[-1]}"),
            )
            if names
            else (0, {})
        )

    def add_note(self, directory: str, version: int, metadata: dict) -> None:
        """Write a new metadata version. Versions are never overwritten, so readers always see a complete file."""
        self.write_bytes(
            f"{directory}/{version:08d}.json", json.dumps(metadata).encode()
        )
