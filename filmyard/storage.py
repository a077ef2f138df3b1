"""File utilities for any file system that Spark can access."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")
# The empty marker file written last to commit a directory, and the archive for replaced directories.
COMMIT_MARKER = "_COMMITTED"
SUPERSEDED_NAME = "_superseded"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_arrow_path(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Convert a ``Storage.qualified`` path to an Arrow file system and path for Python tasks."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(path, '/:@')}")


class Storage:
    """Lists, reads and publishes paths using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matches(self, directory: str, pattern: str) -> bool:
        """Return whether any path under ``directory`` matches the glob pattern."""
        fs, hadoop_path = self._locate(f"{escape_glob(directory)}/{pattern}")
        return bool(fs.globStatus(hadoop_path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if ``directory`` is missing."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically."""
        with self.publishing(path) as staging_path:
            fs, hadoop_path = self._locate(staging_path)
            stream = fs.create(hadoop_path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def publishing(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to ``path`` once the block succeeds.

        Readers never see partial output where renames are atomic, as on HDFS and POSIX
        file systems. The staging path is deleted on failure.
        """
        parent, separator, _ = path.rstrip("/").rpartition("/")
        staging_path = f"{parent}{separator}_draft-{uuid4().hex}"
        try:
            yield staging_path
            self.rename(staging_path, path)
        except BaseException:
            self.remove_own(staging_path)
            raise

    def is_committed(self, directory: str) -> bool:
        """Return whether the directory has a commit marker, as written by ``committing``."""
        return self.exists(f"{directory}/{COMMIT_MARKER}")

    def committed_names(self, parent: str) -> list[str]:
        """Return the sorted names of the committed directories in ``parent``."""
        return [
            name for name in self.names(parent) if self.is_committed(f"{parent}/{name}")
        ]

    def set_aside(self, directory: str) -> None:
        """Archive a directory under its sibling ``_superseded``, which is hidden from readers."""
        parent, separator, name = directory.rstrip("/").rpartition("/")
        self.rename(
            directory, f"{parent}{separator}{SUPERSEDED_NAME}/{name}/{uuid4().hex}"
        )

    @contextmanager
    def committing(self, directory: str) -> Iterator[str]:
        """Like ``publishing``, but write a commit marker after the rename.

        Where rename is implemented as a copy, a failure can leave a partial directory. It has no
        marker, so it is ignored and the next attempt archives it.
        """
        if self.exists(directory) and not self.is_committed(directory):
            self.set_aside(directory)
        with self.publishing(directory) as staging_path:
            yield staging_path
        self._touch(f"{directory}/{COMMIT_MARKER}")

    @contextmanager
    def replacing(self, directory: str) -> Iterator[str]:
        """Like ``publishing``, but replace the output of a previous run.

        The previous output stays readable until the new one is complete, and is then archived
        rather than deleted. An existing directory without a commit marker is left untouched and
        raises ``FileExistsError``.
        """
        if self.exists(directory) and not self.is_committed(directory):
            raise FileExistsError(f"{directory} is no earlier output of this library")
        with self.publishing(directory) as staging_path:
            yield staging_path
            self._touch(f"{staging_path}/{COMMIT_MARKER}")
            if self.exists(directory):
                self.set_aside(directory)

    def _touch(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, False).close()

    @contextmanager
    def temporary(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory path under ``parent``, and delete it on exit."""
        temp_dir = f"{parent}/temporary-{uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self.remove_own(temp_dir)

    def remove_own(self, temp_path: str) -> None:
        """Recursively delete a path. Use only for randomly named paths generated by this run."""
        fs, hadoop_path = self._locate(temp_path)
        fs.delete(hadoop_path, True)
