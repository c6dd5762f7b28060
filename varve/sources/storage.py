"""Directory listing and small-file I/O on any Spark-accessible storage, via the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from varve.errors import DestinationError


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def build_glob(root: str, suffixes: Iterable[str]) -> str:
    """Build a single glob that matches `root` followed by any of `suffixes`."""
    return (
        escape_glob(root)
        + "{"
        + ",".join(escape_glob(suffix).replace(",", r"\,") for suffix in suffixes)
        + "}"
    )


@dataclass(frozen=True)
class Entry:
    """A file or directory."""

    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers ignore this entry, as they do marker files and uncommitted output."""
        return self.name.startswith(".") or (
            self.name.startswith("_") and "=" not in self.name
        )

    @property
    def is_partition(self) -> bool:
        return self.is_folder and "=" in self.name


class Storage:
    """File system operations using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def size(self, path: str) -> int:
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def modified_at(self, path: str) -> datetime:
        """Return the file's modification time as a naive UTC datetime."""
        fs, hadoop_path = self._resolve(path)
        return datetime(1970, 1, 1) + timedelta(
            milliseconds=fs.getFileStatus(hadoop_path).getModificationTime()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node and in the catalog."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[Entry]:
        """List the non-hidden entries that match `pattern`, sorted by path."""
        return list(self._matches(pattern))

    def children(self, path: str) -> list[Entry]:
        """List a directory's non-hidden entries. Return an empty list if it does not exist."""
        return self.glob(f"{escape_glob(path)}/*")

    def loose_parquet(self, path: str) -> Entry | None:
        """Return any Parquet file directly under `path`, or None."""
        return next(
            (
                entry
                for entry in self._matches(f"{escape_glob(path)}/*.parquet")
                if not entry.is_folder
            ),
            None,
        )

    def first_parquet(self, path: str) -> Entry | None:
        """Search `path` recursively for a Parquet file, stopping at the first match."""
        subdirs = (
            entry.path
            for entry in self._matches(f"{escape_glob(path)}/*")
            if entry.is_folder
        )
        return self.loose_parquet(path) or next(
            filter(None, map(self.first_parquet, subdirs)), None
        )

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        parent, name = path.rsplit("/", 1)
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path(f"{parent}/.{name}.{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise DestinationError(f"{path} already exists; another writer was faster.")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        fs, target_path = self._resolve(target)
        parent = target_path.getParent()
        can_rename = not fs.exists(target_path) and (
            fs.exists(parent) or fs.mkdirs(parent)
        )
        if not (can_rename and fs.rename(self._path(source), target_path)):
            raise DestinationError(f"{source} cannot be renamed to {target}.")

    def remove(self, path: str) -> None:
        """Delete a file or directory recursively. Callers must only pass paths they named and created themselves."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def _matches(self, pattern: str) -> Iterator[Entry]:
        fs, hadoop_path = self._resolve(pattern)
        for status in fs.globStatus(hadoop_path) or ():
            entry = Entry(status.getPath().toString(), status.isDirectory())
            if not entry.is_hidden:
                yield entry

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
