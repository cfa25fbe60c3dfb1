"""File utilities built on the session's Hadoop FileSystem API: local, HDFS or object stores."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, count

from pyspark.sql import SparkSession

# Used for tables of ids and timestamps, which Snappy compresses poorly.
COMPRESSION = "zstd"


class Folder:
    """A directory on storage shared by the cluster. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path_type(path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._path_type(self / name)

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self._file_system.isFile(self._locate(name))

    def absolute(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._file_system.makeQualified(self._locate(name)).toString()

    def names(self, name: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._file_system.listStatus(self._locate(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def names_like(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob. Filtering happens in the JVM."""
        entries = self._file_system.globStatus(self._locate(pattern)) or ()
        return sorted(entry.getPath().getName() for entry in entries)

    def files_below(self, name: str) -> list[str]:
        """Recursively list the files in a subdirectory."""
        if self.is_file(name):
            return [name]
        return [
            file
            for entry in self.names(name)
            for file in self.files_below(f"{name}/{entry}")
        ]

    def free_name(self, stem: str, suffix: str) -> str:
        """Return an unused name from ``stem`` and ``suffix``, numbering from 2 on a collision."""
        candidates = chain(
            [stem + suffix], (f"{stem}.{number}{suffix}" for number in count(2))
        )
        return next(name for name in candidates if not self.exists(name))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        with self.workspace() as temp_dir:
            stream = self._file_system.create(self._locate(f"{temp_dir}/draft"))
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.rename(f"{temp_dir}/draft", name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self / new_name} already exists")
        target = self._locate(new_name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._locate(name), target):
            raise OSError(f"cannot rename {self / name} to {self / new_name}")

    def discard(self, name: str) -> None:
        """Recursively delete a path. Use only for intermediate files the caller wrote this run."""
        self._file_system.delete(self._locate(name), True)

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Yield a unique temporary subdirectory, hidden from Spark readers and deleted on exit."""
        name = f"_work-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._locate(name))
        try:
            yield name
        finally:
            self.discard(name)
