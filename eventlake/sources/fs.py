"""Small file-system operations through Hadoop's FileSystem API.

Commit protocols need a few metadata operations (exists, list, atomic
rename, tiny marker files) that the DataFrame API does not offer. They go
through the session's Hadoop configuration so the same code works on local
disk, HDFS or any Hadoop-compatible store. Only names and a few bytes pass
through the Spark driver; data never does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem handle for one root path."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(root).getFileSystem(conf)

    def _p(self, path: str):
        return self._path_cls(path)

    def qualify(self, path: str) -> str:
        """Fully qualified URI of a path, as Spark reports file paths."""
        return self._fs.makeQualified(self._p(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs.getFileStatus(self._p(path)).isFile())

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> bool:
        """Atomic rename on HDFS and local disk; False when ``dst`` exists or the rename fails."""
        if self.exists(dst):  # some file systems would move src inside it
            return False
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete(self, path: str) -> None:
        """Delete a path this process created itself in the current run."""
        self._fs.delete(self._p(path), True)

    def list_names(self, path: str, dirs_only: bool = False) -> list[str]:
        """Names of the direct children of a folder; empty when it does not exist."""
        p = self._p(path)
        if not self._fs.exists(p):
            return []
        out = []
        for status in self._fs.listStatus(p):
            if dirs_only and not status.isDirectory():
                continue
            out.append(status.getPath().getName())
        return sorted(out)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, replacing it if present."""
        stream = self._fs.create(self._p(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
