"""Versioned Parquet tables on any Hadoop file system.

A table is a folder of numbered versions, ``<root>/v=000001`` and so on.  A version
counts once Spark's committer has written its ``_SUCCESS`` marker, so a reader never
sees a half-written version, and a writer never overwrites the version it reads: an
upsert reads version n and writes n + 1.  Streaming batches write the version named by
their batch id, so a retried batch replaces only its own, possibly partial, output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class VersionedTable:
    """A Parquet table whose every write is a new, complete version.

    Versions live in folders ``v=<number>-<tag>``.  A write without an explicit
    version takes the next number and a fresh tag, so two writers racing for the same
    number never share a folder; the one that finishes second fails and takes its folder
    back, so that no update is lost without a word.  A write with an explicit version (a stream batch) uses a fixed tag, so a
    replay replaces exactly what the first attempt wrote.
    """

    FIXED_TAG = "batch"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self) -> list[tuple[int, str]]:
        """(number, folder name) of the versions present, newest first (committed or not)."""
        found = []
        for name in list_children(self.spark, self.root):
            if not name.startswith(VERSION_PREFIX):
                continue
            number, _, _ = name[len(VERSION_PREFIX):].partition("-")
            if number.isdigit():
                found.append((int(number), name))
        return sorted(found, reverse=True)

    def _committed(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")

    def _folder_of(self, version: int) -> str | None:
        for number, name in self._folders():
            if number == version and self._committed(name):
                return name
        return None

    def versions(self) -> list[int]:
        return sorted({n for n, name in self._folders() if self._committed(name)})

    def latest_before(self, version: int) -> int | None:
        """The newest committed version below ``version``; checks newest first and stops there."""
        for number, name in self._folders():
            if number < version and self._committed(name):
                return number
        return None

    def current_version(self) -> int | None:
        return self.latest_before(2 ** 62)

    def read(self, version: int | None = None, schema=None) -> DataFrame | None:
        """Read a committed version (the latest by default); None when there is none."""
        if version is None:
            version = self.current_version()
        if version is None:
            return None
        folder = self._folder_of(version)
        if folder is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root}/{folder}")

    def write(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version (next number unless given) and return its number."""
        if version is None:
            current = self._folders()
            version = (current[0][0] + 1) if current else 1
            tag = uuid.uuid4().hex[:12]
        else:
            tag = self.FIXED_TAG
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        own = f"{VERSION_PREFIX}{version:09d}-{tag}"
        writer.parquet(f"{self.root}/{own}")
        others = [name for number, name in self._folders() if number == version and name != own and self._committed(name)]
        if others:
            fs, path = _fs_path(self.spark, f"{self.root}/{own}")
            fs.delete(path, True)
            raise RuntimeError(f"another writer has stored version {version} of {self.root}; run this write again")
        return version

    def read_all(self) -> DataFrame | None:
        """The rows of every committed version together, as for rejects that each batch writes apart."""
        folders = [f"{self.root}/{name}" for _, name in self._folders() if self._committed(name)]
        return self.spark.read.parquet(*folders) if folders else None
