"""Helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from selftrace.session import run_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
#: ``bytes.split()`` without arguments splits at exactly these.
WHITE_SPACE = b" \t\n\r\x0b\x0c"
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hand at most ``rows`` rows at a time to Python from now on.

    Texts are long, so Spark's default of 10,000 rows a batch can fill a worker's memory,
    and a worker keeps much of what it once took.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


#: Folders that this process has staged and not removed.
_folders: list[str] = []


#: Whether Spark removes the shuffle files of a query as soon as it has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and continue from the files.

    This cuts the lineage, survives the loss of executors, and tells Spark the real
    size of what follows.  Nothing reads the shuffle files of ``df`` again, so they go at
    once; otherwise they stay until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    _folders.append(path)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage what ``build`` returns, then remove all that it has staged on the way."""
    before = len(_folders)
    result = staged(build(), name)
    for folder in _folders[before:-1]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    del _folders[before:-1]
    return result


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8; null and empty texts have none."""
    return text.encode("utf-8", "replace").split() if text else []


def texts(batches: Iterator) -> Iterator[list]:
    """Python strings (or None) of Arrow batches or arrays."""
    for batch in batches:
        yield batch.to_pylist()
