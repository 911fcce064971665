"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from selftrace.sources.store import list_children, path_exists

#: Batches after which a table's older ones are merged.
MERGE_EVERY = 50


def file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema (``path`` is a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` over the stream's micro-batches with checkpointed progress."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write what a micro-batch adds to the table in ``path``.

    A replay replaces this batch only; what other batches wrote is never touched, so a
    stop in the middle of a write costs nothing but the replay.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches in ``path``, with the number of their ``batch``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(path)


def _merged_upto(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last batch in the newest complete merged folder; with ``before``, of those that end below it."""
    ends = sorted((int(n.partition("=")[2]) for n in list_children(spark, f"{path}_merged") if n.startswith("upto=")), reverse=True)
    wanted = (n for n in ends if before is None or n < before)
    return next((n for n in wanted if path_exists(spark, f"{path}_merged/upto={n}/_SUCCESS")), None)


def read_current(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """What counts of all batches in ``path`` (or those below ``before``), with the ``batch`` that wrote it.

    Older batches are read from the folder that :func:`merge_batches` made of them.
    """
    upto = _merged_upto(spark, path, before)
    numbers = [int(n.partition("=")[2]) for n in list_children(spark, path) if n.startswith("batch=")]
    recent = [f"{path}/batch={n}" for n in numbers if (upto is None or n > upto) and (before is None or n < before)]
    parts = [spark.read.parquet(f"{path}_merged/upto={upto}")] if upto is not None else []
    if recent or not parts:
        parts.append(spark.read.option("basePath", path).parquet(*(recent or [path])).withColumn("batch", F.col("batch").cast("long")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def merge_batches(spark: SparkSession, path: str, batch_id: int, newest: Callable[[DataFrame], DataFrame], every: int = MERGE_EVERY) -> None:
    """After every ``every`` batches, write what ``newest`` leaves of those before ``batch_id`` to one folder.

    Only finished batches are merged, so a replay of this one finds the same state.  The merged
    batches are read no more; their folders stay until whoever keeps the state removes them.
    """
    upto = batch_id - 1
    if upto < 0 or batch_id % every or _merged_upto(spark, path) == upto:
        return
    newest(read_current(spark, path, batch_id)).write.mode("overwrite").parquet(f"{path}_merged/upto={upto}")


def single_file_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly one landed table file, usable as a stream source path."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
