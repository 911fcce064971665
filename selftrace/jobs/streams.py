"""Streaming jobs run over the landed tables until everything available is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selftrace.jobs.common import read
from selftrace.session import run_dir
from selftrace.streaming import health_steps, spend, workouts
from selftrace.streaming.common import single_file_glob


def health_steps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly step totals kept current by a stream over the samples, late rows included."""
    root = run_dir(spark, "steps-stream")
    return health_steps.stream_steps(spark, single_file_glob(data_dir, "health_records"),
                                     read(spark, data_dir, "source_ranks"), root)


def spend_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending exports applied as a stream, each batch upserted into the transaction table."""
    return spend.stream_upsert(spark, single_file_glob(data_dir, "spending"), run_dir(spark, "spend-stream"))


def workout_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workout details ingested as a stream, each unseen id taken in once."""
    return workouts.stream_ingest(spark, single_file_glob(data_dir, "workouts"),
                                  read(spark, data_dir, "workout_ledger"), run_dir(spark, "workout-stream"))
