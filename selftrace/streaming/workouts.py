"""Landed workout files ingested continuously: each unseen id taken in once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.plans import workouts as plan
from selftrace.sources.files import read_evolving
from selftrace.sources.store import path_exists
from selftrace.sources.tables import SCHEMAS
from selftrace.streaming.common import MERGE_EVERY, file_stream, merge_batches, read_current, run_batches, write_batch

#: The ledger's part that holds the ids known before the first batch.
START = -1


def stored_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Id texts that the ingest in ``root`` has seen: the starting ledger and all ids taken in since."""
    return read_current(spark, f"{root}/ledger").select("activity_id").distinct()


def first_seen(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("activity_id").agg(F.min("batch").alias("batch"))


def batch_handler(spark: SparkSession, root: str, merge_every: int = MERGE_EVERY):
    """Land the rows of ids that the ledger lacks, then enter these ids.

    A batch sees only what earlier ones entered, so a replay lands the same rows again
    and replaces what the first attempt left of them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = read_current(spark, f"{root}/ledger", batch_id)
        write_batch(plan.landed_rows(batch, plan.new_ids(batch, seen)), f"{root}/raw", batch_id)
        landed = spark.read.schema("id BIGINT").parquet(f"{root}/raw/batch={batch_id}")
        write_batch(landed.select(plan.id_text("id").alias("activity_id")).distinct(), f"{root}/ledger", batch_id)
        merge_batches(spark, f"{root}/ledger", batch_id, first_seen, merge_every)

    return handle


def stream_ingest(spark: SparkSession, source: str, starting_ledger: DataFrame, root: str,
                  max_files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Run the ingest over everything available; return the ids taken in.

    The ledger in ``root`` starts as ``starting_ledger`` and grows with every batch; later
    runs go on from it.
    """
    if not path_exists(spark, f"{root}/ledger/batch={START}/_SUCCESS"):
        write_batch(starting_ledger.select("activity_id"), f"{root}/ledger", START)
    stream = file_stream(spark, source, SCHEMAS["workouts"], max_files_per_trigger)
    run_batches(stream, batch_handler(spark, root, merge_every), f"{root}/_checkpoint").awaitTermination()
    return read_evolving(spark, f"{root}/raw").select("id").distinct()
