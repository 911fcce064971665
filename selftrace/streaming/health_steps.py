"""Hourly step totals kept current while samples arrive as a stream.

A late sample from a better source can replace a whole person-day, so results
cannot be merged additively.  Each micro-batch lands its step samples, then
recomputes every person-day it touches from all landed samples of that day, and
appends one row per day with its hours.  Readers take each day from the newest batch
that holds it, so hours that vanish are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.plans import health as plan
from selftrace.sources.tables import SCHEMAS
from selftrace.streaming.common import MERGE_EVERY, file_stream, merge_batches, read_batches, read_current, run_batches, write_batch

METRIC = "StepCount"
DAY = ["person_id", "date"]


def newest(days: DataFrame) -> DataFrame:
    """Each person-day as the newest batch has it."""
    return days.groupBy(*DAY).agg(F.max_by("hours", "batch").alias("hours"), F.max("batch").alias("batch"))


def batch_handler(spark: SparkSession, ranks: DataFrame, raw_store: str, target: str, merge_every: int = MERGE_EVERY):
    def handle(batch: DataFrame, batch_id: int) -> None:
        steps = (plan.enrich_samples(batch).where(F.col("metric") == METRIC)
                 .withColumn("month", F.trunc("date", "month")))
        write_batch(steps, raw_store, batch_id, ("month",))
        landed = read_batches(spark, raw_store, steps.schema).where(F.col("batch") <= batch_id)
        touched = landed.where(F.col("batch") == batch_id).select(*DAY, "month").distinct()
        # The month is a partition column of the landed samples, so joining on it
        # lets Spark prune to the months this batch touches.
        day_rows = landed.drop("batch").join(touched, [*DAY, "month"], "left_semi").drop("month")
        fresh = plan.hourly_table(plan.best_source_facts(day_rows, ranks), "health_steps_hourly")
        hour = F.struct(*[F.col(c) for c in fresh.columns if c not in DAY]).alias("hour_row")
        # A touched day without hours is stored too: it hides what earlier batches say of it.
        days = fresh.select(*DAY, hour).unionByName(touched.select(*DAY), allowMissingColumns=True)
        write_batch(days.groupBy(*DAY).agg(F.collect_list("hour_row").alias("hours")), target, batch_id)
        merge_batches(spark, target, batch_id, newest, merge_every)

    return handle


def read_steps(spark: SparkSession, target: str) -> DataFrame:
    """Each person-day as the newest batch has it, one row per hour."""
    return newest(read_current(spark, target)).select(*DAY, F.inline("hours"))


def stream_steps(spark: SparkSession, source: str, ranks: DataFrame, root: str,
                 max_files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Run the stream over everything available; return the hourly step table."""
    target = f"{root}/health_steps_hourly"
    stream = file_stream(spark, source, SCHEMAS["health_records"], max_files_per_trigger)
    run_batches(stream, batch_handler(spark, ranks, f"{root}/raw", target, merge_every),
                f"{root}/_checkpoint").awaitTermination()
    return read_steps(spark, target)
