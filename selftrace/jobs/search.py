"""Search over a person's whole history: builds the word index and looks words up in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.jobs.common import materialize, read, table
from selftrace.jobs.video import merged_timeline
from selftrace.plans import journal, spend, workouts
from selftrace.plans import search as plan

BUCKETS = 64


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every word of journal notes, workouts, spending and video activity; returns the stored index."""
    events = plan.searchable_events(
        journal.mood_table(journal.entries(read(spark, data_dir, "journal_entries"))),
        workouts.wide_table(read(spark, data_dir, "workouts"), workouts.EVENT_COLUMNS),
        spend.load_winners(spend.clean_rows(read(spark, data_dir, "spending"))),
        merged_timeline(spark, data_dir))
    counts = plan.with_event_counts(materialize(plan.word_counts(events)))
    placed = counts.withColumn(plan.BUCKET, plan.bucket_of(F.col("person_id"), F.col("word"), BUCKETS))
    ordered = placed.hint("rebalance", F.col(plan.BUCKET)).sortWithinPartitions(plan.BUCKET, "person_id", "word")
    index = table(spark, data_dir, "search_index")
    return index.read(index.write(ordered, partition_by=[plan.BUCKET])).select(*plan.INDEX_COLUMNS)


def find(spark: SparkSession, data_dir: str, person_id: int, text: str) -> DataFrame:
    """Events of a person that hold every word of ``text``, those with the rarest words most often first.

    Reads only the buckets of these words.  ``score`` sums, over the words, their occurrences
    divided by the number of the person's events that hold them.  A text without words finds nothing.
    """
    asked = spark.range(1).select(F.explode(F.array_distinct(plan.words_of(F.lit(text)))).alias("word"))
    places = asked.select("word", plan.bucket_of(F.lit(person_id), F.col("word"), BUCKETS).alias("bucket")).collect()
    words, buckets = [p.word for p in places], sorted({p.bucket for p in places})
    hits = table(spark, data_dir, "search_index").read().where(
        F.col(plan.BUCKET).isin(buckets) & (F.col("person_id") == person_id) & F.col("word").isin(words))
    scored = hits.groupBy("kind", "ref").agg(F.count("*").alias("found"), F.sum(F.col("n") / F.col("events_with_word")).alias("score"))
    return scored.where(F.col("found") == len(words)).select("kind", "ref", "score").orderBy(F.desc("score"), "kind", "ref")
