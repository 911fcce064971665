"""Cross-source jobs: key profiles, timestamp report, column names, load checks, daily view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.jobs import health as health_jobs
from selftrace.jobs.common import read, run_concurrently
from selftrace.jobs.video import merged_timeline as video_timeline
from selftrace.plans import daily as daily_plan
from selftrace.plans import health as health_plan
from selftrace.plans import journal as journal_plan
from selftrace.plans import quality as plan
from selftrace.plans import spend as spend_plan
from selftrace.plans import workouts as workout_plan
from selftrace.session import materialize, run_dir
from selftrace.sources.files import FORMATS, read_written, write_table


def distinct_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct natural ids of every raw source, to size loads and spot duplicates."""
    def r(name):
        return read(spark, data_dir, name)

    return plan.distinct_key_counts({
        "health_records": (r("health_records"), "type", ["type"]),
        "workouts": (r("workouts"), "id", ["id"]),
        "workout_ledger": (r("workout_ledger"), "activity_id", ["activity_id"]),
        "video_likes": (r("video_likes"), "snippet.resourceId.videoId", [F.col("snippet.resourceId.videoId")]),
        "video_subscriptions": (r("video_subscriptions"), "snippet.resourceId.channelId",
                                [F.col("snippet.resourceId.channelId")]),
        "spending": (r("spending"), "TransactionID", ["TransactionID"]),
        "journal_entries": (r("journal_entries"), "person_id, full_date, time", ["person_id", "full_date", "time"]),
    })


def timestamp_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct timestamp text of the sources parsed to UTC, with those that fit no layout flagged."""
    records = read(spark, data_dir, "health_records")
    return plan.timestamp_texts([
        records.select("startDate"), records.select("endDate"), records.select("creationDate"),
        read(spark, data_dir, "video_likes").select("snippet.publishedAt"),
        read(spark, data_dir, "workouts").select("start_date"),
    ])


def column_name_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and snake-case names of every column of the raw sources; a collision is an error."""
    names = ["health_records", "activity_summaries", "spending", "journal_entries", "workouts"]
    # The files' own schemas, not the declared ones: added and removed columns must show.
    return plan.column_names(spark, {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in names})


def _spend_views(spark, data_dir):
    cleaned = materialize(spend_plan.clean_rows(read(spark, data_dir, "spending")))
    loaded = spend_plan.load_winners(cleaned).select(*spend_plan.LOAD_COLUMNS)
    return cleaned, loaded


def reconcile_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged against loaded rows for the workout events and the spending table."""
    wide = materialize(workout_plan.wide_table(read(spark, data_dir, "workouts")))
    events = workout_plan.events(wide).where(F.col("start_date").isNotNull())
    cleaned, loaded = _spend_views(spark, data_dir)
    return plan.reconcile({
        "workout_events": (wide.select(*workout_plan.EVENT_COLUMNS), events, ["activity_id"]),
        "spend": (spend_plan.last_export_staged(cleaned).drop("export_id", "row_no"), loaded, ["transaction_id"]),
    })


def validation_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten distinct keys of the loaded workout events and spending table, for spot checks."""
    wide = workout_plan.wide_table(read(spark, data_dir, "workouts"))
    _, loaded = _spend_views(spark, data_dir)
    return plan.key_sample({
        "workout_events": (workout_plan.events(wide), "activity_id"),
        "spend_load": (loaded, "transaction_id"),
    })


def _daily_life(spark: SparkSession, data_dir: str, scale: int | None = 2) -> DataFrame:
    facts = materialize(health_jobs.metric_facts(spark, data_dir, ["StepCount", "SleepAnalysis"]))
    mood = journal_plan.mood_table(journal_plan.entries(read(spark, data_dir, "journal_entries")))
    _, loaded = _spend_views(spark, data_dir)
    wide = workout_plan.wide_table(read(spark, data_dir, "workouts"), ["person_id", "activity_id", "start_date"])
    return daily_plan.daily_life(health_plan.hourly_table(facts, "health_steps_hourly", scale),
                                 health_plan.sleep_daily(facts, scale), mood, loaded, wide, scale=scale)


def daily_life_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person and day: steps, sleep, mood, spending and workouts."""
    return _daily_life(spark, data_dir)


def daily_life_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How steps, sleep, mood, spending and workouts of a person move together, within and across days."""
    return daily_plan.correlations(_daily_life(spark, data_dir, scale=None))


def journal_mood_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every mood entry, the sleep, steps, workouts and video activity of the day before it."""
    records, ranks = read(spark, data_dir, "health_records"), read(spark, data_dir, "source_ranks")
    sleep = health_plan.sleep_daily(health_plan.health_facts(records, ranks, ["SleepAnalysis"]))
    steps = health_plan.best_source_samples(records, ranks, ["StepCount"])
    wide = workout_plan.wide_table(read(spark, data_dir, "workouts"), ["person_id", "activity_id", "start_date"])
    moment = lambda df, ts, *more: df.select("person_id", F.col(ts).alias("ts"), *more)
    return journal_plan.mood_context(
        journal_plan.mood_table(journal_plan.entries(read(spark, data_dir, "journal_entries"))),
        moment(sleep, "awake_time", "date", "total_sleep"), moment(steps, "end_ts", "value"), moment(wide, "start_date"),
        moment(video_timeline(spark, data_dir), "published_at"))


def table_export_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean spending table in every format and read it back.

    One report row per format: rows written, rows read, and whether the read-back
    rows equal the written ones exactly (as a multiset).
    """
    root = run_dir(spark, "export-formats")
    clean = materialize(spend_plan.clean_rows(read(spark, data_dir, "spending")))
    schema = clean.schema
    written = clean.count()

    def round_trip(fmt: str) -> tuple:
        path = f"{root}/spend_clean.{fmt}"
        write_table(clean, path, fmt)
        # Equal rows of both sides cancel out, in one shuffle.
        sides = clean.withColumn("_side", F.lit(1)).unionByName(read_written(spark, path, fmt, schema).withColumn("_side", F.lit(-1)))
        per_row = sides.groupBy(*clean.columns).agg(F.sum("_side").alias("surplus"), F.count_if(F.col("_side") < 0).alias("n_read"))
        n_read, n_differ = per_row.agg(F.coalesce(F.sum("n_read"), F.lit(0)), F.count_if(F.col("surplus") != 0)).first()
        return (fmt, written, n_read, n_differ == 0)

    rows = list(run_concurrently({fmt: lambda fmt=fmt: round_trip(fmt) for fmt in FORMATS}).values())
    return spark.createDataFrame(rows, "format string, rows_written bigint, rows_read bigint, round_trip boolean")
