"""Journal plan: mood-journal CSV rows to a mood table keyed by UTC time and a tag table.

Times are a 12-hour Europe/London wall clock.  Tag ids are gap-free per person in
entry order, assigned without a window over a whole person (see
:func:`selftrace.operators.ranking.assign_sequence_id`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.functions.text import combine_date_time, split_to_columns, strip_whitespace
from selftrace.functions.time import localise_to_utc
from selftrace.operators.cleaning import drop_sparse_rows, explode_delimited, union_evolving
from selftrace.operators.ranking import assign_sequence_id, dedupe_keep_first

TEXT_COLUMNS = ["full_date", "date", "weekday", "time", "mood", "activities", "note_title", "note"]
ZONE = "Europe/London"
TAG_SEPARATOR = " | "
MOOD_COLUMNS = ["person_id", "date_time", "mood_score", "mood_category", "note_title", "note"]
TAG_COLUMNS = ["person_id", "id", "date_time", "activities"]

# Columns of a journal CSV export, all read as text.
CSV_SCHEMA = ", ".join(f"{c} STRING" for c in TEXT_COLUMNS)


def read_exports(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Journal CSV exports laid out as ``<path>/person_id=<id>/*.csv``, one row per entry.

    Quoted notes may span lines.  ``line_no`` follows the order of rows in each file:
    a multi-line CSV file is read by one task, so a per-task increasing id keeps that
    order (the numbers are not contiguous, only ordered).
    """
    from selftrace.sources.files import scan_csv

    options = {"basePath": path}
    if null_value is not None:
        options["nullValue"] = null_value
    rows = scan_csv(spark, path, CSV_SCHEMA, **options)
    return rows.select(F.col("person_id").cast("long").alias("person_id"),
                       F.monotonically_increasing_id().alias("line_no"), *TEXT_COLUMNS)


def entries(rows: DataFrame, min_non_null: int = 5) -> DataFrame:
    """Entries with enough filled text cells, with their UTC time and split mood."""
    kept = drop_sparse_rows(rows, min_non_null, columns=TEXT_COLUMNS)
    local = combine_date_time("full_date", "time")
    return kept.select(
        "person_id", "line_no",
        localise_to_utc(local, ZONE, layouts=("y-M-d h:ma", "y-M-d h:m a")).alias("date_time"),
        split_to_columns("mood", "-", 0).try_cast("int").alias("mood_score"),
        split_to_columns("mood", "-", 1).alias("mood_category"),
        "activities", "note_title", "note",
    )


def mood_table(parsed: DataFrame) -> DataFrame:
    """One row per person and UTC time: the entry with the smallest line number."""
    timed = parsed.where(F.col("date_time").isNotNull())
    return dedupe_keep_first(timed, ["person_id", "date_time"], ["line_no"]).select(*MOOD_COLUMNS)


def tag_table(parsed: DataFrame) -> DataFrame:
    """One row per tag of every entry, ids 1..n per person by line number then tag position."""
    tags = explode_delimited(parsed.select("person_id", "line_no", "date_time", "activities"), "activities",
                             TAG_SEPARATOR, pos_col="tag_pos")
    return assign_sequence_id(tags, ["person_id"], ["line_no", "tag_pos"]).select(*TAG_COLUMNS)


def tag_counts(tags: DataFrame) -> DataFrame:
    """Uses and entries per person and tag, ignoring case and edge white space."""
    return (tags.withColumn("tag", F.lower(strip_whitespace("activities")))
            .groupBy("person_id", "tag")
            .agg(F.count(F.lit(1)).alias("n_uses"), F.count_distinct("date_time").alias("n_entries")))


def tag_moods(parsed: DataFrame) -> DataFrame:
    """Mean mood of a person's entries with each tag and of the others, tags compared as in :func:`tag_counts`."""
    scored = parsed.where(F.col("mood_score").isNotNull())
    filled = F.when(F.col("activities") != "", F.col("activities"))
    pieces = F.transform(F.split(filled, r" \| "), lambda piece: F.lower(strip_whitespace(piece)))
    tagged = scored.select("person_id", "mood_score", F.explode(F.array_distinct(pieces)).alias("tag"))
    with_tag = tagged.groupBy("person_id", "tag").agg(
        F.count("*").alias("n_with"), F.avg("mood_score").alias("mood_with"), F.sum("mood_score").alias("sum_with"))
    totals = scored.groupBy(F.col("person_id").alias("owner")).agg(
        F.count("*").alias("n_all"), F.sum("mood_score").alias("sum_all"))
    n_without = F.col("n_all") - F.col("n_with")
    mood_without = F.when(n_without > 0, (F.col("sum_all") - F.col("sum_with")) / n_without)
    return with_tag.join(totals, F.col("person_id").eqNullSafe(F.col("owner"))).select(
        "person_id", "tag", "n_with", "mood_with", n_without.alias("n_without"), mood_without.alias("mood_without"),
        (F.col("mood_with") - mood_without).alias("difference"))


def mood_context(moods: DataFrame, sleep: DataFrame, steps: DataFrame, workouts: DataFrame, videos: DataFrame,
                 hours: int = 24) -> DataFrame:
    """What the ``hours`` up to each mood entry held: last waking, sleep, steps, workouts and video activity.

    ``sleep`` has person_id, ts (waking), date and total_sleep, ``steps`` person_id, ts and
    value, the others person_id and ts.  All are stacked and cut into buckets of ``hours``:
    an entry meets the events of its own bucket and the one before, and the exact span decides.
    """
    bucket = lambda ts: F.floor(F.unix_seconds(ts) / (hours * 3600))
    parts = {"sleep": sleep, "steps": steps, "workouts": workouts, "videos": videos}
    events = union_evolving([df.withColumn("kind", F.lit(kind)) for kind, df in parts.items()]).withColumn("bucket", bucket("ts"))
    spans = moods.select("person_id", "date_time", F.explode(F.array(bucket("date_time"), bucket("date_time") - 1)).alias("bucket"))
    within = (F.col("ts") <= F.col("date_time")) & (F.col("ts") > F.col("date_time") - F.expr(f"INTERVAL {hours} HOURS"))
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    found = spans.join(events, ["person_id", "bucket"]).where(within).groupBy("person_id", "date_time").agg(
        F.max(of("sleep", F.struct("ts", "date", "total_sleep"))).alias("night"), F.sum(of("steps", F.col("value"))).alias("steps"),
        F.count(of("workouts", F.lit(1))).alias("workouts"), F.count(of("videos", F.lit(1))).alias("videos"))
    awake = (F.unix_micros("date_time") - F.unix_micros("night.ts")) / 3.6e9
    return moods.join(found, ["person_id", "date_time"], "left").select(
        "person_id", "date_time", "mood_score", awake.alias("hours_awake"), "night.total_sleep", "steps",
        F.coalesce("workouts", F.lit(0)).alias("workouts"), F.coalesce("videos", F.lit(0)).alias("videos"))
