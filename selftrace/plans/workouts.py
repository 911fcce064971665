"""Workout plan: API activity details to a wide table, split into events and metrics.

Also the incremental side: which landed ids the ledger has not seen, landing only
those, and keeping the ledger as a set of id texts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from selftrace.functions.numbers import round_floats
from selftrace.functions.text import recode, split_camel_case
from selftrace.functions.time import parse_timestamp, seconds_to_minutes, utc_wall_clock
from selftrace.operators.cleaning import drop_sparse_rows, flatten_structs, non_null_count, split_vertical
from selftrace.operators.load import check_foreign_key, conform_to_schema, latest_per_key
from selftrace.session import materialize
from selftrace.sources.files import append_evolving, archive_snapshot
from selftrace.specs import WORKOUT_METRICS_SPEC

MIN_LEAVES = 20

# Sport types renamed before camel case is split.
SPORT_RECODES = {"Workout": "Martial Arts"}

EVENT_COLUMNS = ["person_id", "activity_id", "external_id", "device_name", "activity_name", "sport_type",
                 "start_date", "gear_name", "private_note", "map_polyline"]
METRIC_COLUMNS = ["activity_id", "distance", "moving_time", "elapsed_time", "average_speed", "max_speed",
                  "average_cadence", "average_heartrate", "max_heartrate", "calories", "suffer_score"]
WIDE_COLUMNS = ["person_id", "activity_id", "external_id", "device_name", "gear_name", "activity_name",
                "sport_type", "start_date", "distance", "moving_time", "elapsed_time", "average_speed", "max_speed",
                "elev_high", "elev_low", "average_cadence", "average_heartrate", "max_heartrate", "calories",
                "suffer_score", "private_note", "map_polyline"]
# The two tables that the wide one is split into; both keep its key.
TABLES = {"workout_events": EVENT_COLUMNS, "workout_metrics": METRIC_COLUMNS}


def clean_sport_type(c) -> F.Column:
    return split_camel_case(recode(c, SPORT_RECODES))


def full_fetches(raw: DataFrame) -> DataFrame:
    """Rows with enough filled leaf fields; sparse summaries go."""
    return raw.where(non_null_count(raw, leaves=True) >= MIN_LEAVES)


def wide_table(raw: DataFrame, columns: list[str] = WIDE_COLUMNS) -> DataFrame:
    """One cleaned row per activity: names, UTC start, minutes, doubles to 2 places.

    Of the rows with enough filled leaf fields the one fetched last counts: a sparse
    summary that arrives later never hides a full fetch.  Only ``columns`` are shuffled
    to find it; name few where few are used.
    """
    projected = full_fetches(raw).select(
        "fetched_at",
        "person_id",
        F.col("id").alias("activity_id"),
        "external_id",
        "device_name",
        F.col("gear.name").alias("gear_name"),
        F.col("name").alias("activity_name"),
        clean_sport_type(F.col("sport_type")).alias("sport_type"),
        parse_timestamp("start_date").alias("start_date"),
        F.col("distance").cast("double").alias("distance"),
        seconds_to_minutes(F.col("moving_time").cast("double")).alias("moving_time"),
        seconds_to_minutes(F.col("elapsed_time").cast("double")).alias("elapsed_time"),
        *[F.col(c).cast("double").alias(c) for c in ["average_speed", "max_speed", "elev_high", "elev_low",
                                                       "average_cadence", "average_heartrate", "max_heartrate",
                                                       "calories", "suffer_score"]],
        "private_note",
        F.col("map.polyline").alias("map_polyline"),
    )
    cleaned = round_floats(projected.select("fetched_at", *columns))
    return latest_per_key(cleaned, ["activity_id"], ["fetched_at"]).select(*columns)


def events(wide: DataFrame) -> DataFrame:
    return split_vertical(wide, TABLES)["workout_events"]


def metrics(wide: DataFrame) -> DataFrame:
    return split_vertical(wide, TABLES)["workout_metrics"]


def conform_metrics(metric_rows: DataFrame) -> DataFrame:
    """Measures coerced to the declared warehouse types (rounded half up, clamped)."""
    return conform_to_schema(metric_rows, WORKOUT_METRICS_SPEC)


def metric_orphans(wide: DataFrame) -> DataFrame:
    """Measure rows whose event is missing (an event needs a start date to load)."""
    parents = events(wide).where(F.col("start_date").isNotNull())
    _, orphans = check_foreign_key(metrics(wide), parents, "activity_id")
    return orphans.select("activity_id", F.lit("missing parent").alias("reason"))


def sport_counts(wide: DataFrame) -> DataFrame:
    return (wide.groupBy("person_id", "sport_type")
            .agg(F.count("activity_id").alias("activities"),
                 F.round(F.sum(F.col("moving_time") / F.lit(60.0)), 2).alias("moving_hours")))


def id_text(c) -> F.Column:
    """Decimal text of an integer id, as the ledger stores it."""
    column = F.col(c) if isinstance(c, str) else c
    return column.cast("string")


def new_ids(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct listed ids whose text the ledger does not hold (exact string match)."""
    listed = raw.select(F.col("id").alias("activity_id")).where(F.col("activity_id").isNotNull()).distinct()
    seen = ledger.select(F.col("activity_id").alias("_seen"))
    return listed.join(seen, id_text("activity_id") == F.col("_seen"), "left_anti")


def landed_rows(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of the given ids, exact repeats collapsed, sparse rows dropped, structs flattened."""
    picked = raw.join(ids.select(F.col("activity_id").alias("id")), "id", "left_semi").select(*raw.columns)
    kept = drop_sparse_rows(picked.dropDuplicates(), MIN_LEAVES, leaves=True)
    return flatten_structs(kept, clean=False)


def ledger_add(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Set union of ledger id texts and the given integer ids."""
    added = ids.select(id_text("activity_id").alias("activity_id"))
    return ledger.select("activity_id").unionByName(added).distinct()


def ledger_remove(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Ledger id texts without the given integer ids; every copy of a removed id goes."""
    removed = ids.select(id_text("activity_id").alias("activity_id"))
    return ledger.select("activity_id").join(removed, "activity_id", "left_anti").distinct()


def ids_of_sport(raw: DataFrame, sport_type: str) -> DataFrame:
    return raw.where(F.col("sport_type") == sport_type).select(F.col("id").alias("activity_id")).distinct()


def ingest_new(raw: DataFrame, ledger_store, raw_store: str, archive_root: str) -> DataFrame:
    """Take in only unseen workouts: land their rows, archive them, then record their ids.

    The landed batch is named after the ledger version it creates, so a run that
    stops before recording its ids is repeated in full by the next run, which
    rewrites the same batch: no id is landed twice.  The ledger is written last,
    as a new version, never over the version being read.
    """
    ledger = ledger_store.read()
    base_version = ledger_store.current_version() or 0
    rows = materialize(landed_rows(raw, new_ids(raw, ledger)))
    if rows.isEmpty():
        return rows
    batch = f"b{base_version + 1:09d}"
    append_evolving(rows, raw_store, batch)
    archive_snapshot(rows, archive_root, "workouts_raw", label=batch)
    taken = rows.select(F.col("id").alias("activity_id")).distinct()
    ledger_store.write(ledger_add(ledger, taken), version=base_version + 1)
    return rows


def weekly_load(wide: DataFrame, weeks: int = 4) -> DataFrame:
    """Per person and week (Monday start, UTC): workouts, moving hours, distance and effort,
    with the mean moving hours of the last ``weeks`` weeks (weeks without workouts count as 0).

    The rolling mean is a range window over week starts within a person: a person's
    weeks are few, so the window's partition stays small however many people there are.
    """
    dated = wide.where(F.col("start_date").isNotNull()).withColumn(
        "week", F.to_date(F.date_trunc("week", utc_wall_clock("start_date"))))
    per_week = dated.groupBy("person_id", "week").agg(
        F.count("activity_id").alias("workouts"),
        F.sum(F.col("moving_time") / F.lit(60.0)).alias("moving_hours"),
        F.sum("distance").alias("distance"),
        F.sum("suffer_score").alias("effort"))
    day_number = F.datediff(F.col("week"), F.lit("1970-01-05"))
    trailing = Window.partitionBy("person_id").orderBy(day_number).rangeBetween(-7 * (weeks - 1), 0)
    return per_week.select(
        "person_id", "week", "workouts",
        F.round("moving_hours", 2).alias("moving_hours"),
        F.round("distance", 2).alias("distance"),
        F.round("effort", 2).alias("effort"),
        F.round(F.sum("moving_hours").over(trailing) / F.lit(float(weeks)), 2).alias("rolling_moving_hours"),
    )


def timed_workouts(raw: DataFrame) -> DataFrame:
    """Per workout the person, start and end, and the heart rate it reports, from the fetch that counts."""
    latest = latest_per_key(full_fetches(raw).select(
        "fetched_at", F.col("id").alias("activity_id"), "person_id", parse_timestamp("start_date").alias("start_date"),
        "elapsed_time", F.col("average_heartrate").alias("reported_hr")), ["activity_id"], ["fetched_at"])
    end = F.timestamp_seconds(F.unix_seconds("start_date") + F.col("elapsed_time"))
    return latest.where(F.col("start_date").isNotNull()).select("person_id", "activity_id", "start_date", end.alias("end"), "reported_hr")


def heart_rate_during(workouts: DataFrame, samples: DataFrame, hours: int = 1, pieces: int = 24) -> DataFrame:
    """Number, mean and maximum of the heart-rate samples (person_id, ts, value) taken during each workout.

    An interval join: a workout is cut into the time buckets it touches, samples meet it in
    their bucket of the person, and the exact bounds decide.  Workouts of more than
    ``pieces`` buckets use buckets ``pieces`` times as long, and so on, so that a workout
    never has more than a few and no person's workouts meet all their samples.
    """
    workouts = materialize(workouts)
    seconds = F.unix_seconds("end") - F.unix_seconds("start_date")
    level = F.greatest(F.lit(0), F.ceil(F.ln(F.greatest(seconds, F.lit(1)) / (hours * 3600.0)) / math.log(pieces)) - 1).cast("int")
    leveled = workouts.where(seconds > 0).withColumn("level", level)
    levels = sorted(r.level for r in leveled.select("level").distinct().collect())  # one for each power of ``pieces``

    def bucket(ts, level):
        return F.floor(F.unix_seconds(ts) / (hours * 3600 * F.pow(F.lit(pieces), level))).cast("long")

    cut = leveled.withColumn("bucket", F.explode(F.sequence(bucket("start_date", F.col("level")), bucket("end", F.col("level")))))
    placed = samples.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumn("bucket", bucket("ts", F.col("level")))
    during = cut.join(placed, ["person_id", "level", "bucket"]).where("ts >= start_date AND ts < end")
    found = during.groupBy("activity_id").agg(F.count("*").alias("n_samples"), F.avg("value").alias("mean_hr"), F.max("value").alias("max_hr"))
    return workouts.join(found, "activity_id", "left").select(
        "person_id", "activity_id", "start_date", F.coalesce("n_samples", F.lit(0)).alias("n_samples"), "mean_hr", "max_hr", "reported_hr")
