"""Health plan: raw samples and activity rings to daily and hourly tables.

    samples --enrich--> tidy samples --best source per (person, metric, day)-->
    best samples --facts--> compact long aggregate --> nine keyed tables

Samples are aggregated per source into facts before anything is shuffled (partial
aggregation), the best source of each (person, metric, day) is chosen on those compact
rows, and every table is a regrouping of the chosen facts.  No shuffle carries raw
samples, so a heavy person or a hot person-day costs map-side work, not one task.
The row-level best-source output joins a partial ``min`` aggregate back instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from selftrace.functions.numbers import to_number
from selftrace.functions.text import strip_whitespace, suffix_after
from selftrace.functions.time import local_date_hour, parse_offset_timestamp, wall_clock_date
from selftrace.operators.cleaning import drop_sparse_rows, filter_types
from selftrace.operators.ranking import select_priority_source
from selftrace.operators.rollup import (
    merge_facts,
    metric_facts,
    pivot_stage_durations,
    rollup_daily,
    rollup_hourly,
    rollup_long,
    session_bounds,
    session_totals,
    sleep_summary,
)
from selftrace.specs import METRICS, NUMERIC_METRICS, ROLLUP_METRICS, metrics_of

ENTITY = ["person_id"]

ENRICHED_COLUMNS = ["person_id", "metric", "source", "start_ts", "end_ts", "created_ts", "date", "hour",
                    "original_value", "value"]


def sparse_rows_dropped(records: DataFrame, min_non_null: int = 4) -> DataFrame:
    """Drop samples with fewer than ``min_non_null`` filled cells (empty strings count)."""
    return drop_sparse_rows(records, min_non_null)


def enrich_samples(records: DataFrame) -> DataFrame:
    """Metric name, trimmed source, UTC instants, local date and hour, numeric value.

    Rows whose creation or start time is missing or unparseable are dropped.
    """
    date, hour = local_date_hour("creationDate", "startDate")
    enriched = records.select(
        "person_id",
        suffix_after(F.col("type"), "Identifier").alias("metric"),
        strip_whitespace("sourceName").alias("source"),
        parse_offset_timestamp("startDate").alias("start_ts"),
        parse_offset_timestamp("endDate").alias("end_ts"),
        parse_offset_timestamp("creationDate").alias("created_ts"),
        date.alias("date"),
        hour.alias("hour"),
        F.col("value").alias("original_value"),
        to_number("value", default=1.0).alias("value"),
    )
    return enriched.where(F.col("created_ts").isNotNull() & F.col("start_ts").isNotNull()
                          & F.col("date").isNotNull() & F.col("hour").isNotNull())


def best_source_samples(records: DataFrame, ranks: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Samples of rollup metrics, keeping per person, metric and day the best-ranked source."""
    enriched = filter_types(enrich_samples(records), "metric", metrics or ROLLUP_METRICS)
    return best_of(enriched, ranks)


def best_of(enriched: DataFrame, ranks: DataFrame) -> DataFrame:
    """Best-source choice over samples that are already enriched."""
    return select_priority_source(enriched, ranks, [*ENTITY, "metric", "date"]).select(*ENRICHED_COLUMNS)


def metric_facts_of(best: DataFrame) -> DataFrame:
    """Facts of samples whose source has already been chosen."""
    return metric_facts(best, ENTITY)


def best_source_facts(enriched: DataFrame, ranks: DataFrame) -> DataFrame:
    """Facts of the best-ranked source per person, metric and day, chosen on pre-aggregated rows.

    Samples are first aggregated per source (partially, before any shuffle); the
    source choice then runs over those compact rows, a handful per person-day, and
    the chosen rows are merged.  One scan of the samples, and only aggregates move.
    """
    per_source = metric_facts(enriched, ENTITY, by_source=True)
    chosen = select_priority_source(per_source, ranks, [*ENTITY, "metric", "date"], compact=True)
    return merge_facts(chosen, ENTITY)


def health_facts(records: DataFrame, ranks: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    enriched = filter_types(enrich_samples(records), "metric", metrics or ROLLUP_METRICS)
    return best_source_facts(enriched, ranks)


def activity_summary(summaries: DataFrame) -> DataFrame:
    """Typed activity-ring figures, one row per person and day (largest value per column)."""
    typed = summaries.select(
        "person_id",
        wall_clock_date("dateComponents").alias("date"),
        to_number("activeEnergyBurned").alias("active_energy_burned"),
        to_number("appleExerciseTime").alias("apple_exercise_time"),
        to_number("appleStandHours").alias("apple_stand_hours"),
    ).where(F.col("date").isNotNull())
    return typed.groupBy("person_id", "date").agg(
        F.max("active_energy_burned").alias("active_energy_burned"),
        F.max("apple_exercise_time").alias("apple_exercise_time"),
        F.max("apple_stand_hours").alias("apple_stand_hours"),
    )


def daily_table(facts: DataFrame, group: str) -> DataFrame:
    specs = [m for m in metrics_of(group) if m.agg in ("mean", "sum")]
    return rollup_daily(facts, specs, ENTITY)


def hourly_table(facts: DataFrame, group: str, scale: int | None = 2) -> DataFrame:
    (spec,) = metrics_of(group)
    return rollup_hourly(facts, spec, ENTITY, scale)


def mindful_totals(facts: DataFrame) -> DataFrame:
    return session_totals(facts, ENTITY)


def sleep_stage_hours(facts: DataFrame) -> DataFrame:
    return pivot_stage_durations(facts, ENTITY)


def sleep_bounds(facts: DataFrame) -> DataFrame:
    return session_bounds(facts, ENTITY)


def sleep_daily(facts: DataFrame, scale: int | None = 2) -> DataFrame:
    return sleep_summary(facts, ENTITY, scale)


def daily_activity(facts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Energy, flights and mindfulness from samples, joined to the activity rings."""
    energy = daily_table(facts, "health_daily_activity")
    mindful = mindful_totals(facts)
    rings = activity_summary(summaries)
    keys = [*ENTITY, "date"]
    joined = energy.join(mindful, keys, "full").join(rings, keys, "full")
    return joined.select(
        *keys,
        F.round("mindful_duration", 2).alias("mindful_duration"),
        "mindful_count",
        F.round("basal_energy_kcal", 2).alias("basal_energy_kcal"),
        F.round("active_energy_burned", 2).alias("active_energy_burned"),
        F.round("apple_stand_hours", 2).alias("apple_stand_hours"),
        F.round("flight_climbed", 2).alias("flight_climbed"),
        F.round("apple_exercise_time", 2).alias("apple_exercise_time"),
    )


def metric_rollup(facts: DataFrame) -> DataFrame:
    return rollup_long(facts, NUMERIC_METRICS, ENTITY)


# Output tables of the whole health job and their keys.
HEALTH_TABLE_KEYS = {
    "health_walking_daily": ["person_id", "date"],
    "health_daily_activity": ["person_id", "date"],
    "health_steps_hourly": ["person_id", "date", "hour"],
    "health_running_daily": ["person_id", "date"],
    "health_sleep_daily": ["person_id", "date"],
    "health_fitness_daily": ["person_id", "date"],
    "health_low_hr_hourly": ["person_id", "date", "hour"],
    "health_blood_glucose_hourly": ["person_id", "date", "hour"],
    "health_heart_rate_hourly": ["person_id", "date", "hour"],
}


def health_tables(facts: DataFrame, summaries: DataFrame) -> dict[str, DataFrame]:
    """The nine health tables from one facts table."""
    return {
        "health_walking_daily": daily_table(facts, "health_walking_daily"),
        "health_daily_activity": daily_activity(facts, summaries),
        "health_steps_hourly": hourly_table(facts, "health_steps_hourly"),
        "health_running_daily": daily_table(facts, "health_running_daily"),
        "health_sleep_daily": sleep_daily(facts),
        "health_fitness_daily": daily_table(facts, "health_fitness_daily"),
        "health_low_hr_hourly": hourly_table(facts, "health_low_hr_hourly"),
        "health_blood_glucose_hourly": hourly_table(facts, "health_blood_glucose_hourly"),
        "health_heart_rate_hourly": hourly_table(facts, "health_heart_rate_hourly"),
    }


__all__ = ["METRICS", "HEALTH_TABLE_KEYS", "activity_summary", "best_source_samples", "daily_activity",
           "daily_table", "enrich_samples", "health_facts", "health_tables", "hourly_table", "metric_rollup",
           "mindful_totals", "sleep_bounds", "sleep_daily", "sleep_stage_hours", "sparse_rows_dropped"]


def source_coverage(records: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per person, metric and source: days with samples, samples, and days it is the chosen source.

    Shows how the source ranking plays out: which devices a person's days rely on and
    how often a source's samples are discarded.  Unranked sources count their days
    and samples but never win.  Samples are counted per source and day map-side first;
    the per-day choice then runs over those few rows per day.
    """
    enriched = filter_types(enrich_samples(records), "metric", ROLLUP_METRICS)
    per_day = enriched.groupBy(*ENTITY, "metric", "date", "source").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_day.join(ranks.select(F.col("source_name").alias("source"), "priority"), "source", "left")
    best = F.min("priority").over(Window.partitionBy(*ENTITY, "metric", "date"))
    flagged = ranked.withColumn("chosen", F.col("priority").isNotNull() & (F.col("priority") == best))
    return flagged.groupBy(*ENTITY, "metric", "source").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("samples"),
        F.count_if("chosen").alias("chosen_days"),
    )


def late_samples(records: DataFrame, ranks: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per person and metric: samples recorded late, and the days late samples re-decide.

    A sample is late when it was created more than ``late_after_hours`` after it
    ended.  ``days_changed`` counts person-days whose chosen source differs between
    all samples and on-time samples only: the days an incremental load must
    recompute when late rows arrive.  Samples are aggregated per source and day
    map-side before the per-day choice, so no raw rows are shuffled.
    """
    enriched = filter_types(enrich_samples(records), "metric", ROLLUP_METRICS)
    lag_hours = (F.unix_seconds("created_ts") - F.unix_seconds("end_ts")) / F.lit(3600.0)
    flagged = enriched.withColumn("late", F.coalesce(lag_hours > F.lit(late_after_hours), F.lit(False)))
    per_source = (flagged.groupBy(*ENTITY, "metric", "date", "source")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late"),
                       F.max(F.when(F.col("late"), lag_hours)).alias("max_lag_hours")))
    ranked = per_source.join(ranks.select(F.col("source_name").alias("source"), "priority"), "source", "left")
    day = Window.partitionBy(*ENTITY, "metric", "date")
    on_time = F.when(F.col("n") > F.col("n_late"), F.col("priority"))
    decided = ranked.select(*ENTITY, "metric", "date", "n", "n_late", "max_lag_hours",
                            F.min("priority").over(day).alias("best_all"),
                            F.min(on_time).over(day).alias("best_on_time"))
    per_day = decided.groupBy(*ENTITY, "metric", "date").agg(
        F.sum("n").alias("n"), F.sum("n_late").alias("n_late"), F.max("max_lag_hours").alias("max_lag_hours"),
        (~F.first("best_all").eqNullSafe(F.first("best_on_time"))).alias("changed"))
    return per_day.groupBy(*ENTITY, "metric").agg(
        F.sum("n").alias("samples"),
        F.sum("n_late").alias("late_samples"),
        F.round(F.max("max_lag_hours") / F.lit(24.0), 2).alias("max_delay_days"),
        F.count_if("changed").alias("days_changed"),
    )


def daily_baseline(rollup: DataFrame, days: int = 28) -> DataFrame:
    """Each daily figure of a metric rollup against the person's own preceding ``days`` calendar days."""
    before = (Window.partitionBy("person_id", "metric").orderBy(F.unix_date("date")).rangeBetween(-days, -1))
    mean, spread = F.col("baseline_mean"), F.col("spread")
    deviation = (F.col("value") - mean) / F.col("baseline_sd")
    return (rollup.where(F.col("hour").isNull())
            .select("person_id", "metric", "date", "value",
                    F.count("value").over(before).cast("int").alias("baseline_days"),
                    F.avg("value").over(before).alias("baseline_mean"),
                    F.stddev_samp("value").over(before).alias("spread"))
            .withColumn("baseline_sd", F.when(spread < F.abs(mean) * 1e-6, 0.0).otherwise(spread))
            .withColumn("deviation", F.when(F.col("baseline_sd") > 0,
                                            F.when(F.abs(deviation) < 1e-9, 0.0).otherwise(deviation)))
            .drop("spread"))
