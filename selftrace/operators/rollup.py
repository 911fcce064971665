"""Aggregations: metric facts, daily and hourly rollups, sessions, sleep, profiles.

Health rollups go through one compact long table, the *facts*: one row per entity,
date, metric, hour (hourly metrics only) and sleep stage (sleep only) with the count,
sum of values, total seconds, first start, last end and source of its samples.  It
is a partial aggregate of the samples, so every daily or hourly table is a cheap
regrouping of it, and all of them share the one shuffle that feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selftrace.functions.text import suffix_after
from selftrace.functions.time import duration
from selftrace.specs import HOURLY_METRICS, SLEEP_STAGES, MetricSpec

SLEEP_METRIC = "SleepAnalysis"
MINDFUL_METRIC = "MindfulSession"


FACT_KEYS = ["date", "metric", "hour", "stage"]


def metric_facts(samples: DataFrame, entity_cols: list[str], by_source: bool = False) -> DataFrame:
    """Partial aggregate of samples by entity, date, metric, hour and sleep stage.

    With ``by_source`` the source is a key too, so a source choice can be made on
    these compact rows afterwards (see :func:`merge_facts`).
    """
    hour_key = F.when(F.col("metric").isin(HOURLY_METRICS), F.col("hour")).cast("int")
    stage_key = F.when(F.col("metric") == SLEEP_METRIC, suffix_after(F.col("original_value"), SLEEP_METRIC))
    keys = [*entity_cols, *FACT_KEYS, *(["source"] if by_source else [])]
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum("value").alias("value_sum"),
            F.sum(duration("start_ts", "end_ts", "seconds")).alias("seconds"),
            F.min("start_ts").alias("first_start"),
            F.max("end_ts").alias("last_end")]
    if not by_source:
        aggs.append(F.min("source").alias("source"))
    return (samples
            .withColumn("hour", hour_key)
            .withColumn("stage", stage_key)
            .groupBy(*keys)
            .agg(*aggs))


def merge_facts(facts: DataFrame, entity_cols: list[str]) -> DataFrame:
    """Combine per-source facts of the same entity, date, metric, hour and stage."""
    return facts.groupBy(*entity_cols, *FACT_KEYS).agg(
        F.sum("n").alias("n"),
        F.sum("value_sum").alias("value_sum"),
        F.sum("seconds").alias("seconds"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
        F.min("source").alias("source"))


def _metric_value(spec: MetricSpec) -> Column:
    if spec.agg == "sum":
        return F.sum(F.when(F.col("metric") == spec.metric, F.col("value_sum")))
    return (F.sum(F.when(F.col("metric") == spec.metric, F.col("value_sum")))
            / F.sum(F.when(F.col("metric") == spec.metric, F.col("n"))))


def rollup_daily(facts: DataFrame, specs: list[MetricSpec], entity_cols: list[str], scale: int | None = 2) -> DataFrame:
    """One row per entity and date with any of ``specs``: sum or mean per metric, wide."""
    metrics = [s.metric for s in specs]
    values = [_metric_value(s) for s in specs]
    if scale is not None:
        values = [F.round(v, scale) for v in values]
    return (facts.where(F.col("metric").isin(metrics))
            .groupBy(*entity_cols, "date")
            .agg(*[v.alias(s.column) for v, s in zip(values, specs)]))


def rollup_hourly(facts: DataFrame, spec: MetricSpec, entity_cols: list[str], scale: int | None = 2) -> DataFrame:
    """One row per entity, date and hour with samples of ``spec``; empty hours give no row."""
    value = F.col("value_sum") if spec.agg == "sum" else F.col("value_sum") / F.col("n")
    if scale is not None:
        value = F.round(value, scale)
    return (facts.where(F.col("metric") == spec.metric)
            .select(*entity_cols, "date", "hour", value.alias(spec.column)))


def rollup_long(facts: DataFrame, specs: list[MetricSpec], entity_cols: list[str]) -> DataFrame:
    """All numeric rollups in one long table: entity, metric, date, hour, agg, value."""
    agg_of = F.coalesce(*[F.when(F.col("metric") == s.metric, F.lit(s.agg)) for s in specs])
    value = F.when(agg_of == "sum", F.col("value_sum")).otherwise(F.col("value_sum") / F.col("n"))
    return (facts.where(F.col("metric").isin([s.metric for s in specs]))
            .select(*entity_cols, "metric", "date", "hour", agg_of.alias("agg"), value.alias("value")))


def session_totals(facts: DataFrame, entity_cols: list[str], metric: str = MINDFUL_METRIC) -> DataFrame:
    """Per date: minutes of end minus start summed (overlaps not merged) and session count."""
    return (facts.where(F.col("metric") == metric)
            .groupBy(*entity_cols, "date")
            .agg((F.sum("seconds") / F.lit(60.0)).alias("mindful_duration"),
                 F.sum("n").cast("long").alias("mindful_count")))


def pivot_stage_durations(facts: DataFrame, entity_cols: list[str], stages: dict[str, str] = SLEEP_STAGES,
                          unit_seconds: float = 3600.0) -> DataFrame:
    """Hours per date and stage; a stage absent that day is NULL."""
    sleep = facts.where(F.col("metric") == SLEEP_METRIC)
    return sleep.groupBy(*entity_cols, "date").agg(*[
        (F.sum(F.when(F.col("stage") == stage, F.col("seconds"))) / F.lit(unit_seconds)).alias(column)
        for stage, column in stages.items()
    ])


def session_bounds(facts: DataFrame, entity_cols: list[str]) -> DataFrame:
    """Per date: earliest start, latest end, their gap in hours, and the day's source."""
    sleep = facts.where(F.col("metric") == SLEEP_METRIC)
    return (sleep.groupBy(*entity_cols, "date")
            .agg(F.min("source").alias("source_name"),
                 F.min("first_start").alias("bed_time"),
                 F.max("last_end").alias("awake_time"))
            .withColumn("time_in_bed", duration("bed_time", "awake_time", "hours")))


def sleep_summary(facts: DataFrame, entity_cols: list[str], scale: int | None = 2) -> DataFrame:
    """Stage hours and bounds per night, with total sleep and awake time imputed.

    ``total_sleep`` is InBed, else AsleepUnspecified (never a sum of stages).  A
    missing ``awake`` becomes time in bed minus total sleep, on whole seconds, unless
    the two are equal; nights with negative ``awake`` are dropped.
    """
    sleep = facts.where(F.col("metric") == SLEEP_METRIC)
    secs = {column: F.sum(F.when(F.col("stage") == stage, F.col("seconds"))) for stage, column in SLEEP_STAGES.items()}
    nightly = sleep.groupBy(*entity_cols, "date").agg(
        F.min("source").alias("source_name"),
        F.min("first_start").alias("bed_time"),
        F.max("last_end").alias("awake_time"),
        *[v.alias(f"_{k}") for k, v in secs.items()],
    )
    bed_secs = F.unix_seconds("awake_time") - F.unix_seconds("bed_time")
    total_secs = F.coalesce(F.col("_in_bed"), F.col("_asleep_unspecified"))
    gap = bed_secs - total_secs
    awake_secs = F.coalesce(F.col("_awake_stage"), F.nullif(gap, F.lit(0)))

    def hours(c: Column) -> Column:
        return c / F.lit(3600.0) if scale is None else F.round(c / F.lit(3600.0), scale)

    out = nightly.select(
        *entity_cols, "date", "source_name", "bed_time", "awake_time",
        hours(bed_secs).alias("time_in_bed"),
        hours(total_secs).alias("total_sleep"),
        hours(awake_secs).alias("awake"),
        hours(F.col("_asleep_core")).alias("asleep_core"),
        hours(F.col("_asleep_deep")).alias("asleep_deep"),
        hours(F.col("_asleep_rem")).alias("asleep_rem"),
        hours(F.col("_asleep_unspecified")).alias("asleep_unspecified"),
        awake_secs.alias("_awake_secs"),
    )
    return out.where(F.col("_awake_secs").isNull() | (F.col("_awake_secs") >= 0)).drop("_awake_secs")


def value_counts(df: DataFrame, cols: list[str], name: str = "n_rows") -> DataFrame:
    """Rows per value (or value tuple) of ``cols``; partial counts run map-side."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def profile_columns(df: DataFrame, key: str) -> DataFrame:
    """Per column: non-NULL count and row count, plus NULL keys and the smallest key, in one pass."""
    aggs = [F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(df.columns)]
    aggs += [F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(key).isNull()).alias("_null_keys"),
             F.min(key).alias("_min_key")]
    stats = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', nn_{i}" for i, c in enumerate(df.columns))
    return stats.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, non_null)",
                            "_rows as rows", "_null_keys as null_keys", "_min_key as min_key") \
        .select("column_name", F.col("non_null").cast("long"), F.col("rows").cast("long"),
                F.col("null_keys").cast("long"), F.col("min_key").cast("long"))
