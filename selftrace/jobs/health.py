"""Health jobs over ``health_records``, ``activity_summaries`` and ``source_ranks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selftrace.jobs.common import materialize, publish, read, run_concurrently
from selftrace.operators.ranking import sample_per_group
from selftrace.operators.rollup import value_counts
from selftrace.plans import health as plan


def metric_facts(spark: SparkSession, data_dir: str, metrics: list[str] | None = None) -> DataFrame:
    """Compact per person, date, metric, hour and stage aggregate of the best-source samples.

    ``metrics`` limits the samples to those metrics; by default all rollup metrics count.
    """
    limit = {"metrics": metrics} if metrics else {}
    return plan.health_facts(read(spark, data_dir, "health_records"), read(spark, data_dir, "source_ranks"), **limit)


def _publish(spark, data_dir, name, df) -> DataFrame:
    return publish(spark, data_dir, name, df)


def records_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every health sample parsed and tidied."""
    return plan.enrich_samples(read(spark, data_dir, "health_records"))


def best_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of rollup metrics from the best-ranked source of each person, metric and day."""
    return plan.best_source_samples(read(spark, data_dir, "health_records"), read(spark, data_dir, "source_ranks"))


def sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health samples with at least four filled attributes."""
    return plan.sparse_rows_dropped(read(spark, data_dir, "health_records"))


def walking_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of the six walking measures per person (best source), written keyed by person and date."""
    return _publish(spark, data_dir, "health_walking_daily", plan.daily_table(metric_facts(spark, data_dir),
                                                                              "health_walking_daily"))


def fitness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of the six fitness measures per person (best source), written keyed by person and date."""
    return _publish(spark, data_dir, "health_fitness_daily", plan.daily_table(metric_facts(spark, data_dir),
                                                                              "health_fitness_daily"))


def running_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of the five running measures per person (best source), written keyed by person and date."""
    return _publish(spark, data_dir, "health_running_daily", plan.daily_table(metric_facts(spark, data_dir),
                                                                              "health_running_daily"))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily basal energy, flights, mindfulness and activity rings per person, written keyed by person and date."""
    df = plan.daily_activity(metric_facts(spark, data_dir), read(spark, data_dir, "activity_summaries"))
    return _publish(spark, data_dir, "health_daily_activity", df)


def steps_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly step totals per person from the best source of each day."""
    return _publish(spark, data_dir, "health_steps_hourly", plan.hourly_table(metric_facts(spark, data_dir),
                                                                              "health_steps_hourly"))


def heart_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean heart rate per person (best source of the day), written keyed by person, date and hour."""
    return _publish(spark, data_dir, "health_heart_rate_hourly", plan.hourly_table(metric_facts(spark, data_dir),
                                                                                   "health_heart_rate_hourly"))


def blood_glucose_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean blood glucose per person (best source of the day), written keyed by person, date and hour."""
    return _publish(spark, data_dir, "health_blood_glucose_hourly",
                    plan.hourly_table(metric_facts(spark, data_dir), "health_blood_glucose_hourly"))


def low_hr_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count of low heart-rate events per person, written keyed by person, date and hour."""
    return _publish(spark, data_dir, "health_low_hr_hourly", plan.hourly_table(metric_facts(spark, data_dir),
                                                                               "health_low_hr_hourly"))


def sleep_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly sleep summary per person: bounds, time in bed, sleep, awake time and stage hours."""
    return _publish(spark, data_dir, "health_sleep_daily", plan.sleep_daily(metric_facts(spark, data_dir)))


def sleep_stage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per sleep stage per person and day (a stage absent that day is NULL)."""
    return plan.sleep_stage_hours(metric_facts(spark, data_dir))


def sleep_session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest start, latest end and their gap of each night's best-source sleep records."""
    return plan.sleep_bounds(metric_facts(spark, data_dir))


def mindful_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mindful minutes and session count per person (no row for days without sessions)."""
    return plan.mindful_totals(metric_facts(spark, data_dir))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity-ring figures, one row per person and day."""
    return plan.activity_summary(read(spark, data_dir, "activity_summaries"))


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All numeric rollups in one long table: person, metric, date, hour, aggregate and value."""
    return plan.metric_rollup(metric_facts(spark, data_dir))


def type_sample(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """At most ``n`` raw rows per record type, drawn reproducibly with ``seed``."""
    return sample_per_group(read(spark, data_dir, "health_records"), "type", n, seed)


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per record type, to profile an export."""
    return value_counts(read(spark, data_dir, "health_records"), ["type"])


def export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole health job: nine keyed tables upserted, then a row count per table.

    The facts are computed once and written to the shared checkpoint folder; the
    nine tables are cheap regroupings of them.
    """
    facts = materialize(metric_facts(spark, data_dir))
    tables = plan.health_tables(facts, read(spark, data_dir, "activity_summaries"))

    def load(name: str, df: DataFrame):
        return lambda: _publish(spark, data_dir, name, df).count()

    counts = run_concurrently({name: load(name, df) for name, df in tables.items()})
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, samples and chosen days per person, metric and source."""
    return plan.source_coverage(read(spark, data_dir, "health_records"), read(spark, data_dir, "source_ranks"))


def late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late samples per person and metric, and the days whose chosen source they change."""
    return plan.late_samples(read(spark, data_dir, "health_records"), read(spark, data_dir, "source_ranks"))


def daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures against the person's own preceding four weeks, to spot unusual days."""
    return plan.daily_baseline(metric_rollup(spark, data_dir))
