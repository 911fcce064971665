"""Journal jobs over ``journal_entries`` (rows of mood-journal CSV exports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selftrace.jobs.common import publish, read, table
from selftrace.plans import journal as plan
from selftrace.session import materialize


def _entries(spark, data_dir) -> DataFrame:
    return plan.entries(read(spark, data_dir, "journal_entries"))


def load(spark: SparkSession, rows: DataFrame, data_dir: str) -> DataFrame:
    """Mood table upserted by (person, time); then the tag table replaced whole."""
    parsed = materialize(plan.entries(rows))
    mood = publish(spark, data_dir, "journal_mood", plan.mood_table(parsed))
    table(spark, data_dir, "journal_tags").write(plan.tag_table(parsed))
    return mood


def tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journal job over the landed entry rows of ``data_dir``."""
    return load(spark, read(spark, data_dir, "journal_entries"), data_dir)


def tables_from_exports(spark: SparkSession, csv_path: str, data_dir: str, null_value: str | None = None
                        ) -> DataFrame:
    """The journal job over CSV exports (``csv_path/person_id=<id>/*.csv``)."""
    return load(spark, plan.read_exports(spark, csv_path, null_value), data_dir)


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag table, replaced whole on each load (ids shift when entries are added above)."""
    store = table(spark, data_dir, "journal_tags")
    version = store.write(plan.tag_table(_entries(spark, data_dir)))
    return store.read(version)


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and entries per person and tag, ignoring case and edge white space."""
    return plan.tag_counts(plan.tag_table(_entries(spark, data_dir)))


def tag_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood of the entries with each tag of a person against that of the others."""
    return plan.tag_moods(_entries(spark, data_dir))
