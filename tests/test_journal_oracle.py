"""Journal jobs against the reference SQL, and the clock-change cases."""

import datetime

import pytest
from pyspark.sql import functions as F

from selftrace.functions.time import localise_to_utc
from selftrace.jobs import journal
from selftrace.plans import journal as plan
from selftrace.plans import journal_sql
from tests.oracle import assert_same_rows

CASES = [
    ("tables", "JOURNAL_TABLES_SQL"),
    ("tags", "JOURNAL_TAGS_SQL"),
    ("tag_counts", "JOURNAL_TAG_COUNTS_SQL"),
    ("tag_moods", "JOURNAL_TAG_MOODS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_journal_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(journal, job)(spark, data_dir), getattr(journal_sql, sql), data_dir)


def test_london_clock_changes(spark):
    df = spark.createDataFrame([("2024-10-27 1:30AM",), ("2024-03-31 1:30AM",), ("2024-06-01 12:00 PM",)], "t string")
    got = [r.u for r in df.select(localise_to_utc("t", "Europe/London", ("y-M-d h:ma", "y-M-d h:m a")).alias("u"))
           .collect()]
    assert got == [datetime.datetime(2024, 10, 27, 0, 30), datetime.datetime(2024, 3, 31, 1, 30),
                   datetime.datetime(2024, 6, 1, 11, 0)]


def test_tags_and_first_entry_per_time(spark):
    rows = [
        (1, 1, "2024-01-01", "Jan 1", "Monday", "9:00 AM", "3-so-so", "a | b", None, None),
        (1, 2, "2024-01-01", "Jan 1", "Monday", "9:00 AM", "4-fine", "c", None, None),
        (1, 3, "2024-01-02", "Jan 2", "Tuesday", "9:00 AM", "2-low", None, "t", "n"),
    ]
    schema = ("person_id bigint, line_no bigint, full_date string, date string, weekday string, time string, "
              "mood string, activities string, note_title string, note string")
    parsed = plan.entries(spark.createDataFrame(rows, schema))
    mood = plan.mood_table(parsed).orderBy("date_time").collect()
    assert [(r.mood_score, r.mood_category) for r in mood] == [(3, "so-so"), (2, "low")]
    tags = plan.tag_table(parsed).orderBy("id").collect()
    assert [(r.id, r.activities) for r in tags] == [(1, "a"), (2, "b"), (3, "c")]
    counts = plan.tag_counts(plan.tag_table(parsed).unionByName(
        plan.tag_table(parsed).withColumn("activities", F.upper("activities"))))
    assert {(r.tag, r.n_uses, r.n_entries) for r in counts.collect()} == {("a", 2, 1), ("b", 2, 1), ("c", 2, 1)}


def test_sequence_ids_span_buckets(spark):
    from selftrace.operators.ranking import assign_sequence_id
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("p"), (F.col("id") * 7 % 5000).alias("line"))
    got = assign_sequence_id(df, ["p"], ["line"], bucket_width=100)
    by_p = got.groupBy("p").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"),
                                F.count_distinct("id").alias("d")).collect()
    for r in by_p:
        assert r.lo == 1 and r.hi == r.n == r.d
    ordered = got.where(F.col("p") == 0).orderBy("line").select("id").collect()
    assert [r.id for r in ordered] == list(range(1, len(ordered) + 1))
