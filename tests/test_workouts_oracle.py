"""Workout jobs against the reference SQL, plus ingest idempotency."""

import datetime

import pytest
from selftrace.plans import workouts as plan
from selftrace.sources.store import VersionedTable

CASES = [
    ("tables", "WORKOUT_TABLES_SQL"),
    ("events", "WORKOUT_EVENTS_SQL"),
    ("metrics", "WORKOUT_METRICS_SQL"),
    ("metric_orphans", "WORKOUT_METRIC_ORPHANS_SQL"),
    ("sport_counts", "WORKOUT_SPORT_COUNTS_SQL"),
    ("conform_metrics", "CONFORM_WORKOUT_METRICS_SQL"),
    ("new_ids", "WORKOUT_NEW_IDS_SQL"),
    ("ledger_add", "WORKOUT_LEDGER_ADD_SQL"),
    ("ledger_remove", "WORKOUT_LEDGER_REMOVE_SQL"),
    ("snapshot_archive", "WORKOUT_SNAPSHOT_ARCHIVE_SQL"),
    ("incremental_ingest", "WORKOUT_INCREMENTAL_INGEST_SQL"),
    ("weekly_load", "WORKOUT_WEEKLY_LOAD_SQL"),
    ("heart_rate", "WORKOUT_HEART_RATE_SQL"),
]


def test_second_ingest_takes_nothing(spark, sf_small, tmp_path):
    from selftrace.jobs.common import read
    raw = read(spark, sf_small, "workouts")
    ledger = VersionedTable(spark, str(tmp_path / "ledger"))
    ledger.write(read(spark, sf_small, "workout_ledger").select("activity_id"))
    first = plan.ingest_new(raw, ledger, str(tmp_path / "raw"), str(tmp_path / "archive"))
    n_first = first.count()
    assert n_first > 0
    again = plan.ingest_new(raw, ledger, str(tmp_path / "raw"), str(tmp_path / "archive"))
    assert again.count() == 0
    stored = spark.read.parquet(str(tmp_path / "raw")).count()
    assert stored == n_first
    ids = {r.activity_id for r in ledger.read().collect()}
    assert {str(r.id) for r in first.select("id").collect()} <= ids


def test_a_later_sparse_summary_does_not_hide_a_full_fetch(spark, sf_small):
    from selftrace.jobs.common import read

    raw = read(spark, sf_small, "workouts")
    full = plan.full_fetches(raw).limit(1).collect()[0]
    # Made up for the test: the same workout fetched a day later with nearly all fields missing.
    sparse = {c: None for c in raw.columns} | {"id": full.id, "person_id": full.person_id, "name": "later",
                                               "fetched_at": full.fetched_at + datetime.timedelta(days=1)}
    rows = spark.createDataFrame([full, tuple(sparse[c] for c in raw.columns)], raw.schema)
    assert [r.activity_name for r in plan.wide_table(rows).collect()] == [full.name]


def test_samples_count_in_every_workout_they_fall_into(spark):
    at = lambda hour, second=0: datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(hours=hour, seconds=second)
    sessions = [(1, 10, at(0), at(2), 90.0), (1, 11, at(1), at(3), None), (2, 12, at(0), at(24 * 400), None), (3, 13, at(0), at(0), 1.0),
                (1, 14, at(50), at(90), None)]
    samples = [(1, at(0), 100.0), (1, at(1, 5), 120.0), (1, at(1, 5), 120.0), (1, at(2), 80.0), (1, at(3), 200.0), (1, at(0, -1), 1.0),
               (2, at(24 * 399), 60.0), (3, at(0), 5.0), (9, at(1), 7.0), (1, at(89), 70.0)]
    rows = plan.heart_rate_during(spark.createDataFrame(sessions, "person_id long, activity_id long, start_date timestamp, end timestamp, reported_hr double"),
                                  spark.createDataFrame(samples, "person_id long, ts timestamp, value double")).collect()
    want = {i: [v for p, ts, v in samples if p == person and start <= ts < end] for person, i, start, end, _ in sessions}
    assert {r.activity_id: (r.n_samples, r.mean_hr, r.max_hr) for r in rows} == {
        i: (len(v), pytest.approx(sum(v) / len(v)) if v else None, max(v, default=None)) for i, v in want.items()}
