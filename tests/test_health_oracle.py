"""Health jobs against the reference SQL at sf0.01."""

import pytest

from selftrace.jobs import health
from selftrace.plans import health_sql
from tests.oracle import assert_same_rows

CASES = [
    ("records_enriched", "HEALTH_RECORDS_ENRICHED_SQL"),
    ("best_source", "HEALTH_BEST_SOURCE_SQL"),
    ("sparse_rows", "HEALTH_SPARSE_ROWS_SQL"),
    ("walking_daily", "HEALTH_WALKING_DAILY_SQL"),
    ("fitness_daily", "HEALTH_FITNESS_DAILY_SQL"),
    ("running_daily", "HEALTH_RUNNING_DAILY_SQL"),
    ("daily_activity", "HEALTH_DAILY_ACTIVITY_SQL"),
    ("steps_hourly", "HEALTH_STEPS_HOURLY_SQL"),
    ("heart_rate_hourly", "HEALTH_HEART_RATE_HOURLY_SQL"),
    ("blood_glucose_hourly", "HEALTH_BLOOD_GLUCOSE_HOURLY_SQL"),
    ("low_hr_hourly", "HEALTH_LOW_HR_HOURLY_SQL"),
    ("sleep_daily", "HEALTH_SLEEP_DAILY_SQL"),
    ("sleep_stage_hours", "SLEEP_STAGE_HOURS_SQL"),
    ("sleep_session_bounds", "SLEEP_SESSION_BOUNDS_SQL"),
    ("mindful_totals", "MINDFUL_SESSION_TOTALS_SQL"),
    ("activity_summary", "HEALTH_ACTIVITY_SUMMARY_SQL"),
    ("metric_rollup", "HEALTH_METRIC_ROLLUP_SQL"),
    ("type_counts", "HEALTH_TYPE_COUNTS_SQL"),
    ("source_coverage", "HEALTH_SOURCE_COVERAGE_SQL"),
    ("late_samples", "HEALTH_LATE_SAMPLES_SQL"),
    ("daily_baseline", "HEALTH_DAILY_BASELINE_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_health_job_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(getattr(health, job)(spark, sf_mid), getattr(health_sql, sql), sf_mid, tol=1e-9)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] in ("best_source", "sleep_daily", "daily_activity")])
def test_health_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(getattr(health, job)(spark, odd_dir), getattr(health_sql, sql), odd_dir, tol=1e-9)
