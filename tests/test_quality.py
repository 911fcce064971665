"""Cross-source jobs: reference SQL, brute-force checks and report invariants."""

import datetime
import itertools
import random
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from selftrace.functions.text import clean_column_name
from selftrace.functions.time import parse_timestamp
from selftrace.jobs import quality
from selftrace.plans import quality_sql
from selftrace.plans.daily import MEASURES, correlations
from selftrace.session import materialize
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    ("distinct_key_counts", "DISTINCT_KEY_COUNTS_SQL"),
    ("daily_life_summary", "DAILY_LIFE_SUMMARY_SQL"),
    ("reconcile_load_counts", "RECONCILE_LOAD_COUNTS_SQL"),
])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_quality_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(quality, job)(spark, data_dir), getattr(quality_sql, sql), data_dir)


def test_column_names_cover_every_column(spark, sf_mid):
    got = {(r.table_name, r.raw_name): r.clean_name for r in quality.column_name_standardise(spark, sf_mid).collect()}
    for name in ["health_records", "activity_summaries", "spending", "journal_entries", "workouts"]:
        for col in pd.read_parquet(f"{sf_mid}/{name}.parquet").columns:
            assert got[(name, col)] == clean_column_name(col)
    assert got[("spending", "TransactionID")] == "transaction_id"
    assert got[("health_records", "sourceName")] == "source_name"


def test_timestamp_report_parses_every_source_layout(spark, sf_mid):
    df = quality.timestamp_text_parse(spark, sf_mid).toPandas()
    assert df["text"].is_unique
    assert df["ok"].all()
    row = df[df["text"].str.endswith("+0100")].iloc[0]
    wall = pd.Timestamp(row["text"][:19])
    assert pd.Timestamp(row["utc"]) == wall - pd.Timedelta(hours=1)


def test_export_formats_round_trip(spark, sf_small):
    report = quality.table_export_formats(spark, sf_small).toPandas()
    assert set(report["format"]) == {"parquet", "csv", "json", "xml"}
    assert report["round_trip"].all()


def test_correlations_equal_a_plain_computation(spark):
    """Made-up days with gaps, missing figures, a constant measure and a person of two days."""
    draw = random.Random(8)
    start, rows = datetime.date(2024, 1, 1), []
    for person, n in ((1, 60), (2, 2), (3, 30)):
        for day in draw.sample(range(80), n):
            figure = lambda low, high: draw.choice([None, draw.uniform(low, high), draw.uniform(low, high)])
            rows.append((person, start + datetime.timedelta(day), figure(0, 9000), 7.5 if person == 3 else figure(4, 9), figure(1, 5),
                         figure(-5, 90), draw.choice([None, 1, 2])))
    days = {(r[0], r[1]): [*r[2:5], r[5] or 0.0, float(r[6] or 0)] for r in rows}
    want = {}
    for lag in (0, 1):
        for a, b in itertools.product(range(5), repeat=2):
            if lag == 0 and a >= b:
                continue
            for person in (1, 2, 3):
                pairs = [(v[a], days[person, day + datetime.timedelta(lag)][b]) for (p, day), v in days.items()
                         if p == person and (person, day + datetime.timedelta(lag)) in days]
                pairs = [pair for pair in pairs if None not in pair]
                if pairs:
                    x, y = np.array(pairs).T
                    r = None if len(pairs) < 3 or np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1]
                    want[person, MEASURES[a], MEASURES[b], lag] = (len(pairs), r)
    frame = spark.createDataFrame(rows, "person_id long, date date, steps double, total_sleep double, mood double, spend double, workouts long")
    got = {tuple(r)[:4]: (r.n_days, r.r) for r in correlations(frame).collect()}
    assert got.keys() == want.keys()
    for key, (n, r) in want.items():
        assert got[key] == (n, None if r is None else pytest.approx(r, abs=1e-9)), key


def test_correlations_use_unrounded_days(spark, sf_mid):
    rows = quality.daily_life_correlations(spark, sf_mid).collect()
    days = quality.daily_life_summary(spark, sf_mid).toPandas()
    both = days.dropna(subset=["steps", "total_sleep"]).groupby("person_id")
    got = {r.person_id: (r.n_days, r.r) for r in rows if (r.measure_a, r.measure_b, r.lag_days) == ("steps", "total_sleep", 0)}
    assert {p: n for p, (n, _) in got.items()} == both.size().to_dict()
    for person, part in both:
        if got[person][1] is not None:
            assert got[person][1] == pytest.approx(part["steps"].corr(part["total_sleep"]), abs=1e-2)


def test_plain_timestamps_are_read_about_as_fast_as_by_a_cast(spark):
    """Made-up texts of the health export layout; the layouts are for those that Spark's cast cannot read."""
    texts = materialize(spark.range(400_000).select(F.date_format(F.timestamp_seconds(F.col("id") * 61), "yyyy-MM-dd HH:mm:ss +0100").alias("text")))

    def seconds(read) -> float:
        def once():
            began = time.perf_counter()
            texts.select(read).write.format("noop").mode("overwrite").save()
            return time.perf_counter() - began
        return min(once() for _ in range(3))

    assert seconds(parse_timestamp("text")) < 0.5 + 5 * seconds(F.col("text").try_cast("timestamp"))
    assert texts.where(~parse_timestamp("text").eqNullSafe(F.col("text").try_cast("timestamp"))).isEmpty()
