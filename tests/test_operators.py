"""Operators and column functions on small hand-built rows, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from selftrace.functions import (
    combine_date_time,
    defang_text,
    extract_channel_id,
    extract_content_id,
    format_iso_utc,
    parse_timestamp,
    recode,
    split_camel_case,
    split_to_columns,
    strip_whitespace,
    suffix_after,
    to_number,
)
from selftrace.functions.text import clean_column_name, html_unescape
from selftrace.operators.cleaning import drop_sparse_rows, flatten_structs, standardise_columns
from selftrace.operators.load import (
    conform_to_schema,
    reconcile_counts,
    reconcile_values,
    split_rejects,
    upsert,
    upsert_stats,
)
from selftrace.operators.ranking import sample_per_group, select_priority_source
from selftrace.plans import health as health_plan
from selftrace.specs import WORKOUT_METRICS_SPEC


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first().o


def test_parse_timestamp_layouts_and_zones(spark):
    cases = {
        "2024-03-29T15:04:46.123456Z": dt.datetime(2024, 3, 29, 15, 4, 46),
        "Jun 1, 2024, 12:00:00 PM BST": dt.datetime(2024, 6, 1, 11, 0),
        "Jun 1, 2024, 12:00:00 PM BST": dt.datetime(2024, 6, 1, 11, 0),
        "2024-06-01 12:00:00+0530": dt.datetime(2024, 6, 1, 6, 30),
        "2024-06-01 12:00:00 +05:30": dt.datetime(2024, 6, 1, 6, 30),
        "2024-06-01 12:00:00 -0400": dt.datetime(2024, 6, 1, 16, 0),
        "2024-6-1T2:3:4": dt.datetime(2024, 6, 1, 2, 3, 4),
        "2024-06-01 1:30PM": dt.datetime(2024, 6, 1, 13, 30),
        "not a time": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.o for r in rows.select("v", parse_timestamp("v").alias("o")).collect()}
    assert got == cases


def test_local_date_and_hour_use_the_written_wall_clock(spark):
    df = spark.createDataFrame([(1, "HKQuantityTypeIdentifierStepCount", "Wrist Watch ", "s", "d", "count",
                                 "2024-06-02 00:05:00 +0100", "2024-06-01 23:50:00 +0100",
                                 "2024-06-01 23:55:00 +0100", "12")],
                               "person_id bigint, type string, sourceName string, sourceVersion string, "
                               "device string, unit string, creationDate string, startDate string, "
                               "endDate string, value string")
    row = health_plan.enrich_samples(df).first()
    assert (row.metric, row.source, row.date, row.hour) == ("StepCount", "Wrist Watch", dt.date(2024, 6, 2), 23)
    assert row.start_ts == dt.datetime(2024, 6, 1, 22, 50)


def test_to_number_defaults(spark):
    df = spark.createDataFrame([("2.5",), ("abc",), (None,), ("NaN",), ("1d",), (" 3 ",), ("1e999",)], "v string")
    assert [r.o for r in df.select(to_number("v", 1.0).alias("o")).collect()] == [2.5, 1.0, 1.0, 1.0, 1.0, 3.0, 1.0]
    assert [r.o for r in df.select(to_number("v").alias("o")).collect()] == [2.5, None, None, None, None, 3.0, None]


def test_text_functions(spark):
    assert _one(spark, suffix_after("v", "Identifier"), "HKCategoryTypeIdentifierSleepAnalysis") == "SleepAnalysis"
    assert _one(spark, suffix_after("v", "Identifier"), "Plain") == "Plain"
    assert _one(spark, strip_whitespace("v"), "\t Watch ") == "Watch"
    assert _one(spark, split_to_columns("v", "-", 1), "3-so-so") == "so-so"
    assert _one(spark, split_camel_case(recode("v", {"Workout": "Martial Arts"})), "Workout") == "Martial Arts"
    assert _one(spark, split_camel_case("v"), "TrailRun") == "Trail Run"
    assert _one(spark, split_camel_case("v"), "EBikeRide") == "EBike Ride"
    assert _one(spark, defang_text("v"), "=see https://example.com") == "'=see https[://]example.com"
    assert _one(spark, combine_date_time(F.lit("2024-01-02"), F.col("v")), "6:00 am") == "2024-01-02 6:00AM"
    assert _one(spark, html_unescape("v"), "Rock &amp; Roll &#39;n&#39; &amp;lt;") == "Rock & Roll 'n' &lt;"


def test_url_ids(spark):
    urls = ["/watch?v=abc&list=x", "/playlist?list=PL1", "/post/p9", "/about", None]
    df = spark.createDataFrame([(u,) for u in urls], "v string")
    assert [r.o for r in df.select(extract_content_id("v").alias("o")).collect()] == ["abc", "PL1", "p9", None, None]
    ch = spark.createDataFrame([("https://x/channel/UC1&a=b",), ("https://x/user/u",)], "v string")
    assert [r.o for r in ch.select(extract_channel_id("v").alias("o")).collect()] == ["UC1", None]


def test_iso_text_is_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = _one(spark, format_iso_utc(parse_timestamp("v")), "2024-06-01T12:00:00Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert text == "2024-06-01T12:00:00Z"


def test_column_names():
    assert clean_column_name(" Category A ") == "category_a"
    assert clean_column_name("sourceName") == "source_name"
    assert clean_column_name("AsleepREM") == "asleep_rem"


def test_standardise_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`aB` int, `a_b` int")
    try:
        standardise_columns(df)
    except ValueError:
        return
    raise AssertionError("collision not detected")


def test_sparse_rows_count_empty_strings_as_filled(spark):
    df = spark.createDataFrame([("", None, "x"), (None, None, "x")], "a string, b string, c string")
    assert drop_sparse_rows(df, 2).count() == 1


def test_flatten_names_leaves(spark):
    df = spark.createDataFrame([((("v1",),),)], "snippet struct<resourceId: struct<videoId: string>>")
    assert flatten_structs(df).columns == ["snippet_resource_id_video_id"]


def test_best_source_per_day(spark):
    ranks = spark.createDataFrame([("A", 1), ("B", 2)], "source_name string, priority int")
    rows = [(1, "StepCount", "A", dt.date(2024, 1, 1), 9, 100.0), (1, "StepCount", "A", dt.date(2024, 1, 1), 9, 50.0),
            (1, "StepCount", "B", dt.date(2024, 1, 1), 10, 70.0), (1, "StepCount", "C", dt.date(2024, 1, 2), 8, 5.0)]
    df = spark.createDataFrame(rows, "person_id bigint, metric string, source string, date date, hour int, value double")
    best = select_priority_source(df, ranks, ["person_id", "metric", "date"])
    got = best.groupBy("date", "hour").agg(F.sum("value").alias("s")).collect()
    assert [(r.date, r.hour, r.s) for r in got] == [(dt.date(2024, 1, 1), 9, 150.0)]


def _sleep(spark, stages):
    def at(hour_minute):
        day = 1 if hour_minute[0] >= 12 else 2
        return dt.datetime(2024, 1, day, *hour_minute)

    rows = [(1, "SleepAnalysis", "A", at(s), at(e), dt.datetime(2024, 1, 2, 8), dt.date(2024, 1, 2), 0,
             f"HKCategoryValueSleepAnalysis{stage}", 1.0)
            for stage, s, e in stages]
    schema = ("person_id bigint, metric string, source string, start_ts timestamp, end_ts timestamp, "
              "created_ts timestamp, date date, hour int, original_value string, value double")
    return health_plan.sleep_daily(health_plan.metric_facts_of(spark.createDataFrame(rows, schema)))


def test_sleep_imputation(spark):
    two_in_bed = _sleep(spark, [("InBed", (23, 0), (3, 0)), ("InBed", (3, 30), (7, 0))]).first()
    assert (two_in_bed.time_in_bed, two_in_bed.total_sleep, two_in_bed.awake) == (8.0, 7.5, 0.5)
    unspecified = _sleep(spark, [("AsleepUnspecified", (23, 0), (7, 0))]).first()
    assert (unspecified.total_sleep, unspecified.awake) == (8.0, None)
    assert _sleep(spark, [("InBed", (23, 0), (7, 0)), ("InBed", (23, 0), (7, 0))]).count() == 0


def test_conform_clamps_and_rounds(spark):
    row = {c.name: None for c in WORKOUT_METRICS_SPEC.columns}
    row.update(activity_id=1, max_heartrate=300.0, moving_time=1000.5, suffer_score=None, distance=12.25)
    schema = ", ".join(f"{c.name} {'bigint' if c.name == 'activity_id' else 'double'}"
                       for c in WORKOUT_METRICS_SPEC.columns)
    out = conform_to_schema(spark.createDataFrame([row], schema), WORKOUT_METRICS_SPEC).first()
    assert out.max_heartrate == 255 and out.moving_time == Decimal("999.99") and out.suffer_score is None
    assert out.distance == Decimal("12.3")
    flagged = conform_to_schema(spark.createDataFrame([row], schema), WORKOUT_METRICS_SPEC, mode="reject").first()
    assert flagged.out_of_range == ["moving_time", "max_heartrate"]


def test_upsert_and_stats(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k int, v string")
    batch = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    merged = sorted(tuple(r) for r in upsert(target, batch, ["k"]).collect())
    assert merged == [(1, "a"), (2, None), (3, "c"), (4, "d")]
    unique = sorted(tuple(r) for r in upsert(target, batch, ["k"], batch_unique=True).collect())
    assert unique == merged
    stats = upsert_stats(target, batch, ["k"], ["v"]).first()
    assert (stats.added, stats.updated, stats.unchanged) == (1, 1, 1)


def test_ordered_upsert_ignores_older_batches(spark):
    target = spark.createDataFrame([(1, "new", 5)], "k int, v string, version int")
    older = spark.createDataFrame([(1, "old", 3)], "k int, v string, version int")
    assert upsert(target, older, ["k"], ["version"]).first().v == "new"


def test_rejects_list_null_rules_in_order(spark):
    df = spark.createDataFrame([(1, None, None), (2, "x", "y")], "id int, a string, b string")
    accepted, rejected = split_rejects(df, ["b", "a"])
    assert accepted.count() == 1
    assert rejected.first().failed == ["b", "a"]


def test_reconcile_counts_and_values(spark):
    staged = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", 1)], "k int, v string, w int")
    loaded = spark.createDataFrame([(1, "a", None), (2, "x", None), (4, "d", 1)], "k int, v string, w int")
    r = reconcile_counts("t", staged, loaded, ["k"]).first()
    assert (r.staged_rows, r.loaded_rows, r.missing, r.extra, r.changed) == (3, 3, 1, 1, 1)
    diffs = reconcile_values(staged, loaded, ["k"], ["v", "w"]).collect()
    assert [(d.k, d.field, d.expected, d.actual) for d in diffs] == [(2, "v", "b", "x")]


def test_sample_per_group_is_exact_and_reproducible(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), F.col("id")).unionByName(
        spark.range(0, 5).select(F.lit(7).cast("long").alias("g"), F.lit(1).cast("long").alias("id")))
    first = sample_per_group(df, "g", 100, seed=42)
    sizes = {r.g: r["count"] for r in first.groupBy("g").count().collect()}
    assert sizes == {0: 100, 1: 100, 2: 100, 7: 5}
    again = sample_per_group(df, "g", 100, seed=42)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.exceptAll(df).isEmpty()


def test_title_override_keeps_a_null_first_title(spark):
    from selftrace.plans import video as video_plan

    history = spark.createDataFrame([(1, 1, "Liked", dt.datetime(2024, 1, 1), "v1", "html title", None)],
                                    "person_id bigint, doc_id bigint, activity_type string, published_at timestamp, "
                                    "content_id string, content_title string, channel_title string")
    likes = spark.createDataFrame([(1, 0, 0, "v1", None, "d-old"), (1, 0, 1, "v1", "later", None)],
                                  "person_id bigint, page int, position int, content_id string, content_title string, "
                                  "content_desc string")
    subs = spark.createDataFrame([], "person_id bigint, page int, position int, channel_title string, "
                                     "channel_desc string, channel_thumbnail string")
    assert video_plan.like_title_override(history, likes).first().content_title is None
    assert video_plan.lookup_enrich(history, likes, subs).first().content_desc is None


def test_type_sample_on_real_rows(spark, sf_mid):
    from selftrace.jobs.common import read

    records = read(spark, sf_mid, "health_records")
    sizes = {r.type: r["count"] for r in records.groupBy("type").count().collect()}
    assert any(n > 1000 for n in sizes.values())
    sample = sample_per_group(records, "type", 1000, seed=42)
    got = {r.type: r["count"] for r in sample.groupBy("type").count().collect()}
    assert got == {t: min(n, 1000) for t, n in sizes.items()}
    assert sample.exceptAll(records).isEmpty()
    again = sample_per_group(records, "type", 1000, seed=42)
    assert sample.exceptAll(again).isEmpty() and again.exceptAll(sample).isEmpty()
    other = sample_per_group(records, "type", 1000, seed=7)
    assert not other.exceptAll(sample).isEmpty()
