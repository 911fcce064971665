"""Inputs that change between runs, and markup that exports seldom hold; all rows are made up."""

from pyspark.sql import functions as F

from selftrace.functions.text import html_unescape
from selftrace.functions.time import format_iso_utc
from selftrace.jobs import common, quality
from selftrace.operators.load import upsert
from selftrace.plans.video import parse_entries


def test_published_table_follows_a_shrunk_input(spark, tmp_path):
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k long, v string")
    args = spark, str(tmp_path), "shrinking"
    assert common.publish(*args, rows((1, "a"), (2, "b"))).count() == 2
    assert [tuple(r) for r in common.publish(*args, rows((2, "c"))).collect()] == [(2, "c")]
    common.upsert_table(*args, rows((2, "c")), ["k"])
    kept = common.upsert_table(*args, rows((3, "d")), ["k"])
    assert [tuple(r) for r in kept.collect()] == [(3, "d")]
    assert {tuple(r) for r in common.keyed_table(*args, ["k"]).read().collect()} == {(2, "c"), (3, "d")}
    common.upsert_table(*args, rows((2, "b")), ["k"], ["v"])  # an older row changes nothing
    assert {tuple(r) for r in common.keyed_table(*args, ["k"]).read().collect()} == {(2, "c"), (3, "d")}
    assert upsert(None, rows((1, "a")), ["k"], batch_unique=True).count() == 1


def test_column_names_come_from_the_files(spark, sf_small, tmp_path):
    for name in ("health_records", "activity_summaries", "spending", "journal_entries", "workouts"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(1).write.parquet(f"{tmp_path}/{name}.parquet")
    changed = spark.read.parquet(f"{sf_small}/spending.parquet").limit(1).drop("Outlet").withColumn("NewField", F.lit(1))
    changed.write.mode("overwrite").parquet(f"{tmp_path}/spending.parquet")
    text = str([tuple(r) for r in quality.column_name_standardise(spark, str(tmp_path)).collect()])
    assert "NewField" in text and "Outlet" not in text


def test_entities_are_decoded_once(spark):
    texts = ["Caf&eacute; &#8217;n", "&#38;amp;", "&amp;lt;", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(html_unescape("t").alias("t")).collect()
    assert [r.t for r in rows] == ["Café ’n", "&amp;", "&lt;", None]


def test_entry_time_survives_a_trailing_line_break(spark):
    entry = 'Watched <a href="https://www.vidtube.example/watch?v=abc&amp;t=1">Caf&eacute;</a><br>Mar 29, 2024, 3:04:46 PM GMT<br>\n'
    row = parse_entries(spark.createDataFrame([(1, 1, 0, entry)], "person_id long, doc_id long, entry_pos int, entry string")).first()
    assert row.published_at is not None and row.content_title == "Café" and row.content_url.endswith("&t=1")


def test_utc_text_in_the_repeated_autumn_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(1636263000,), (1636266600,)], "s long").select(format_iso_utc(F.timestamp_seconds("s")).alias("t"))
        assert [r.t for r in times.collect()] == ["2021-11-07T05:30:00Z", "2021-11-07T06:30:00Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
