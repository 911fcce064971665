"""Properties over generated rows: idempotent upserts, row-preserving lookups,
results independent of partitioning, gap-free ids."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from selftrace.operators.load import upsert
from selftrace.operators.ranking import assign_sequence_id
from selftrace.plans import health as health_plan
from selftrace.plans import video as video_plan

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keyed_rows = st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
                      max_size=12)


@SETTINGS
@given(target=keyed_rows, batch=keyed_rows)
def test_upsert_is_idempotent(spark, target, batch):
    t = spark.createDataFrame(target, "k int, v string")
    b = spark.createDataFrame(batch, "k int, v string")
    once = upsert(t, b, ["k"])
    twice = upsert(once, b, ["k"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.select("k").distinct().count() == once.count()
    assert set(r.k for r in once.collect()) == {k for k, _ in target} | {k for k, _ in batch}


sample_rows = st.lists(st.tuples(
    st.integers(1, 3),
    st.sampled_from(["StepCount", "HeartRate", "BasalEnergyBurned"]),
    st.sampled_from(["A", "B", "C", "Z"]),
    st.integers(0, 3),
    st.integers(0, 23),
    st.floats(0, 500, allow_nan=False),
), min_size=1, max_size=25)


@SETTINGS
@given(rows=sample_rows, parts=st.integers(1, 5))
def test_health_rollups_do_not_depend_on_partitioning(spark, rows, parts):
    ranks = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "source_name string, priority int")
    data = [(p, m, s, dt.datetime(2024, 1, 1 + d, h), dt.datetime(2024, 1, 1 + d, h, 5),
             dt.datetime(2024, 1, 1 + d, h, 9), dt.date(2024, 1, 1 + d), h, str(v), v)
            for p, m, s, d, h, v in rows]
    schema = ("person_id bigint, metric string, source string, start_ts timestamp, end_ts timestamp, "
              "created_ts timestamp, date date, hour int, original_value string, value double")
    df = spark.createDataFrame(data, schema)

    def steps(frame):
        facts = health_plan.metric_facts_of(health_plan.best_of(frame, ranks))
        out = health_plan.hourly_table(facts, "health_steps_hourly").collect()
        out += health_plan.daily_table(facts, "health_daily_activity").collect()
        return sorted(map(tuple, out), key=str)

    assert steps(df) == steps(df.repartition(parts)) == steps(df.coalesce(1))

    row_level = health_plan.metric_facts_of(health_plan.best_of(df, ranks))
    compact = health_plan.best_source_facts(df.repartition(parts), ranks)
    assert sorted(map(tuple, row_level.collect()), key=str) == sorted(map(tuple, compact.collect()), key=str)


history_rows = st.lists(st.tuples(st.integers(1, 2), st.sampled_from(["Liked", "Disliked", "Saved"]),
                                  st.one_of(st.none(), st.sampled_from(["v1", "v2", "v3"])),
                                  st.one_of(st.none(), st.sampled_from(["Chan A", "Chan B"]))), max_size=10)
like_rows = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 2), st.integers(0, 5),
                               st.one_of(st.none(), st.sampled_from(["v1", "v2", "v3"])),
                               st.one_of(st.none(), st.sampled_from(["t1", "t2"]))), max_size=10)


@SETTINGS
@given(history=history_rows, likes=like_rows)
def test_lookups_keep_every_history_row(spark, history, likes):
    h = spark.createDataFrame([(p, 1, t, dt.datetime(2024, 1, 1), c, None, ch) for p, t, c, ch in history],
                              "person_id bigint, doc_id bigint, activity_type string, published_at timestamp, "
                              "content_id string, content_title string, channel_title string")
    lk = spark.createDataFrame([(p, pg, pos, c, t, f"d-{t}") for p, pg, pos, c, t in likes],
                               "person_id bigint, page int, position int, content_id string, content_title string, "
                               "content_desc string")
    subs = spark.createDataFrame([(1, 0, 0, "Chan A", "about A", "thumb")],
                                 "person_id bigint, page int, position int, channel_title string, "
                                 "channel_desc string, channel_thumbnail string")
    assert video_plan.like_title_override(h, lk).count() == len(history)
    assert video_plan.lookup_enrich(h, lk, subs).count() == len(history)


@SETTINGS
@given(sizes=st.lists(st.integers(0, 40), min_size=1, max_size=4), width=st.sampled_from([1, 3, 16, 4096]))
def test_sequence_ids_are_exactly_one_to_n(spark, sizes, width):
    rows = [(entity, line * 3 + (entity % 2)) for entity, n in enumerate(sizes) for line in range(n)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "entity int, line long")
    got = assign_sequence_id(df, ["entity"], ["line"], bucket_width=width)
    for entity, n in enumerate(sizes):
        ordered = got.where(F.col("entity") == entity).orderBy("line").select("id").collect()
        assert [r.id for r in ordered] == list(range(1, n + 1))
