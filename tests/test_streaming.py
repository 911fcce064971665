"""Streaming jobs: several batches, a stop and a restart, replays; results equal the batch jobs."""

import os
import time

from pyspark.sql import functions as F

from selftrace.jobs import health, spend
from selftrace.jobs.common import read
from selftrace.streaming.common import merge_batches, read_current, write_batch
from selftrace.streaming.health_steps import stream_steps
from selftrace.streaming.spend import stream_upsert
from selftrace.streaming.workouts import stored_ledger, stream_ingest


def _land(df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` in ``folder``, newer than the files before it."""
    tmp = os.path.join(folder, f".{name}-tmp")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.05)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_spend_stream_with_restart_and_replay(spark, sf_small, tmp_path):
    source = tmp_path / "landing"
    source.mkdir()
    rows = read(spark, sf_small, "spending")
    exports = sorted(r.export_id for r in rows.select("export_id").distinct().collect())
    half = len(exports) // 2
    for e in exports[:half]:
        _land(rows.where(F.col("export_id") == e), str(source), f"export-{e:05d}")
    root = str(tmp_path / "state")
    stream_upsert(spark, str(source), root, max_files_per_trigger=1, merge_every=2)
    for e in exports[half:]:
        _land(rows.where(F.col("export_id") == e), str(source), f"export-{e:05d}")
    # An old export arriving again must change nothing.
    _land(rows.where(F.col("export_id") == exports[0]), str(source), "export-replayed")
    got = stream_upsert(spark, str(source), root, max_files_per_trigger=1, merge_every=2)
    want = spend.load(spark, sf_small)
    cols = want.columns
    assert _rows(got, cols) == _rows(want, cols)


def test_workout_stream_takes_each_id_once(spark, sf_small, tmp_path):
    source = tmp_path / "landing"
    source.mkdir()
    rows = read(spark, sf_small, "workouts").withColumn("_part", F.abs(F.xxhash64("id", "fetched_at")) % 3)
    for part in range(2):
        _land(rows.where(F.col("_part") == part).drop("_part"), str(source), f"part-{part}")
    root = str(tmp_path / "state")
    ledger = read(spark, sf_small, "workout_ledger")
    stream_ingest(spark, str(source), ledger, root, max_files_per_trigger=1, merge_every=2)
    _land(rows.where(F.col("_part") == 2).drop("_part"), str(source), "part-2")
    got = stream_ingest(spark, str(source), ledger, root, max_files_per_trigger=1, merge_every=2)
    raw = read(spark, sf_small, "workouts")
    from selftrace.plans import workouts as plan
    want = plan.landed_rows(raw, plan.new_ids(raw, ledger)).select("id").distinct()
    assert _rows(got, ["id"]) == _rows(want, ["id"])
    landed = spark.read.parquet(os.path.join(root, "raw"))
    per_id = landed.groupBy("id").agg(F.count_distinct("batch").alias("b")).where(F.col("b") > 1)
    assert per_id.count() == 0
    known = {r.activity_id for r in ledger.collect()} | {str(r.id) for r in got.collect()}
    assert sorted(r.activity_id for r in stored_ledger(spark, root).collect()) == sorted(known)


def test_steps_stream_equals_batch_table(spark, sf_small, tmp_path):
    source = tmp_path / "landing"
    source.mkdir()
    rows = read(spark, sf_small, "health_records").withColumn("_part", F.abs(F.xxhash64(*[
        F.col(c) for c in ["person_id", "type", "sourceName", "startDate", "creationDate", "value"]])) % 3)
    root = str(tmp_path / "state")
    ranks = read(spark, sf_small, "source_ranks")
    for part in range(2):
        _land(rows.where(F.col("_part") == part).drop("_part"), str(source), f"part-{part}")
    stream_steps(spark, str(source), ranks, root, max_files_per_trigger=1, merge_every=2)
    _land(rows.where(F.col("_part") == 2).drop("_part"), str(source), "part-2")
    got = stream_steps(spark, str(source), ranks, root, max_files_per_trigger=1, merge_every=2)
    want = health.steps_hourly(spark, sf_small)
    cols = ["person_id", "date", "hour", "step_count"]
    assert _rows(got, cols) == _rows(want, cols)


def test_steps_stream_starts_without_steps_and_survives_a_stopped_write(spark, sf_small, tmp_path):
    source, root = tmp_path / "landing", tmp_path / "state"
    source.mkdir()
    rows = read(spark, sf_small, "health_records")
    steps = F.col("type").endswith("StepCount")
    ranks = read(spark, sf_small, "source_ranks")
    _land(rows.where(~steps), str(source), "part-0")
    assert stream_steps(spark, str(source), ranks, str(root)).count() == 0
    _land(rows.where(steps), str(source), "part-1")
    # What a writer leaves that stopped before it committed its batch.
    stopped = root / "health_steps_hourly" / "batch=1" / "_temporary" / "0"
    stopped.mkdir(parents=True)
    (stopped / "part-00000.parquet").write_bytes(b"half a file")
    got = stream_steps(spark, str(source), ranks, str(root))
    cols = ["person_id", "date", "hour", "step_count"]
    assert _rows(got, cols) == _rows(health.steps_hourly(spark, sf_small), cols)


def test_merged_batches_are_read_no_more(spark, tmp_path):
    path = str(tmp_path / "table")
    newest = lambda rows: rows.groupBy("key").agg(F.max_by("value", "batch").alias("value"), F.max("batch").alias("batch"))
    state = {}
    for batch_id in range(8):
        rows = {batch_id % 3: batch_id, 10 + batch_id: batch_id}
        write_batch(spark.createDataFrame(list(rows.items()), "key int, value int"), path, batch_id)
        for _ in range(2):  # a replay merges nothing anew
            merge_batches(spark, path, batch_id, newest, every=3)
        state |= rows
        current = read_current(spark, path)
        assert {r.key: r.value for r in newest(current).collect()} == state
    assert {f.rsplit("/", 2)[1] for f in current.inputFiles()} == {"upto=5", "batch=6", "batch=7"}
    # Without its end mark a merged folder does not count: the one before it and the batches do.
    os.replace(f"{path}_merged/upto=5/_SUCCESS", tmp_path / "mark")
    current = read_current(spark, path)
    assert {r.key: r.value for r in newest(current).collect()} == state
    assert "upto=2" in {f.rsplit("/", 2)[1] for f in current.inputFiles()}
    assert {r.key: r.value for r in newest(read_current(spark, path, before=1)).collect()} == {0: 0, 10: 0}
