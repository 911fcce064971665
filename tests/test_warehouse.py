"""All output tables together: keyed tables, the recurring refresh, the typed load."""

import datetime
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest

from selftrace.jobs import  warehouse
from selftrace.jobs.common import read
from selftrace.operators.load import check_rows
from selftrace.sources.keyed import Changes, KeyedTable
from selftrace.specs import WAREHOUSE, table_spec


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_keyed_table_writes_only_what_differs(spark, tmp_path):
    def frame(rows):
        return spark.createDataFrame(rows, "id long, name string, n double")

    first = [(i, f"n{i}", i / 7) for i in range(200)] + [(None, "no id", None)]
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=8)
    assert table.read() is None
    assert table.replace(frame(first)) == Changes(201, 0, 0, 201)
    files = lambda: {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    before = files()
    assert KeyedTable(spark, str(tmp_path), ["id"]).replace(frame(first[::-1])) == Changes(0, 0, 0, 201)
    assert files() == before
    second = first[3:] + [(999, "new", 1.0)]
    second[5] = (second[5][0], "changed", None)
    assert KeyedTable(spark, str(tmp_path), ["id"]).replace(frame(second)) == Changes(1, 3, 1, 199)
    assert rows_of(table.read()) == sorted(second, key=repr)
    assert 0 < len(before.keys() & files().keys()) < 8
    assert table.replace(frame([])).rows == 0 and table.read().count() == 0
    assert KeyedTable(spark, str(tmp_path), ["id"]).replace(frame(first)) == Changes(201, 0, 0, 201)


def test_a_new_table_is_written_once(spark, tmp_path):
    """Without a second copy of its rows in the checkpoint folder; made-up rows."""
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.glob("rdd-*"))
    assert KeyedTable(spark, str(tmp_path), ["id"]).replace(spark.range(50)) == Changes(50, 0, 0, 50)
    assert set(folder.glob("rdd-*")) == before


def test_rules_and_ranges_of_a_row(spark):
    spec = table_spec("t", "id", {"id": "bigint", "p": "bigint", "v": {"kind": "decimal", "precision": 4, "scale": 2},
                                  "b": {"kind": "unsigned", "max_value": 255}}, required="p", parent=("parents", ("p",)))
    rows = [(1, 1, 99.994, 255.4), (2, 1, 99.995, 255.5), (3, 9, -1e9, -0.4), (4, None, 1.0, 1.0), (None, 9, None, None),
            (6, 1, float("nan"), float("inf")), (7, 1, -100.0, -0.5)]
    df = spark.createDataFrame(rows, "id long, p long, v double, b double")
    checked = {(r.id, r.p): (r.broken, r.clamped) for r in check_rows(df, spec, spark.createDataFrame([(1,), (1,)], "p long")).collect()}
    assert checked == {(1, 1): ([], 0), (2, 1): ([], 2), (3, 9): (["no row in parents"], 1), (4, None): (["p is null"], 0),
                       (None, 9): (["id is null"], 0), (6, 1): ([], 1), (7, 1): ([], 2)}


def test_load_and_verify_finds_no_drift(spark, sf_small):
    report = warehouse.load_and_verify(spark, sf_small).toPandas()
    assert list(report["table_name"]) == list(WAREHOUSE)
    assert (report["staged"] == report["rejected"] + report["orphans"] + report["loaded"]).all()
    assert (report[["missing", "extra", "changed", "sampled_mismatches"]] == 0).all().all()
