"""Whole jobs run twice on the same input: same report, no table changes."""

from selftrace.jobs import health
from selftrace.jobs.common import keyed_table, table
from selftrace.plans.health import HEALTH_TABLE_KEYS


def _snapshot(spark, data_dir, name):
    return sorted(map(tuple, table(spark, data_dir, name).read().collect()), key=str)


def test_health_export_rerun_changes_nothing(spark, sf_small):
    first = {r.table_name: r.row_count for r in health.export_tables(spark, sf_small).collect()}
    tables = {name: _snapshot(spark, sf_small, name) for name in HEALTH_TABLE_KEYS}
    second = {r.table_name: r.row_count for r in health.export_tables(spark, sf_small).collect()}
    assert first == second
    assert set(first) == set(HEALTH_TABLE_KEYS)
    for name, rows in tables.items():
        assert _snapshot(spark, sf_small, name) == rows
        keys = HEALTH_TABLE_KEYS[name]
        stored = table(spark, sf_small, name).read()
        assert stored.select(*keys).distinct().count() == stored.count() == first[name]
