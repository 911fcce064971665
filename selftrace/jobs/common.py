"""Helpers shared by jobs: reading inputs, cutting lineage, publishing keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selftrace.session import materialize, run_concurrently, warehouse_dir
from selftrace.sources.keyed import KeyedTable
from selftrace.sources.store import VersionedTable
from selftrace.sources.tables import read_table

__all__ = ["keyed_table", "materialize", "publish", "read", "run_concurrently", "table", "upsert_table"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed source table of ``data_dir`` with its declared schema."""
    return read_table(spark, data_dir, name)


def table(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """The warehouse table ``name`` for the inputs in ``data_dir``."""
    return VersionedTable(spark, f"{warehouse_dir(spark, data_dir)}/{name}")


def publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as the new version of the warehouse table ``name`` and return its rows.

    For jobs that recompute their whole input: keys that the input no longer yields go.
    """
    store = table(spark, data_dir, name)
    return store.read(store.write(df))


def keyed_table(spark: SparkSession, data_dir: str, name: str, keys: list[str]) -> KeyedTable:
    """The table ``name`` that jobs upsert by ``keys``, for the inputs in ``data_dir``."""
    return KeyedTable(spark, f"{warehouse_dir(spark, data_dir)}/keyed/{name}", keys)


def upsert_table(spark: SparkSession, data_dir: str, name: str, df: DataFrame, keys: list[str],
                 order: list[str] | None = None) -> DataFrame:
    """Upsert ``df`` (one row per key) into the table ``name``; returns the rows of ``df``.

    Stored keys that ``df`` lacks stay in the table, and only what differs is written.
    """
    current = materialize(df)
    keyed_table(spark, data_dir, name, keys).upsert(current, order)
    return current
