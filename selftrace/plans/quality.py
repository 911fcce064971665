"""Profiling and validation across sources: distinct keys, timestamp texts, column names,
load reconciliation and key samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.functions.time import parse_timestamp
from selftrace.operators.cleaning import column_name_mapping
from selftrace.operators.load import reconcile_counts, reconcile_values
from selftrace.operators.ranking import sample_keys


def key_counts(table_name: str, df: DataFrame, key_name: str, key_cols: list) -> DataFrame:
    """Rows of a table and exact distinct non-NULL values of its key (one value or a tuple)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in key_cols]
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*cols).alias("n_distinct")).select(
        F.lit(table_name).alias("table_name"), F.lit(key_name).alias("key_name"), "n_rows", "n_distinct")


def distinct_key_counts(tables: dict[str, tuple[DataFrame, str, list]]) -> DataFrame:
    """``tables`` maps a table name to (frame, key name, key columns)."""
    parts = [key_counts(name, df, key_name, cols) for name, (df, key_name, cols) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def timestamp_texts(texts: list[DataFrame]) -> DataFrame:
    """Distinct non-NULL texts of the given one-column frames, parsed to UTC."""
    union = reduce(DataFrame.unionByName, [t.toDF("text") for t in texts])
    distinct = union.where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", parse_timestamp("text").alias("utc")).withColumn("ok", F.col("utc").isNotNull())


def column_names(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table, raw name, clean name) for each top-level column; a collision raises."""
    rows = [(name, raw, clean) for name, df in tables.items() for raw, clean in column_name_mapping(df)]
    return spark.createDataFrame(rows, "table_name string, raw_name string, clean_name string")


def reconcile(checks: dict[str, tuple[DataFrame, DataFrame, list[str]]]) -> DataFrame:
    """One report row per check: (staged, loaded, keys)."""
    parts = [reconcile_counts(name, staged, loaded, keys) for name, (staged, loaded, keys) in checks.items()]
    return reduce(DataFrame.unionByName, parts)


def key_sample(tables: dict[str, tuple[DataFrame, str]], n: int = 10) -> DataFrame:
    """Up to ``n`` distinct keys per table, as text."""
    parts = [sample_keys(df, [key], n).select(F.lit(name).alias("table_name"),
                                              F.col(key).cast("string").alias("key_value"))
             for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def sampled_mismatches(expected: DataFrame, actual: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """Field differences on up to ``n`` sampled keys (NULL equals NULL, typed comparison)."""
    fields = [c for c in expected.columns if c in actual.columns and c not in keys]
    picked = sample_keys(expected, keys, n)
    return reconcile_values(expected.join(picked, keys, "left_semi"), actual.join(picked, keys, "left_semi"),
                            keys, fields)


__all__ = ["column_names", "distinct_key_counts", "key_sample", "reconcile",
           "sampled_mismatches", "timestamp_texts"]
