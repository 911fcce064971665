"""Lasting tables, kept current by key: plain Parquet folders, partitioned by a hash of the key.

A refresh compares the new rows with the stored ones and writes only the buckets in which
something differs, so its cost follows the changes, and repeating it writes nothing.  Rows
of all buckets carry a digest; the comparison reads only it and the keys.  A write that
stops half way is put right by the next refresh, which finds what still differs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.operators.load import compare_keys, upsert
from selftrace.session import materialize
from selftrace.sources.store import list_children

DIGEST, BUCKET = "_digest", "_bucket"


@dataclass(frozen=True)
class Changes:
    """Keys that a refresh added, removed and changed, and the rows after it."""

    added: int
    removed: int
    changed: int
    rows: int


class KeyedTable:
    """A table in the folder ``root`` with one row per ``keys``.

    ``buckets`` counts for a new table only: enough that one bucket is quickly rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 16):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        found = [name for name in list_children(spark, self.root) if name.startswith("buckets=")]
        self.buckets = int(found[0].partition("=")[2]) if found else buckets
        self.path = f"{self.root}/buckets={self.buckets}"
        # The first write begins with bucket 0, which keeps a file from then on, if only an empty one.
        self.exists = any(name.endswith(".parquet") for name in list_children(spark, f"{self.path}/{BUCKET}=0"))

    def _stored(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if self.exists else None

    def read(self) -> DataFrame | None:
        """The rows; None where nothing was ever written."""
        stored = self._stored()
        return None if stored is None else stored.drop(DIGEST, BUCKET)

    def _tagged(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        return rows.withColumns({DIGEST: F.xxhash64(*rows.columns), BUCKET: bucket})

    def _write(self, rows: DataFrame, emptied: set[int]) -> None:
        """Empty the buckets in ``emptied``, then replace those that ``rows`` hold."""
        for bucket in emptied:
            rows.drop(BUCKET).limit(0).write.mode("overwrite").parquet(f"{self.path}/{BUCKET}={bucket}")
        (rows.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))
        self.exists = True

    def _apply(self, fresh: DataFrame, stored: DataFrame) -> Changes:
        """Write the buckets of ``fresh`` that differ from ``stored``."""
        part = [*self.keys, BUCKET, F.col(DIGEST).alias("digest")]
        per_bucket = {b[BUCKET]: b for b in compare_keys(stored.select(*part), fresh.select(*part), self.keys, (BUCKET,)).collect()}
        rows = {b[BUCKET]: b["count"] for b in fresh.groupBy(BUCKET).count().collect()}
        touched = [n for n, b in per_bucket.items() if b.missing or b.extra or b.changed]
        if touched:
            self._write(fresh.where(F.col(BUCKET).isin(touched)), {n for n in touched if n not in rows})
        total = lambda name: sum(b[name] for b in per_bucket.values())
        return Changes(total("extra"), total("missing"), total("changed"), sum(rows.values()))

    def replace(self, rows: DataFrame) -> Changes:
        """Make the table hold exactly ``rows``; keys that they lack go."""
        fresh = self._tagged(rows)
        if self.exists:
            return self._apply(materialize(fresh), self._stored())
        self._write(fresh, {0})  # an empty table keeps its columns, too
        n = self._stored().count()
        return Changes(n, 0, 0, n)

    def upsert(self, batch: DataFrame, order: list[str] | None = None) -> Changes:
        """Insert the new keys of ``batch`` and overwrite the known ones; other keys stay.

        With ``order`` a stored row goes only for one that is not below it in these columns.
        Only buckets that the batch touches are read; ``rows`` counts those.
        """
        if not self.exists:
            return self.replace(batch)
        buckets = [b[0] for b in self._tagged(batch).select(BUCKET).distinct().collect()]
        stored = self._stored().where(F.col(BUCKET).isin(buckets))
        merged = upsert(stored.drop(DIGEST, BUCKET), batch, self.keys, order, batch_unique=True)
        return self._apply(materialize(self._tagged(merged)), stored)
