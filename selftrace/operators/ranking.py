"""Order-dependent steps: best source per group, first per key, sequence ids, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from selftrace.session import materialize, run_dir


def select_priority_source(df: DataFrame, ranks: DataFrame, group_cols: list[str], source_col: str = "source",
                           rank_source_col: str = "source_name", priority_col: str = "priority",
                           compact: bool = False) -> DataFrame:
    """Per group keep every row of the best-ranked source present; unranked sources drop out.

    ``ranks`` maps source names to priorities (1 is best).  Spark broadcasts it as long as
    its files are below the broadcast threshold.

    For row-level input the best priority of each group is a ``min`` aggregate,
    computed partially before its shuffle, and joined back on the group keys: a
    group holding a large share of the rows becomes a skewed join key, which
    adaptive execution splits, rather than one window task.  With ``compact`` the
    input is already pre-aggregated (a few rows per source and group), and a window
    over each group is cheaper than a second pass.
    """
    ranked = df.join(
        ranks.select(F.col(rank_source_col).alias("_rank_source"), F.col(priority_col).alias("_priority")),
        F.col(source_col) == F.col("_rank_source"), "inner",
    ).drop("_rank_source")
    if compact:
        best = F.min("_priority").over(Window.partitionBy(*group_cols))
        return ranked.withColumn("_best", best).where(F.col("_priority") == F.col("_best")).drop("_best", "_priority")
    best = ranked.groupBy(*group_cols).agg(F.min("_priority").alias("_best"))
    return (ranked.join(best, group_cols, "inner")
            .where(F.col("_priority") == F.col("_best")).drop("_best", "_priority"))


def dedupe_keep_first(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the first by ``order`` (ties broken by the other columns).

    A ``min_by`` aggregate, so a key with many rows is reduced on the map side.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    first = df.groupBy(*keys).agg(F.min_by(row, F.struct(*order_cols, row)).alias("_row"))
    return first.select(*keys, *[F.col("_row").getField(c).alias(c) for c in others]).select(*df.columns)


def assign_sequence_id(df: DataFrame, entity_cols: list[str], order_cols: list[str], id_col: str = "id",
                       bucket_width: int = 4096) -> DataFrame:
    """Gap-free ids 1..n per entity in ``order_cols`` order, without one task per entity.

    Rows are cut into buckets of the first (integer) order column; bucket sizes are
    counted, turned into offsets by a window over the small bucket table, and each
    row's id is its offset plus its rank inside its bucket.  A heavy entity thus
    spreads over many tasks.
    """
    bucket = F.floor(F.col(order_cols[0]) / F.lit(bucket_width)).alias("_bucket")
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(*entity_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*entity_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*entity_cols, "_bucket").orderBy(*order_cols)
    return (tagged.join(offsets, [*entity_cols, "_bucket"], "inner")
            .withColumn(id_col, (F.col("_offset") + F.row_number().over(inner)).cast("long"))
            .drop("_bucket", "_offset"))


def sample_per_group(df: DataFrame, group_col: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) rows per group, without replacement, reproducible for a seed.

    Each row gets a seeded hash of its content; a group keeps its n smallest.  To keep
    a huge group out of one task, rows are first thinned to those whose hash falls
    below a per-group threshold sized for n plus a wide margin; a group that ends up
    short (vanishingly rare) is redone from all its rows.
    """
    hash_cols = [F.col(f"`{c}`") for c in df.columns]
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *hash_cols))
    unit = (F.col("_h").cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_size"))
    margin = F.lit(float(n)) + F.lit(8.0) * F.sqrt(F.lit(float(n))) + F.lit(64.0)
    sizes = sizes.withColumn("_p", F.least(F.lit(1.0), margin / F.col("_size")))
    # Written and read back, the thresholds (one row per group) have a known size: Spark
    # broadcasts them and thins the rows where they are scanned, before any shuffle.
    path = run_dir(df.sparkSession, "sample-thresholds")
    sizes.write.parquet(path)
    sizes = df.sparkSession.read.schema(sizes.schema).parquet(path)
    candidates = (keyed.join(sizes, group_col, "inner")
                  .where(unit <= F.col("_p")))
    order = Window.partitionBy(group_col).orderBy("_h", *hash_cols)
    # The picks are small (about n per group) and used twice below; keep them once.
    picked = materialize(candidates.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n))
    got = picked.groupBy(group_col).agg(F.count(F.lit(1)).alias("_got"))
    short = sizes.join(got, group_col, "left").where(
        F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_size"), F.lit(n))).select(group_col)
    if short.isEmpty():
        return picked.select(*df.columns)
    redo = (keyed.join(short, group_col, "left_semi")
            .withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n))
    kept = picked.join(short, group_col, "left_anti").select(*df.columns)
    return kept.unionByName(redo.select(*df.columns))


def order_timeline(df: DataFrame, ts_col: str, tiebreak: list[str]) -> DataFrame:
    """Newest first, NULL times last, ties broken by ``tiebreak``."""
    return df.orderBy(F.col(ts_col).desc_nulls_last(), *[F.col(c) for c in tiebreak])


def sample_keys(df: DataFrame, keys: list[str], n: int = 10, seed: int = 0) -> DataFrame:
    """Up to ``n`` distinct keys (a top-k by seeded hash), for spot checks."""
    distinct = df.select(*keys).where(
        F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNotNull()
    ).distinct()
    return distinct.orderBy(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), *keys).limit(n)
