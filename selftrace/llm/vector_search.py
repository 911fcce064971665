"""Approximate nearest neighbours with one small-world graph per shard.

Equal vectors are merged first, so that a vector with a third of all rows is one point that
remembers its smallest ids.  The points are dealt into shards of bounded size.  Each shard is
indexed by a hierarchical navigable small-world graph, kept as flat arrays: the neighbours
of every point on every level it reaches.  Queries go to all shards in blocks, and the
nearest of all shards are merged by their exact distances in double precision.

Vectors that are null, zero, or hold a null or non-finite component take no part, nor do
rows without an id; vectors of different length are never compared.  Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from selftrace.llm.common import staged, table

SHARD_POINTS = 10_000
QUERY_BLOCK = 2_000
LINKS = 12
BUILD_WIDTH = 48
BUILD_BLOCK = 512
SEARCH_WIDTH = 96
#: Points kept on the levels above the lowest; one alone gets stuck where vectors form tight groups.
UPPER_WIDTH = 24
NEAREST = 10


def search_level(vectors, links, query, entry: list[tuple[float, int]], width: int) -> list[tuple[float, int]]:
    """The ``width`` points nearest to ``query`` that a walk over one level finds, nearest first."""
    seen = {p for _, p in entry}
    ahead, best = list(entry), [(-d, p) for d, p in entry]
    heapq.heapify(ahead)
    heapq.heapify(best)
    while ahead:
        distance, point = heapq.heappop(ahead)
        if distance > -best[0][0] and len(best) >= width:
            break
        new = [p for p in links[point].tolist() if p >= 0 and p not in seen]
        if not new:
            continue
        seen.update(new)
        gap = vectors[new] - query
        for d, p in zip(np.einsum("ij,ij->i", gap, gap).tolist(), new):
            if len(best) < width:
                heapq.heappush(best, (-d, p))
                heapq.heappush(ahead, (d, p))
            elif d < -best[0][0]:
                heapq.heapreplace(best, (-d, p))
                heapq.heappush(ahead, (d, p))
    return sorted((-d, p) for d, p in best)


def spread_out(vectors, near: np.ndarray, gaps: np.ndarray, most: int) -> np.ndarray:
    """For each row of ``near`` (points, nearest first, -1 at the end) the ``most`` to link with.

    Points come first that are nearer to the row's own point than to any taken before; others fill up.
    """
    found = vectors[near]
    squares = np.einsum("ijk,ijk->ij", found, found)
    between = squares[:, :, None] + squares[:, None, :] - 2 * (found @ found.transpose(0, 2, 1))
    real = near >= 0
    taken = np.zeros(near.shape, dtype=bool)
    for k in range(near.shape[1]):
        hidden = (taken & (between[:, k] <= gaps[:, k, None])).any(axis=1)
        taken[:, k] = real[:, k] & ~hidden & (taken.sum(axis=1) < most)
    order = np.argsort(np.where(real, ~taken, 2), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, axis=1)


def earlier_links(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (point, other, squared distance) of each point with nearest ones among those before it."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    links = []
    for start in range(0, len(vectors), BUILD_BLOCK):
        end = min(start + BUILD_BLOCK, len(vectors))
        gaps = squares[start:end, None] + squares[:end] - 2 * (vectors[start:end] @ vectors[:end].T)
        gaps[np.arange(end) >= np.arange(start, end)[:, None]] = np.inf
        near = np.argpartition(gaps, min(BUILD_WIDTH, end) - 1, axis=1)[:, :BUILD_WIDTH]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(gaps, near, axis=1), axis=1), axis=1)
        own = np.take_along_axis(gaps, near, axis=1)
        chosen = spread_out(vectors, np.where(np.isinf(own), -1, near), own, LINKS)
        row, slot = np.nonzero(chosen >= 0)
        links.append((row + start, chosen[row, slot], gaps[row, chosen[row, slot]]))
    return tuple(np.concatenate(part) for part in zip(*links))


def link_level(vectors: np.ndarray, slots: int) -> np.ndarray:
    """Neighbours (points, slots) on one level: links both ways, the crowded points' thinned out."""
    point, other, gap = earlier_links(vectors)
    ends, others, gaps = np.concatenate([point, other]), np.concatenate([other, point]), np.concatenate([gap, gap])
    order = np.lexsort((gaps, ends))
    ends, others, gaps = ends[order], others[order], gaps[order]
    at = np.arange(len(ends)) - np.searchsorted(ends, ends)
    held = at < 3 * slots
    near = np.full((len(vectors), 3 * slots), -1)
    far = np.full(near.shape, np.inf)
    near[ends[held], at[held]], far[ends[held], at[held]] = others[held], gaps[held]
    blocks = range(0, len(vectors), BUILD_BLOCK)
    return np.concatenate([spread_out(vectors, near[b : b + BUILD_BLOCK], far[b : b + BUILD_BLOCK], slots) for b in blocks])


def build_graph(vectors: np.ndarray, seed: int = 5) -> list[np.ndarray]:
    """Neighbours per level, lowest first, each an array (points, slots) with -1 in free slots.

    The points enter one after the other and link with near ones among those before them.  A
    shard is small enough to find these exactly, for a block of points at a time, instead of
    by a walk for each.  Point 0 reaches the top level: searches start there.
    """
    n = len(vectors)
    heights = np.minimum(np.random.default_rng(seed).exponential(1 / np.log(LINKS), n).astype(int), 8)
    heights[0] = heights.max()
    levels = []
    for level in range(heights[0] + 1):
        members = np.flatnonzero(heights >= level)
        slots = LINKS if level else LINKS * 2
        own = link_level(vectors[members], slots)
        links = np.full((n, slots), -1, dtype=np.int32)
        links[members] = np.where(own >= 0, members[own], -1)
        levels.append(links)
    return levels


def search_graph(vectors, levels, query, width: int) -> list[int]:
    near = [(float(((vectors[0] - query) ** 2).sum()), 0)]
    for level in range(len(levels) - 1, -1, -1):
        near = search_level(vectors, levels[level], query, near, width if level == 0 else UPPER_WIDTH)
    return [p for _, p in near]


def index_shard(points: pd.DataFrame) -> pd.DataFrame:
    """One row with the vectors, ids and flat neighbour arrays of a shard."""
    vectors = np.stack(points["vector"].to_numpy()).astype(np.float64)
    levels = build_graph(vectors)
    return pd.DataFrame({
        "shard": [points["shard"].iloc[0]], "size": [vectors.shape[1]], "vectors": [vectors.ravel()],
        "ids": [points["ids"].tolist()], "neighbours": [[level.ravel() for level in levels]],
    })


def search_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nearest points of each shard for the queries of each block."""
    for batch in batches:
        for row in batch.itertuples():
            vectors = np.asarray(row.vectors).reshape(-1, row.size)
            levels = [np.asarray(level).reshape(len(vectors), -1) for level in row.neighbours]
            rows = []
            for query in row.queries:
                own = np.asarray(query["vector"], dtype=np.float64)
                found = search_graph(vectors, levels, own, SEARCH_WIDTH)
                score = np.sqrt(((vectors[found] - own) ** 2).sum(axis=1))
                hits = [(s, i) for s, p in zip(score.tolist(), found) for i in row.ids[p] if i != query["vec_id"]]
                rows += [(query["vec_id"], i, s) for s, i in heapq.nsmallest(NEAREST, hits)]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, rank, vec_id, score) for ``queries`` among ``vectors`` (vec_id, embedding)."""
    sound = lambda c: F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(c, lambda x: x != 0)
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & F.coalesce(sound("embedding"), F.lit(False))).select("vec_id", F.col("embedding").alias("vector"))
    # A query needs at most its own id and ten others of any vector.
    order = Window.partitionBy("vector").orderBy("vec_id")
    few = clean(vectors).distinct().withColumn("at", F.row_number().over(order)).where(F.col("at") <= NEAREST + 1)
    points = staged(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vector-points")
    shards = max(1, -(-points.count() // SHARD_POINTS))
    dealt = points.withColumn("shard", F.concat_ws("-", F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards))))
    # A shard is small but takes long to index: a fixed number keeps Spark from merging partitions.
    index = staged(dealt.repartition(2 * shards, "shard").groupBy("shard").applyInPandas(
        index_shard, "shard string, size int, vectors array<double>, ids array<array<long>>, neighbours array<array<int>>"
    ), "vector-index")
    asked = clean(queries).distinct()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int").alias("block")
    packed = asked.groupBy(block, F.size("vector").alias("size")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    work = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, ["block", "size"])
    # Each row holds a whole shard: hand them over one by one.
    found = work.repartition(shards * blocks).select("size", "vectors", "ids", "neighbours", "queries").mapInPandas(
        search_blocks, "query_id long, vec_id long, score double"
    )
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
