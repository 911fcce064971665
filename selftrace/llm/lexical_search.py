"""Ranked search of many queries over all documents, by branch and bound on a document trie.

Documents are reduced to the terms that some query holds, most frequent first.  Sorted
like words in a dictionary they form a trie: documents that begin with the same frequent
terms share a path.  Every node knows, for each term, the highest count below it, and the
smallest length norm.  No document below can score more than these two give, so a query
walks down the trie, best child first, and leaves out whatever can't reach the best
scores it has.  Results are exact.

A shard is a bounded number of documents of one task, and a query carries its best scores
from shard to shard.  A task returns a few rows per query; these are merged in two steps, so
that no query's rows from all tasks meet in one place at once.  Queries are taken in blocks
of bounded size, each block in one pass over the documents.

Terms are runs of letters and digits of any script, with A-Z lower-cased.  Null and empty
texts have none and are never found, nor do queries without terms return anything.  Rows
that share a query id are one query.  Repeated documents are ranked each; documents without
an id come last among equal scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from selftrace.llm.common import small_batches, staged, table

TOP = 50
#: Characters of all queries in a block; bounds what is sent to every task.
BLOCK_CHARS = 2_000_000
#: Terms of the documents in a shard, and documents below which a node isn't divided.
SHARD_TERMS = 1_500_000
LEAF = 128
#: First merge: rows of a query are dealt to so many tasks.
MERGERS = 32
NO_ID = np.iinfo(np.int64).max

_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text with repeats, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split() if text else []


def term_vectors(text: str, numbers: dict[bytes, int]) -> Column:
    """Per text the number of all terms, and the numbers and counts of those in ``numbers``."""
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(numbers)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def vectors(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in texts:
            rows = []
            for text in batch:
                terms = terms_of(text)
                found = Counter(map(number, terms))
                found.pop(None, None)
                rows.append((len(terms), np.fromiter(found, np.int32, len(found)), np.fromiter(found.values(), np.int32, len(found))))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return vectors(text)


def saturated(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term's count adds for each unit of its weight; grows with the count, falls with the norm."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


class Trie:
    """Documents of a shard with the bounds of their nodes.

    ``starts`` says where each document's terms begin in ``terms`` and ``counts``; terms are
    numbered from the most frequent on and stand in this order within a document.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        wide = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(len(ids)), key=lambda d: wide[4 * starts[d] : 4 * starts[d + 1]]), dtype=np.int64)
        sizes = np.diff(starts)[order]
        self.ids, self.norms = ids[order], norms[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        moved = np.repeat(starts[order] - self.starts[:-1], sizes) + np.arange(len(terms))
        self.terms, self.counts = terms[moved], counts[moved].astype(np.int64)
        self.gains = saturated(self.counts, np.repeat(self.norms, sizes))
        self.children: list[list[int]] = []
        self.spans: list[tuple[int, int]] = []
        self.highest = np.zeros((0, n_terms), np.int64)
        self._divide(n_terms)

    def _divide(self, n_terms: int) -> None:
        """Nodes from the root down, then their bounds from the leaves up."""
        waiting = [(0, len(self.ids), -1)]
        parents = []
        while waiting:
            low, high, parent = waiting.pop()
            node = len(self.spans)
            self.spans.append((low, high))
            self.children.append([])
            parents.append(parent)
            if parent >= 0:
                self.children[parent].append(node)
            if high - low > LEAF:
                cuts = self._branches(low, high)
                waiting += [(a, b, node) for a, b in zip(cuts, cuts[1:])] if len(cuts) > 2 else []
        self.highest = np.zeros((len(self.spans), n_terms), np.int64)
        self.norm = np.array([self.norms[a:b].min() for a, b in self.spans])
        for node in range(len(self.spans) - 1, -1, -1):
            if not self.children[node]:
                own = slice(self.starts[self.spans[node][0]], self.starts[self.spans[node][1]])
                np.maximum.at(self.highest[node], self.terms[own], self.counts[own])
            if parents[node] >= 0:
                np.maximum(self.highest[parents[node]], self.highest[node], out=self.highest[parents[node]])

    def _branches(self, low: int, high: int) -> list[int]:
        """Bounds of the children: documents with the same next term, small neighbours together."""
        first, last = (self.terms[self.starts[d] : self.starts[d + 1]] for d in (low, high - 1))
        shared = min(len(first), len(last))
        differ = np.flatnonzero(first[:shared] != last[:shared])
        depth = differ[0] if len(differ) else shared
        at = self.starts[low:high] + depth
        following = np.where(at < self.starts[low + 1 : high + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        cuts = [low]
        for cut in (np.flatnonzero(np.diff(following)) + 1 + low).tolist() + [high]:
            if cut - cuts[-1] >= LEAF or cut == high:
                cuts.append(cut)
        return cuts

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray) -> np.ndarray:
        """``best`` (rows of score, id; highest first) with what the shard adds to it."""
        bounds = (saturated(self.highest[:, terms], self.norm[:, None]) * weights).sum(axis=1)
        weight = np.zeros(self.highest.shape[1], np.int64)
        weight[terms] = weights
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            if bounds[node] <= 0 or (len(best) == TOP and bounds[node] < best[-1, 0]):
                continue
            if self.children[node]:
                open_nodes += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.spans[node]
            own = slice(self.starts[low], self.starts[high])
            sums = np.concatenate([[0], np.cumsum(weight[self.terms[own]] * self.gains[own])])
            scores = np.diff(sums[self.starts[low : high + 1] - self.starts[low]])
            good = scores > 0 if len(best) < TOP else (scores > 0) & (scores >= best[-1, 0])
            if good.any():
                best = np.concatenate([best, np.stack([scores[good], self.ids[low:high][good]], axis=1)])
                best = best[np.lexsort((best[:, 1], -best[:, 0]))[:TOP]]
        return best


def shards(batches: Iterator[pd.DataFrame], rank: np.ndarray, n_docs: int, n_words: int) -> Iterator[Trie]:
    """Tries of a task's documents; ``rank`` numbers the terms from the most frequent on."""

    def trie(rows: list[tuple]) -> Trie:
        sizes = np.array([len(terms) for *_, terms, _ in rows])
        terms = rank[np.concatenate([terms for *_, terms, _ in rows])]
        counts = np.concatenate([counts for *_, counts in rows])
        order = np.lexsort((terms, np.repeat(np.arange(len(rows)), sizes)))
        ids = np.array([NO_ID if pd.isna(doc_id) else doc_id for doc_id, *_ in rows], dtype=np.int64)
        norms = np.array([50 + 50 * int(n) * n_docs // n_words for _, n, *_ in rows], dtype=np.int64)
        return Trie(ids, norms, np.concatenate([[0], np.cumsum(sizes)]), terms[order], counts[order], len(rank))

    held, size = [], 0
    for batch in batches:
        for row in zip(batch["doc_id"], batch["n"], batch["terms"], batch["counts"]):
            if len(row[2]):
                held.append(row)
                size += len(row[2])
            if size >= SHARD_TERMS:
                yield trie(held)
                held, size = [], 0
    if held:
        yield trie(held)


def ranked(found: DataFrame, by: list[str]) -> DataFrame:
    """The TOP best rows (score, doc_id) of each group, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def search_block(docs: DataFrame, queries: dict[int, set[bytes]]) -> DataFrame:
    """(item_id, rank, doc_id, score) of the best documents of each query in ``queries``."""
    spark = docs.sparkSession
    numbers = {term: k for k, term in enumerate(sorted(set().union(*queries.values())))}
    vectors = staged(docs.select("doc_id", term_vectors("text", numbers).alias("v")).select("doc_id", "v.*"), "search-vectors")
    n_docs, n_words = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), dtype=np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    rank = np.empty(len(numbers), dtype=np.int64)
    rank[np.argsort(-holding, kind="stable")] = np.arange(len(numbers))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)
    plan = {}
    for item, terms in queries.items():
        own = np.array([numbers[t] for t in terms if holding[numbers[t]]], dtype=np.int64)
        plan[item] = rank[own], weight[own]
    shared = spark.sparkContext.broadcast((rank, plan))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rank, plan = shared.value
        best = {item: np.zeros((0, 2), np.int64) for item in plan}
        for trie in shards(batches, rank, n_docs, n_words):
            for item, (terms, weights) in plan.items():
                best[item] = trie.search(terms, weights, best[item])
        for item, rows in best.items():
            ids = pd.array(rows[:, 1], dtype="Int64")
            ids[rows[:, 1] == NO_ID] = pd.NA
            yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": rows[:, 0]})

    found = vectors.where("n > 0").mapInPandas(search, "item_id long, doc_id long, score long")
    merged = ranked(found.withColumn("merger", F.spark_partition_id() % MERGERS), ["item_id", "merger"]).drop("rank", "merger")
    return ranked(merged, ["item_id"]).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """The best documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score."""
    spark = docs.sparkSession
    small_batches(spark)
    asked = staged(queries.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct(), "search-queries")
    chars = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + chars // BLOCK_CHARS
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(n_blocks):
        terms: dict[int, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toLocalIterator():
            terms.setdefault(item, set()).update(terms_of(text))
        terms = {item: own for item, own in terms.items() if own}
        if terms:
            found = found.unionByName(staged(search_block(docs, terms), "search-results"))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to judge what a model may have seen."""
    return search_documents(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
