"""Mixes a corpus to target weights by iterative proportional fitting.

The tokens are counted per cell (source, language, topic).  Fitting rescales the cells
until the sums per source, per language and per topic match their targets at once.  The
ratio of a cell's fitted to its present weight, scaled so that the largest is 1, is the
probability with which each document of the cell is kept; the expected token shares of the
sample are then the targets.  Only the cells take part in the fitting, never documents.

Null sources and languages form groups of their own (written as an empty string).
Documents without words have no tokens and weigh nothing, but are sampled like the rest of
their cell; a cell without any token is kept whole.  If no weights meet all targets (a
target for tokens that do not exist), the last sweep counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.llm.common import ASCII_LOWER, staged, table

DIMENSIONS = ("source", "lang", "topic")
TOPICS = 8
#: Shares are raised to this power: below 1, small groups gain on large ones.
EVENNESS = {"source": 0.8, "lang": 0.9, "topic": 0.9}
#: No group's target exceeds this multiple of its present share (before they are made to add up to 1).
MAX_BOOST = 1.5
TOLERANCE = 1e-3
MAX_SWEEPS = 30


def vocabulary_topic(words: list[bytes]) -> int:
    """The group of hashed words that most words of six or more bytes fall into (ties: the smallest)."""
    long = [w for w in words if len(w) > 5]
    if not long:
        return 0
    return int(np.bincount(np.fromiter(map(crc32, long), dtype=np.int64, count=len(long)) % TOPICS).argmax())


def words_and_topic(text: str) -> Column:
    """Struct (n_tokens, topic) of a text column; tokens are words, topics groups of similar vocabulary."""

    @F.pandas_udf("n_tokens long, topic string")
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for one in batch:
                words = (one or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()
                rows.append((len(words), f"topic{vocabulary_topic(words)}"))
            yield pd.DataFrame(rows, columns=["n_tokens", "topic"])

    return measured(text)


def with_cells(docs: DataFrame) -> DataFrame:
    """The columns that place a document: doc_id, source, lang, topic and n_tokens."""
    named = {c: F.coalesce(F.col(c), F.lit("")) for c in ("source", "lang")}
    return docs.select("doc_id", *[v.alias(k) for k, v in named.items()], words_and_topic("text").alias("m")).select(
        "doc_id", "source", "lang", "m.topic", "m.n_tokens"
    )


def even_targets(cells: DataFrame) -> DataFrame:
    """Target shares (dimension, value, share) that favour small groups as EVENNESS says."""
    total = F.sum("share").over(_per("dimension"))
    present = None
    for name in DIMENSIONS:
        sums = cells.groupBy(F.lit(name).alias("dimension"), F.col(name).alias("value")).agg(F.sum("tokens").alias("share"), F.lit(EVENNESS[name]).alias("power"))
        present = sums if present is None else present.unionByName(sums)
    shares = present.where("share > 0").withColumn("share", F.col("share") / total)
    wanted = shares.withColumn("wanted", F.pow("share", "power"))
    wanted = wanted.withColumn("wanted", F.col("wanted") / F.sum("wanted").over(_per("dimension")))
    capped = wanted.withColumn("share", F.least("wanted", MAX_BOOST * F.col("share")))
    return capped.select("dimension", "value", (F.col("share") / total).alias("share"))


def _per(column: str):
    from pyspark.sql import Window

    return Window.partitionBy(column)


def rake(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with ``weight``: token shares that meet the targets."""
    everything = cells.agg(F.sum("tokens")).first()[0] or 1
    fitted = cells.withColumn("weight", F.col("tokens") / everything)
    for name in DIMENSIONS:
        wanted = targets.where(F.col("dimension") == name).select(F.col("value").alias(name), F.col("share").alias(f"{name}_share"))
        fitted = fitted.join(wanted, name, "left").fillna(0.0, [f"{name}_share"])
    fitted = staged(fitted, "mixture-fit")
    for _ in range(MAX_SWEEPS):
        # Sums over windows: joined sums would read the cells twice for each dimension, eight times in all.
        for name in DIMENSIONS:
            fitted = fitted.withColumn("present", F.sum("weight").over(_per(name)))
            factor = F.when(F.col("present") > 0, F.col(f"{name}_share") / F.col("present")).otherwise(1.0)
            fitted = fitted.withColumn(f"{name}_factor", factor).withColumn("weight", F.col("weight") * F.col(f"{name}_factor"))
        fitted = staged(fitted, "mixture-fit")
        change = fitted.agg(*[F.max(F.when(F.col("weight") > 0, F.abs(F.col(f"{d}_factor") - 1))) for d in DIMENSIONS]).first()
        if max([x or 0.0 for x in change]) < TOLERANCE:
            break
    return fitted.select(*DIMENSIONS, "tokens", "weight")


def keep_probabilities(placed: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Probability of keeping a document, per cell of ``placed`` (see ``with_cells``)."""
    cells = staged(placed.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "mixture-cells")
    fitted = rake(cells, staged(targets or even_targets(cells), "mixture-targets"))
    everything = cells.agg(F.sum("tokens")).first()[0] or 1
    ratio = F.when(F.col("tokens") > 0, F.col("weight") * everything / F.col("tokens"))
    rated = fitted.withColumn("ratio", ratio)
    largest = rated.agg(F.max("ratio")).first()[0] or 1.0
    return staged(rated.select(*DIMENSIONS, F.coalesce(F.col("ratio") / largest, F.lit(1.0)).alias("probability")), "mixture-rates")


def drawn(seed: int = 17) -> Column:
    """Whether a document is kept: its hash, a number in [0, 1), lies below ``probability``."""
    number = F.pmod(F.xxhash64("doc_id", "source", "lang", "n_tokens", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return number < F.col("probability")


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell, probability and outcome of every document."""
    placed = staged(with_cells(table(spark, data_dir, "documents")), "mixture-documents")
    return placed.join(keep_probabilities(placed), list(DIMENSIONS)).withColumn("kept", drawn())


def mixed(docs: DataFrame) -> DataFrame:
    """A sample of ``docs`` whose token shares meet the targets, with the columns as they came."""
    rates = keep_probabilities(staged(with_cells(docs), "mixture-documents"))
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("document")
    named = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("source", "lang")]
    placed = docs.select(own, "doc_id", *named, words_and_topic("text").alias("m")).select("*", "m.*")
    return placed.join(rates, list(DIMENSIONS)).where(drawn()).select("document.*")
