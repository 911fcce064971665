"""How the order of text filters changes what each of them removes.

Filters run one after another, so a document counts for the first one that it fails, and
its cost depends on what ran before.  The audit shows every order at once.

A document is a mask of the filters that it fails.  Number the orders lexicographically:
those that begin with the same filters are neighbours.  The filter of step ``s`` removes a
mask exactly in the orders that begin with ``s - 1`` filters outside the mask and go on with
one inside, so each such beginning is an interval of order numbers.  Every mask adds its
counts at the first order of each interval and takes them off behind the last one; running
sums over the orders then give all removals.  The work is one pass over the texts and a few
hundred rows for each part, whatever the number of documents.

Null texts are empty; so a null and an empty text are identical.  An empty text has too few
words and fails no other rule of its own.  Texts are compared by SHA-256.  Repeated rows
count each; of identical texts those with the smallest id pass, and so do rows without an
id.  A document with several labels counts as good, or as toxic, if any of them says so.
A null part is the empty string.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from selftrace.llm.common import staged, table

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPER_PERCENT = 5
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n", "good", "toxic"]


def text_mask(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: short, repetitive, shouting, symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    failed = [
        n < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * n,
        100 * capitals > MAX_UPPER_PERCENT * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return reduce(lambda a, b: a + b, [F.when(rule, 1 << k).otherwise(0) for k, rule in enumerate(failed)])


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic) from documents (doc_id, source, text) and labels.

    Every text fails filter E in all documents but its first; these are found by aggregates
    that shrink a large group of copies before it is moved, and counted apart.
    """
    first_bit = 1 << FILTERS.index("E")
    text = F.coalesce("text", F.lit(""))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    profiled = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_mask(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marked = profiled.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    keys = ["doc_id", "digest", "part", "mask"]
    rows = staged(marked.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")), "filter-rows")

    # The smallest id of each text: per part first, as one part may hold most copies.
    counted = F.struct("doc_id", "part", "mask", *COUNTS)
    per_part = rows.where("doc_id IS NOT NULL").groupBy("digest", "part").agg(F.min(counted).alias("head"))
    heads = per_part.groupBy("digest").agg(F.min("head.doc_id").alias("doc_id"), F.collect_list("head").alias("heads"))
    firsts = heads.select(F.inline(F.filter("heads", lambda head: head["doc_id"] == F.col("doc_id"))))
    firsts = firsts.unionByName(rows.where("doc_id IS NULL").select(*firsts.columns))

    def signed(of: DataFrame, sign: int, bit: int) -> DataFrame:
        return of.select("part", (F.col("mask") + bit).alias("mask"), *[(sign * F.col(c)).alias(c) for c in COUNTS])

    parts = [signed(rows, 1, first_bit), signed(firsts, -1, first_bit), signed(firsts, 1, 0)]
    return reduce(DataFrame.unionByName, parts).groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


def removal_intervals(n_filters: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, first order, order behind the last) of every interval in which a step removes a mask."""
    found = []
    for step in range(1, n_filters + 1):
        width = factorial(n_filters - step)
        for at, beginning in enumerate(permutations(range(n_filters), step)):
            *passed, last = beginning
            free = [k for k in range(n_filters) if k not in beginning]
            for others in range(1 << len(free)):
                mask = 1 << last | sum(1 << k for bit, k in enumerate(free) if others >> bit & 1)
                found.append((mask, step, at * width, (at + 1) * width))
    return found


def audit(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of each mask.

    ``kept`` documents remain after the step, which has ``removed`` some (``good_lost`` and
    ``toxic_lost`` among them) and found ``redundant`` ones removed earlier.
    ``unique_fails`` fail this filter only; ``shapley`` sums its removals over all orders.
    """
    spark, size = masks.sparkSession, len(filters)
    orders = ["".join(order) for order in permutations(filters)]
    masks = staged(masks, "filter-masks")
    intervals = spark.createDataFrame(removal_intervals(size), "mask int, step int, first int, behind int")

    ends = F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("behind").alias("rank"), F.lit(-1).alias("sign")))
    changes = masks.join(F.broadcast(intervals), "mask").select("part", "step", *COUNTS, F.inline(ends))
    changes = changes.where(F.col("rank") < len(orders)).select("part", "step", "rank", *[(F.col("sign") * F.col(c)).alias(c) for c in COUNTS])
    grid = masks.select("part").distinct().select("part", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step"))
    grid = grid.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *[F.lit(0).alias(c) for c in COUNTS])
    steps = changes.unionByName(grid).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])
    running = Window.partitionBy("part", "step").orderBy("rank")
    removed = steps.select("part", "step", "rank", *[F.sum(c).over(running).alias(c) for c in COUNTS])

    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << k) > 0, F.col("n")).otherwise(0)) for k in range(size)]
    alone = [F.sum(F.when(F.col("mask") == 1 << k, F.col("n")).otherwise(0)) for k in range(size)]
    totals = masks.groupBy("part").agg(F.sum("n").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))

    order = F.array(*map(F.lit, orders))[F.col("rank")]
    named = removed.join(totals, "part").withColumn("filter_order", order)
    number = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    so_far = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    everywhere = F.sum("n").over(Window.partitionBy("part", "number"))
    return named.withColumn("number", number).select(
        "part", "filter_order", "step", (F.col("total") - so_far).alias("kept"), F.col("n").alias("removed"),
        (F.col("fails")[F.col("number")] - F.col("n")).alias("redundant"), F.col("alone")[F.col("number")].alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), everywhere.alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, by source."""
    return audit(mask_counts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))
