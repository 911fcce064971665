"""Removes passages of several lines that the corpus has already.

A passage is a run of lines of which two or more have words, ``MIN_WORDS`` in all, or a
single line of ``LONG_LINE`` words.  A line goes if it lies in a passage that stands
earlier: in a document with a smaller id, or further up in the same one.  The first copy
of every line therefore stays.  Other single lines, such as greetings, repeat by chance
and stay.  Blank lines after a removed line go with it.

It is enough to compare the shortest passages that start or end at each line: together
they cover every longer one, whatever stands around it.  They are compared by hashes of
128 bits, which for 10 ** 12 passages collide with a probability below 10 ** -14.

Null texts stay null, empty ones empty.  Rows that agree in document id and text count as
one document, so they keep their text both.  Columns other than the text pass through
unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.llm.common import staged, table

LONG_LINE = 50
MIN_WORDS = 10

PASSAGE = "array<struct<first_line int, last_line int, digest binary>>"


def shortest_passages(text: str | None) -> list[tuple[int, int, bytes]]:
    """First line, last line (from 0) and a hash of the bytes of each passage that holds no shorter one at its start or end."""
    if not text:
        return []
    lines = text.encode("utf-8", "replace").split(b"\n")
    sizes = [(at, n) for at, line in enumerate(lines) if (n := len(line.split()))]
    places = {(at, at) for at, n in sizes if n >= LONG_LINE}
    first = words = 0
    for last, (end, n) in enumerate(sizes):
        words += n
        # Every start from which the passage is long enough only now has its shortest one here.
        while first < last and words >= MIN_WORDS:
            places.add((sizes[first][0], end))
            words -= sizes[first][1]
            first += 1
    last, words = len(sizes) - 1, 0
    for first in range(len(sizes) - 1, -1, -1):
        words += sizes[first][1]
        while first < last and words >= MIN_WORDS:
            places.add((sizes[first][0], sizes[last][0]))
            words -= sizes[last][1]
            last -= 1
    # Two long lines are compared each by itself.
    places = {(a, b) for a, b in places if a == b or (a, a) not in places or (b, b) not in places}
    return [(a, b, blake2b(b"\n".join(lines[a : b + 1]), digest_size=16).digest()) for a, b in sorted(places)]


def passages_of(text: str) -> Column:
    @F.pandas_udf(PASSAGE)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("first_line", "last_line", "digest")
        for batch in texts:
            yield pd.Series([[dict(zip(names, p)) for p in shortest_passages(one)] for one in batch], dtype=object)

    return found(text)


def without_lines(text: str, firsts: list[int], lasts: list[int]) -> tuple[str, int]:
    """The text without the passages from ``firsts`` to ``lasts``, and the number of lines removed."""
    lines, left, until = text.split("\n"), [], -1
    ends = dict(sorted(zip(firsts, lasts)))
    for at, line in enumerate(lines):
        until = max(until, ends.get(at, -1))
        if at <= until:
            continue
        if until == at - 1 and until >= 0 and not line.strip(" \t\r\x0b\x0c"):
            until = at
            continue
        left.append(line)
    return "\n".join(left), len(lines) - len(left)


def cut(text: str, firsts: str, lasts: str) -> Column:
    @F.pandas_udf("text string, n_lines int")
    def rest(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if a is None else without_lines(text, a.tolist(), b.tolist()) for text, a, b in zip(texts, firsts, lasts)]
        return pd.DataFrame(rows, columns=["text", "n_lines"])

    return rest(text, firsts, lasts)


def without_repeated_passages(docs: DataFrame, near_copies: DataFrame | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated passages cut out of the text, and ``n_removed_lines``.

    ``near_copies`` (doc_id, text_key, head) are documents that much resemble another one,
    whose place is ``head``.  They are not searched for passages: they stay whole while their
    head does.  If it is cut they go, as the two may then resemble each other no more.
    """
    own = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("document")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", own)
    passages = keyed.select("doc_id", "text_key", F.inline(passages_of("text")))
    if near_copies is not None:
        passages = passages.alias("p").join(near_copies.alias("n"), F.expr("p.doc_id <=> n.doc_id AND p.text_key = n.text_key"), "left_anti")
    passages = staged(passages, "line-passages")
    place = F.struct("doc_id", "text_key", "first_line", "last_line")
    repeated = (
        passages.groupBy("digest").agg(F.min(place).alias("origin"), F.max(place).alias("last"))
        .where("origin <> last").select("digest", "origin")
    )
    # A passage that overlaps its own first copy is part of it.
    apart = "NOT (doc_id <=> origin.doc_id AND text_key = origin.text_key AND first_line <= origin.last_line)"
    copies = (
        passages.join(repeated, "digest").where(apart)
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first_line", "last_line")).alias("copies"))
    )
    if near_copies is not None:
        # Few passages are left to cut.  Spark learns their size here and need not shuffle all texts to meet them.
        copies = staged(copies, "line-copies")
        cut_heads = copies.select(F.struct("doc_id", "text_key").alias("head"))
        gone = staged(near_copies.join(cut_heads, "head", "left_semi").select("doc_id", "text_key"), "line-copies")
        keyed = keyed.alias("d").join(gone.alias("g"), F.expr("d.doc_id <=> g.doc_id AND d.text_key = g.text_key"), "left_anti")
    found = keyed.alias("d").join(copies.alias("c"), F.expr("d.doc_id <=> c.doc_id AND d.text_key = c.text_key"), "left")
    rest = found.select("document", "text", "copies", cut("text", "copies.first_line", "copies.last_line").alias("rest"))
    text = F.when(F.col("copies").isNotNull(), F.col("rest.text")).otherwise(F.col("text")).alias("text")
    columns = [text if c == "text" else F.col("document")[c].alias(c) for c in docs.columns if c != "n_removed_lines"]
    return rest.select(*columns, F.col("rest.n_lines").alias("n_removed_lines"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return without_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))


def new_text_only(docs: DataFrame, near_copies: DataFrame | None = None) -> DataFrame:
    """Documents without repeated passages; those of which nothing is left go."""
    packed = docs.select("doc_id", "text", F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("document"))
    cleaned = without_repeated_passages(packed, near_copies).where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
