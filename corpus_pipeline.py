"""Turns raw documents into token ids for training, stage by stage.

Each stage reads what the one before has kept and returns documents with the same columns;
the last one adds the token ids.  Every result is written as Parquet and read again, so a
lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selftrace.llm import bpe_codec, line_dedup, mixture, near_duplicates, quality_rules
from selftrace.llm.common import staged, table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the certified quality rules reject."""
    return quality_rules.keep_good(docs, table(spark, data_dir, "labels"))


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts out passages that an earlier document has.

    Near copies of a document that keeps its text stay whole for the next stage: of a copy
    with a few altered lines the cut would leave just these, which resemble no document any more.
    """
    return line_dedup.new_text_only(docs, near_duplicates.near_copies(docs))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics meet their target weights."""
    return mixture.mixed(docs)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds token ids and the text that they decode to."""
    return bpe_codec.tokenize(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near duplicates", near_copies),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` to token ids."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
