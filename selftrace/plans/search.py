"""A word index over everything a person has written down or done, for search in applications.

    events --words--> (person, word, event) counts --write by word bucket--> index

Words are counted inside the tasks that read the events, so only one row per event and word
is shuffled.  The index is partitioned by a hash of person and word and sorted by them: a
lookup opens one bucket and skips the row groups of other words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selftrace.functions.time import format_iso_utc

INDEX_COLUMNS = ["person_id", "word", "kind", "ref", "n", "events_with_word"]
BUCKET = "word_bucket"

#: A letter or digit of any script and the letters, marks and digits that follow it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, with repeats."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def searchable_events(journal: DataFrame, workouts: DataFrame, spending: DataFrame, videos: DataFrame) -> DataFrame:
    """Person, kind, ref (the event's key as text) and text of the events of all four areas."""
    parts = [
        (journal, "journal", format_iso_utc("date_time"), ["note_title", "note"]),
        (workouts, "workout", F.col("activity_id"), ["activity_name", "private_note"]),
        (spending, "spend", F.col("transaction_id"), ["outlet", "description"]),
        (videos, "video", F.col("id"), ["content_title", "content_desc", "channel_title"]),
    ]
    # The line break keeps the last word of one text apart from the first of the next.
    return reduce(DataFrame.unionByName, [
        rows.select("person_id", F.lit(kind).alias("kind"), ref.cast("string").alias("ref"), F.concat_ws("\n", *texts).alias("text"))
        for rows, kind, ref, texts in parts])


def word_counts(events: DataFrame) -> DataFrame:
    """How often each word occurs in each event."""
    words = events.select("person_id", F.explode(words_of(F.col("text"))).alias("word"), "kind", "ref")
    return words.groupBy("person_id", "word", "kind", "ref").agg(F.count("*").alias("n"))


def with_event_counts(counts: DataFrame) -> DataFrame:
    """Adds the number of the person's events that hold the word.

    The numbers are joined back, as a window would gather all events of a frequent word in one task.
    """
    totals = counts.groupBy("person_id", "word").agg(F.count("*").alias("events_with_word"))
    same = F.expr("c.person_id <=> t.person_id AND c.word = t.word")
    return counts.alias("c").join(totals.alias("t"), same).select("c.*", "events_with_word").select(*INDEX_COLUMNS)


def bucket_of(person_id: Column, word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(person_id.cast("long"), word), F.lit(buckets)).cast("int")
