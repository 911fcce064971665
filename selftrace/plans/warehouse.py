"""All output tables from one delivery of the sources, and cuts of a delivery by date."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selftrace.functions.text import strip_whitespace
from selftrace.functions.time import parse_offset_timestamp, parse_timestamp, wall_clock_date
from selftrace.operators.cleaning import split_vertical
from selftrace.plans import health, journal, spend, video, workouts
from selftrace.session import materialize, run_concurrently

#: Reads a landed source by its name.
Reader = Callable[[str], DataFrame]


def output_tables(read: Reader) -> dict[str, DataFrame]:
    """The fifteen output tables, each as its own job defines it.

    What several tables share (metric facts, journal entries, wide workouts, clean video
    rows) is computed once and checkpointed, side by side: most sources have too few files
    to keep a cluster busy alone.
    """
    shared = {
        "facts": health.health_facts(read("health_records"), read("source_ranks")),
        "entries": journal.entries(read("journal_entries")),
        "wide": workouts.wide_table(read("workouts")),
        "history": video.history_clean(read("watch_history")),
        "likes": video.likes_clean(read("video_likes")),
        "subscriptions": video.subscriptions_clean(read("video_subscriptions")),
    }
    done = run_concurrently({name: lambda rows=rows: materialize(rows) for name, rows in shared.items()})
    facts, entries, wide, history, likes, subscriptions = (done[name] for name in shared)
    return {
        **health.health_tables(facts, read("activity_summaries")),
        "journal_tables": journal.mood_table(entries),
        "journal_tags": journal.tag_table(entries),
        **split_vertical(wide, workouts.TABLES),
        "video_timeline": video.timeline(history, likes, subscriptions).select(*video.TIMELINE_COLUMNS),
        "spend_load": spend.load_winners(spend.clean_rows(read("spending"))).select(*spend.LOAD_COLUMNS),
    }


def delivered_before(read: Reader, day: datetime.date) -> Reader:
    """What had arrived before ``day`` (UTC): a first delivery, to be followed by the whole one.

    Rows without a readable date are not part of it, nor are samples of the best-ranked
    source, which syncs late.  Watch history and source ranks are always whole.
    """
    start = F.lit(datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc))
    first_day = F.lit(day)

    def cut(name: str) -> DataFrame:
        rows = read(name)
        if name == "health_records":
            best = read("source_ranks").where("priority = 1").select(F.col("source_name").alias("_best"))
            early = rows.where(parse_offset_timestamp("creationDate") < start)
            return early.join(best, strip_whitespace("sourceName") == F.col("_best"), "left_anti")
        if name == "activity_summaries":
            return rows.where(wall_clock_date("dateComponents") < first_day)
        if name == "journal_entries":
            return rows.where(F.col("full_date").try_cast("date") < first_day)
        if name in ("video_likes", "video_subscriptions"):
            return rows.where(parse_timestamp("snippet.publishedAt") < start)
        if name in ("workouts", "spending"):
            return rows.where(F.col("fetched_at" if name == "workouts" else "exported_at") < start)
        return rows

    return cut
