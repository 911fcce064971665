"""Video jobs over ``video_likes``, ``video_subscriptions`` and ``watch_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selftrace.jobs.common import publish, read, upsert_table
from selftrace.operators.ranking import order_timeline
from selftrace.plans import suggestions
from selftrace.plans import video as plan
from selftrace.session import materialize, run_dir
from selftrace.sources.files import append_evolving, read_evolving, scan_json_pages


def _likes(spark, data_dir) -> DataFrame:
    return plan.likes_clean(read(spark, data_dir, "video_likes"))


def _subs(spark, data_dir) -> DataFrame:
    return plan.subscriptions_clean(read(spark, data_dir, "video_subscriptions"))


def _history(spark, data_dir) -> DataFrame:
    return plan.history_clean(read(spark, data_dir, "watch_history"))


def _inputs(spark, data_dir) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean history, likes and subscriptions, each computed once and checkpointed.

    The merge reads each of them several times (lookups, backfill, union); cutting
    them to files keeps the HTML parse and the de-duplicating shuffles from running
    once per use.
    """
    return (materialize(_history(spark, data_dir)), materialize(_likes(spark, data_dir)),
            materialize(_subs(spark, data_dir)))


def likes_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean like activities, written as a table."""
    return publish(spark, data_dir, "video_likes_clean", _likes(spark, data_dir)).select(*plan.LIKE_COLUMNS)


def subscriptions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean subscription activities, written as a table."""
    return publish(spark, data_dir, "video_subscriptions_clean", _subs(spark, data_dir)).select(*plan.SUB_COLUMNS)


def history_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, dislikes, subscriptions, votes and saves from the history HTML, written as a table."""
    return publish(spark, data_dir, "watch_history_clean", _history(spark, data_dir)).select(*plan.HISTORY_COLUMNS)


def history_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History entries per person and leading text, kept kinds and skipped ones alike."""
    return plan.history_type_counts(read(spark, data_dir, "watch_history"))


def like_title_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """History 'Liked' rows with the title of the person's first API like of the video."""
    df = plan.like_title_override(_history(spark, data_dir), _likes(spark, data_dir))
    return df.select("person_id", "doc_id", "activity_type", "published_at", "content_id", "content_title")


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with the last like's description and the last subscription's channel details."""
    df = plan.lookup_enrich(_history(spark, data_dir), _likes(spark, data_dir), _subs(spark, data_dir))
    return df.select("person_id", "doc_id", "activity_type", "published_at", "content_id", "channel_title",
                     "content_desc", "channel_desc", "channel_thumbnail")


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """API likes and subscriptions whose time the person's history lacks."""
    return plan.backfill_rows(*_inputs(spark, data_dir))


def merged_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline's rows, not stored."""
    return plan.timeline(*_inputs(spark, data_dir))


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged timeline upserted by (person_id, id), and exported newest first."""
    merged = upsert_table(spark, data_dir, "video_timeline", merged_timeline(spark, data_dir), ["person_id", "id"])
    return order_timeline(merged.select(*plan.TIMELINE_COLUMNS), "published_at", ["person_id", "id"])


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, dislikes, saves and first subscription per person and channel of the timeline."""
    return plan.channel_activity(merged_timeline(spark, data_dir))


def channel_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten channels for each person that are new to them and liked by people of similar taste."""
    return suggestions.channel_suggestions(merged_timeline(spark, data_dir))


def likes_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw like items flattened to snake-case leaf columns, sparse rows dropped."""
    return plan.likes_flat(read(spark, data_dir, "video_likes"))


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened likes and subscriptions appended to a fresh raw store, read back merged."""
    store = f"{run_dir(spark, 'video-raw')}/store"
    append_evolving(plan.flat_items(read(spark, data_dir, "video_likes")), store, "likes")
    append_evolving(plan.flat_items(read(spark, data_dir, "video_subscriptions")), store, "subscriptions")
    return read_evolving(spark, store)


def watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched entries of the history per person, channel and month."""
    return plan.watch_counts(read(spark, data_dir, "watch_history"))


def load_responses(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """Land saved responses of the likes and subscriptions endpoints as one ordered item table.

    ``folder`` holds ``person_id=<id>/endpoint=<likes or subscriptions>/page=<n>/``, one JSON
    document each.
    """
    return publish(spark, data_dir, "video_items", plan.response_items(scan_json_pages(spark, folder, plan.RESPONSE_ITEM)))
