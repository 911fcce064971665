"""Declared schemas of the landed source tables, and a reader that enforces them.

Reading with a declared schema keeps jobs from depending on inference and lets
Parquet prune columns: a job that needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_THUMB = "STRUCT<url: STRING, width: INT, height: INT>"

SCHEMAS = {
    "health_records": (
        "person_id BIGINT, type STRING, sourceName STRING, sourceVersion STRING, device STRING, unit STRING, "
        "creationDate STRING, startDate STRING, endDate STRING, value STRING"
    ),
    "activity_summaries": (
        "person_id BIGINT, dateComponents STRING, activeEnergyBurned STRING, activeEnergyBurnedGoal STRING, "
        "activeEnergyBurnedUnit STRING, appleMoveTime STRING, appleMoveTimeGoal STRING, appleExerciseTime STRING, "
        "appleExerciseTimeGoal STRING, appleStandHours STRING, appleStandHoursGoal STRING"
    ),
    "health_xml": "doc_id BIGINT, person_id BIGINT, exported_at TIMESTAMP, xml STRING",
    "source_ranks": "source_name STRING, priority INT",
    "workouts": (
        "fetched_at TIMESTAMP, person_id BIGINT, id BIGINT, resource_state INT, name STRING, external_id STRING, "
        "upload_id BIGINT, device_name STRING, sport_type STRING, type STRING, workout_type INT, start_date STRING, "
        "start_date_local STRING, timezone STRING, utc_offset DOUBLE, distance DOUBLE, moving_time BIGINT, "
        "elapsed_time BIGINT, total_elevation_gain DOUBLE, elev_high DOUBLE, elev_low DOUBLE, average_speed DOUBLE, "
        "max_speed DOUBLE, average_cadence DOUBLE, average_watts DOUBLE, has_heartrate BOOLEAN, "
        "average_heartrate DOUBLE, max_heartrate DOUBLE, calories DOUBLE, suffer_score DOUBLE, kudos_count INT, "
        "comment_count INT, achievement_count INT, athlete_count INT, photo_count INT, trainer BOOLEAN, "
        "commute BOOLEAN, manual BOOLEAN, private BOOLEAN, visibility STRING, private_note STRING, "
        "description STRING, gear STRUCT<id: STRING, name: STRING, distance: DOUBLE>, "
        "map STRUCT<id: STRING, polyline: STRING, summary_polyline: STRING>"
    ),
    "workout_ledger": "activity_id STRING, added_at TIMESTAMP",
    "video_likes": (
        "person_id BIGINT, page INT, position INT, kind STRING, etag STRING, id STRING, "
        "snippet STRUCT<publishedAt: STRING, channelId: STRING, title: STRING, description: STRING, "
        f"thumbnails: STRUCT<default: {_THUMB}, medium: {_THUMB}, high: {_THUMB}, standard: {_THUMB}, "
        f"maxres: {_THUMB}>, channelTitle: STRING, playlistId: STRING, position: INT, "
        "resourceId: STRUCT<kind: STRING, videoId: STRING>, videoOwnerChannelTitle: STRING, "
        "videoOwnerChannelId: STRING>, "
        "contentDetails STRUCT<videoId: STRING, videoPublishedAt: STRING>, status STRUCT<privacyStatus: STRING>"
    ),
    "video_subscriptions": (
        "person_id BIGINT, page INT, position INT, kind STRING, etag STRING, id STRING, "
        "snippet STRUCT<publishedAt: STRING, title: STRING, description: STRING, "
        "resourceId: STRUCT<kind: STRING, channelId: STRING>, channelId: STRING, "
        f"thumbnails: STRUCT<default: {_THUMB}, medium: {_THUMB}, high: {_THUMB}>>, "
        "contentDetails STRUCT<totalItemCount: INT, newItemCount: INT, activityType: STRING>"
    ),
    "watch_history": "doc_id BIGINT, person_id BIGINT, file_name STRING, html STRING",
    "journal_entries": (
        "person_id BIGINT, line_no BIGINT, full_date STRING, date STRING, weekday STRING, time STRING, "
        "mood STRING, activities STRING, note_title STRING, note STRING"
    ),
    "spending": (
        "person_id BIGINT, export_id BIGINT, exported_at TIMESTAMP, row_no BIGINT, TransactionID BIGINT, "
        "CategoryA STRING, CategoryB STRING, Outlet STRING, Description STRING, Amount DOUBLE, Date STRING, "
        "Period STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed source table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
