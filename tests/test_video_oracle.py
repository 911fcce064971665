"""Video jobs against the reference SQL."""

import pytest

from selftrace.jobs import video
from selftrace.plans import video_sql
from tests.oracle import assert_same_rows

CASES = [
    ("history_clean", "WATCH_HISTORY_CLEAN_SQL", None),
    ("history_type_counts", "WATCH_HISTORY_TYPE_COUNTS_SQL", None),
    ("likes_clean", "VIDEO_LIKES_CLEAN_SQL", None),
    ("subscriptions_clean", "VIDEO_SUBSCRIPTIONS_CLEAN_SQL", None),
    ("like_title_override", "VIDEO_LIKE_TITLE_OVERRIDE_SQL", None),
    ("lookup_enrich", "VIDEO_LOOKUP_ENRICH_SQL", None),
    ("backfill", "VIDEO_BACKFILL_SQL", None),
    ("timeline", "VIDEO_TIMELINE_SQL", ["person_id", "id"]),
    ("channel_activity", "VIDEO_CHANNEL_ACTIVITY_SQL", None),
    ("watch_counts", "VIDEO_WATCH_COUNTS_SQL", None),
]


@pytest.mark.parametrize("job,sql,cols", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_video_job_matches_sql(spark, request, which, job, sql, cols):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(video, job)(spark, data_dir), getattr(video_sql, sql), data_dir, columns=cols)


def test_likes_flat_names_and_drop(spark, sf_mid):
    df = video.likes_flat(spark, sf_mid)
    for name in ["snippet_published_at", "snippet_resource_id_video_id", "snippet_video_owner_channel_id",
                 "snippet_thumbnails_maxres_url", "content_details_video_published_at"]:
        assert name in df.columns
    assert df.count() <= spark.read.parquet(f"{sf_mid}/video_likes.parquet").count()


def test_raw_append_union_of_columns(spark, sf_mid):
    df = video.raw_append(spark, sf_mid)
    assert {"snippet_resource_id_video_id", "snippet_resource_id_channel_id", "kind"} <= set(df.columns)
    n_likes = spark.read.parquet(f"{sf_mid}/video_likes.parquet").count()
    n_subs = spark.read.parquet(f"{sf_mid}/video_subscriptions.parquet").count()
    assert df.count() == n_likes + n_subs
