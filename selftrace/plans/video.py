"""Video plan: API likes and subscriptions, activity-history HTML, one keyed timeline.

History files are parsed with Catalyst string functions: each entry cell is pulled
out with a regular expression, then its links, titles and date.  No DOM is built,
so a file is one row's work and files spread over tasks.

Dimension lookups (first like title, last like description, last subscription per
channel title) are reduced per key with ``min_by``/``max_by`` before they are
joined, so each join is one row per key on the dimension side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selftrace.functions.text import (
    build_url,
    composite_key,
    defang_text,
    extract_channel_id,
    extract_content_id,
    first_available,
    html_unescape,
    nullif_empty,
    strip_tags,
    strip_whitespace,
)
from selftrace.functions.time import format_iso_utc, parse_timestamp, utc_date
from selftrace.operators.cleaning import drop_sparse_rows, flatten_structs, project_mapping, union_evolving
from selftrace.operators.rollup import value_counts

WATCH_URL = "https://www.vidtube.example/watch?v="
CHANNEL_URL = "https://www.vidtube.example/channel/"

# The history cell that holds one activity; the class must match exactly.
ENTRY_CELL = r'(?s)<div class="content-cell mdl-cell mdl-cell--6-col mdl-typography--body-1">(.*?)</div>'
LINK = r'(?s)<a\s+href="([^"]*)"[^>]*>(.*?)</a>'
# Leading verbs of the entries kept as activities.
KEPT_VERBS = ["Liked", "Disliked", "Subscribed", "Voted", "Saved"]

# Thumbnail sizes, largest first; items have some of them.
THUMBNAIL_URLS = [f"snippet.thumbnails.{size}.url" for size in ("maxres", "standard", "high", "medium", "default")]

LIKE_COLUMNS = ["person_id", "source", "activity_type", "published_at", "content_id", "content_title",
                "content_desc", "content_url", "content_thumbnail", "channel_id", "channel_title", "channel_url"]
SUB_COLUMNS = ["person_id", "source", "activity_type", "published_at", "channel_id", "channel_title",
               "channel_desc", "channel_url", "channel_thumbnail"]
HISTORY_COLUMNS = ["person_id", "doc_id", "source", "activity_type", "published_at", "content_id", "content_title",
                   "content_url", "channel_id", "channel_title", "channel_url"]
TIMELINE_COLUMNS = ["person_id", "id", "source", "activity_type", "published_at", "content_id", "content_title",
                    "content_desc", "content_url", "content_thumbnail", "channel_id", "channel_title",
                    "channel_desc", "channel_url", "channel_thumbnail"]


def _clean_text(c: Column) -> Column:
    return nullif_empty(defang_text(c))


def likes_clean(items: DataFrame) -> DataFrame:
    """Liked-video items to like activities; keeps ``page`` and ``position`` for ordering."""
    s = F.col("snippet")
    content_id = s.getField("resourceId").getField("videoId")
    channel_id = s.getField("videoOwnerChannelId")
    return items.dropDuplicates().select(
        "person_id", "page", "position",
        F.lit("API").alias("source"),
        F.lit("Liked").alias("activity_type"),
        parse_timestamp(s.getField("publishedAt")).alias("published_at"),
        content_id.alias("content_id"),
        nullif_empty(s.getField("title")).alias("content_title"),
        _clean_text(s.getField("description")).alias("content_desc"),
        build_url(WATCH_URL, content_id).alias("content_url"),
        first_available(items, THUMBNAIL_URLS).alias("content_thumbnail"),
        channel_id.alias("channel_id"),
        s.getField("videoOwnerChannelTitle").alias("channel_title"),
        build_url(CHANNEL_URL, channel_id).alias("channel_url"),
    )


def subscriptions_clean(items: DataFrame) -> DataFrame:
    """Subscription items to subscription activities; keeps ``page`` and ``position``."""
    s = F.col("snippet")
    channel_id = s.getField("resourceId").getField("channelId")
    return items.dropDuplicates().select(
        "person_id", "page", "position",
        F.lit("API").alias("source"),
        F.lit("Subscribed").alias("activity_type"),
        parse_timestamp(s.getField("publishedAt")).alias("published_at"),
        channel_id.alias("channel_id"),
        nullif_empty(s.getField("title")).alias("channel_title"),
        _clean_text(s.getField("description")).alias("channel_desc"),
        build_url(CHANNEL_URL, channel_id).alias("channel_url"),
        first_available(items, THUMBNAIL_URLS).alias("channel_thumbnail"),
    )


def history_entries(files: DataFrame) -> DataFrame:
    """One row per activity cell of each file: person, file, position and the cell's markup."""
    cells = F.regexp_extract_all(F.col("html"), F.lit(ENTRY_CELL), 1)
    return files.select("person_id", "doc_id", F.posexplode(cells).alias("entry_pos", "entry"))


def _visible(c: Column) -> Column:
    return strip_whitespace(html_unescape(strip_tags(c)))


def entry_lead(entry: Column) -> Column:
    """Entry text before its first link, entities decoded, white space trimmed."""
    return _visible(F.substring_index(entry, "<a", 1))


def parse_entries(entries: DataFrame) -> DataFrame:
    """Activity type, time, links and ids of every entry (skipped kinds have a NULL type)."""
    entry = F.col("entry")
    lead = entry_lead(entry)
    verbs = "|".join(KEPT_VERBS)
    nodes = F.filter(F.split(entry, r"<[^>]*>"), lambda x: strip_whitespace(x) != "")
    last_node = strip_whitespace(html_unescape(F.try_element_at(nodes, F.lit(-1))))
    links = F.zip_with(F.regexp_extract_all(entry, F.lit(LINK), 1), F.regexp_extract_all(entry, F.lit(LINK), 2),
                       lambda u, t: F.struct(u.alias("url"), t.alias("text")))
    channel = F.try_element_at(F.filter(links, lambda x: x.getField("url").contains("/channel/")), F.lit(-1))
    content = F.try_element_at(F.filter(links, lambda x: ~x.getField("url").contains("/channel/")), F.lit(-1))

    content_url, channel_url = html_unescape(content.getField("url")), html_unescape(channel.getField("url"))

    def title(link: Column) -> Column:
        t = _visible(link.getField("text"))
        return nullif_empty(F.when(t.startswith("http"), F.lit("")).otherwise(t))

    return entries.select(
        "person_id", "doc_id", "entry_pos",
        lead.alias("lead"),
        F.lit("HTML").alias("source"),
        nullif_empty(F.regexp_extract(lead, f"^({verbs})", 1)).alias("activity_type"),
        parse_timestamp(last_node).alias("published_at"),
        extract_content_id(content_url).alias("content_id"),
        title(content).alias("content_title"),
        content_url.alias("content_url"),
        extract_channel_id(channel_url).alias("channel_id"),
        title(channel).alias("channel_title"),
        channel_url.alias("channel_url"),
    )


def history_clean(files: DataFrame) -> DataFrame:
    """Kept activities of the history files; keeps ``entry_pos`` to identify rows."""
    return parse_entries(history_entries(files)).where(F.col("activity_type").isNotNull())


def watch_counts(files: DataFrame) -> DataFrame:
    """Watched entries per person, channel and month (UTC) of the history files."""
    watched = parse_entries(history_entries(files)).where(F.col("lead") == "Watched")
    return (watched.withColumn("month", F.trunc(utc_date("published_at"), "month"))
            .groupBy("person_id", "channel_id", "month")
            .agg(F.count(F.lit(1)).alias("watched")))


def history_type_counts(files: DataFrame) -> DataFrame:
    entries = history_entries(files).select("person_id", entry_lead(F.col("entry")).alias("lead"))
    return value_counts(entries, ["person_id", "lead"], "n_entries")


def _order() -> Column:
    return F.struct(F.col("page"), F.col("position"))


def like_title_override(history: DataFrame, likes: DataFrame) -> DataFrame:
    """'Liked' history rows take the title of the person's first API like of the video."""
    first = (likes.where(F.col("content_id").isNotNull())
             .groupBy("person_id", "content_id")
             .agg(F.min_by("content_title", _order()).alias("_like_title"))
             .withColumn("_matched", F.lit(True)))
    joined = history.join(first, ["person_id", "content_id"], "left")
    override = (F.col("activity_type") == "Liked") & F.col("_matched").isNotNull()
    return joined.withColumn("content_title", F.when(override, F.col("_like_title")).otherwise(
        F.col("content_title"))).drop("_like_title", "_matched")


def lookup_enrich(history: DataFrame, likes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Video descriptions from the last like, channel details from the last subscription by title."""
    descs = (likes.where(F.col("content_id").isNotNull())
             .groupBy("person_id", "content_id")
             .agg(F.max_by("content_desc", _order()).alias("content_desc")))
    chans = (subscriptions.where(F.col("channel_title").isNotNull())
             .groupBy("person_id", "channel_title")
             .agg(F.max_by(F.struct("channel_desc", "channel_thumbnail"), _order()).alias("_c"))
             .select("person_id", "channel_title", "_c.channel_desc", "_c.channel_thumbnail"))
    return (history.join(descs, ["person_id", "content_id"], "left")
            .join(chans, ["person_id", "channel_title"], "left"))


def backfill(history: DataFrame, likes: DataFrame, subscriptions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """API likes, then subscriptions, whose time the person's history (plus added likes) lacks."""
    base = history.select("person_id", "published_at").where(F.col("published_at").isNotNull()).distinct()
    added_likes = likes.join(base, ["person_id", "published_at"], "left_anti")
    seen = base.unionByName(added_likes.select("person_id", "published_at")).distinct()
    added_subs = subscriptions.join(seen, ["person_id", "published_at"], "left_anti")
    return added_likes, added_subs


def backfill_rows(history: DataFrame, likes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    added_likes, added_subs = backfill(history, likes, subscriptions)
    cols = ["person_id", "source", "activity_type", "published_at", "content_id", "channel_id"]
    return added_likes.select(*cols).unionByName(
        added_subs.withColumn("content_id", F.lit(None).cast("string")).select(*cols))


def timeline(history: DataFrame, likes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Enriched history plus backfilled API rows, keyed and one row per (person, id)."""
    enriched = lookup_enrich(like_title_override(history, likes), likes, subscriptions)
    added_likes, added_subs = backfill(history, likes, subscriptions)
    null = F.lit(None).cast("string")
    rows = [
        enriched.withColumn("content_thumbnail", null),
        added_likes.withColumn("channel_desc", null).withColumn("channel_thumbnail", null),
        added_subs.withColumn("content_id", null).withColumn("content_title", null)
        .withColumn("content_desc", null).withColumn("content_url", null).withColumn("content_thumbnail", null),
    ]
    body = [c for c in TIMELINE_COLUMNS if c not in ("person_id", "id")]
    union = rows[0].select("person_id", *body)
    for part in rows[1:]:
        union = union.unionByName(part.select("person_id", *body))
    union = (union.withColumn("content_id", nullif_empty(F.col("content_id")))
             .withColumn("channel_id", nullif_empty(F.col("channel_id"))))
    keyed = union.withColumn("id", composite_key(F.col("activity_type"), format_iso_utc("published_at"),
                                                 F.col("content_id"), F.col("channel_id")))
    one = keyed.groupBy("person_id", "id").agg(F.max(F.struct(*body)).alias("_r"))
    return one.select("person_id", "id", *[F.col("_r").getField(c).alias(c) for c in body])


def channel_activity(tl: DataFrame) -> DataFrame:
    return (tl.where(F.col("channel_id").isNotNull())
            .groupBy("person_id", "channel_id")
            .agg(F.count_if(F.col("activity_type") == "Liked").alias("likes"),
                 F.count_if(F.col("activity_type") == "Disliked").alias("dislikes"),
                 F.count_if(F.col("activity_type") == "Saved").alias("saves"),
                 F.min(F.when(F.col("activity_type") == "Subscribed", F.col("published_at"))).alias(
                     "first_subscribed")))


def flat_items(items: DataFrame) -> DataFrame:
    """Every struct leaf as a column named by its cleaned path joined with '_'."""
    return flatten_structs(items, sep="_", clean=True)


def likes_flat(items: DataFrame, min_non_null: int = 5) -> DataFrame:
    return drop_sparse_rows(flat_items(items), min_non_null)


def raw_union(likes_items: DataFrame, subscription_items: DataFrame) -> DataFrame:
    """Likes then subscriptions, flattened, aligned by name; absent columns are NULL."""
    return union_evolving([flat_items(likes_items), flat_items(subscription_items)])


# What the landed item table needs of an item of either endpoint.
RESPONSE_ITEM = ("id STRING, snippet STRUCT<publishedAt: STRING, title: STRING, "
                 "resourceId: STRUCT<videoId: STRING, channelId: STRING>>")


def response_items(items: DataFrame) -> DataFrame:
    """Items of saved responses with their place on the page and what they point to, all text as written."""
    resource = F.col("snippet.resourceId")
    return project_mapping(items, {
        "person_id": F.col("person_id").cast("long"), "endpoint": "endpoint", "page": F.col("page").cast("int"),
        "item_no": "position", "id": "id", "published_at": "snippet.publishedAt", "title": "snippet.title",
        "target_id": F.when(F.col("endpoint") == "likes", resource["videoId"]).otherwise(resource["channelId"])})
