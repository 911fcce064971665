"""Channel suggestions: what people of similar taste like and a person does not know yet.

The likeness of two people depends only on the sets of channels that they have.  People with
equal sets, such as the many who have just one popular channel, are therefore handled as one
*taste* with a head count.  Tastes, not people, are paired, and only through channels they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from selftrace.session import materialize

#: Activities that give a person a channel.
LIKING = ["Liked", "Saved", "Subscribed"]


def known_channels(timeline: DataFrame) -> DataFrame:
    """One row per person and channel: whether the person has it (``has``), and a title."""
    rows = timeline.where(F.col("person_id").isNotNull() & F.col("channel_id").isNotNull())
    return rows.groupBy("person_id", "channel_id").agg(
        F.coalesce(F.bool_or(F.col("activity_type").isin(LIKING)), F.lit(False)).alias("has"),
        F.max("channel_title").alias("title"))


def channel_suggestions(timeline: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best new channels of each person, by the summed likeness to the people who have them.

    Likeness is the share of common channels among all channels of two people.  A channel of which
    the person has any row, a dislike too, is never suggested.
    """
    known = materialize(known_channels(timeline))
    people = known.groupBy("person_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("has"), F.col("channel_id")))).alias("channels"),
        F.count_if(~F.col("has")).alias("disliked"),
    ).where(F.size("channels") > 0)
    tastes = materialize(people.groupBy("channels").agg(
        F.min("person_id").alias("taste"), F.count("*").alias("people"), F.max("disliked").alias("spare")))

    owned = tastes.select("taste", "people", F.size("channels").alias("size"), F.explode("channels").alias("channel_id"))
    a, b = owned.alias("a"), owned.alias("b")
    shared = F.count("*")
    alike = (
        a.join(b, F.expr("a.channel_id = b.channel_id AND a.taste <> b.taste"))
        .groupBy(F.col("a.taste").alias("taste"), F.col("b.taste").alias("other"))
        .agg((shared / (F.max("a.size") + F.max("b.size") - shared)).alias("likeness"))
    )
    offered = owned.select(F.col("taste").alias("other"), "channel_id", "people")
    scores = (
        alike.join(offered, "other").groupBy("taste", "channel_id")
        .agg(F.round(F.sum(F.col("likeness") * F.col("people")), 9).alias("score")).where("score > 0")
        .join(owned.select("taste", "channel_id"), ["taste", "channel_id"], "left_anti")
    )
    best = [F.desc("score"), "channel_id"]
    # A person rules out at most ``spare`` of the taste's candidates, so n are left of n + spare.
    ranked = scores.withColumn("place", F.row_number().over(Window.partitionBy("taste").orderBy(*best)))
    short = ranked.join(tastes.select("taste", "spare"), "taste").where(F.col("place") <= F.col("spare") + n)

    members = people.join(tastes.select("channels", "taste"), "channels").select("person_id", "taste")
    new = members.join(short, "taste").join(known.select("person_id", "channel_id"), ["person_id", "channel_id"], "left_anti")
    chosen = new.withColumn("rank", F.row_number().over(Window.partitionBy("person_id").orderBy(*best))).where(F.col("rank") <= n)
    channels = known.groupBy("channel_id").agg(F.max("title").alias("channel_title"), F.count_if("has").alias("people"))
    return chosen.join(channels, "channel_id").select("person_id", "rank", "channel_id", "channel_title", "score", "people")
