"""One daily view per person across steps, sleep, mood, spending and workouts.

The five parts are stacked into one long frame and grouped once by person and date,
instead of four full outer joins: a single shuffle however many parts there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from selftrace.functions.time import utc_date, zone_date

PARTS = ["steps", "total_sleep", "mood_sum", "mood_n", "spend", "workouts"]


def daily_life(steps: DataFrame, sleep: DataFrame, mood: DataFrame, spend: DataFrame, workouts: DataFrame,
               zone: str = "Europe/London", scale: int | None = 2) -> DataFrame:
    """One row per person and date with any figure, rounded to ``scale`` places (not at all with None)."""
    figure = (lambda c: c) if scale is None else (lambda c: F.round(c, scale))
    parts = [
        steps.select("person_id", "date", F.col("step_count").cast("double").alias("steps")),
        sleep.select("person_id", "date", F.col("total_sleep").cast("double").alias("total_sleep")),
        mood.select("person_id", zone_date("date_time", zone).alias("date"),
                    F.col("mood_score").cast("double").alias("mood_sum"),
                    F.when(F.col("mood_score").isNotNull(), F.lit(1)).cast("long").alias("mood_n")),
        spend.select("person_id", "date", F.col("amount").cast("double").alias("spend")),
        workouts.where(F.col("start_date").isNotNull()).select(
            "person_id", utc_date("start_date").alias("date"), F.lit(1).cast("long").alias("workouts")),
    ]
    aligned = [p.select("person_id", "date", *[
        (F.col(c) if c in p.columns else F.lit(None).cast("long" if c in ("mood_n", "workouts") else "double")
         ).alias(c) for c in PARTS]) for p in parts]
    stacked = reduce(DataFrame.unionByName, aligned)
    return stacked.groupBy("person_id", "date").agg(
        figure(F.sum("steps")).alias("steps"),
        figure(F.max("total_sleep")).alias("total_sleep"),
        figure(F.sum("mood_sum") / F.sum("mood_n")).alias("mood"),
        figure(F.sum("spend")).alias("spend"),
        F.sum("workouts").cast("long").alias("workouts"),
    )


MEASURES = ["steps", "total_sleep", "mood", "spend", "workouts"]


def correlations(days: DataFrame, measures: list[str] = MEASURES, zero_if_null: tuple[str, ...] = ("spend", "workouts"),
                 min_days: int = 3) -> DataFrame:
    """Pearson correlation of every pair of daily measures per person, on the same day and from one day to the next.

    Same-day pairs come once, in the order of ``measures``; next-day pairs in both orders, each
    measure with itself included.  A missing figure leaves its day out of the pair, except
    those in ``zero_if_null``.  ``r`` is NULL for fewer than ``min_days`` paired days or a
    constant measure.  Sums of a pair are formed where the days lie and only merged per
    person, so a person's days are shuffled once, to pair neighbours.
    """
    figures = F.struct(*[(F.coalesce(F.col(m).cast("double"), F.lit(0.0)) if m in zero_if_null else F.col(m).cast("double")).alias(m)
                         for m in measures])
    order = Window.partitionBy("person_id").orderBy("date")
    next_day = F.when(F.lead("date").over(order) == F.date_add("date", 1), F.lead("today").over(order))
    paired = days.select("person_id", "date", figures.alias("today")).withColumn("tomorrow", next_day)

    def pair(a: str, b: str, lag: int):
        return F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.lit(lag).alias("lag_days"),
                        F.col(f"today.{a}").alias("a"), F.col(f"{'tomorrow' if lag else 'today'}.{b}").alias("b"))

    pairs = [pair(a, b, 0) for i, a in enumerate(measures) for b in measures[i + 1:]]
    pairs += [pair(a, b, 1) for a in measures for b in measures]
    grouped = paired.select("person_id", F.inline(F.array(*pairs))).where("a IS NOT NULL AND b IS NOT NULL").groupBy(
        "person_id", "measure_a", "measure_b", "lag_days").agg(
        F.count("*").alias("n_days"), F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("r"),
        ((F.min("a") == F.max("a")) | (F.min("b") == F.max("b"))).alias("constant"))
    r = F.when(F.abs("r") < 1e-9, 0.0).otherwise(F.col("r"))
    return grouped.withColumn("r", F.when(~F.col("constant") & (F.col("n_days") >= min_days), r)).drop("constant")
