"""URL filter lists as a sorted range join.

A rule for a host fits the host and all its subdomains.  With the labels of hosts in
reverse (``com.example.www.``) the hosts of a rule are exactly the keys that start with the
rule's key, an interval of the sorted keys, and the intervals of two rules are nested or
apart.  URLs and rules are cut into ranges of keys and sorted; one sweep over a range keeps
a stack of the rules whose interval is open.  A rule is copied to every range that its
interval touches, which adds at most the nesting depth per range.  Ranges are cut within a
host, and even within equal URLs, so that a host with a third of all URLs spreads out.

Host and path: the host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
end, with A-Z lower-cased; the path follows up to ``?``, ``#`` or the end.  A null URL, or one
without ``://``, has an empty host and path and fits no rule.  Of several fitting rules the
longest wins; if equally long, the one with the longer host, then a blocking one.  URLs
without a rule get the default verdict.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.llm.common import table

#: Sampled keys per range that choose where ranges are cut.
SAMPLES_PER_RANGE = 50
#: Rules as (verdict, host/path).
DEFAULT_RULES = (
    ("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"),
)


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    """Rules (verdict, rule) as a table (verdict, rule, rule_key, rule_path)."""
    listed = spark.createDataFrame(list(rules), "verdict string, rule string")
    host, path = F.regexp_extract("rule", "^[^/]*", 0), F.regexp_extract("rule", "(?s)/.*$", 0)
    return listed.withColumns({"rule_key": reversed_host(host), "rule_path": path})


def sweep(rows: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    """Verdicts for the URLs among sorted rules and URLs; ``stack`` holds the open rules, outermost first."""
    stack: list[tuple[str, str, str, str]] = []
    current = None
    for batch in rows:
        at, found, verdicts = [], [], []
        columns = (batch[c] for c in ("range_no", "host_key", "is_url", "path", "rule", "verdict"))
        for k, (range_no, key, is_url, path, rule, verdict) in enumerate(zip(*columns)):
            if range_no != current:
                current, stack = range_no, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                stack.append((key, path, rule, verdict))
                continue
            fits = [r for r in stack if path.startswith(r[1])]
            best = max(fits, key=lambda r: (len(r[2]), len(r[0]), r[3] == "block"), default=(None, None, None, default))
            at.append(k)
            found.append(best[2])
            verdicts.append(best[3])
        if not at:
            continue
        yield batch.iloc[at].assign(rule=pd.Series(found, index=batch.index[at], dtype=object), verdict=verdicts)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    Rows travel whole; select the columns you need first.
    """
    spark = urls.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = F.struct(*[F.col(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]).alias("own")
    keyed = (
        urls.select(own, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
        .withColumn("host_key", reversed_host(F.col("host")))
        .withColumn("place", F.concat_ws("\t", "host_key", "path", F.hex(F.xxhash64("own"))))
    )
    n = keyed.count()
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(n, 1))
    sample = sorted(row.place for row in keyed.select("place").sample(share, seed=7).collect())
    step = max(1, len(sample) // ranges)
    cuts = sorted(set(sample[step::step]))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return place.map(lambda p: bisect_right(cuts, p)).astype("int32")

    # The interval of a rule ends before the character that follows the closing dot.
    last = F.concat(F.expr("substring(rule_key, 1, length(rule_key) - 1)"), F.lit("/"))
    spread = rules.withColumn("range_no", F.explode(F.sequence(range_of("rule_key"), range_of(last)))).select(
        "range_no", F.col("rule_key").alias("host_key"), F.col("rule_key").alias("place"), F.lit(False).alias("is_url"),
        F.col("rule_path").alias("path"), "rule", "verdict",
    )
    events = keyed.select(
        range_of("place").alias("range_no"), "host_key", "place", F.lit(True).alias("is_url"), "path", "own", "host"
    ).unionByName(spread, allowMissingColumns=True)
    ordered = events.repartition(ranges, "range_no").sortWithinPartitions("range_no", "place", "is_url")
    judged = ordered.mapInPandas(lambda rows: sweep(rows, default), ordered.schema)
    return judged.select("own.*", "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
