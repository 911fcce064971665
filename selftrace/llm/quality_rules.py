"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule rejects documents in which one signal (a share between 0 and 1) exceeds a
cutoff.  A fifth of the labelled documents tune the cutoffs of every stratum; the others,
the holdout, certify them: a stratum applies its first ``k`` rules only if the exact
binomial test shows, for every prefix up to ``k``, that the rules together falsely reject
at most ``max_false_rejection`` of the good documents.  The prefixes are tested in order
until one fails, which needs no correction within a stratum; between strata the error
level is divided by their number (Bonferroni).  With probability ``1 - error_level`` the
limit therefore holds in all strata at once.  A stratum with too few labels to prove
anything applies no rule.

Null and empty texts have no words: all their signals are 0.  A null language
counts as the empty one.  Repeated labels of a document count once, as bad if any of them says so.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.llm.common import WHITE_SPACE, small_batches, staged, table

SYMBOLS = b"#*$%&|<>"
#: The shares that rules look at.
SIGNALS = ("symbol_share", "upper_share", "repeat_share", "dup_line_share", "mark_share")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 50
#: One in so many labelled documents tunes the cutoffs; certifying them needs far more.
TUNING_PART = 5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_PROFILE = ", ".join([f"{c} long" for c in COUNTS] + [f"{s} double" for s in SIGNALS])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    if len(found) == len(windows):
        return 0
    covered = done = 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered += at + 3 - max(at, done)
            done = at + 3
    return covered


def profile(text: str | None) -> tuple:
    """Counts and signals of one text, in the order of COUNTS and SIGNALS."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS) + (0.0,) * len(SIGNALS)
    n, chars = len(words), len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    upper = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(raw) - len(raw.translate(None, b"!?"))
    return (
        n, chars, symbols, dup_lines, repeated,
        min(1.0, symbols / n), upper / chars, repeated / n, dup_lines / len(lines), min(1.0, marks / n),
    )


def text_profile(text: str) -> Column:
    """Struct of the counts and signals of a text column."""

    @F.pandas_udf(_PROFILE)
    def profiles(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([profile(one) for one in batch], columns=[*COUNTS, *SIGNALS])

    return profiles(text)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or more than half of the words in repeated passages."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def binomial_tail(n: int, k: int, p: float) -> float:
    """P(X <= k) of a binomial X(n, p): the exact p-value of "the rate is above p"."""
    if n <= 0 or k >= n * p:
        return 1.0
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    total = 0.0
    while term > total * 1e-17 and k >= 0:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(1.0, total)


def fit_rules(
    profiles: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02, error_level: float = 0.05,
    cost_of_good: float = 20.0,
) -> DataFrame:
    """Certified cutoffs, one row per (stratum, rule), from profiles (doc_id, stratum, signals...).

    ``cost_of_good`` says how many rejected bad documents outweigh one rejected good
    document while tuning.  Only counts per stratum, signal and cutoff are gathered.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    signal_bins = F.array(*[F.struct(F.lit(s).alias("signal"), F.ceil(F.col(s) * STEPS).cast("int").alias("bin")) for s in SIGNALS])
    labelled = staged(
        profiles.join(marked, "doc_id").select(
            "stratum", "quality", signal_bins.alias("bins"), (F.pmod(F.xxhash64("doc_id"), F.lit(TUNING_PART)) == 0).alias("tuning")
        ),
        "quality-labelled",
    )
    # Tuning: a signal in bin b is over the cutoffs 0 .. b-1; sum the gain from the top down.
    histogram = (
        labelled.where("tuning").select("stratum", "quality", F.inline("bins"))
        .groupBy("stratum", "signal", "bin")
        .agg(F.sum(F.when(F.col("quality") == 0, 1.0).otherwise(-cost_of_good)).alias("gain"))
    )
    curve = histogram.where("bin > 0").groupBy("stratum", "signal").agg(F.collect_list(F.struct("bin", "gain")).alias("bins"))
    gain_at = F.transform(
        F.sequence(F.lit(0), F.lit(STEPS - 1)),
        lambda cut: F.struct(
            F.aggregate(F.filter("bins", lambda b: b["bin"] > cut), F.lit(0.0), lambda total, b: total + b["gain"]).alias("gain"),
            cut.alias("cutoff"),
        ),
    )
    best = curve.select("stratum", "signal", F.array_max(gain_at).alias("best")).where("best.gain > 0")
    ordered = best.groupBy("stratum").agg(
        F.sort_array(F.collect_list(F.struct("best.gain", "signal", "best.cutoff")), asc=False).alias("rules")
    )
    # Holdout: the first rule that rejects each good document.
    good = labelled.where("NOT tuning AND quality = 1").join(ordered, "stratum")
    over = lambda rule: F.exists("bins", lambda b: (b["signal"] == rule["signal"]) & (b["bin"] > rule["cutoff"]))
    hit = F.array_position(F.transform("rules", over), True).alias("hit")
    tested = good.select("stratum", hit).groupBy("stratum", "hit").count()
    tested = tested.groupBy("stratum").agg(
        F.sum("count").alias("n"), F.map_from_entries(F.collect_list(F.struct("hit", "count"))).alias("hits")
    )
    strata = profiles.select("stratum").distinct().agg(F.count("*").alias("n_strata"))

    @F.udf("int")
    def certified(n, hits, n_rules, n_strata):
        rejected = 0
        for rule in range(1, n_rules + 1):
            rejected += hits.get(rule, 0)
            if binomial_tail(n, rejected, max_false_rejection) > error_level / n_strata:
                return rule - 1
        return n_rules

    return (
        ordered.join(tested, "stratum").join(strata)
        .withColumn("n_certified", certified("n", "hits", F.size("rules"), "n_strata"))
        .select("stratum", F.posexplode("rules").alias("rule_no", "rule"), "n_certified")
        .where("rule_no < n_certified")
        .select("stratum", "rule.signal", (F.col("rule.cutoff") / STEPS).alias("cutoff"))
    )


def judge(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (names of rules, possibly none) and ``kept``."""
    per_stratum = rules.groupBy("stratum").agg(F.collect_list(F.struct("signal", "cutoff")).alias("rules"))
    value = F.create_map(*[x for s in SIGNALS for x in (F.lit(s), F.col(s))])
    broken = F.filter("rules", lambda r: F.ceil(value[r["signal"]] * STEPS) > F.round(r["cutoff"] * STEPS))
    return (
        profiles.join(per_stratum, "stratum", "left")
        .withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
        .withColumn("rejected_by", F.array_sort(F.coalesce(F.transform(broken, lambda r: r["signal"]), F.array().cast("array<string>"))))
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
        .drop("rules")
    )


def stratum() -> Column:
    """Documents are judged among those of their language."""
    return F.coalesce(F.col("lang"), F.lit("")).alias("stratum")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    small_batches(spark)
    docs = table(spark, data_dir, "documents")
    profiles = staged(
        docs.select("doc_id", stratum(), text_profile("text").alias("p")).select("doc_id", "stratum", "p.*"), "quality-profiles"
    )
    judged = judge(profiles, fit_rules(profiles, table(spark, data_dir, "labels")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "rejected_by")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their columns as they came.

    Texts are profiled once for the rules and again to apply them, which takes less than
    writing every document beside its profile.
    """
    small_batches(docs.sparkSession)
    profiles = docs.select("doc_id", stratum(), text_profile("text").alias("p")).select("doc_id", "stratum", "p.*")
    rules = staged(fit_rules(staged(profiles, "quality-profiles"), labels), "quality-rules")
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("document")
    judged = judge(docs.select(own, stratum(), text_profile("text").alias("p")).select("document", "stratum", "p.*"), rules)
    return judged.where("kept").select("document.*")
