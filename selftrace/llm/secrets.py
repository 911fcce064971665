"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Passwords after a name, access keys and long hex strings are found by their form.  Any
other run of ``MIN_LENGTH`` letters, digits and ``+/_-`` that holds a letter and a digit may
be a key of unknown make.  Keys are drawn at random, file names and identifiers are not, so
three tests ask whether a run could be random in its encoding (hexadecimal, base 32, base
36 or base 64, the smallest that holds its characters):

* chi-squared: are five parts of the alphabet equally used?  Alphabets stand in the order
  in which prose uses their letters, so that words crowd into the first part;
* runs: do neighbours change between the halves of the alphabet as often as they should?
* serial correlation: does a character foretell the next one?

The smallest of the three p-values, corrected for taking the smallest, is that of the run.
Short runs can't prove much, so each encoding and length class has a cutoff of its own: the
lowest p-value from which an estimated 95 % of the runs are random.  The share is estimated
from the runs above 0.5, which are nearly all random.  Only counts per class and thousandth
of p are gathered.  What is below 0.001 is never reported.

Everything is built from Spark's own functions.  Positions count code points, the end is
exclusive.  A null text counts as empty and has no secrets; repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from selftrace.llm.common import staged, table

NAMED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, and what a match must be to count. The order settles ties between spans.
PATTERNS: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("assign", NAMED, lambda match: F.length(F.regexp_extract(match, NAMED, 2)) >= 12),
    ("access", r"AKIA[A-Z0-9]+", lambda match: F.length(match) >= 18),
    ("hex", r"[0-9a-f]{16,}", lambda match: F.lit(True)),
]
MIN_LENGTH = 20
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}"
#: What a pattern above reports already: a name in front, or a known form inside.
AFTER_NAME = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?$"""
KNOWN_FORM = r"[0-9a-f]{16}|AKIA[A-Z0-9]{14}"
CONTEXT = 60

# Letters in the order of their frequency in European prose.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
#: Encodings, smallest first: name, characters it is known by, alphabet.
ENCODINGS = [
    ("base16", "^([0-9A-F]+|[0-9a-f]+)$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+$", LETTERS + "234567"),
    ("base36", "^([0-9A-Z]+|[0-9a-z]+)$", LETTERS + "0123456789"),
    ("base64", "", LETTERS + LETTERS.upper() + "0123456789+/"),
]
PARTS = 5
BINS = 1000
MAX_FALSE_SHARE = 0.05
BLOCK = 256


def running_sums(values: Column) -> Column:
    """Sums of the first 1, 2, ... numbers of an array, in blocks so that long arrays stay cheap."""

    def sums(numbers: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))
        step = lambda done, x: F.struct((done["total"] + x).alias("total"), F.array_append(done["sums"], done["total"] + x).alias("sums"))
        return F.aggregate(numbers, start, step, lambda done: done["sums"])

    blocks = F.transform(F.sequence(F.lit(0), F.ceil(F.size(values) / BLOCK).cast("int") - 1), lambda b: sums(F.slice(values, b * BLOCK + 1, BLOCK)))
    before = lambda done: F.concat(F.array(F.lit(0)), sums(F.transform(done, lambda block: F.element_at(block, -1))))
    shifted = lambda done: F.flatten(F.zip_with(done, F.slice(before(done), F.lit(1), F.size(done)), lambda block, sum: F.transform(block, lambda x: x + sum)))
    # The blocks are used twice; as the only element of an array they are made once.
    return F.when(F.size(values) > 0, F.transform(F.array(blocks), shifted)[0]).otherwise(F.array().cast("array<int>"))


def with_spans(df: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Add ``name``: start, end, text and preceding characters of all matches, leftmost first, without overlaps."""
    found = df.withColumn(f"{name}_found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    between = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(F.length(gap).alias("size"), F.substring(gap, -CONTEXT, CONTEXT).alias("tail")))
    gaps = F.when(F.size(f"{name}_found") > 0, F.slice(between, F.lit(1), F.size(f"{name}_found"))).otherwise(F.slice(between, 1, 0))
    found = found.withColumn(f"{name}_gaps", gaps)
    sizes = F.zip_with(f"{name}_gaps", f"{name}_found", lambda gap, match: gap["size"] + F.length(match))
    found = found.withColumn(f"{name}_ends", running_sums(sizes))
    before = F.slice(F.concat(F.array(F.lit("")), f"{name}_found"), F.lit(1), F.size(f"{name}_found"))
    together = F.arrays_zip(F.col(f"{name}_found").alias("text"), F.col(f"{name}_gaps").alias("gap"), F.col(f"{name}_ends").alias("end"), before.alias("before"))
    spans = F.transform(together, lambda m: F.struct(
        (m["end"] - F.length(m["text"])).alias("start"), m["end"].alias("end"), m["text"].alias("text"), F.concat(m["before"], m["gap"]["tail"]).alias("context")))
    return found.withColumn(name, spans).drop(f"{name}_found", f"{name}_gaps", f"{name}_ends")


def two_sided(z: Column) -> Column:
    """P(|Z| >= |z|) of a standard normal Z, to about 0.0001."""
    size = F.abs(z)
    return F.least(F.lit(1.0), 2 / (1 + F.exp(1.5976 * size + 0.070565992 * F.pow(size, F.lit(3)))))


def random_p_value(token: Column) -> Column:
    """(encoding, p) of a text: how well it passes for random characters of its encoding."""
    number = reduce(lambda rest, k: F.when(token.rlike(ENCODINGS[k][1]), k).otherwise(rest), range(len(ENCODINGS) - 2, -1, -1), F.lit(len(ENCODINGS) - 1))
    alphabets = F.array(*[F.lit(alphabet) for *_, alphabet in ENCODINGS])
    folded = F.when(number == len(ENCODINGS) - 1, F.translate(token, "-_", "+/")).otherwise(F.lower(token))
    # Each step makes what the next one uses several times.
    coded = F.struct(number.alias("encoding"), alphabets[number].alias("alphabet"), F.filter(F.split(folded, ""), lambda c: c != "").alias("letters"))
    placed = lambda x: F.struct(
        x["encoding"].alias("encoding"), F.length(x["alphabet"]).alias("k"), F.size(x["letters"]).alias("n"),
        F.transform(x["letters"], lambda c: F.instr(x["alphabet"], c) - 1).alias("at"))

    def statistics(x: Column) -> Column:
        k, n, at = x["k"], x["n"], x["at"]
        chi = F.lit(0.0)
        for part in range(PARTS):
            low, high = F.ceil(k * part / PARTS), F.ceil(k * (part + 1) / PARTS)
            used = F.size(F.filter(at, lambda v: (v >= low) & (v < high)))
            chi = chi + F.pow(used.cast("double"), F.lit(2)) * k / ((high - low) * n)
        neighbours = lambda pair: F.zip_with(F.slice(at, F.lit(1), n - 1), F.slice(at, F.lit(2), n - 1), pair)
        changes = F.size(F.filter(neighbours(lambda a, b: (a * 2 < k) != (b * 2 < k)), lambda changed: changed))
        centre = (k - 1) / 2
        product = F.aggregate(neighbours(lambda a, b: (a - centre) * (b - centre)), F.lit(0.0), lambda total, v: total + v)
        return F.struct(
            x["encoding"].alias("encoding"), ((chi - n) / 2).alias("half_chi"), ((2 * changes - (n - 1)) / F.sqrt(n - 1)).alias("runs"),
            (product / ((k * k - 1) / 12 * F.sqrt(n - 1))).alias("serial"))

    # With five parts the chi-squared tail is exp(-x/2) * (1 + x/2).
    smallest = lambda x: F.least(F.exp(-x["half_chi"]) * (1 + x["half_chi"]), two_sided(x["runs"]), two_sided(x["serial"]))
    tested = lambda x: F.struct(x["encoding"].alias("encoding"), (1 - F.pow(1 - smallest(x), F.lit(3))).alias("p"))
    return F.transform(F.transform(F.transform(F.array(coded), placed), statistics), tested)[0]


def candidates(spans: str) -> Column:
    """Runs that may be keys: start, end, class (encoding and length) and p-value in thousandths."""
    unknown = F.filter(spans, lambda m: m["text"].rlike("[0-9]") & m["text"].rlike("[A-Za-z]") & ~m["text"].rlike(KNOWN_FORM) & ~m["context"].rlike(AFTER_NAME))
    tested = F.transform(unknown, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), random_p_value(m["text"]).alias("test")))
    length_class = lambda m: F.floor(F.log2(m["end"] - m["start"]))
    return F.transform(tested, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), (m["test"]["encoding"] * 100 + length_class(m)).cast("int").alias("class"),
        F.least(F.floor(m["test"]["p"] * BINS), F.lit(BINS - 1)).cast("int").alias("bin")))


def cutoffs(found: DataFrame) -> dict[int, int]:
    """Per class the lowest thousandth of p from which at most MAX_FALSE_SHARE of the runs are not random."""
    histogram = found.select(F.explode("candidates").alias("m")).groupBy("m.class", "m.bin").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("class")
    above = whole.orderBy(F.desc("bin"))
    random_runs = 2 * (F.sum(F.when(F.col("bin") >= BINS // 2, F.col("n")).otherwise(0)).over(whole) + 1)
    rated = histogram.select("class", "bin", F.sum("n").over(above).alias("reported"), random_runs.alias("random"))
    false = F.col("reported") - F.col("random") * (1 - F.col("bin") / BINS)
    kept = rated.where((F.col("bin") >= 1) & (false <= MAX_FALSE_SHARE * F.col("reported")))
    return {row["class"]: row["bin"] for row in kept.groupBy("class").agg(F.min("bin").alias("bin")).collect()}


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, packed into ``document``, with ``known`` and ``random`` spans.

    ``known`` holds (start, kind number, end) as :data:`PATTERNS` numbers the kinds,
    ``random`` the spans that only the tests of randomness find, under the next number.
    """
    own = F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("document")
    found = docs.select(own, F.coalesce(text, F.lit("")).alias("whole"))
    for kind, pattern, _ in PATTERNS:
        found = with_spans(found, "whole", pattern, kind)
    found = with_spans(found, "whole", CANDIDATE, "runs")

    def numbered(kind: str, number: int, valid: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(kind, lambda m: valid(m["text"])), lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end")))

    known = F.array_sort(F.concat(*[numbered(kind, at, valid) for at, (kind, _, valid) in enumerate(PATTERNS)]))
    found = staged(found.select("document", known.alias("known"), candidates("runs").alias("candidates")), "secret-candidates")
    passed = lambda m: reduce(lambda a, b: a | b, [(m["class"] == k) & (m["bin"] >= low) for k, low in cutoffs_found.items()], F.lit(False))
    cutoffs_found = cutoffs(found)
    random = F.transform(F.filter("candidates", passed), lambda m: F.struct(m["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), m["end"].alias("end")))
    return found.select("document", "known", random.alias("random"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets of every document."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [kind for kind, *_ in PATTERNS]
    names = F.array(*[F.lit(name) for name in [*kinds, "random"]])
    listed = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", names[m["kind"]], m["start"], m["end"])), ",")
    count = lambda at: F.size(F.filter("known", lambda m: m["kind"] == at)).cast("long").alias(f"n_{kinds[at]}")
    return found.select(
        "document.doc_id", *map(count, range(len(kinds))), F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("known", "random"))).alias("spans"))
