"""Finds personal data: exact patterns, and a conditional random field for what they miss.

Patterns (leftmost, not overlapping within a kind) find e-mail addresses, IPv4 addresses,
payment cards (14 to 19 digits with a right check digit) and international phone numbers (10
to 15 digits).  A linear-chain conditional random field labels the words of a text by
their shapes and those of their neighbours.  It is trained on the small table EXAMPLES when
a job is planned and adds the spans that no pattern covers, such as phone numbers without a
plus or addresses with a domain beyond ASCII; they must pass the same checks of their
digits, and neighbouring words of one kind are split into the numbers that they hold.  Words without a digit or an ``@``
are never personal data to the model, so it decodes only the runs between them, which
gives the labels of the whole text; runs of one length are decoded together.

Null and empty texts hold nothing.  Positions count characters; ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.llm.common import table

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
#: No number of any kind has more digits.
MOST_DIGITS = 19
#: Training texts, all made up: [kind|words] marks personal data.
EXAMPLES = (
    "write to [email|ann.lee@mail.example.org] or call [phone|(212) 555-0143] today",
    "phone: [phone|212-555-0187] and fax [phone|212-555-0188]",
    "reach us at [phone|+1 (415) 555-0102] from 9 to 5",
    "my number is [phone|(646) 555-0119] since 2019",
    "call [phone|0044 20 7946 0958] or [phone|+44 20 7946 0018] before 10",
    "tel [phone|415 555 0133] ext 12",
    "mobile [phone|303.555.0150] office room 21",
    "card [card|4111 1111 1111 1111] expires 04/27",
    "paid with [card|5500-0000-0000-0004] on 3 May 2021",
    "visa [card|4012888888881881] was charged 40.00",
    "the card [card|3782/822463/10005] was refused",
    "charge [card|4111.1111.1111.1111] for order 88213",
    "login from [ip|192.0.2.14] at 10:15:02",
    "the host [ip|198.51.100.7] answered in 12 ms",
    "block [ip|203.0.113.250] and port 8080",
    "mail [email|info@shop.example.com] for details",
    "contact [email|j_smith+news@post.example.net] about it",
    "version 2.0 of the license from 2004",
    "version 10.4.1 was released on 2020-05-17",
    "it costs 1,299.99 or 12 payments of 110",
    "token = \"9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a\" is secret",
    "password=7f3a9c21de45b0 is not a number",
    "see pages 120-145 and 200-212 of volume 3",
    "order 1234567890123 was sent on 12/11/2022",
    "isbn 978-3-16-148410-0 in print",
    "in 1999 there were 250 000 people and 3 500 cars",
    "room 12 34 56 78 90 is a row of numbers",
    "follow @someone or @other42 there",
    "at 10:15 the train 4711 left track 7",
    "license CC BY-NC 4.0 and id 20230514-0001",
    "ring [phone|020 7946 0321] after 6 or leave a note",
    "office [phone|01632 960 118], fax [phone|01632 960 119]",
    "telefon [phone|030 23125 042] von 8 bis 16 Uhr",
    "appelez le [phone|01 99 00 12 34] avant 18 h",
    "whatsapp [phone|0049 30 23125 118] or sms",
    "for help dial [phone|1-800-555-0177] at any time",
    "toll free [phone|1 (888) 555-0123], press 2",
    "contact number [phone|6505550142] is new",
    "cell: [phone|(503)555-0164]",
    "my phone [phone|07700 900 461] rings",
    "text me on [phone|07700900773] tonight",
    "T. [phone|212/555-0136] F. [phone|212/555-0137]",
    "account card no. [card|6011-1111-1111-1117] is blocked",
    "card number: [card|5105.1051.0510.5100] cvv 123",
    "mastercard [card|5555_5555_5555_4444] was used",
    "write an [email|jürgen@köln.example.de] today",
    "e-mail [email|maría.lópez@correo.example] or visit us",
    "send it to [email|info@bücher.example.com] by 5",
    "the numbers 200 300 400 500 are round",
    "lines 10 20 30 40 50 of the table",
    "scores were 120 135 142 160 this week",
    "values 1000 2000 3000 4000 in the chart",
    "populations of 120 000 340 000 and 560 000",
    "a row 0.12 0.55 0.31 0.98 of weights",
    "between 1914-1918 and 1939-1945 the town grew",
    "from 2019-03-04 12:30:45 to 2019-03-05 08:15:00",
    "timestamp 1589712345678 in the log",
    "tracking 00340434161094015902 was sent",
    "invoice 2021-000123-77 of 12.03.2021",
    "coordinates 52.520008 13.404954 on the map",
    "serial 8839-2210-4471 on the back",
    "part no. 445-881-2093-1 is out of stock",
    "population 8,336,817 in 2020",
    "price was 12.500.000 pesos in 1998",
    "the score was 3-2 and then 4-4 after 120 minutes",
    "isbn 0-306-40615-2 and issn 2049-3630",
    "size 1920x1080 at 60 hz",
    "id=48213377120 status=200 bytes=5120",
)
EPOCHS = 60
STEP = 0.3
DECAY = 0.01

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind spares restarts within a run of digits, which must fail as its start did.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^@\s]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_NOT_DIGIT = re.compile(r"[^0-9]")
_WORD = re.compile(r"[^\x20\t-\r]+")
_SIGN = re.compile(r"[0-9@]")
_EDGES = "\"'`,;:!?.([{<>}])="


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plausible(kind: str, found: str) -> bool:
    """The checks that matches of a kind must pass."""
    if kind == "email":
        return _ADDRESS.fullmatch(found) is not None
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    digits = _NOT_DIGIT.sub("", found)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the patterns find."""
    spans = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            last = match.end()
            spans.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if plausible(KINDS[kind], m[0])]
    return spans


def shape(word: str) -> str:
    """The word's outline: digits as 9, letters as a, one sign for long runs of letters."""
    outline = re.sub("[0-9]", "9", word[:40])
    return re.sub(r"[^\W\d_]+", "a", outline)


def features(before: str, word: str, after: str) -> list[str]:
    own, digits = shape(word.strip(_EDGES)), len(_NOT_DIGIT.sub("", word))
    signs = "".join(sorted(set(re.sub(r"[\w\s]", "", word))))
    numeric = lambda w: "none" if not w else "digits" if _SIGN.search(w) else "word"
    return [
        "bias", f"shape={own}", f"short={re.sub('9+', '9', own)}", f"digits={min(digits, 20)}", f"signs={signs}",
        f"before={numeric(before)}:{shape(before.strip(_EDGES)) if _SIGN.search(before) else ''}",
        f"after={numeric(after)}:{shape(after.strip(_EDGES)) if _SIGN.search(after) else ''}",
        f"cue={before.strip(_EDGES).lower()}",
    ]


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or an @, as (start, end) of each word."""
    found: list[list[tuple[int, int]]] = []
    sign = _SIGN.search(text)
    while sign:
        start = sign.start()
        while start and text[start - 1] not in " \t\n\r\x0b\x0c":
            start -= 1
        word = _WORD.match(text, start)
        if found and not text[found[-1][-1][1] : start].strip(" \t\n\r\x0b\x0c"):
            found[-1].append(word.span())
        else:
            found.append([word.span()])
        sign = _SIGN.search(text, word.end())
    return found


def neighbours(text: str, run: list[tuple[int, int]]) -> list[str]:
    """The words of a run with the word before and the word after it (empty at the ends)."""
    before = text[max(0, run[0][0] - 60) : run[0][0]].split()
    after = text[run[-1][1] : run[-1][1] + 60].split()
    return [before[-1] if before else "", *[text[a:b] for a, b in run], after[0] if after else ""]


def trimmed(text: str, first: int, last: int) -> tuple[int, int]:
    """The span without punctuation at its edges."""
    while first < last and text[first] in _EDGES.replace("(", ""):
        first += 1
    while last > first and text[last - 1] in _EDGES:
        last -= 1
    return first, last


def split_line(text: str, words: list[tuple[int, int]], kind: str) -> list[tuple[int, int]]:
    """Spans of the given kind in neighbouring words: those with the most digits in all, of the most even lengths."""
    # For each number of words: digits in spans, minus the sum of their squares, the last span and where it starts.
    best: list[tuple] = [(0, 0, None, 0)]
    for end in range(1, len(words) + 1):
        choice, digits = (*best[-1][:2], None, end - 1), 0
        for start in range(end - 1, max(-1, end - 1 - MOST_DIGITS), -1):
            digits += len(_NOT_DIGIT.sub("", text[slice(*words[start])]))
            if digits > MOST_DIGITS:
                break
            span = trimmed(text, words[start][0], words[end - 1][1])
            total = (best[start][0] + digits, best[start][1] - digits**2)
            if total > choice[:2] and plausible(kind, text[slice(*span)]):
                choice = (*total, span, start)
        best.append(choice)
    found, at = [], len(words)
    while at:
        _, _, span, at = best[at]
        if span:
            found.append(span)
    return found[::-1]


def split_run(text: str, words: list[tuple[int, int]], kind: str) -> list[tuple[int, int]]:
    """Spans of the given kind in neighbouring words.  Only where no line holds one can a span go over a line break."""
    if kind == "email":
        spans = [trimmed(text, *word) for word in words]
        return [span for span in spans if plausible(kind, text[slice(*span)])]
    lines = [[words[0]]]
    for before, word in zip(words, words[1:]):
        if "\n" in text[before[1] : word[0]]:
            lines.append([])
        lines[-1].append(word)
    return [span for line in lines for span in split_line(text, line, kind)] or split_line(text, words, kind)


class ShapeField:
    """Linear-chain conditional random field over word features."""

    def __init__(self, examples=EXAMPLES):
        sequences = []
        for example in examples:
            text, spans, last = "", [], 0
            for mark in re.finditer(r"\[(\w+)\|([^]]*)\]", example):
                text += example[last : mark.start()]
                spans.append((len(text), len(text) + len(mark[2]), LABELS.index(mark[1])))
                text, last = text + mark[2], mark.end()
            text += example[last:]
            for run in runs(text):
                words = neighbours(text, run)
                tags = [next((kind for a, b, kind in spans if a < end and start < b), 0) for start, end in run]
                sequences.append(([features(*words[k : k + 3]) for k in range(len(run))], tags))
        names = sorted({f for rows, _ in sequences for row in rows for f in row})
        self.number = {name: k for k, name in enumerate(names)}
        n = len(LABELS)
        self.weights, self.moves = np.zeros((len(names) + 1, n)), np.zeros((n, n))
        grown, grown_moves = np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)
        coded = [([[self.number[f] for f in row] for row in rows], tags) for rows, tags in sequences]
        for _ in range(EPOCHS):
            slope, slope_moves = -DECAY * self.weights, -DECAY * self.moves
            for rows, tags in coded:
                scores = np.array([self.weights[row].sum(axis=0) for row in rows])
                ahead, back = [scores[0]], [np.zeros(n)]
                for score in scores[1:]:
                    ahead.append(score + np.logaddexp.reduce(ahead[-1][:, None] + self.moves, axis=0))
                for score in scores[:0:-1]:
                    back.append(np.logaddexp.reduce(self.moves + (score + back[-1])[None, :], axis=1))
                back.reverse()
                total = np.logaddexp.reduce(ahead[-1])
                for k, row in enumerate(rows):
                    slope[row] -= np.exp(ahead[k] + back[k] - total)
                    slope[row, tags[k]] += 1
                    if k:
                        pair = ahead[k - 1][:, None] + self.moves + (scores[k] + back[k])[None, :]
                        slope_moves -= np.exp(pair - total)
                        slope_moves[tags[k - 1], tags[k]] += 1
            grown += slope**2
            grown_moves += slope_moves**2
            self.weights += STEP * slope / np.sqrt(grown)
            self.moves += STEP * slope_moves / np.sqrt(grown_moves)

    def scores(self, words: list[str]) -> np.ndarray:
        """Scores (words, labels) of a run given with its neighbours."""
        known = [[self.number[f] for f in features(*words[k : k + 3]) if f in self.number] for k in range(len(words) - 2)]
        return np.array([self.weights[row].sum(axis=0) for row in known])

    def decode(self, batch: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each run, by Viterbi over all runs of one length at once."""
        found: list = [None] * len(batch)
        by_length: dict[int, list[int]] = {}
        for k, scores in enumerate(batch):
            by_length.setdefault(len(scores), []).append(k)
        for length, members in by_length.items():
            scores = np.stack([batch[k] for k in members])
            best, came = scores[:, 0], []
            for step in range(1, length):
                paths = best[:, :, None] + self.moves[None]
                came.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + scores[:, step]
            labels = [best.argmax(axis=1)]
            for back in reversed(came):
                labels.append(back[np.arange(len(members)), labels[-1]])
            for k, row in zip(members, np.stack(labels[::-1], axis=1)):
                found[k] = row
        return found

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """(start, kind number, end) for each text; words of one kind in a row are split by ``split_run``."""
        where, batch = [], []
        for k, text in enumerate(texts):
            for run in runs(text):
                where.append((k, run))
                batch.append(self.scores(neighbours(text, run)))
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for (k, run), labels in zip(where, self.decode(batch)):
            start = 0
            for at in range(1, len(run) + 1):
                if at == len(run) or labels[at] != labels[start]:
                    if labels[start]:
                        kind = int(labels[start]) - 1
                        found[k] += [(a, kind, b) for a, b in split_run(texts[k], run[start:at], KINDS[kind])]
                    start = at
        return found


def all_spans(texts: list[str], field: ShapeField) -> list[tuple[list, list]]:
    """For each text the spans of the patterns, and these with what the field adds."""
    result = []
    for text, extra in zip(texts, field.spans(texts)):
        base = sorted(pattern_spans(text))
        result.append((base, sorted(base + apart_from(base, extra))))
    return result


def apart_from(base: list[tuple[int, int, int]], extra: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans of ``extra`` that overlap none of ``base``, which is sorted."""
    starts, reach = [s[0] for s in base], list(accumulate((s[2] for s in base), max))
    # Of the base spans that begin before the end of a span, one that ends latest decides.
    return [s for s in extra if not (at := bisect_left(starts, s[2])) or reach[at - 1] <= s[0]]


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: array of (kind, start, end, by_pattern), in order of start and kind."""
    field = ShapeField()

    @F.pandas_udf("array<struct<kind string, start int, end int, by_pattern boolean>>")
    def searched(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = all_spans([one or "" for one in batch], field)
            known = [set(base) for base, _ in rows]
            yield pd.Series([
                [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": (a, k, b) in base} for a, k, b in spans]
                for base, (_, spans) in zip(known, rows)
            ], dtype=object)

    return docs.withColumn("found", searched(text))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, digest of the pattern matches, and all spans."""
    docs = with_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["by_pattern"])
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return docs.select("doc_id", "found", base.alias("base")).select(
        "doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans")
    )
