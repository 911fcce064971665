"""The word index against a count of every event's words in plain Python."""

import os
import shutil
from collections import Counter

import regex

from selftrace.jobs import search
from selftrace.plans import search as plan

EVENTS = [
    (1, "journal", "2024-01-01T08:00:00Z", "It's CAFÉ 24\nthe the"),
    (1, "video", "a", "Café café x́y ́z ٣٤ THE"),
    (1, "spend", "7", ""),
    (1, "workout", "7", None),
    (2, "workout", "8", "the ΟΔΟΣ snake_case 中文字 🙂a"),
    (None, "spend", "9", "the"),
]


def expected(events):
    counts = Counter()
    for person, kind, ref, text in events:
        for word in regex.findall(r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*", text or ""):
            counts[person, word.lower(), kind, ref] += 1
    holding = Counter((person, word) for person, word, _, _ in counts)
    return {(*key, n, holding[key[:2]]) for key, n in counts.items()}


def test_words_are_counted_per_event(spark):
    events = spark.createDataFrame(EVENTS, "person_id long, kind string, ref string, text string")
    got = plan.with_event_counts(plan.word_counts(events)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(EVENTS)


def test_texts_of_an_event_are_counted_together_and_kept_apart(spark):
    none = "activity_id long, person_id long, activity_name string, private_note string"
    rows = spark.createDataFrame([(5, 1, "run", "run home"), (6, 1, None, "́run")], none)
    empty = lambda *names: spark.createDataFrame([], ", ".join(["person_id long", *names]))
    events = plan.searchable_events(
        empty("date_time timestamp", "note_title string", "note string"), rows,
        empty("transaction_id string", "outlet string", "description string"),
        empty("id string", "content_title string", "content_desc string", "channel_title string"))
    got = {(r.word, r.ref, r.n, r.events_with_word) for r in plan.with_event_counts(plan.word_counts(events)).collect()}
    assert got == {("run", "5", 2, 2), ("home", "5", 1, 1), ("run", "6", 1, 2)}


def test_a_lookup_reads_the_buckets_of_its_words(spark, sf_small, tmp_path):
    data_dir = shutil.copytree(sf_small, os.path.join(tmp_path, "data"))
    index = search.build_index(spark, data_dir).toPandas()
    assert {"journal", "workout", "spend", "video"} == set(index["kind"]) and not index.duplicated(["person_id", "word", "kind", "ref"]).any()
    person = int(index["person_id"].iloc[0])
    own = index[index["person_id"] == person]
    first, second = own[own["ref"] == own["ref"].value_counts().index[0]]["word"].iloc[:2]
    refs = lambda word: set(map(tuple, own[own["word"] == word][["kind", "ref"]].values))
    found = search.find(spark, data_dir, person, f"{first.upper()}, {second}!")
    assert {(r.kind, r.ref) for r in found.collect()} == refs(first) & refs(second) != set()
    filters = found._jdf.queryExecution().toString().partition("PartitionFilters: [")[2]
    assert filters.startswith(("word_bucket", "isnotnull(word_bucket", "(word_bucket"))
    assert search.find(spark, data_dir, person, " ?! ").count() == 0
