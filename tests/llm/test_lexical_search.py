"""Ranked search against scores computed for every pair."""

import math
import random
import re
from collections import Counter

import pytest

from selftrace.llm import lexical_search
from selftrace.llm.lexical_search import benchmark_matches, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, top=50):
    counted = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    counted = [(doc_id, terms, sum(terms.values())) for doc_id, terms in counted if terms]
    n_docs, n_words = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, terms, _ in counted for t in terms)
    found = {}
    for item, text in queries:
        scores = []
        for doc_id, terms, n in counted:
            m = 100 - 50 + 50 * n * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1000000000 * terms[t] // (1000 * terms[t] + 20 * m))
                        for t in set(plain_terms(text)) if t in terms)
            if score > 0:
                scores.append((-score, doc_id))
        found.update({(item, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)})
    return found


def as_dict(df):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in df.collect()}


@pytest.mark.parametrize("leaf, shard, block", [(2, 60, 10**6), (128, 10**6, 10**6), (5, 2000, 300)])
def test_results_equal_scores_of_all_pairs(spark, monkeypatch, leaf, shard, block):
    """Made-up texts over few words, with copies, ties, odd characters, nulls and very long texts."""
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", shard)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    draw = random.Random(leaf)
    words = [*(f"w{i}" for i in range(60)), "É", "é", "ÀB", "漢字", "x\x85y", "A_b", "don't", " ", "ZZ"]
    text = lambda n: draw.choice([" ", "\n", "-", "\x00"]).join(words[int(draw.random() ** 2 * len(words))] for _ in range(n))
    texts = [None, "", " .,", *[text(draw.choice([1, 4, 30, 200])) for _ in range(250)], text(20000)]
    docs = [(i, t) for i, t in enumerate(texts + texts[5:90] * 2)]
    draw.shuffle(docs)
    queries = [(1, None), (2, ""), (3, "nowhere else"), *[(k, text(draw.choice([1, 3, 40]))) for k in range(4, 24)]]
    got = search_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, terms int").repartition(3),
        spark.createDataFrame(queries + queries[5:7], "item_id long, text string"))
    assert as_dict(got) == plain_search(docs, queries)


def test_documents_without_an_id_come_last(spark):
    docs = spark.createDataFrame([(None, "same words"), (5, "same words"), (5, "same words"), (1, "other text")], "doc_id long, text string")
    rows = search_documents(docs, spark.createDataFrame([(9, "words")], "item_id long, text string")).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in rows] == [(1, 5), (2, 5), (3, None)]


def test_no_documents_and_no_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search_documents(none, asked).collect() == []
    assert search_documents(none, asked.limit(0)).collect() == []


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_given_documents(spark, request, which):
    data_dir = request.getfixturevalue(which)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert as_dict(benchmark_matches(spark, data_dir)) == plain_search(docs, items)
