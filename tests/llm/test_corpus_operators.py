"""Operators that compare documents, URLs or vectors with each other, against brute force on small made-up rows."""

import random
import time
from collections import Counter
from pathlib import Path

import numpy as np

from selftrace.llm import line_dedup, mixture, url_rules, vector_search


def test_urls_take_the_longest_fitting_rule(spark):
    hosts = ["a.net", "net", "x.example.net", "example.com", "w.example.com", "org", "a.org", "anet", "example.com.", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/de/x?y", "/fr/#z")] * 3 + [None, "", "no-scheme/net/", "HTTP://A.NET/En/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, note string")
    rows = url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls))) and {r.note for r in rows} == {"kept"}
    for row in rows:
        host, path = "", ""
        if row.url and "://" in row.url:
            rest = row.url.split("://", 1)[1].split("?")[0].split("#")[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
        fits = []
        for verdict, rule in url_rules.DEFAULT_RULES:
            rule_host, _, rest = rule.partition("/")
            if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest):
                fits.append((len(rule), rule, verdict))
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark)).count() == 0


def altered_copies(draw, copies, edits):
    """A made-up text and copies of it with ``edits`` words altered in each, far from each other."""
    words = [f"w{k}" for k in range(150)]
    texts = [list(words) for _ in range(copies + 1)]
    for text in texts[1:]:
        for at in draw.sample(range(5, 145, 7), edits):
            text[at] = f"x{draw.randrange(10 ** 9)}"
    return [" ".join(text) for text in texts]


def test_repeated_passages_go_and_the_first_copy_stays(spark):
    line = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    passage = line("p", 60)
    texts = [
        f"{line('a', 8)}\n{passage}\n{line('b', 8)}", f"{line('c', 8)}\n{line('d', 9)}\n{passage}", passage, "hello\nyou", "bye\nhello", None, "",
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, passage, 0), (0, texts[0], 0)], "doc_id long, text string, digest int")
    found = line_dedup.without_repeated_passages(docs).collect()
    assert len(found) == len(texts) + 2
    by_id = {r.doc_id: r.text for r in found}
    # A null id sorts first: its copy is the one that stays.
    assert by_id[None] == passage and by_id[2] == ""
    assert by_id[0] == f"{line('a', 8)}\n{line('b', 8)}" and by_id[1] == f"{line('c', 8)}\n{line('d', 9)}"
    assert [by_id[k] for k in (3, 4, 5, 6)] == texts[3:7]


def test_passages_of_short_lines_go_whole_between_other_lines(spark):
    """Made-up lines: every copy of a passage stands between neighbours of its own."""
    draw = random.Random(8)
    line = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    texts, rests = [], []
    for size, words in ((2, 30), (3, 20), (10, 6), (10, 1), (4, 3)):
        passage = [line(words) for _ in range(size)]
        for copy in range(6):
            before, after = [line(9) for _ in range(copy % 3)], [line(7) for _ in range(copy % 2)]
            texts.append("\n".join(before + passage + after))
            rests.append("\n".join(before + after) if copy else texts[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(docs).collect()}
    assert found == dict(enumerate(rests))


def test_shortest_passages_cover_every_repeated_one(spark):
    """Made-up texts of few different lines, blank ones among them, against all passages of all texts."""
    draw = random.Random(9)
    known = ["", "a", "b c", "d e f g", "h i j k l m", " ".join("nopqrstuvwxyz" * 4)]
    texts = ["\n".join(draw.choice(known) for _ in range(draw.randint(1, 9))) for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        lines, gone, own = text.split("\n"), set(), set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                sizes = [len(x.split()) for x in lines[a : b + 1]]
                if sizes[0] and sizes[-1] and (sum(map(bool, sizes)) > 1 and sum(sizes) >= 10 or sum(sizes) >= 50):
                    own.add(tuple(lines[a : b + 1]))
                    if tuple(lines[a : b + 1]) in seen:
                        gone.update(range(a, b + 1))
        seen |= own
        expected.append({at for at in gone if lines[at]})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(docs).collect()}
    for k, text in enumerate(texts):
        worded = [x for x in text.split("\n") if x]
        left = [x for at, x in enumerate(text.split("\n")) if x and at not in expected[k]]
        rest = [x for x in found[k].split("\n") if x]
        # Repeats within one text may take more lines, never fewer.
        assert len(rest) <= len(left) <= len(worded) and not Counter(rest) - Counter(left)
    assert {x for text in found.values() for x in text.split("\n") if x} == {x for x in known if x}


def test_raking_meets_all_targets(spark):
    draw = random.Random(5)
    cells = [(s, l, t, draw.randrange(100, 1000)) for s in "abc" for l in "xy" for t in "mn"]
    shares = {"source": dict(a=0.5, b=0.3, c=0.2), "lang": dict(x=0.4, y=0.6), "topic": dict(m=0.7, n=0.3)}
    targets = spark.createDataFrame([(d, v, s) for d, of in shares.items() for v, s in of.items()], "dimension string, value string, share double")
    fitted = mixture.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), targets).collect()
    for name, of in shares.items():
        for value, share in of.items():
            assert abs(sum(r.weight for r in fitted if r[name] == value) - share) < 0.002


def test_each_sweep_of_the_fitting_reads_the_cells_once(spark, monkeypatch):
    read, staged = [], mixture.staged
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(mixture, "staged", lambda df, name: read.append(plan(df).count("parquet")) or staged(df, name))
    cells = [(s, l, t, 10 + 7 * k) for k, (s, l, t) in enumerate((s, l, t) for s in "ab" for l in "xy" for t in "mn")]
    targets = spark.createDataFrame([(d, v, 0.5) for d, of in zip(mixture.DIMENSIONS, ("ab", "xy", "mn")) for v in of], "dimension string, value string, share double")
    assert mixture.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), targets).count() == 8
    assert len(read) > 1 and set(read[1:]) == {1}


def test_mixing_handles_nulls_and_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "some longer words here", None, "s", 1), (None, None, "en", None, 2)], "doc_id long, text string, lang string, source string, topic int")
    assert mixture.mixed(docs).columns == docs.columns
    assert mixture.mixed(docs.limit(0)).count() == 0


def test_vector_search_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(600, 16)).astype("float32")
    vectors[100:150] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [None] * 16), (None, [1.0] * 16), (1400, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, table.where("vec_id % 100 = 0")).collect()
    assert {r.query_id for r in found} == {0, 100, 200, 300, 400, 500}
    hits = 0
    for query in range(0, 600, 100):
        gaps = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        exact = [i for i in np.lexsort((np.arange(600), gaps)).tolist() if i != query][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11)) and all(abs(gaps[i] - s) < 1e-9 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(exact))
    assert hits >= 54
    assert sorted(r.vec_id for r in found if r.query_id == 100) == list(range(101, 111))
