"""Filter audit against a plain run of every order."""

import random
import re
from itertools import permutations

import pytest

from selftrace.llm.filter_audit import audit, document_filter_audit, mask_counts

DOC_SCHEMA = "doc_id long, text string, source string, mask int"


def plain_audit(docs, labels):
    """{(part, order, step): counts} by applying the filters one after another."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    smallest = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    rows = []
    for doc_id, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and smallest[text] < doc_id,
        }
        rows.append((source or "", {f for f in fails if fails[f]}, doc_id in good, doc_id in toxic))
    found, shapley = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            failing = {f: sum(f in r[1] for r in left) for f in order}
            alone = {f: sum(r[1] == {f} for r in left) for f in order}
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), failing[f] - len(gone), alone[f], sum(r[2] for r in gone), sum(r[3] for r in gone)]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def made_up_documents(seed):
    """Made-up texts: short, long, repeated words, capitals, symbols, copies, nulls and blanks of all kinds."""
    draw = random.Random(seed)
    texts = [None, "", " \t\n", "ONE #", "\x1c".join("ab"), *[
        draw.choice(["", " ", "\n"]) + draw.choice([" ", "\n", "\t ", "\x0b"]).join(
            draw.choice(["é", "Word", "x", "UP", "漢字", "#", f"w{draw.randrange(80)}", f"v{draw.randrange(9999)}"][: draw.choice([3, 8])])
            for _ in range(draw.choice([3, 49, 50, 51, 120]))) for _ in range(60)]]
    docs = [(i, draw.choice(texts), draw.choice(["web", "books", "", None]), 7) for i in range(300)]
    return docs + docs[:3] + [(None, docs[5][1], "web", 1), (None, "", None, 1)]


def test_counts_equal_a_plain_run_of_all_orders(spark):
    docs = made_up_documents(1)
    labels = [(i, i % 3 % 2, i % 5 // 4) for i in range(0, 300, 2)] + [(1, None, None), (3, 1, None)]
    masks = mask_counts(spark.createDataFrame(docs, DOC_SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = audit(masks).collect()
    assert {(r[0], r[1], r[2]): tuple(r)[3:] for r in rows} == plain_audit(docs, labels)
    assert len(rows) == 3 * 120 * 5


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], DOC_SCHEMA)
    assert audit(mask_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).collect() == []


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_given_documents(spark, request, which):
    data_dir = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in document_filter_audit(spark, data_dir).collect()}
    assert got == plain_audit(docs, labels)
