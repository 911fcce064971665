"""Stages of the corpus pipeline that work together."""

import random

import corpus_pipeline


def test_copies_of_a_document_of_short_lines_leave_one_document(spark):
    """Made-up lines; the near copies have one to six altered words, each in another line."""
    draw = random.Random(12)
    word = lambda: f"w{draw.randrange(10**6)}"
    lines = [[word() for _ in range(9)] for _ in range(50)]
    texts = []
    for altered in (0, 0, 0, 1, 3, 6):
        copy = [list(line) for line in lines]
        for at in draw.sample(range(50), altered):
            copy[at][4] = word()
        texts.append("\n".join(map(" ".join, copy)))
    texts += ["\n\n" + texts[0] + "\n\n", " ".join(word() for _ in range(80))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.repeated_lines, corpus_pipeline.near_copies):
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {0: texts[0], 7: texts[7]}


def test_each_stage_does_its_own_part(spark):
    """Made-up lines: two groups of near copies, of which one begins with a passage of the other."""
    line = lambda tag: " ".join(f"{tag}{i}" for i in range(12))
    passage = [line("p"), line("q")]
    first, second = [passage + [line(f"{tag}{k}") for k in range(20)] for tag in "ab"]
    texts = ["\n".join(lines) for lines in (first, first + ["a last line"], second, second + ["another line"], [line("z")])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = corpus_pipeline.repeated_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in cut.collect()} == {0: texts[0], 1: texts[1], 2: "\n".join(second[2:]), 4: texts[4]}
    kept = corpus_pipeline.near_copies(spark, cut, "")
    assert {r.doc_id: r.text for r in kept.collect()} == {0: texts[0], 2: "\n".join(second[2:]), 4: texts[4]}


def test_a_rest_of_blank_lines_is_no_document(spark):
    """Made-up lines: the second text is the first one between blank lines."""
    passage = "\n".join(" ".join(f"{tag}{i}" for i in range(20)) for tag in "abc")
    docs = spark.createDataFrame([(1, passage), (2, f"\n\n{passage}\n\n")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.line_dedup.new_text_only(docs).collect()] == [1]
