"""Operators that look at one text at a time, against the tokenizer library or brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from selftrace.llm import bpe_codec, license_scan, personal_data, quality_rules, token_counts
from selftrace.llm.common import tokenizer_file

#: Pieces of made-up texts with what splits and merges trip over.
PIECES = [
    "a", "the ", "  ", "\n", " ", "'s", "'S", "9", "é", "É", "!", "<|endoftext|>", "<|startoftext|>", "<|endof", "漢字", "word", "HELLO",
    "aaaaaaa", "\x85", "\xa0", "\x1c", "²", "́", "İ", "Σ", "ß", "!!!", "'re", "​", "\x00", "   x",
]


def made_up(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabularies():
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: (tokenizer_file(name), tokenizers.Tokenizer.from_file(tokenizer_file(name)))


@pytest.mark.parametrize("chunk, overlap", [(20, 4), (17, 1), (50, 16)])
def test_spliced_counts_equal_counts_of_the_whole(vocabularies, chunk, overlap):
    path, whole = vocabularies("byte_bpe_50k.json")
    encoding = token_counts.byte_level_encoding(open(path, encoding="utf-8").read())
    encode = lambda text: encoding.encode(text, allowed_special="all")
    for text in [*made_up(1, 400), "a" * 300, "漢字" * 100, ""]:
        counted = token_counts.count_spliced(text, encode, encoding.decode_single_token_bytes, 15, chunk, overlap)
        assert counted == len(whole.encode(text, add_special_tokens=False))


def test_pair_index_encodes_and_decodes_as_the_library(vocabularies):
    path, library = vocabularies("word_bpe_49k.json")
    codec = bpe_codec.WordCodec(open(path, encoding="utf-8").read())
    texts = made_up(2, 1500)
    for text, ids in zip(texts, codec.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_encoding_columns_with_nulls_and_clashing_names(spark, vocabularies):
    path, library = vocabularies("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "Hello world", 5), (1, None, 6), (None, "", 7)], "doc_id long, text string, ids int")
    rows = bpe_codec.with_token_ids(docs, path).collect()
    assert [len(r.ids) // 4 for r in rows] == [2, 0, 0]
    assert np.frombuffer(rows[0].ids, "<u4").tolist() == library.encode("Hello world", add_special_tokens=False).ids
    counted = token_counts.with_token_counts(docs, vocabularies("byte_bpe_50k.json")[0])
    assert [(r.n_bytes, r.n_tokens) for r in counted.collect()] == [(11, 2), (0, 0), (0, 0)]


def test_profile_counts():
    text = "a b c\na b c\n\n# d"
    n_words, chars, symbols, dup_lines, repeated = quality_rules.profile(text)[:5]
    assert (n_words, chars, symbols, dup_lines, repeated) == (8, 8, 1, 1, 6)
    assert quality_rules.profile(None) == quality_rules.profile(" \n ") == (0,) * 5 + (0.0,) * 5


def test_binomial_tail_is_exact():
    from math import comb

    for n, k, p in [(10, 0, 0.1), (50, 1, 0.05), (200, 3, 0.04)]:
        assert quality_rules.binomial_tail(n, k, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_quality_rules_reject_junk_and_keep_good_text(spark):
    """Made-up documents: every fifth is full of symbols and labelled bad."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    rows = [(i, " ".join(word() + "$$$" * (i % 5 == 0) for _ in range(60)), "en", i % 5 != 0) for i in range(2000)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(None, None, None), (5000, "", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], int(r[3])) for r in rows], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()}
    assert kept == {r[0] for r in rows if r[3]}
    assert quality_rules.keep_good(docs, labels.limit(20)).where("doc_id < 5000").count() == 2000  # too few labels prove nothing
    assert quality_rules.keep_good(docs.limit(0), labels).count() == 0


def test_few_labels_per_language_certify_a_rule(spark):
    """Made-up documents in four languages, 320 good ones each; every fifth is full of symbols and labelled bad."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    rows = [(i, " ".join(word() + "$$$" * (i % 5 == 0) for _ in range(60)), "abcd"[i % 4], i % 5 != 0) for i in range(1600)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], int(r[3])) for r in rows], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()} == {r[0] for r in rows if r[3]}


def test_patterns_and_field_find_personal_data():
    """All data here are made up."""
    field = personal_data.ShapeField()
    texts = [
        "mail a.b@mail.example.org from 192.0.2.7", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+1 (212) 555-0143", "call (212) 555-0143 now",
        "version 2.0 of 1999, order 1234567890123", "", "@ @@ 1.2.3 300.1.1.1",
    ]
    found = [[(personal_data.KINDS[k], text[a:b]) for a, k, b in spans] for text, (_, spans) in zip(texts, personal_data.all_spans(texts, field))]
    assert found == [
        [("email", "a.b@mail.example.org"), ("ip", "192.0.2.7")], [("card", "4111 1111 1111 1111")], [("phone", "+1 (212) 555-0143")],
        [("phone", "(212) 555-0143")], [], [], [],
    ]


#: Texts that the field was not trained on, all made up: [kind|words] marks personal data that no pattern covers.
HELD_OUT = (
    "please phone [phone|(718) 555-0126] for a table", "our line [phone|617-555-0190] is open from 8", "fax number [phone|808.555.0111]",
    "tel. [phone|020 7946 0655]", "he gave [phone|07700 900 129] as contact", "call toll free [phone|1-877-555-0150] now",
    "Telefon: [phone|040 66969 123]", "dial [phone|0033 1 99 00 45 67] from abroad", "sms to [phone|4155550173] please",
    "reach the desk at [phone|(206)555-0112] or room 14", "mobile [phone|702 555 0188], ask for Kim",
    "schreib an [email|grüße@straße.example.de] bis 12 Uhr", "mail [email|andré@café.example.fr]", "my card [card|4222_2222_2222_2220_00] is lost",
    "100 200 300 400", "the years 1990 1995 2000 2005", "pages 33-48, 90-112 and 201-230", "we sold 450 000 units in 2011 and 1 200 000 in 2012",
    "released on 2018-11-02 at 14:05:33", "order no. 5512345678901 arrived", "isbn 978-0-14-044913-6", "weights 12.5 13.5 14.5 15.5",
    "temperatures of 18 21 25 30 19 22 degrees", "error 404 at line 1200 of 3500", "a total of 1,250,300 votes", "user id 99120034512",
)


def test_field_on_held_out_texts():
    field, right, wanted, added = personal_data.ShapeField(), 0, 0, 0
    for example in HELD_OUT:
        text = re.sub(r"\[\w+\|([^]]*)\]", r"\1", example)
        want = {(kind, words) for kind, words in re.findall(r"\[(\w+)\|([^]]*)\]", example)}
        found = {(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.all_spans([text], field)[0][1]}
        if found != want:
            print(example, found)
        right, wanted, added = right + len(want & found), wanted + len(want), added + len(found - want)
    assert right >= 0.8 * wanted and added <= 1


def test_field_finds_every_number_of_a_list_and_foreign_addresses():
    """All data here are made up."""
    numbers = ["(212) 555-0143", "(646) 555-0119", "(415) 555-0102", "(303) 555-0150"]
    texts = ["\n".join(numbers), "call " + " ".join(numbers[:2]) + " now", "212-555-0187\n212-555-0188\n212-555-0189", "write to info@m\u00fcller.example for details"]
    field = personal_data.ShapeField()
    found = [[(personal_data.KINDS[k], text[a:b]) for a, k, b in spans] for text, (_, spans) in zip(texts, personal_data.all_spans(texts, field))]
    assert found == [
        [("phone", n) for n in numbers], [("phone", n) for n in numbers[:2]], [("phone", n) for n in texts[2].split()], [("email", "info@m\u00fcller.example")],
    ]


def test_licence_notices_are_found_wherever_they_stand():
    templates = license_scan.Templates(license_scan.NOTICES)
    filler = [f"w{i}" for i in range(40)]
    texts = [None, "", "MIT"]
    for at in range(0, 40, 3):
        for _, notice in license_scan.NOTICES:
            texts.append(" ".join(filler[:at] + notice.split() + filler[at:]))
    found = templates.find(texts)
    assert found[:3] == [[], [], []]
    names = [name for _ in range(0, 40, 3) for name, _ in license_scan.NOTICES]
    assert [[hit[0] for hit in hits] for hits in found[3:]] == [[name] for name in names]


def test_standard_headers_are_found_in_comments():
    """The headers as source files carry them, between made-up code."""
    headers = {
        "Apache-2.0": '# Licensed under the Apache License, Version 2.0 (the "License");',
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "GPL-2.0": " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.",
        "MIT": "// Released under the MIT License;",
        "CC-BY-4.0": "(Licensed under CC BY 4.0)",
    }
    found = license_scan.Templates(license_scan.NOTICES).find([f"x = 1\n{header}\ny = 2 + x\n" for header in headers.values()])
    assert [[hit[0] for hit in hits] for hits in found] == [[name] for name in headers]
    assert found[3] == [("MIT", 4, 1)]


def test_usual_wordings_and_tags_name_their_licence():
    wordings = {
        "This project is licensed under the MIT License - see LICENSE.md": ["MIT"],
        "Licensed under the MIT license.": ["MIT"],
        "You may use it under the terms of the MIT license": ["MIT"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Distributed under the BSD 2-Clause License.": ["BSD-2-Clause"],
        license_scan.BSD_2 + license_scan.BSD_WARRANTY: ["BSD-2-Clause"],
        "under the GNU Affero General Public License v3.0 or later": ["AGPL-3.0"],
        "under the GNU Lesser General Public License version 3": ["LGPL-3.0"],
        "the GNU General Public License v2": ["GPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
        "# SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0)": ["GPL-2.0-only", "MIT"],
        "He was released under the old rules, and the terms of the deal were public.": [],
        "SPDX-License-Identifier:": [],
    }
    found = license_scan.Templates(license_scan.NOTICES).find(wordings)
    assert [[hit[0] for hit in hits] for hits in found] == list(wordings.values())
    assert license_scan.spdx_tags("a b SPDX-License-Identifier: MIT")[0] == ("MIT", 2, 0)


def test_an_altered_licence_text_is_not_taken_for_those_it_mentions():
    whole = next(text for name, text in reversed(license_scan.NOTICES) if name == "MPL-2.0").split()
    altered = " ".join("x" if at % 200 == 50 else word for at, word in enumerate(whole))
    assert [hit[0] for hit in license_scan.Templates(license_scan.NOTICES).find([altered])[0]] == ["MPL-2.0"]


def test_bands_suffice_for_the_notice_that_shares_least_with_its_window():
    for length in (2**k for k in range(1, 14)):
        own = length // 2 + 1
        common = own * license_scan.PERCENT / 100
        assert (1 - common / (2 * length + own - common)) ** license_scan.BANDS < 1e-5


def test_spans_apart_equal_a_comparison_of_all_pairs():
    draw = random.Random(3)
    for _ in range(300):
        spans = lambda n: [(a, draw.randrange(4), a + draw.randint(1, 12)) for a in (draw.randrange(60) for _ in range(n))]
        base, extra = sorted(spans(draw.randrange(6))), spans(8)
        plain = [s for s in extra if not any(s[0] < b[2] and b[0] < s[2] for b in base)]
        assert personal_data.apart_from(base, extra) == plain
