"""Finds licence notices in texts with MinHash bands over overlapping windows.

For every length class of templates (powers of two of their shingle count) a text is cut
into windows twice as long, each starting half a window after the last, so that every
notice lies whole in some window.  A template just over half its length class, of which a
window holds ``PERCENT``, has the least in common with it: 3/17 of their shingles.  With
``BANDS`` bands of one MinHash each, they agree in some band with a probability of at least
1 - (14/17) ** BANDS, above 0.99999.  The templates retrieved so are
verified exactly: at least ``PERCENT`` of the template's shingles must be in the window.

Templates are a parameter; their number is checked, as they are sent to all executors.
SPDX tags name their licence themselves, so they are read as they stand, also for licences
without a template.

Punctuation at the edges of words does not count, so comment signs and quotes around a
notice do no harm.  Null and empty texts hold no notice.  A notice that is found in two windows counts once.
"""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selftrace.llm.common import table, words_of
from selftrace.llm.shingles import shingle_sequence, word_hashes

BANDS = 64
PERCENT = 75
MAX_TEMPLATES = 20_000
#: Texts searched together.
TEXTS_AT_ONCE = 200
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
MIT_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_3 = BSD_2 + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as
published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
CC_HEADER = "This work is licensed under a Creative Commons Attribution{0} 4.0 International License."
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""
UNLICENSE = "This is free and unencumbered software released into the public domain."
#: What stands before a licence's name in a sentence that grants it.
GRANTS = ("licensed under the", "released under the", "distributed under the", "available under the", "the terms of the")
#: Names as sentences give them.
NAMES = (
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("MIT", "MIT License"),
    ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
)
#: How sentences name the version of a GNU licence.
GNU_VERSIONS = (("2.0", "version 2"), ("2.0", "v2.0"), ("2.0", "v2"), ("3.0", "version 3"), ("3.0", "v3.0"), ("3.0", "v3"))
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([(\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(\w.+-]+)*)")
#: Licences whose whole text lies in the folder ``licences``.
WHOLE = ("Apache-2.0", "GPL-3.0", "GPL-2.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0")
#: Short notices, standard headers and whole texts by the SPDX id of their licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", APACHE_HEADER),
    ("GPL-3.0", "This program" + GNU_HEADER.format("", 3)),
    ("GPL-2.0", "This program" + GNU_HEADER.format("", 2)),
    ("LGPL-3.0", "This library" + GNU_HEADER.format("Lesser ", 3)),
    ("AGPL-3.0", "This program" + GNU_HEADER.format("Affero ", 3)),
    ("MIT", MIT),
    ("MIT", MIT + MIT_WARRANTY),
    ("BSD-2-Clause", BSD_2),
    ("BSD-2-Clause", BSD_2 + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_3),
    ("BSD-3-Clause", BSD_3 + BSD_WARRANTY),
    ("ISC", ISC),
    ("Unlicense", UNLICENSE),
    ("MPL-2.0", MPL_HEADER),
    ("CC-BY-4.0", CC_HEADER.format("")),
    ("CC-BY-SA-4.0", CC_HEADER.format("-ShareAlike")),
    ("CC-BY-NC-4.0", CC_HEADER.format("-NonCommercial")),
    *((name, f"{grant} {title}") for name, title in NAMES for grant in GRANTS),
    *((f"GPL-{number}", f"GNU General Public License {version}") for number, version in GNU_VERSIONS),
    *((f"LGPL-{number}", f"Lesser General Public License {version}") for number, version in GNU_VERSIONS if number == "3.0"),
    *((f"AGPL-{number}", f"Affero General Public License {version}") for number, version in GNU_VERSIONS if number == "3.0"),
    *((name, pkgutil.get_data(__package__, f"licences/{name}.txt").decode()) for name in WHOLE),
)

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 62, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bare_words(text: str | None) -> list[bytes]:
    """The words of a text without punctuation at their edges; words of punctuation only are empty."""
    for quote in "\u201c\u201d\u2018\u2019":
        text = (text or "").replace(quote, "'")
    return [word.strip(MARKS) for word in words_of(text)]


def bare_shingles(text: str | None) -> np.ndarray:
    return shingle_sequence(word_hashes(b" ".join(bare_words(text)).decode()))


def spdx_tags(text: str | None) -> list[tuple[str, int, int]]:
    """(licence, first word, 0) for each licence that an SPDX tag names; exceptions after WITH are none."""
    found = []
    for tag in SPDX_TAG.finditer(text or ""):
        at = len(words_of(text[: tag.start()]))
        names = re.split(r"[ \t]+(?:AND|OR)[ \t]+", tag[1])
        found += [(name.split()[0].lstrip("("), at, 0) for name in names]
    return found


class Templates:
    """Shingles and MinHash bands of the templates, by length class."""

    def __init__(self, notices):
        if len(notices) > MAX_TEMPLATES:
            raise ValueError(f"{len(notices)} templates; at most {MAX_TEMPLATES} are supported")
        self.classes: dict[int, list[tuple[str, np.ndarray]]] = {}
        for name, text in notices:
            shingles = np.unique(bare_shingles(text))
            if len(shingles):
                self.classes.setdefault(1 << (len(shingles) - 1).bit_length(), []).append((name, shingles))
        self.bands = {}
        for length, templates in self.classes.items():
            for band, factor in enumerate(_FACTORS):
                minima = np.array([(shingles * factor).min() for _, shingles in templates])
                order = np.argsort(minima)
                known = np.zeros(1 << 16, dtype=bool)
                known[minima >> np.uint64(48)] = True
                self.bands[length, band] = minima[order], order, known

    def retrieve(self, shingles: np.ndarray, length: int) -> list[tuple[int, int]]:
        """(window, template) for each agreement in a band; window k starts at shingle k * length."""
        blocks = -(-len(shingles) // length)
        padded = np.append(shingles, np.repeat(shingles[-1:], blocks * length - len(shingles)))
        columns = np.ascontiguousarray(padded.reshape(blocks, length).T)
        retrieved = set()
        # A single shingle is its own window, which equals the template: one band finds it.
        for band, factor in enumerate(_FACTORS[: 1 if length == 1 else BANDS]):
            windows = (columns * factor).min(axis=0)
            if length > 1:
                np.minimum(windows[:-1], windows[1:], out=windows[:-1])
            minima, order, known = self.bands[length, band]
            likely = np.flatnonzero(known[windows >> np.uint64(48)])
            low, high = np.searchsorted(minima, windows[likely], "left"), np.searchsorted(minima, windows[likely], "right")
            for k in np.flatnonzero(low < high).tolist():
                retrieved.update((int(likely[k]), int(t)) for t in order[low[k] : high[k]])
        return sorted(retrieved)

    def find(self, texts) -> list[list[tuple[str, int, int]]]:
        """For each text its notices: (licence, first word, shingles that match), in order.

        The texts are laid end to end for the search; the exact check looks at each by itself.
        Where notices overlap, the one that matches most shingles counts.
        """
        texts = list(texts)
        parts = [bare_shingles(text) for text in texts]
        ends = np.cumsum([len(p) for p in parts])
        shingles = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        matches: list[list[tuple]] = [[] for _ in parts]
        for length, templates in self.classes.items() if len(shingles) else ():
            for window, t in self.retrieve(shingles, length):
                name, own = templates[t]
                at = window * length
                inside = at + np.flatnonzero(np.isin(shingles[at : at + 2 * length], own))
                texts_of = np.searchsorted(ends, inside, "right")
                for k in np.unique(texts_of).tolist():
                    places = inside[texts_of == k]
                    common = len(np.unique(shingles[places]))
                    if 100 * common >= PERCENT * len(own):
                        first = int(places[0] - ends[k] + len(parts[k]))
                        matches[k].append((-common, len(own), first, first + int(places[-1] - places[0]), name, common))
        found = []
        for text, own_matches in zip(texts, matches):
            best: list[tuple] = []
            for match in sorted(own_matches):
                if all(match[3] < other[2] or match[2] > other[3] for other in best):
                    best.append(match)
            places = [at for at, word in enumerate(bare_words(text)) if word] if best else []
            found.append(sorted([(m[4], places[m[2]], m[5]) for m in best] + spdx_tags(text)))
        return found


def with_notices(docs: DataFrame, notices=NOTICES, text: str = "text") -> DataFrame:
    """Add ``notices``, an array of (license, first_word, n_shingles)."""
    notices = list(notices)

    @F.pandas_udf("array<struct<license string, first_word int, n_shingles int>>")
    def scanned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        templates = Templates(notices)
        for batch in texts:
            found = [hits for at in range(0, len(batch), TEXTS_AT_ONCE) for hits in templates.find(batch[at : at + TEXTS_AT_ONCE])]
            yield pd.Series([[{"license": n, "first_word": at, "n_shingles": k} for n, at, k in hits] for hits in found], dtype=object)

    return docs.withColumn("notices", scanned(text))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, with the number of notices."""
    docs = with_notices(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), F.size("notices").cast("long").alias("n_notices"), "notices")
