"""Each document operator against a plain version of its rule, on small made-up texts with odd rows."""

from __future__ import annotations

import itertools
import math
import operator
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxmart.llm import (
    classifier,
    decontamination,
    graph,
    licences,
    lines,
    packing,
    passages,
    personal,
    quality,
    sharding,
    simhash,
    words,
)

SCHEMA = "doc_id bigint, text string, shard string, quality string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, n: int) -> str:
    """Invented sentences of ``n`` words."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeioulnrst", k=r.randint(1, 7))) for _ in range(n))


def made_texts() -> list[str | None]:
    """Invented texts: null, empty and blank ones, copies, edited copies, shared passages and a long one."""
    shared, base = prose(1, 70), prose(2, 120)
    words = base.split()
    edited = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(5, 115, 10)]
    around = [f"{prose(10 + i, 20)}\n{shared}\n{prose(30 + i, 15)}" for i in range(6)]
    partial = " ".join([prose(50, 9), *shared.split()[5:62], prose(51, 9)])
    odd = [None, None, "", "   \n\t\n", "é", "one two", "\x1f unit separators stay", base.upper()]
    return [base, base, *edited, *around, partial, *odd, prose(60, 6000), " ".join(["again"] * 300)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns have the names of columns that operators add.
    return spark.createDataFrame([(i, t, "a", None) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_quality_measurements_and_ablation(spark, docs, texts):
    rows = quality.measure(docs).select("doc_id", "quality.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        w = split(texts[r.doc_id])
        at = defaultdict(list)
        for i in range(len(w) - 4):
            at[tuple(w[i : i + 5])].append(i)
        covered = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(covered))
        assert r.word_chars == sum(len(x.decode()) for x in w)
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == {r.doc_id for r in rows if r.failed == 0}
    report = {r["rule"]: r for r in quality.ablation(quality.measure(docs), quality.STRICT).collect()}
    few = quality.BIT["few_words"]
    assert report["few_words"].n_failed == sum(bool(r.failed & few) for r in rows)
    assert report["few_words"].n_kept_without == sum(r.failed in (0, few) for r in rows)


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = packing.pack(docs, TOKENIZER, size=64, open_windows=4).collect()
    pieces, fill = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, r.ids))
        fill[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, part in sorted(pieces[i]) for x in part] == ids
    for places in fill.values():
        assert [o for o, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1]]
        assert sum(n for _, n in places) <= 64


def test_personal_data(spark):
    # Made-up addresses, numbers and keys.
    key = "a1b2c3d4e5f60718293a4b5c6d7e8f9a0b1c2d3e"
    texts = [
        "écris à jo.doe@mail.example.com, puis 10.0.0.1 et 10.0.0.999",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (512) 555-0100.",
        *[f"{prose(i, 5)} token = \"{key[i:]}{key[:i]}\" {prose(i + 9, 4)}" for i in range(8)],
        prose(3, 50),
        "",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start : s.end]) for s in r.spans] for r in personal.find_personal_data(rows).collect()}
    assert found[0] == [("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.1")]
    assert found[1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (512) 555-0100")]
    assert all([k for k, _ in found[i]] == ["secret"] for i in range(2, 10))
    assert found[10] == found[11] == found[12] == []


def test_very_many_spans_in_one_text(spark):
    # Made-up addresses.
    parts, expected, at = [], [], 0
    for i in range(3000):
        word = f"user{i}@mail.example"
        parts.append(word)
        expected.append((at, at + len(word)))
        at += len(word) + 1
    text = " ".join(parts)
    rows = spark.createDataFrame([(1, text), (2, "é " + parts[0])], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "email"] for r in personal.find_personal_data(rows).collect()}
    assert found == {1: expected, 2: [(2, 2 + len(parts[0]))]}


def test_running_aggregates(spark):
    values = [(i * 37) % 101 for i in range(1000)]
    rows = spark.createDataFrame([(values[:n],) for n in (0, 1, 127, 128, 129, 1000)], "v array<int>")
    got = rows.select("v", personal.running(F.col("v"), operator.add, 0), personal.running(F.col("v"), F.greatest, 0)).collect()
    for v, sums, most in got:
        assert sums == list(itertools.accumulate(v)) and most == list(itertools.accumulate(v, max))


def test_further_spans_never_overlap_fixed_ones(spark):
    kinds = {"email": 0, "secret": 4}
    # Made-up spans: apart, touching, inside, around, and overlapping on either side.
    fixed, more = [(10, 20), (12, 14), (40, 50)], [(0, 10), (5, 11), (13, 16), (15, 30), (19, 21), (20, 40), (30, 60), (50, 55)]
    spans = sorted([(a, 0, "email", b, "") for a, b in fixed] + [(a, 4, "secret", b, "") for a, b in more])
    rows = spark.createDataFrame([(spans,)], "spans array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    kept = [(s.start, s.end) for s in rows.select(personal._without_overlaps("spans")).first()[0] if kinds[s.kind]]
    assert kept == [(a, b) for a, b in more if not any(a < d and c < b for c, d in fixed)]


def test_words_with_one_hash_keep_their_own_ids():
    # Two words made up to have the same hash.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    two = one.translate(str.maketrans("ab", "ba"))
    texts = [f"x {one} y", two, f"{two} {one}", None, "plain words"]
    column = pa.array(texts)
    assert len(set(words.split_words(column).hashes[[1, 3]])) == 1
    exact = Tokenizer.from_file(TOKENIZER)
    ids = [[*exact.encode(t or "", add_special_tokens=False).ids, packing.END_OF_TEXT] for t in texts]
    tokenizer = packing.WordTokenizer(TOKENIZER)
    assert [x.tolist() for x in tokenizer.encode(column)] == ids
    assert [x.tolist() for x in tokenizer.encode(column.take(pa.array([1, 0, 4])))] == [ids[1], ids[0], ids[4]]


def test_estimated_labelers():
    belief = personal.estimate([((1, 1, None), 90), ((0, 0, 1), 80), ((1, None, 0), 10)])
    assert belief[1, 1, None] > 0.9 > 0.1 > belief[0, 0, 1]
    assert personal.estimate([]) == {}


def test_classifier_on_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(["buy###", "now"] * 30 + [str(i)]), i % 2) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id int, text string, label int")
    scores = {r.doc_id: r.score for r in classifier.score_documents(docs.drop("label"), docs, F.col("doc_id") % 5 != 0, "label").collect()}
    assert len(scores) == 202 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == bool(i % 2) for i in range(0, 200, 5))


def test_near_duplicates_against_all_pairs(docs, texts):
    prints = {i: simhash.fingerprint(t, 4) for i, t in texts.items()}
    least = dict(zip(texts, texts))
    for _ in texts:
        for a in texts:
            for b in texts:
                if bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= 4:
                    least[a] = least[b] = min(least[a], least[b])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == least
    assert {r.doc_id for r in simhash.keep_one(docs).collect()} == set(least.values())


def test_near_duplicates_with_repeated_keys(spark):
    a, b, c = prose(70, 80), prose(71, 80), prose(72, 80)
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (None, c), (None, a)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id int, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (None, c), (None, a)])


def test_components_of_a_long_path(spark):
    path = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in graph.components(path).collect()} == {(i, 0) for i in range(61)}


def test_benchmark_items(spark, docs, texts):
    items = {0: " ".join(texts[0].split()[30:60]), 1: prose(99, 40), 2: None, 3: "é", 4: " ".join(texts[len(texts) - 2].split()[4000:4025])}
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    expected = {(d, i) for d, t in texts.items() for i, x in items.items() if shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    whole = {(d, 3) for d, t in texts.items() if "é" in (t or "").lower().split()}
    assert whole and {(r.doc_id, r.item) for r in decontamination.find_items(docs, table).collect()} == expected | whole
    clean = decontamination.without_items(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(texts) - {d for d, _ in expected}


def test_short_benchmark_items():
    items = [prose(1000 + i, 5 + i % 5) for i in range(200)]
    index = decontamination.index_items(items)
    texts = [f"{prose(2000 + i, 40 + i % 7)} {x} {prose(3000 + i, 40)}" for i, x in enumerate(items)]
    found = decontamination.search(pa.array(texts), index, 0.8)
    assert {(i, i) for i in range(len(items))} <= set(found)


def test_items_of_one_to_four_words():
    items = ["one", "One two", "one two three", "one\ttwo three four", "two one", "", None]
    texts = ["ONE two  three four", "none two three", None, "two", "one"]
    found = decontamination.search(pa.array(texts), decontamination.index_items(items), 0.8)
    assert found == {(0, 0): 1.0, (0, 1): 1.0, (0, 2): 1.0, (0, 3): 1.0, (4, 0): 1.0}
    assert decontamination.search(pa.array(texts), decontamination.index_items(items, 3), 0.8).keys() == {(0, 2), (0, 3)}


@pytest.mark.parametrize("least", [0.7, 0.8])
def test_groups_of_similar_lines(spark, least):
    """A large group of near copies, lines near its edge, and short lines give what comparing all lines gives."""
    r = random.Random(5)
    base, rows = prose(70, 20).split(), []
    for i in range(300):
        words = list(base)
        for _ in range(r.choice([0, 1, 1, 2, 3, 4])):
            words[r.randrange(len(words))] = prose(r.randrange(10**6), 1) + "x"
        rows.append((i * 7 % 300, f"{' '.join(words)}\n{' '.join(r.sample('abcdef', r.randint(1, 4)))}"))
    docs = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id int, text string, first_lines string").repartition(4)
    seen, expected = [], {}
    for key, text in sorted(rows):
        stay = []
        for line in text.split("\n"):
            s = set(line.split())
            if not any(len(s & x) >= least * len(s | x) - 1e-9 for x in seen):
                stay.append(line)
            seen.append(s)
        expected[key] = "\n".join(stay)
    found = lines.remove_repeated_lines(docs, least=least)
    assert found.columns == docs.columns and {x.doc_id: x.text for x in found.collect()} == expected
    named = docs.withColumn("doc_id", F.concat(F.lit("k"), F.lpad("doc_id", 3, "0")))
    assert {int(x.doc_id[1:]): x.text for x in lines.remove_repeated_lines(named, least=least).collect()} == expected


def test_lines_of_a_word_meet_whole_in_one_pass(spark, capsys):
    words = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    for size in range(1, 12):
        batches = [pa.record_batch([pa.array(words[i : i + size], pa.int32())], names=["word"]) for i in range(0, 11, size)]
        parts = [p["word"].tolist() for p in lines._whole_words(iter(batches), 2)]
        assert sum(parts, []) == words and all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))
    kind = "line bigint, early bigint, size int, low bigint, high bigint, rarest array<int>"
    # Made-up lines: 1 leads 2 and 3, which do not pair; 4 is too long to be similar; 5 shares no word.
    rows = [(1, None, 5, 0, 0, [7, 8]), (2, 1, 5, 0, -1 << 63, [7]), (3, 2, 5, 1, 0, [7]), (4, 3, 50, 0, 0, [7]), (5, 4, 5, 0, 0, [9])]
    found = lines._candidates(spark.createDataFrame(rows, kind), 0.6)
    assert {(r.a, r.b, r.leads) for r in found.collect()} == {(1, 2, True), (1, 3, True)}
    found.explain()
    assert "Join" not in capsys.readouterr().out


def test_pairs_of_lines_by_parts_of_the_words(spark):
    """Every word belongs to one part, and each pair that some word allows is found, however the sizes lie."""
    r = random.Random(3)
    # Made-up lines: few words, so that many lines share each; bitmaps that never or always part two lines.
    rows = [(i, r.randrange(50), r.randrange(4, 12), 0, r.choice([0, 0, -1]), r.sample(range(-9, 9), 2)) for i in range(200)]
    kind = "line bigint, early bigint, size int, low bigint, high bigint, rarest array<int>"
    df = spark.createDataFrame(rows, kind)
    parts = [{(x.a, x.b): x.leads for x in lines._candidates(df, 0.6, i, 3).collect()} for i in range(3)]
    whole = {(x.a, x.b): x.leads for x in lines._candidates(df, 0.6).collect()}
    assert all(parts) and {p: any(x.get(p) for x in parts) for x in parts for p in x} == whole

    def near(x, y, i, j):
        shared = math.ceil(0.375 * (x[2] + y[2]) - 1e-9)
        alike = min(x[2], y[2]) >= 0.6 * max(x[2], y[2]) - 1e-9
        return x != y and alike and min(i, j) + min(x[2] - i, y[2] - j) >= shared and 64 * (x[4] != y[4]) <= x[2] + y[2] - 2 * shared

    expected = set()
    for word in range(-9, 9):
        group = [(x, x[5].index(word)) for x in rows if word in x[5]]
        leader = min(group, key=lambda g: (g[0][1], g[0][0]))
        follow = {x[0] for x, i in group if near(leader[0], x, leader[1], i)}
        expected |= {frozenset((x[0], y[0])) for x, i in group for y, j in group if near(x, y, i, j) and not {x[0], y[0]} <= follow}
    assert {frozenset(p) for p in whole} == expected


def test_repeated_lines(docs, texts):
    seen, expected = [], {}
    for i, text in texts.items():
        stay = []
        for line in (text or "").split("\n"):
            s = set(split(line))
            if not s or not any(len(s & x) >= 0.8 * len(s | x) - 1e-9 for x in seen):
                stay.append(line)
            if s:
                seen.append(s)
        expected[i] = None if text is None else "\n".join(stay)
    assert {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()} == expected


def test_repeated_passages(docs, texts):
    first, expected = {}, {}
    for i, text in texts.items():
        w = split(text)
        stays = [True] * len(w)
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                stays[k : k + 50] = [False] * 50
        expected[i] = b" ".join(x for x, s in zip(w, stays) if s).decode()
    assert {r.doc_id: r.kept for r in passages.remove_repeated_passages(docs).collect()} == expected


def test_shards(docs, texts):
    rows = sharding.shuffle_into_shards(docs, "doc_id", shards=4, blocks=5, bins=3).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1


def test_hypergeometric_draws():
    rng = random.Random(5)
    drawn = Counter(sharding.draw_hypergeometric(rng, 6, 10, 5) for _ in range(20_000))
    assert abs(sum(k * n for k, n in drawn.items()) / 20_000 - 5 * 6 / 16) < 0.03
    assert set(drawn) == set(range(6))
    matrix = sharding.communication_matrix([7, 0, 12, 5], 5, 1)
    assert [sum(m) for m in matrix] == [7, 0, 12, 5]
    assert sorted(map(sum, zip(*matrix))) == [4, 5, 5, 5, 5]


def test_licences(spark):
    texts = [
        "Some code.\nLicensed under the Apache License, Version 2.0.\nYou may not use this file except in compliance with the License.",
        "Released under the MIT License. All rights reserved.",
        "A licence to print money.",
        None,
    ]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [["Apache-2.0"], ["MIT", "all-rights-reserved"], [], []]
    assert found[0].leftover_ids == ["apache2_use"]


# Standard licence texts and notices in their usual line wrapping; the holders are made up for the test.
MIT_TEXT = """Copyright (c) 2020 Jo Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD_TEXT = """Copyright (c) 2020, Jo Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
GPL_NOTICE = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""


def test_licences_between_tags_and_underscores(spark):
    texts = ["Released under <b>MIT</b> terms.", "All rights<br>reserved.", "All rights__reserved.", "Released under_the_<i>ISC</i>_license.", "See _MPL-2.0_", "https://creativecommons.org/licenses/by/4.0/"]
    assert all(licences.identifiers(t) for t in texts[:4])
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.sentence_ids for r in licences.find_licences(rows).collect()}
    assert found == {i: licences.identifiers(t) for i, t in enumerate(texts)}


def test_sentences_map_to_identifiers():
    text = "Some_code.  Released under the terms of\n// MIT.\n\nLicensed under v. 2.0 of the\nGPL! Made with care, mit Liebe."
    assert licences.sentences(text) == ["some code", "released under the terms of\nmit", "licensed under v.2 0 of the\ngpl", "made with care mit liebe"]
    assert [licences.sentence_identifiers(s) for s in licences.sentences(text)][::3] == [[], []]
    assert licences.sentence_identifiers("released under the terms of\nmit") == ["mit"]
    assert licences.sentences("") == [""] and licences.identifiers(" \n.") == []


def test_standard_licence_texts(spark):
    expected = {
        MIT_TEXT: ["MIT"],
        BSD_TEXT: ["BSD-3-Clause"],
        BSD_TEXT.replace(BSD_TEXT[BSD_TEXT.index("3. ") : BSD_TEXT.index("THIS")], ""): ["BSD-2-Clause"],
        GPL_NOTICE.format(":", ",", 3): ["GPL-3.0"],
        GPL_NOTICE.format(";", ";", 2): ["GPL-2.0"],
        GPL_NOTICE.format(";", ";", 2.1).replace("General", "Lesser General"): ["LGPL-2.1"],
        GPL_NOTICE.format(":", ",", 3).replace("General", "Affero General"): ["AGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "This project is licensed under the MIT License": ["MIT"],
        "This project is not licensed under the MIT License": [],
        "// SPDX-License-Identifier: Apache-2.0 OR BSD-3-Clause\nint x;": ["Apache-2.0", "BSD-3-Clause"],
        "licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License.": ["CC-BY-SA-4.0"],
        "Licensed under either of <a href=\"LICENSE-APACHE\">Apache License, Version 2.0</a> or\n<a href=\"x\">MIT license</a>": ["Apache-2.0", "MIT"],
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id int, text string")
    found = {r.doc_id: r.licences for r in licences.find_licences(rows).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert sharding.shuffle_into_shards(none, "doc_id").count() == 0
    assert packing.pack(none, TOKENIZER).count() == 0
    assert personal.find_personal_data(none).count() == 0
    assert licences.find_licences(none).count() == 0
    assert classifier.score_documents(none, none.withColumn("label", F.lit(1)), F.lit(True), "label").count() == 0
