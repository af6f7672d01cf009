"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import functions as F

from ovenbird.llm import decontamination, exact_dedup, language_model, licenses, mixing, near_dedup, pseudonyms, quality, secrets, toxicity

SCHEMA = "doc_id long, text string, source string, slot string"  # slot: a name that operators use themselves
PROSE = " ".join(f"word{i * 7919 % 101}" for i in range(120))
ROWS = [
    (1, PROSE, "a", "x"), (2, PROSE, "b", "x"), (2, PROSE, "b", "x"), (3, PROSE.replace("word5 ", "other "), None, None), (4, None, "a", "x"),
    (5, "", "b", "x"), (None, "short é text", "c", "x"), (7, "Éa b c", "c", None), (8, "wholly different words here " * 3000, "a", "x"),
]


def documents(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_meets_targets_and_repeats_no_text_too_often(spark):
    got = mixing.mix_sources(spark, documents(spark)).collect()
    sizes = sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in ROWS)
    assert sorted(r["size"] for r in got) == sizes
    assert all(r.taken <= 3 * r["size"] for r in got)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1 and mine[0].target <= 3 * mine[0].source_size + 1e-6


def test_mix_follows_other_weights(spark):
    rows = [(i, "some words " * 50, "ab"[i % 2], "") for i in range(8)]
    got = mixing.mix_sources(spark, documents(spark, rows), weights=(3, 1)).collect()
    assert {r.source: round(r.target) for r in got} == {"a": 600, "b": 200}


def test_mix_holds_the_texts_in_order(spark):
    rows = [(i, " ".join(f"{i}x{j}" for j in range(40 + i)), "abc"[i % 3], "") for i in range(12)]
    got = mixing.mix_texts(spark, documents(spark, rows), least_slots=60).orderBy("slot", "place").collect()
    for r in got:
        assert r.text.split() == rows[r.doc_id][1].split()[r.first_word : r.first_word + r.words] and len(r.text.split()) == r.words
    filled = {}
    for r in got:
        assert r.place == filled.get(r.slot, 0)
        filled[r.slot] = r.place + r.words
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(spark, documents(spark, rows), least_slots=60).collect()}
    assert taken == {i: sum(r.words for r in got if r.doc_id == i) for i in range(12)}
    early = sum(r.words for r in got if r.slot < 30 and r.source == "c")
    assert abs(early / sum(r.words for r in got if r.slot < 30) - 1 / 2) < 0.1


def test_exact_copies(spark):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.mark_copies(spark, documents(spark)).collect()}
    want = set()
    for doc_id, text, *_ in ROWS:
        same = [r[0] for r in ROWS if (r[1] or "") == (text or "")]
        keep = max((x for x in same if x is not None), default=None)
        want.add((doc_id, keep, len(same), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == want
    kept = exact_dedup.drop_copies(spark, documents(spark))
    assert kept.columns == documents(spark).columns and kept.count() == len({r[1] or "" for r in ROWS})


def test_near_copies_share_a_class_and_others_do_not(spark):
    rows = near_dedup.near_duplicates(spark, documents(spark)).collect()
    assert len(rows) == len(ROWS)
    of = {r.doc_id: (r.class_id, r.class_size) for r in rows}
    assert of[1] == of[2] == of[3] == (1, 4) and of[8] == (8, 1) and of[4] == of[5] == (4, 2)


def test_near_copies_of_one_text_are_found_however_many_they_are(spark):
    copies = [(i, " ".join(f"own{i}" if j == i * 2 else f"word{j}" for j in range(100)), "", "") for i in range(40)]
    others = [(i, " ".join(f"other{i}x{j}" for j in range(60)), "", "") for i in range(40, 120)]
    for rows in (copies + others, copies):
        got = {r.doc_id: r.class_size for r in near_dedup.near_duplicates(spark, documents(spark, rows)).collect()}
        assert got == {i: 40 if i < 40 else 1 for i, *_ in rows}


def test_every_pair_of_a_group_is_compared(spark, monkeypatch):
    one_group = lambda spark, texts, rarity: texts.select(F.lit(0).alias("key"), "node", F.lit(9).alias("size"))
    monkeypatch.setattr(near_dedup, "candidates", one_group)
    text = lambda i: " ".join(f"own{i}x{j}" for j in range(50))
    texts = sorted(map(text, range(9)), key=lambda x: hashlib.md5(x.encode()).hexdigest())
    tail = next(x for x in map(str, range(99)) if hashlib.md5(f"{texts[0]} {x}".encode()).hexdigest() < hashlib.md5(texts[5].encode()).hexdigest())
    rows = [(i, t, "", "") for i, t in enumerate([*texts, f"{texts[0]} {tail}"])]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark, documents(spark, rows)).collect()}
    assert got == {i: i % 9 for i in range(10)}


def test_no_link_is_lost_in_a_large_group_of_different_texts(spark, monkeypatch):
    one_group = lambda spark, texts, rarity: texts.select(F.lit(0).alias("key"), "node", F.lit(80).alias("size"))
    monkeypatch.setattr(near_dedup, "candidates", one_group)
    passage = " ".join(f"shared{j}" for j in range(30))
    texts = [f"{passage} " + " ".join(f"own{i}x{j}" for j in range(40)) for i in range(40)]
    rows = [(i, t, "", "") for i, t in enumerate([*texts, *(f"{t} tail" for t in texts)])]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark, documents(spark, rows)).collect()}
    assert got == {i: i % 40 for i in range(80)}
    kept = [r.doc_id % 40 for r in near_dedup.drop_near_duplicates(spark, documents(spark, rows)).collect()]
    assert sorted(kept) == list(range(40))


def test_no_link_is_lost_where_draws_miss_similar_texts(spark, monkeypatch):
    """Made-up texts: families that share most words, edited at random places, and one sentence that many have."""
    monkeypatch.setattr(near_dedup, "candidates", lambda spark, texts, rarity: spark.createDataFrame([], "key long, node string, size long"))
    chance = random.Random(5)
    texts = []
    for i in range(60):
        words = [f"family{i % 12}x{j}" for j in range(chance.choice((6, 90, 700)) + i % 7)] if i < 12 else texts[i % 12].split()
        for j in chance.sample(range(len(words)), len(words) * chance.randrange(4) // 100):
            words[j] = f"own{i}x{j}"
        texts.append(" ".join(words + "a sentence that many of them have".split() * (i % 3 == 0)))
    docs = documents(spark, [(i, t, "", "") for i, t in enumerate(texts)])
    pairs = list(itertools.combinations(range(len(texts)), 2))
    near = near_dedup.similarity(*(pa.array([texts[p[k]] for p in pairs]) for k in (0, 1)), near_dedup.learn_rarity(docs))
    want = list(range(len(texts)))
    for _ in texts:
        for (i, j), x in zip(pairs, near):
            if x >= near_dedup.SIMILAR or texts[i] == texts[j]:
                want[i] = want[j] = min(want[i], want[j])
    assert 12 < len(set(want)) < 50
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark, docs).collect()} == dict(enumerate(want))


def test_benchmark_passages(spark):
    passage = " ".join(PROSE.split()[20:34])
    items = spark.createDataFrame([(9, passage.upper()), (10, "short é text"), (10, "short é text"), (11, None), (None, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.scan(documents(spark), items).collect()}
    assert (got[1].n_hit, got[1].n_items, got[None].n_hit) == (14, 1, 3)
    assert got[None].items_sha256 == hashlib.sha256(b"10").hexdigest() and not got[7].contaminated and got[4].n_words == 0
    assert {r.doc_id for r in decontamination.decontaminate(documents(spark), items).collect()} == {4, 5, 7, 8}
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(documents(spark), items, remove="spans").collect()}
    assert passage not in cut[1] and len(cut[1].split()) == 106
    assert not decontamination.scan(documents(spark), items.limit(0)).where("contaminated").count()


def test_language_model_is_normalised_and_scores_every_text(spark):
    texts = ["a b a c", "b a b", "a b", "c d", "a a a a b", "e"]
    rows = spark.createDataFrame([(i, i, t, True) for i, t in enumerate(texts)], "row long, doc_id long, text string, training boolean")
    model = language_model.learn(spark, language_model.text_pairs(rows))
    words, after = {r.word: r.p for r in model.words.collect()}, {}
    for r in model.pairs.collect():
        after.setdefault(r.before, {})[r.word] = r.p_after
    assert abs(sum(words.values()) + model.unseen - 1) < 1e-9
    for r in model.weights.collect():
        rest = model.unseen + sum(p for w, p in words.items() if w not in after[r.before])
        assert abs(sum(after[r.before].values()) + r.weight * rest - 1) < 1e-9
    scores = language_model.score(spark, documents(spark), F.col("doc_id") != 3).collect()
    assert len(scores) == len(ROWS) and all(r.score <= 0 and r.n_known <= r.n_tokens for r in scores)


def test_language_model_keeps_its_tables_small(spark, monkeypatch):
    rows = [(i, " ".join(f"w{(i * 31 + j * j) * 7919 % 5003 % (1 + j * 13 % 997)}" for j in range(600)), "", "") for i in range(300)]
    files, save = [], language_model.saved

    def saved(*args):
        table = save(*args)
        files.extend(table.inputFiles())
        return table

    monkeypatch.setattr(language_model, "saved", saved)
    assert language_model.score(spark, documents(spark, rows), F.col("doc_id") % 7 != 2).count() == 300
    assert sum(os.path.getsize(urlparse(file).path) for file in files) < 1.5 * sum(len(r[1]) for r in rows)


def test_language_model_scores_alike_however_few_words_are_frequent(spark, monkeypatch):
    rows = [(i, " ".join(f"w{i * j * j % (7 + j)}" for j in range(i * 5)), "", "") for i in range(30)]
    scores = []
    for frequent in (1 << 20, 12, 0):
        monkeypatch.setattr(language_model, "FREQUENT", frequent)
        monkeypatch.setattr(language_model, "GROUP", 1 + 5 * frequent)  # from one group for all pairs to one for nearly every pair
        scores.append([tuple(r) for r in language_model.score(spark, documents(spark, rows), F.col("doc_id") % 3 != 1).orderBy("doc_id").collect()])
    for other in scores[1:]:
        assert all(a[:5] == b[:5] and abs(a[5] - b[5]) + abs(a[6] - b[6]) < 1e-6 for a, b in zip(scores[0], other, strict=True))
    assert [r[2] for r in scores[0]] == [i * 5 + 1 for i in range(30)]


def test_pseudonyms_keep_format_and_links(spark):
    rows = [(1, "card 4111111111111111 on 1999-12-31 from 10.0.0.1", "", ""), (2, "4111111111111111, +1 (555) 123-4567", "", ""), (3, None, "", "")]
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(documents(spark, rows), "key").collect()}
    card = re.fullmatch(r"card (\d{16}) on \d{4}-\d\d-\d\d from \d+\.\d+\.\d+\.\d+", got[1])[1]
    digits = [int(x) for x in card[::-1]]
    assert card != "4111111111111111" and sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2]) in range(0, 200, 10)
    assert re.fullmatch(card + r", \+1 \(\d{3}\) \d{3}-\d{4}", got[2]) and got[3] is None


def test_pseudonyms_link_values_in_other_formats(spark):
    # numbers made up for the test
    values = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "(555) 123-4567", "555-123-4567", "+1 555 123 4567", "+44 20 7946 0958",
              "020 7946 0958", "1999-12-31", "31/12/1999", "31.12.1999", "12/31/1999"]
    rows = [(i, f"so {v}, then", "", "") for i, v in enumerate(values)]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(spark, rows), "key").collect()}
    text = [got[i].text[3:-6] for i in range(len(values))]
    assert all(got[i].n_values == 1 and text[i] != v and re.sub(r"\d", "0", text[i]) == re.sub(r"\d", "0", v) for i, v in enumerate(values))
    digits = [re.sub(r"\D", "", x) for x in text]
    assert digits[0] == digits[1] == digits[2] and digits[3] == digits[4] == digits[5][1:] and digits[6][2:] == digits[7][1:]
    year, month, day = text[8].split("-")
    assert text[9:] == [f"{day}/{month}/{year}", f"{day}.{month}.{year}", f"{month}/{day}/{year}"]


def test_every_long_string_of_a_word_is_a_candidate(spark):
    # tokens made up for the test
    one, two = "9c8b7a6d5e4f39c8b7a6d5e4f3", "Zx81Qw72Er63Ty54Ui45"
    rows = [(1, f"see https://example-server/login?token={one}&next={two} now", "", ""), (2, '{"user_name_of_client":"%s","key":"%s"}' % (one, two), "", "")]
    got = {(r.doc_id, r.part): r for r in secrets.with_features(secrets.candidates(documents(spark, rows), "source")).collect()}
    assert {k: r.string for k, r in got.items()} == {(1, 1): f"token={one}", (1, 2): f"next={two}", (2, 1): one, (2, 2): two}
    assert got[1, 1].secret_word == 1 and got[2, 1].quoted == got[2, 1].assigned == 1


def test_licenses(spark):
    text = "Words.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License."
    got = [r.licenses for r in licenses.find_licenses(documents(spark, [(1, text, "", ""), (2, None, "", ""), (3, "a licence for nothing", "", "")])).collect()]
    assert got == [["Apache-2.0", "MIT"], [], []]


def test_licence_headers_as_they_are_wrapped_in_files(spark):
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    rows = [(i, t, "", "") for i, t in enumerate([apache, gpl, bsd])]
    got = {r.doc_id: (r.licenses, len(r.sentences)) for r in licenses.find_licenses(documents(spark, rows)).collect()}
    assert got == {0: (["Apache-2.0"], 3), 1: (["GPL-3.0-or-later"], 2), 2: (["BSD-2-Clause"], 3)}


def test_classifiers_learn_from_labels(spark):
    insults = ["blorgat", "fintusk"]  # made up for the test
    clean = [f"{PROSE[i * 7:]} number {i}" for i in range(60)]
    rude = [f"{PROSE[i * 5:]} you {insults[i % 2]} number {i}" for i in range(60)]
    machine = toxicity.fit(clean[:40] + rude[:40], [0] * 40 + [1] * 40)
    rows = [(i, t, "", "") for i, t in enumerate([*clean[40:], *rude[40:], "you b-l-o-r-g-a-t", "", None])]
    got = {r.doc_id: r.score for r in toxicity.score(documents(spark, rows), machine).collect()}
    assert all((got[i] >= 0.7) == (20 <= i <= 40) for i in got)
    network = quality.fit(clean[:40] + [x.upper() + "!!" for x in clean[:40]], [1] * 40 + [0] * 40)
    rows = [(i, t, "", "") for i, t in enumerate([*clean[40:], *[x.upper() for x in clean[40:]]])]
    got = {r.doc_id: r.score for r in quality.score(documents(spark, rows), network).collect()}
    assert all((got[i] >= 0.3) == (i < 20) for i in got)


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert not mixing.mix_sources(spark, none).count() and not exact_dedup.mark_copies(spark, none).count()
    assert not near_dedup.near_duplicates(spark, none).count() and not language_model.score(spark, none, F.lit(True)).count()
    assert not decontamination.scan(none, none.select(F.col("doc_id").alias("item_id"), "text")).count()


def test_licenses_by_tag_title_and_notice(spark):
    texts = {
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"], "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: GPL-2.0": ["GPL-2.0"], "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["GPL-3.0"],
        "MIT License\n\nCopyright (c) 2020 Someone": ["MIT"], "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        " * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n * License as published by the"
        " Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the"
        " above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "We wrote about the licence of the library.": [],
    }
    rows = [(i, text, "", "") for i, text in enumerate(texts)]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(spark, rows)).collect()}
    assert got == dict(enumerate(texts.values()))
