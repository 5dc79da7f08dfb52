"""The text operators against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardknn.llm.components import connected_components
from cardknn.llm.decontaminate import find_leaks
from cardknn.llm.exact_dedup import DigestIndex, deduplicate
from cardknn.llm.languages import identify_languages, learn_languages, mixtures
from cardknn.llm.licenses import scan_licenses
from cardknn.llm.line_dedup import remove_similar_lines
from cardknn.llm.near_dedup import near_duplicates
from cardknn.llm.packing import TIERS, pack, plan_sequences
from cardknn.llm.quality import score_quality
from cardknn.llm.repeats import remove_repeats
from cardknn.llm.token_scan import count_tokens
from cardknn.llm.workspace import Workspace

SPACE = "\x20\x09-\x0d"
SCHEMA = "doc_id long, text string, kept string, n_words int, component string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of one another, shared passages, and odd ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    rows = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 400))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    for i in range(0, 40, 4):
        words = rows[i].split()
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append(" ".join(words))
        rows.append(f"{rows[i + 1]}\n{passage}  {rows[i + 2]}")
    rows += [rows[0].upper(), rows[0].replace(" ", " \t"), "", None, " \n ", "one", "One", "a b c d", "  a  b\n\nc d ", "... !"]
    rows += [f"{passage} {passage}", "x" * 70_000 + " y", "<|endoftext|> \x1c é", "same word " * 300]
    return rows


@pytest.fixture
def docs(spark, texts):
    rows = [(7 * i % 1009, t, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_components(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(i, i + 1) for i in range(200, 260)]
    root = {v: v for e in edges for v in e if e[0] != e[1]}
    for _ in range(200):
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test"), "c")
    assert {r.vertex: r.component for r in found.collect()} == root


def test_exact_duplicates_and_a_second_delivery(spark, docs):
    work = Workspace(spark, "test")
    index = DigestIndex(spark, "digests_of_test", f"{work.root}/index", 4)
    first: dict[str, int] = {}
    normal = {i: re.sub(f"[{SPACE}]+", " ", t or "") for i, t in of(docs).items()}
    for i in sorted(normal):
        first.setdefault(normal[i], i)
    got = by_id(deduplicate(docs, index, work))
    sizes = list(normal.values())
    want = {i: (first[t], sizes.count(t), first[t] == i, sha(t)) for i, t in normal.items()}
    assert {i: tuple(r)[1:] for i, r in got.items()} == want
    later = spark.createDataFrame([(5000, "one"), (5001, "never seen"), (None, "one")], "doc_id long, text string")
    got = by_id(deduplicate(later, index, Workspace(spark, "test")))
    assert (got[5000].kept, got[5001].kept, got[None].kept) == (False, True, False)
    assert index.rows().count() == len(first) + 1


def test_near_duplicates(spark, docs):
    sets = {}
    for i, t in of(docs).items():
        w = re.findall(f"[^{SPACE}]+", ascii_lower(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in range(20):
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = by_id(near_duplicates(docs, Workspace(spark, "test")))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(set(root.values())) < len(root)


def test_repeated_passages(spark, docs):
    words = {i: re.findall(f"[^{SPACE}]+", t or "") for i, t in of(docs).items()}
    first, want = {}, {}
    for i in sorted(words):
        w, gone = words[i], set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    got = by_id(remove_repeats(docs, Workspace(spark, "test")))
    assert {i: tuple(r)[1:4] for i, r in got.items()} == want
    assert sum(n for _, n, _ in want.values()) > 100


def test_benchmark_leaks(spark, docs):
    texts = of(docs)
    items = [(f"{i}", " ".join((t or "").split()[:30])) for i, t in texts.items() if i % 5 == 0]
    items += [("b", "A, b"), ("none", None), ("signs", "?!"), ("one", "ONE")]
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    windows: dict[tuple, set] = {}
    for item, t in items:
        w = re.findall(pattern, ascii_lower(t))
        for k in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    want = {}
    for i, t in texts.items():
        w, hit, found = re.findall(pattern, ascii_lower(t)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if names := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= names
        want[i] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(find_leaks(docs, benchmark, Workspace(spark, "test")))
    assert {i: tuple(r)[1:] for i, r in got.items()} == want


def test_packing_keeps_every_token_once(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = pack(docs, Workspace(spark, "test"), folder).orderBy("doc_id", "start").collect()
    for i, t in of(docs).items():
        ids, at = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], 0
        for p in (p for p in pieces if p.doc_id == i):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : at], "<u4").tobytes())
        assert at == len(ids)
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
        assert ends[p.sequence_id] <= p.context


def test_packing_plan_wastes_little():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(1, TIERS[0] + 1, 5000), minlength=TIERS[0] + 1)
    plan, packed = plan_sequences(counts), np.zeros_like(counts)
    for context, times, lengths in plan:
        assert sum(lengths) <= context and (context == TIERS[0] or sum(lengths) == context)
        np.add.at(packed, lengths, times)
    assert (packed == counts).all()
    assert sum(context * times for context, times, _ in plan) < 1.01 * (counts * np.arange(len(counts))).sum()


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files(spark, tmp_path, block):
    rng, want = np.random.default_rng(2), []
    for name in ("a", "b", "c", "empty"):
        ids = rng.integers(0, 6, 0 if name == "empty" else 50).astype("<u2")
        ids.tofile(tmp_path / name)
        start = 0
        for end in [*np.flatnonzero(ids == 0).tolist(), len(ids)]:
            if end < len(ids) or start < end:
                want.append((name, start, end - start, end < len(ids)))
            start = end + 1
    got = count_tokens(spark, str(tmp_path), "<u2", 0, block).collect()
    assert sorted((os.path.basename(r.file), *r[1:]) for r in got) == sorted(want)


def test_similar_lines(spark):
    line = "the committee will meet again on the first monday of march to settle the budget of the coming year "
    line += "as it was agreed in the last session of the council before the summer holidays"
    rows = [
        (2, f"{line}\n\nonly here two\nshort"),
        (1, f"only here one\n{line.replace('monday', 'tuesday')}\nshort\nshort"),
        (3, f"{line}\n\nquite another sentence about nothing in particular"),
        (4, None),
        (None, "short"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {i: r.kept_text for i, r in by_id(remove_similar_lines(docs, Workspace(spark, "test"))).items()}
    assert got == {
        1: f"only here one\n{line.replace('monday', 'tuesday')}\nshort",
        2: "\nonly here two",
        3: "\nquite another sentence about nothing in particular",
        4: None,
        None: "short",
    }


def test_documents_that_share_an_id_keep_their_own_lines(spark):
    rows = [(5, "first line\nonly here"), (5, "another one\nfirst line"), (5, "another one\nfirst line"), (7, "only here\nlast")]
    found = remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark, "test")).collect()
    assert len(found) == len(rows)
    kept = {line for r in found for line in r.kept_text.split("\n")}
    assert kept == {"first line", "only here", "another one", "last"}
    assert sum(r.n_removed for r in found if r.doc_id == 7) == 1


def test_large_group_of_similar_lines(spark):
    """Made-up copies of one line, each with a few words changed; they are connected through one another."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(60)]
    lines = [" ".join("".join(rng.choices("klmnop", k=6)) if rng.random() < 0.05 else w for w in words) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [{line[i : i + 5] for i in range(len(line) - 4)} for line in lines]
    group, todo = {0}, [0]
    while todo:
        a = sets[todo.pop()]
        near = {i for i, b in enumerate(sets) if i not in group and len(a & b) >= 0.75 * len(a | b)}
        group |= near
        todo += near
    found = by_id(remove_similar_lines(docs, Workspace(spark, "test")))
    removed = {i for i, r in found.items() if r.n_removed}
    assert removed <= group - {0} and len(removed) >= 0.98 * (len(group) - 1)


def test_lines_with_one_changed_character(spark):
    """Made-up lines of 40 characters and addresses, each with a copy that differs in one character."""
    rng, lines = random.Random(8), []
    for i in range(60):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=38))
        line = f"<{line}>"
        at = rng.randrange(40)
        lines += [line, f"{line[:at]}#{line[at + 1 :]}"]
        address = "".join(rng.choices("abcdefghijklmnop/-", k=30))
        lines += [f"http://example.org/{address}", f"https://example.org/{address}"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = by_id(remove_similar_lines(docs, Workspace(spark, "test")))
    assert all(got[i].n_removed == 0 for i in range(0, len(lines), 2))
    assert sum(got[i].n_removed for i in range(1, len(lines), 2)) >= 0.95 * len(lines) / 2


def test_lines_that_only_begin_alike_stay(spark):
    lines = [
        "https://example.org/archive/first-volume.html",
        "https://example.org/catalogue/another.pdf",
        "今天天气很好我们一起去公园散步吧",
        "今天天气不好所以大家都留在家里看书",
        "\r",
        "\r",
    ]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = by_id(remove_similar_lines(docs, Workspace(spark, "test")))
    assert [got[i].kept_text for i in range(len(lines))] == lines


def test_licenses(spark):
    bsd = [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided:",
        "1. Redistributions of source code must retain the above copyright notice.",
        "2. Redistributions in binary form must reproduce the above copyright notice.",
        "3. Neither the name of the owner nor others may be used to endorse or promote products.",
        'THIS SOFTWARE IS PROVIDED BY THE OWNER "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
    ]
    rows = [
        (1, "\n".join(bsd)),
        (2, "\n".join(["Some text."] + bsd[:3] + ["Other text."] + bsd[4:])),
        (3, "Good day.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."),
        (4, bsd[1]),
        (5, "nothing"),
        (6, None),
        (7, ""),
    ]
    got = by_id(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (sorted(r.licenses), r.unresolved) for i, r in got.items()} == {
        1: (["BSD-3-Clause"], False),
        2: (["BSD-2-Clause"], False),
        3: (["CC-BY-NC", "MIT"], False),
        4: ([], True),
        5: ([], False),
        6: ([], False),
        7: ([], False),
    }


#: The notices as their licences word them; names and years are made up.
NOTICES = {
    "MIT": """Copyright (c) 2001 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE.""",
    "BSD-3-Clause": """/*
 * Copyright 2001 Example Inc. All rights reserved
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *   * Redistributions of source code must retain the above copyright
 * notice, this list of conditions and the following disclaimer.
 *   * Redistributions in binary form must reproduce the above
 * copyright notice in the documentation provided with the distribution.
 *   * Neither the name of Example Inc. nor the names of its
 * contributors may be used to endorse or promote products derived from
 * this software without specific prior written permission.
 *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
 * "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
 */""",
    "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely.
1. The origin of this software must not be misrepresented.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSL-1.0": """Distributed under the Boost Software License, Version 1.0.
(See accompanying file LICENSE_1_0.txt)""",
    "EPL-2.0": """This program and the accompanying materials are made available under the
terms of the Eclipse Public License v2.0 which accompanies this distribution.""",
    "EUPL": "Licensed under the EUPL, Version 1.2 only (the \"Licence\");",
    "SPDX tag": "// SPDX-License-Identifier: MIT",
}


def test_original_license_notices(spark):
    rows = [(name, text) for name, text in NOTICES.items()]
    rows += [("all", "\n\n".join([*NOTICES.values(), *NOTICES.values()]))]
    got = by_id(scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")))
    assert not any(r.unresolved for r in got.values())
    assert all(name in got[name].licenses for name in NOTICES)
    assert set(got["all"].licenses) >= set(NOTICES)


def test_headings_tags_and_terms(spark):
    wanted = {
        "MIT License\n\nSome text": (["MIT"], False),
        "License: MIT": (["MIT"], False),
        "Released under CC BY-NC-SA 4.0.": (["CC-BY-NC-SA"], False),
        "Licensed under the Creative Commons Attribution-ShareAlike 4.0 license": (["CC-BY-SA"], False),
        "This work is licensed under the GNU General Public License, version 3.": (["GPL-3.0"], False),
        "Distributed under the GPLv2 or later": (["GPL-2.0"], False),
        "SPDX-License-Identifier: EPL-2.0": (["EPL-2.0", "SPDX tag"], False),
        "Released under the Made Up License.": ([], True),
        "Komm mit.": ([], False),
    }
    rows = list(enumerate(wanted))
    got = by_id(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {text: (got[i].licenses, got[i].unresolved) for i, text in rows} == wanted


def test_named_licenses(spark):
    wordings = {
        "This project is licensed under the MIT License.": ["MIT"],
        "The code in this folder has been released under the MIT licence, see below": ["MIT"],
        "Our library is distributed under the terms of the GNU General Public License.": ["GPL"],
        "Everything here is available under the GPLv3.": ["GPL-3.0"],
        "The plugin is licensed under version 2 of the GNU Lesser General Public License": ["LGPL"],
        "Licensed under either the Apache License, Version 2.0 or the MIT license at your option.": ["Apache-2.0", "MIT"],
        "The group licenses this file to You under the Apache License, Version 2.0": ["Apache-2.0"],
        "All tools are released under version 2.0 of the Apache License.": ["Apache-2.0"],
        "These tools are released under the Apache License.": ["Apache"],
        "Use of this source code is governed by a BSD-style license.": ["BSD"],
        "The photographs are published under a Creative Commons licence.": ["Creative Commons"],
        "SPDX-License-Identifier: MPL-2.0": ["MPL-2.0", "SPDX tag"],
        "This project is not licensed under the MIT License.": [],
        "It was released under a licence compatible with the GPL.": [],
        "The bridge was provided with lights under the roof.": [],
    }
    got = by_id(scan_licenses(spark.createDataFrame([(t, t) for t in wordings], "doc_id string, text string")))
    assert {t: r.licenses for t, r in got.items()} == wordings
    assert not any(r.unresolved for r in got.values())


def _invented(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_languages(spark):
    """Two invented languages that differ in their letters."""
    rng = random.Random(4)
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    rows = [(i, _invented(rng, letters[k], 40), k, i > 60) for i in range(80) for k in [("aa", "bb")[i % 2]]]
    rows += [(100, f"{_invented(rng, 'abcd', 60)} {_invented(rng, 'ijkl', 40)}", None, True)]
    rows += [(101, None, None, True), (102, "12 ¿?", None, True), (103, "", "aa", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean")
    got = by_id(identify_languages(docs, learn_languages(docs.where("NOT held_out"))))
    assert all(got[i].lang_pred == k for i, _, k, _ in rows[:80])
    assert got[100].languages == ["aa", "bb"] and 0.5 < got[100].score < 0.7
    assert [(got[i].lang_pred, got[i].score) for i in (101, 102, 103)] == [("und", 0.0)] * 3


def _best_set(words):
    """The set with the best penalised likelihood among all sets, its shares tried in steps of a hundredth."""
    best = {}
    for i in range(101):
        for j in range(101 - i):
            share = np.array([i, j, 100 - i - j]) / 100
            score = np.log(words @ share + 1e-300).sum() - np.count_nonzero(share) * np.log(len(words) + 1)
            best[score] = np.flatnonzero(share).tolist()
    return best[max(best)]


def test_languages_do_not_depend_on_other_documents():
    """Made-up likelihoods: the second language explains the words of the first nearly as well."""
    a, b, c, only_a = [1, 0.9, 1e-6], [1e-6, 1, 1e-6], [1e-6, 1e-6, 1], [1, 1e-3, 1e-6]
    docs = [np.array(d) for d in ([a] * 60 + [c] * 10, [a] * 50 + [b] * 50, [a] * 5, [c] * 9 + [b] * 30 + [a] * 30)]
    docs.append(np.array([only_a] * 30 + [b] * 30 + [c] * 9))
    alone = [mixtures(d, np.array([0]))[0] for d in docs]
    together = mixtures(np.concatenate(docs), np.cumsum([0, *map(len, docs[:-1])]))
    assert np.allclose(alone, together)
    assert [np.flatnonzero(s).tolist() for s in alone] == [_best_set(d) for d in docs] == [[0, 2], [1], [0], [1, 2], [0, 1, 2]]
    assert np.allclose(alone[0], [6 / 7, 0, 1 / 7], atol=0.01)


def test_quality_on_held_out_rows(spark):
    """Made-up junk: a sign behind every word."""
    rng = random.Random(6)
    rows = [(i, _invented(rng, "abcdefgh", 60), 1) for i in range(300)]
    rows = [(i, t.replace(" ", "## ") if i % 4 == 0 else t, int(i % 4 != 0)) for i, t, _ in rows]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    scored = by_id(score_quality(docs, docs.where("doc_id < 200"), Workspace(spark, "test")))
    right = [scored[i].predicted == quality for i, _, quality in rows if i >= 200]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 for r in scored.values()) and len(scored) == 302


def test_empty_tables(spark, docs):
    none, work = docs.limit(0), lambda: Workspace(spark, "test")
    folder = os.environ["TOKENIZER_DIR"]
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_duplicates(none, work()),
        remove_repeats(none, work()),
        remove_similar_lines(none, work()),
        find_leaks(none, benchmark, work()),
        pack(none, work(), folder),
        scan_licenses(none),
        score_quality(none, none.selectExpr("doc_id", "1 AS quality"), work()),
        deduplicate(none, DigestIndex(spark, "digests_of_none", f"{work().root}/index", 2), work()),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert not any(r.contaminated for r in find_leaks(docs, benchmark, work()).collect())
