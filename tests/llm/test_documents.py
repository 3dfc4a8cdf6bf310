"""Document operators against plain Python on small made-up rows, odd ones included."""

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcheck.llm import licenses, line_dedup, mixing, near_dedup, pieces, substring_dedup, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _doc int"  # one column more, with a clashing name


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near and exact copies, shared passages and lines, nulls, empties, one very long text."""
    rng = random.Random(5)
    word = lambda: rng.choice(["la", "Über", "of", "the", "été"]) + rng.choice("abcdefghij") * rng.randint(1, 3)
    text = lambda n: " ".join(word() + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    shared = text(60)
    texts = [text(rng.randint(1, 200)) for _ in range(60)] + [shared + "\n" + text(40) for _ in range(8)]
    for base in texts[:12]:
        words = base.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), base]
    texts += [None, "", "   ", "\n", "one", "ONE", "x\n\n" * 500, text(20_000), "a\x0bb\tc", "Released under the MIT License.\n" + text(9)]
    rng.shuffle(texts)
    return [(i * 3, t, "en", rng.choice(["a", "b", "b", "b", None]), len(t or ""), 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in frame.collect()}


def test_repeated_passages_equal_a_scan_in_id_order(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    seen, expected = {}, {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at : at + 13]), i) < i:
                gone.update(range(at, at + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert by_id(substring_dedup.substring_dedup(spark, str(tmp_path)), "n_words", "n_removed", "kept_sha256") == expected
    assert sum(n for _, n, _ in expected.values()) > 0


def test_line_dedup_equals_a_scan_in_id_order(docs, rows):
    first, expected = {}, {}
    for i, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            key = line.strip("\t\n\x0b\x0c\r ").translate(FOLD)
            if len(key) < 10 or first.setdefault(key, i) == i:
                kept.append(line)
        expected[i] = ("\n".join(kept),)
    result = line_dedup.without_repeated_lines(docs)
    assert result.columns == docs.columns
    assert by_id(result, "text") == expected


@pytest.mark.parametrize("n_words", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, n_words):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate(FOLD))
        sets[i] = {tuple(words[k : k + n_words]) for k in range(max(1, len(words) - n_words + 1))} if words else set()
    least = {i: i for i in sets}
    for _ in range(6):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    assert by_id(near_dedup.near_duplicates(docs, n_words), "n_shingles", "component_id") == {i: (len(sets[i]), least[i]) for i in sets}


def test_large_clusters_are_joined_over_their_parts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART", 8)
    words = [f"w{i}" for i in range(100)]
    copies = [(i, " ".join(words[:i] + ["x"] + words[i + 1 :])) for i in range(60)] + [(100, "alone " * 3)]
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"), 2), "component_id")
    assert found == {i: (0 if i < 60 else 100,) for i, _ in copies}


def test_pages_of_one_template_are_never_compared_all_at_once(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART", 16)
    monkeypatch.setattr(near_dedup, "BLOCK", 16, raising=False)
    held, settle = [], near_dedup._settle

    def watched(members, *args):
        held.append(members.groupBy("cluster", "part").count().agg(F.max("count")).first()[0] or 0)
        return settle(members, *args)

    monkeypatch.setattr(near_dedup, "_settle", watched)
    # Made-up pages: 70 words of a template and 30 of their own; every tenth has two changed copies.
    template, texts = [f"t{i}" for i in range(70)], {}
    for page in range(200):
        words = template + [f"p{page}w{i}" for i in range(30)]
        texts[page] = words
        if page % 10 == 0:
            texts[1000 + page], texts[2000 + page] = [*words[:-4], *"abcd"], ["x", *words[1:]]
    pages = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    assert by_id(near_dedup.near_duplicates(pages, 2), "component_id") == {i: (i % 1000,) for i in texts}
    assert max(held) <= 4 * 16


def test_mix_meets_targets_and_limits(docs, rows):
    taken = mixing.mix(docs).collect()
    assert len(taken) == len(rows) and max(r["copies"] for r in taken) <= 2
    assert sorted(taken) == sorted(mixing.mix(docs).collect())
    sums = collections.defaultdict(int)
    for row in taken:
        sums[row["source"]] += row["copies"] * row["size"]
        assert row["target"] <= 2 * row["source_size"]
    longest = max(r["size"] for r in taken)
    assert all(abs(sums[r["source"]] - r["target"]) <= longest for r in taken)
    targets = {r["source"]: r["target"] for r in taken}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in taken))


def test_long_rules_and_codes_are_encoded_as_the_tokenizer_does(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table, library = pieces.PieceTable(model), sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(9)  # made-up codes stand for base64 and minified text
    texts = ["-" * 80, "=" * 150 + "\n" + "_" * 70, "".join(rng.choice("abcXYZ0189+/") for _ in range(170)), "x" * 62 + " " + "ab" * 40]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(pieces.encode(frame, table), "pieces") == {i: (library.encode(t),) for i, t in enumerate(texts)}


def test_pieces_equal_the_tokenizer_and_decode_exactly(docs, rows):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table, library = pieces.PieceTable(model), sentencepiece.SentencePieceProcessor(model_file=model)
    found = by_id(pieces.decode(pieces.encode(docs, table), table), "pieces", "text")
    assert found == {i: (library.encode(text or ""), text or "") for i, text, *_ in rows}


def test_unigram_path_has_the_best_score(spark):
    table = pieces.PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), merges=False)
    scores = {piece: score for piece, _, score in table.rows}
    word = "▁thereof"
    best = [0.0]
    for end in range(1, len(word) + 1):
        best.append(max(best[a] + scores[word[a:end]] for a in range(end) if word[a:end] in scores))
    words = spark.createDataFrame([(1, word.replace("▁", " ").encode())], "hash long, word binary")
    ids = pieces.encode_words(words, table).first()["pieces"]
    by_number = {i: score for _, i, score in table.rows}
    assert sum(by_number[i] for i in ids) == best[-1]


def test_tags_and_short_notices_name_their_licence(spark):
    notices = {
        "apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
        "mit": "// SPDX-License-Identifier: MIT",
        "gpl-2.0": "/* SPDX-License-Identifier: GPL-2.0-or-later */",
        "bsd-3-clause": "SPDX-License-Identifier: BSD-3-Clause",
        "gpl-3.0": "GNU General Public License v3.0",
        "lgpl-2.1": "GNU Lesser General Public License v2.1",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "cc0-1.0": "CC0 1.0 Universal",
        "bsl-1.0": "Distributed under the Boost Software License, Version 1.0.",
        "epl-2.0": "made available under the terms of the Eclipse Public License 2.0",
    }
    rows = [*enumerate(notices.values()), (99, "SPDX-License-Identifier: unknown")]
    found = {r.doc_id: [m.label for m in r.found] for r in licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: [label] for i, label in enumerate(notices)} | {99: []}


def test_licence_templates_accept_only_exact_mandatory_words(spark):
    texts = [
        "Copyright X. Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission to use, copy, modify and sell this software for any purpose with or without fee is hereby granted",
        "x under the MIT License; Apache License, version 2",
        None,
    ]
    frame = licenses.license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {i: {m["label"] for m in row[0]} for i, row in by_id(frame, "found").items()}
    assert found == {0: {"isc"}, 1: set(), 2: {"mit", "mit-notice", "apache-2"}, 3: set()}


GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
NOTICES = [
    ("gpl-2.0", GNU.format("program", "General", "2")),
    ("gpl-3.0", GNU.format("program", "General", "3")),
    ("lgpl-2.1", GNU.format("library", "Lesser General", "2.1")),
    ("lgpl-3.0", GNU.format("library", "Lesser General", "3")),
    ("agpl-3.0", GNU.format("program", "Affero General", "3")),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "mpl-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    *(
        (f"cc-{kind}-{number[:3]}", f"This work is licensed under a Creative Commons {name} {number} License.")
        for kind, name, number in [
            ("by", "Attribution", "4.0 International"),
            ("by-sa", "Attribution-ShareAlike", "4.0 International"),
            ("by-nc", "Attribution-NonCommercial", "4.0 International"),
            ("by-nd", "Attribution-NoDerivatives", "4.0 International"),
            ("by-nc-sa", "Attribution-NonCommercial-ShareAlike", "4.0 International"),
            ("by-nc-nd", "Attribution-NonCommercial-NoDerivs", "3.0 Unported"),
        ]
    ),
    ("bsd-2-clause", BSD),
    (
        "bsd-3-clause",
        BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
]


def test_standard_notices_are_found_by_their_official_wording(spark):
    texts = spark.createDataFrame([(i, f"Some words. {text} More.") for i, (_, text) in enumerate(NOTICES)], "doc_id long, text string")
    found = by_id(licenses.license_matches(texts), "found")
    assert {label: [m["label"] for m in found[i][0]] for i, (label, _) in enumerate(NOTICES)} == {label: [label] for label, _ in NOTICES}


def test_replaceable_words_are_limited():
    automaton = licenses.Automaton.compile("by {2} only")
    match = lambda text: automaton.match(licenses.hashes_of(text.split()))
    assert [match(text) for text in ("by only", "by a only", "by a b only", "by a b c only")] == [2, 3, 4, 0]


def test_chain_equals_summing_over_all_taggings():
    rng = np.random.default_rng(3)
    emission, begins, coupling = rng.normal(size=9), np.zeros(9, bool), 1.3
    begins[[0, 4]] = True
    weights, tagged = 0.0, np.zeros(9)
    for code in range(1 << 9):
        tags = np.array([code >> k & 1 for k in range(9)])
        weight = np.exp((emission * tags).sum() + coupling * (tags[1:] * tags[:-1] * ~begins[1:]).sum())
        weights, tagged = weights + weight, tagged + weight * tags
    assert toxicity.chain(emission, begins, coupling) == pytest.approx(tagged / weights)


def test_toxic_words_are_learned_and_held_out_texts_told_apart(spark):
    rng = random.Random(1)  # made-up words; "grubble..." stands for an insult
    plain = lambda: [rng.choice("bcdfghklm") + rng.choice("aeiou") + rng.choice("bcdfghklm") * 2 for _ in range(60)]
    rows = []
    for i in range(400):
        words = plain()
        if i % 4 == 0:
            words[rng.randrange(60)] = "grubble" + rng.choice("abcdefgh")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 300], "doc_id long, toxic int")
    found = by_id(toxicity.score(docs, toxicity.train(docs, labels)), "toxicity")
    assert all((found[i][0] >= 0.5) == bool(toxic) for i, _, toxic in rows) and found[900] == found[901] and found[900][0] < 0.5
    one_kind = toxicity.score(docs, toxicity.train(docs, labels.where("toxic = 0")))
    assert one_kind.where("toxicity > 0.5").isEmpty()


def test_long_labelled_texts_are_learned_from(spark):
    # Made-up texts of some 60,000 letters; "vilest" marks the toxic ones.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=10_000) + ["vilest"] * (i % 4 == 0) * 3)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 40").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    found = by_id(toxicity.score(docs, toxicity.train(docs, labels)), "toxicity")
    assert all((found[i][0] >= 0.5) == (i % 4 == 0) for i in range(40, 60))


def test_empty_tables_give_empty_results(none):
    table = pieces.PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for result in (
        substring_dedup.repeated_passages(none),
        line_dedup.without_repeated_lines(none),
        near_dedup.near_duplicates(none),
        mixing.mixed_documents(none),
        licenses.license_matches(none),
        toxicity.without_toxic(none, none.selectExpr("doc_id", "_doc AS toxic")),
        pieces.encode(none, table),
    ):
        assert result.count() == 0


def test_fitting_toxic_words_takes_little_memory():
    # Made-up texts of 40 words each; "vilest" marks the toxic ones.
    rng = np.random.default_rng(1)
    words = np.array([f"word{i}" for i in range(5000)])
    toxic = np.arange(12000) % 4 == 0
    texts = pa.array([" ".join([*rng.choice(words, 40), "vilest" if t else "mild"]) for t in toxic])
    tracemalloc.start()
    tagger = toxicity.fit(texts, toxic)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(tagger.keys) and peak < 220e6, peak
