"""Find licence statements by matching marked-up templates.

A template is a licence text in which ``[...]`` is optional and ``{n}`` stands
for up to n replaceable words, such as a holder's name; a group may hold others.
It is compiled to an automaton over words.  A text matches where all mandatory
words follow one another exactly.  Wordings of one licence are separated by ``|``.
Of templates that match the same words the longest counts, so a licence that adds
conditions to another isn't taken for it.  A few short phrases count by themselves.

Texts are read whole, in one pass without a shuffle; only texts that hold a
template's mandatory words are walked by its automaton.  Null and empty
texts hold nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcheck.llm.words import PUNCTUATION, Run, runs

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met [1] redistributions of source code must retain the above copyright notice this "
    "list of conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright "
    "notice this list of conditions and the following disclaimer in the documentation and or other materials provided "
    "with the distribution"
)
GNU_LICENSES = {
    "gpl-2.0": ("general", "2"),
    "gpl-3.0": ("general", "3"),
    "lgpl-2.0": ("library general", "2"),
    "lgpl-2.1": ("lesser general", "2 1"),
    "lgpl-3.0": ("lesser general", "3"),
    "agpl-3.0": ("affero general", "3"),
}
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution sharealike | attribution share alike",
    "by-nc": "attribution noncommercial | attribution non commercial",
    "by-nd": "attribution noderivatives | attribution noderivs | attribution no derivative works",
    "by-nc-sa": "attribution noncommercial sharealike | attribution noncommercial share alike",
    "by-nc-nd": "attribution noncommercial noderivatives | attribution noncommercial noderivs | "
    "attribution noncommercial no derivative works",
}


def gnu_notice(name: str, version: str) -> str:
    """The notice that the GNU licences ask for, and its common short forms."""
    published = "[as published by the free software foundation]"
    given = "[this {3} is] [free software] [you can] redistribute it and or modify it under the terms of"
    later = "[of the license] [or at your option any later version]"
    return (
        f"[this {{3}} is] licensed under the gnu {name} public license {published} [either] version {version} {later} | "
        f"{given} the gnu {name} public license {published} [either] version {version} {published} {later} | "
        f"{given} version {version} of the gnu {name} public license {published} | "
        f"gnu {name} public license v{version} [0] {later}"
    )


def creative_commons_notice(kind: str, version: str) -> str:
    """The notice of a Creative Commons licence, by its short name or by its full one."""
    short = f"[this {{3}} is] licensed under [a] [the] [creative commons] cc {kind.replace('-', ' ')} {version} [international] [license]"
    full = (
        f"[this {{3}} is] licensed under [a] [the] [terms of the] creative commons {name.strip()} {version} "
        "[international] [unported] [generic] [public] [license]"
        for name in CREATIVE_COMMONS[kind].split("|")
    )
    return " | ".join([short, *full])


# Common licence notices, and the short permissive licences in full.
TEMPLATES = {
    **{label: gnu_notice(*named) for label, named in GNU_LICENSES.items()},
    **{
        f"cc-{kind}-{version}": creative_commons_notice(kind, version.replace(".", " "))
        for kind in CREATIVE_COMMONS
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    },
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-1.0": "cc0 1 0 universal [public domain dedication] | creative commons zero v1 0 universal",
    "bsl-1.0": "[distributed] under the boost software license version 1 0",
    "epl-1.0": "under the terms of the eclipse public license v1 0 | under the terms of the eclipse public license 1 0",
    "epl-2.0": "under the terms of the eclipse public license v2 0 | under the terms of the eclipse public license [v] 2 0",
    "mpl-1.1": "subject to the mozilla public license version 1 1 [the license] [you may not use this file except in compliance "
    "with the license]",
    "mpl-2.0": "[this source code form is] subject to the terms of the mozilla public license v 2 0 [if a copy of the mpl was not "
    "distributed with this file you can obtain one at {1} mozilla org mpl 2 0]",
    "mit-notice": "[this {3} is] [licensed] [released] [distributed] [available] under the [terms of the] mit license",
    "apache-2.0": "licensed under the apache license version 2 0 [the license you may not use this file except in "
    "compliance with the license]",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
    "and this permission notice [including the next paragraph] shall be included in all copies or substantial portions "
    "of the software",
    "isc": "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-2-clause": BSD_CONDITIONS,
    "bsd-3-clause": f"{BSD_CONDITIONS} [3] neither the name of {{12}} nor the names of [its] [other] contributors may be "
    "used to endorse or promote products derived from this software without specific prior written permission",
}

# Source files mostly name their licence by a tag with its short name.
TEMPLATES |= {
    label: f"{text} | spdx license identifier {re.sub('[-.]', ' ', label)} [only] [or later]"
    for label, text in TEMPLATES.items()
    if label != "mit-notice"
}

ANY = 0


def hashes_of(words: list[str]) -> list[int]:
    """The hash that each word has within a text."""
    run = next(runs(pa.array([" ".join(words)]), PUNCTUATION, lower=True))
    return [int(x) for x in run.word_hashes()]


@dataclass
class Automaton:
    """States with arcs on a word's hash or ANY word, and free arcs past what may be left out."""

    arcs: list[dict[int, int]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)
    mandatory: list[str] = field(default_factory=list)
    length: int = 0

    def _state(self) -> int:
        self.arcs.append({})
        self.free.append([])
        return len(self.arcs) - 1

    @classmethod
    def compile(cls, template: str) -> Automaton:
        made = cls()
        at, opened = made._state(), []
        for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            if token == "[":
                opened.append(at)
            elif token == "]":
                made.free[opened.pop()].append(at)
            elif token[0] == "{":
                first = at
                for _ in range(int(token[1:-1])):
                    before, at = at, made._state()
                    made.arcs[before][ANY] = at
                    made.free[first].append(at)
            else:
                before, at = at, made._state()
                made.arcs[before][hashes_of([token])[0]] = at
                made.length += 1
                if not opened:
                    made.mandatory.append(token)
        return made

    def _reach(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for to in self.free[waiting.pop()]:
                if to not in states:
                    states.add(to)
                    waiting.append(to)
        return states

    def match(self, words: list[int]) -> int:
        """The most words from the first on that the template accepts; 0 if it doesn't match."""
        states, best = self._reach({0}), 0
        for n, word in enumerate(words, 1):
            states = self._reach({to for s in states for on, to in self.arcs[s].items() if on in (word, ANY)})
            if not states:
                break
            if len(self.arcs) - 1 in states:
                best = n
        return best

    def first_words(self) -> set[int]:
        """Hashes of the words that a match can begin with."""
        return {on for s in self._reach({0}) for on in self.arcs[s] if on != ANY}


@dataclass(frozen=True)
class Match:
    """A licence found in a text: its label, first word, number of words, and whether a phrase or a template found it."""

    label: str
    word: int
    n_words: int
    share: float
    phrase: bool


class Scanner:
    """Compiled phrases and templates."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = [(hashes_of(text.split()), label) for text, label in phrases.items()]
        self.templates = []
        for label, text in ((label, text) for label, texts in templates.items() for text in texts.split("|")):
            automaton = Automaton.compile(text)
            key = hashes_of([max(automaton.mandatory, key=len)])[0]
            needed = np.array(hashes_of(automaton.mandatory), np.uint64)
            self.templates.append((label, automaton, key, needed, np.array(sorted(automaton.first_words()), np.uint64)))

    def scan(self, run: Run) -> dict[int, list[Match]]:
        """Matches by text of the run, phrases first."""
        found: dict[int, list[Match]] = {}
        words, texts = run.word_hashes(), run.text_of_word
        for phrase, label in self.phrases:
            at = np.flatnonzero(words == np.uint64(phrase[0]))
            for k, word in enumerate(phrase[1:], 1):
                at = at[at + k < len(words)]
                at = at[(words[at + k] == np.uint64(word)) & (texts[at + k] == texts[at])]
            for i in at:
                found.setdefault(int(texts[i]), []).append(
                    Match(label, int(i - run.first[texts[i]]), len(phrase), 0.5, True)
                )
        whole: dict[int, list[Match]] = {}
        for label, automaton, key, needed, first in self.templates:
            for text in np.unique(texts[words == np.uint64(key)]):
                begin, end = int(run.first[text]), int(run.first[text + 1])
                own, after = words[begin:end], 0
                if not np.isin(needed, own).all():
                    continue
                for at in np.flatnonzero(np.isin(own, first)):
                    if at >= after and (n := automaton.match(_ahead(own, at))):
                        after = at + n
                        share = min(1.0, 0.5 + 0.5 * n / automaton.length)
                        whole.setdefault(int(text), []).append(Match(label, int(at), n, share, False))
        for text, matches in whole.items():
            found.setdefault(text, []).extend(_longest(matches))
        return found


def _longest(matches: list[Match]) -> list[Match]:
    """Matches without those whose words all belong to a longer one, in the order of their places."""
    kept, reached = [], 0
    for match in sorted(matches, key=lambda m: (m.word, -m.n_words)):
        end = match.word + match.n_words
        if end > reached or (kept and (match.word, match.n_words) == (kept[-1].word, kept[-1].n_words)):
            kept.append(match)
            reached = max(reached, end)
    return kept


def _ahead(words: np.ndarray, at: int) -> Iterator[int]:
    """The words from a place on, one by one: a match reads no further than it needs."""
    return (int(words[i]) for i in range(at, len(words)))


FOUND = "array<struct<label: string, word: int, n_words: int, share: double, phrase: boolean>>"


def license_matches(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """doc_id, number of words, and every licence statement with its place.

    ``share`` is 0.5 for a phrase and rises to 1 with the part of a template's
    words, optional ones included, that the text holds.
    """
    kind = pa.list_(
        pa.struct(
            [("label", pa.string()), ("word", pa.int32()), ("n_words", pa.int32()), ("share", pa.float64()), ("phrase", pa.bool_())]
        )
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates)
        for batch in batches:
            counts, found = [np.empty(0, np.int64)], []
            for run in runs(batch["text"], PUNCTUATION, lower=True):
                matches = scanner.scan(run)
                counts.append(run.counts)
                found += [[vars(m) for m in matches.get(i, ())] for i in range(len(run))]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(np.concatenate(counts), pa.int64()), pa.array(found, kind)],
                names=["doc_id", "n_words", "found"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {key}, n_words long, found {FOUND}")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and templates found in each document of the documents table."""
    found = license_matches(spark.read.parquet(f"{source_dir}/documents.parquet"))
    names = "array_join(array_sort(array_distinct(transform({}, m -> m.label))), ',')"
    return found.selectExpr("*", "filter(found, m -> m.phrase) AS base").selectExpr(
        "doc_id",
        "n_words",
        "cast(size(base) AS long) AS n_base",
        "cast(array_min(transform(base, m -> m.word)) AS long) AS first_word",
        "cast(array_max(transform(base, m -> m.word)) AS long) AS last_word",
        f"{names.format('base')} AS base_labels",
        f"{names.format('found')} AS labels",
        "coalesce(array_max(transform(found, m -> m.share)), 0D) AS score",
        "found",
    )
