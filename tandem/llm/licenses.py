"""License notices in documents, by set similarity with known notices.

A text is cut into blocks of words.  A block contains a notice if it holds at least a given share of the
notice's distinct words.  All blocks that do are found without comparing every block with every notice:
words are ordered from rare to frequent in the whole corpus, and a block can only reach the threshold if
it has one of the notice's rarest words (prefix filter), enough words at all (length filter) and, past the
first word in common, enough words left on both sides (positional filter).

Blocks overlap by half, and half a block is about as long as the notice it is compared with or longer, so a
run of words of a notice's length always lies whole in some block, wherever it starts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.llm.decontamination import term_counts

#: Wording of each license's usual notices; the folder license_texts has the licenses themselves.
NOTICES = [
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial International License"),
    ("cc0", "CC0 1.0 Universal"),
    ("epl", "terms of the Eclipse Public License 2.0"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "Released under the ISC license"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("lgpl", "under the terms of the GNU Library General Public License"),
    ("mit", "Released under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "free and unencumbered software released into the public domain"),
]

#: Phrases that name a license by themselves.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Notices of these licenses share nearly all words; the one after "GNU" tells them apart.
AFTER_GNU = {b"affero": "agpl", b"general": "gpl", b"lesser": "lgpl", b"library": "lgpl"}

#: Share of a notice's words that a block must hold, and words in half of the shortest blocks.
CONTAINED = 0.9
HALF = 16

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-case runs of letters, digits and characters outside ASCII."""
    return text.translate(_FOLD).split()


def full_texts() -> list[tuple[str, str]]:
    """``label, text`` of whole licenses; what follows an underscore in a file's name is the version."""
    found = sorted((files("tandem.llm") / "license_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")) for file in found]


@dataclass
class Notice:
    """A notice's distinct words from rare to frequent, and how many of them a block must hold."""

    label: str
    words: list[bytes]
    needed: int


class NoticeIndex:
    """Finds the notices that blocks of words contain."""

    def __init__(self, notices: list[tuple[str, str]], counts: dict[bytes, int], share: float = CONTAINED):
        sets = [(label, set(words_of(text.encode()))) for label, text in notices]
        order = sorted(set().union(*(words for _, words in sets)), key=lambda w: (counts.get(w, 0), w))
        self.rank = {word: i for i, word in enumerate(order)}
        self.notices = [Notice(label, sorted(words, key=self.rank.get), math.ceil(share * len(words))) for label, words in sets]
        self.least = min((notice.needed for notice in self.notices), default=0)
        self.prefixes: dict[bytes, list[tuple[Notice, int]]] = {}
        for notice in self.notices:
            for at, word in enumerate(notice.words[: len(notice.words) - notice.needed + 1]):
                self.prefixes.setdefault(word, []).append((notice, at))
        self.rare = frozenset(self.prefixes)

    def contained(self, block: list[bytes]) -> dict[str, float]:
        """The licenses with a notice in ``block``, each with the largest share of words found."""
        found: dict[str, float] = {}
        rare = self.rare.intersection(block)
        if not rare:
            return found
        known = sorted(self.rank.keys() & set(block), key=self.rank.get)  # other words are in no notice
        if len(known) < self.least:
            return found
        place = {word: i for i, word in enumerate(known)}
        for word in rare:
            for notice, at in self.prefixes[word]:
                left = min(len(notice.words) - at, len(known) - place[word])
                if left < notice.needed or any(w in place for w in notice.words[:at]):
                    continue
                share = sum(w in place for w in notice.words)
                if share >= notice.needed:
                    found[notice.label] = max(found.get(notice.label, 0.0), share / len(notice.words))
        return found


def indexes_by_half(notices: list[tuple[str, str]], counts: dict[bytes, int]) -> dict[int, NoticeIndex]:
    """An index of the notices for each length of half a block, which doubles until a notice fits.

    Blocks that overlap by ``half`` words hold every run of up to ``half + 1`` words whole.
    """
    groups: dict[int, list[tuple[str, str]]] = {}
    for label, text in notices:
        half = HALF
        while half + 1 < len(words_of(text.encode())):
            half *= 2
        groups.setdefault(half, []).append((label, text))
    return {half: NoticeIndex(group, counts) for half, group in groups.items()}


def names_another(label: str, block: list[bytes]) -> bool:
    """Whether ``label`` is one of the GNU licenses, and ``block`` only names others of them."""
    named = {AFTER_GNU.get(following) for word, following in zip(block, block[1:]) if word == b"gnu"} - {None}
    return label in AFTER_GNU.values() and bool(named) and label not in named


def contained_licenses(words: list[bytes], indexes: dict[int, NoticeIndex]) -> dict[str, float]:
    """The licenses with a notice in some block of ``words``, each with the largest share of words found."""
    contained: dict[str, float] = {}
    for half, index in indexes.items():
        if not index.contained(words):
            continue  # what the whole text does not hold, no block does
        for start in range(0, max(len(words) - half, 1), half):
            block = words[start : start + 2 * half]
            for label, share in index.contained(block).items():
                if not names_another(label, block):
                    contained[label] = max(share, contained.get(label, 0.0))
    return contained


def phrase_places(words: list[bytes], phrase: str) -> list[int]:
    """The word positions, from 0, at which ``phrase`` starts."""
    joined, wanted = b" " + b" ".join(words) + b" ", f" {phrase} ".encode()
    places, seen, at = [], 0, 0
    hit = joined.find(wanted)
    while hit >= 0:
        seen += joined.count(b" ", at, hit)
        places.append(seen)
        at, hit = hit, joined.find(wanted, hit + 1)
    return places


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, phrases: list[tuple[str, str]] = PHRASES) -> DataFrame:
    """``doc_id, n_words, places, named, labels, score`` for every row of ``docs`` (``doc_id, text``).

    ``places`` are the word positions of all ``phrases`` and ``named`` their licenses; ``labels`` adds the
    licenses whose notices some block contains, and ``score`` is the largest share of a notice found (1
    with a phrase, 0 with nothing).  Lists are sorted, without repeats in ``named`` and ``labels``.  Null
    and empty texts have no words and no licenses.  Repeated rows each get their row.  ``notices`` are
    ``NOTICES`` and the full texts of common licenses unless given.  A block that
    names only one of the GPL, the Lesser GPL and the Affero GPL has no label of the others, whose notices read nearly alike.
    """
    notices = NOTICES + full_texts() if notices is None else notices
    vocabulary = sorted({w.decode() for _, text in notices for w in words_of(text.encode())})
    terms = docs.sparkSession.createDataFrame([(w,) for w in vocabulary], "term string")
    counts = {r["term"].encode(): r["n"] for r in term_counts(docs, F.broadcast(terms)).collect()}  # of the notices' words only
    indexes = indexes_by_half(notices, counts)

    @F.pandas_udf("n_words long, places array<long>, named array<string>, labels array<string>, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text or b"")
            found = {phrase: (label, phrase_places(words, phrase)) for label, phrase in phrases}
            named = {label for label, places in found.values() if places}
            contained = contained_licenses(words, indexes)
            places = sorted(place for _, at in found.values() for place in at)
            score = 1.0 if named else max(contained.values(), default=0.0)
            rows.append((len(words), places, sorted(named), sorted(named | contained.keys()), score))
        return pd.DataFrame(rows, columns=["n_words", "places", "named", "labels", "score"])

    return docs.select("doc_id", scan(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
