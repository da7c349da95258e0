"""License notices in texts: an exact containment join of text blocks with notice templates.

A block is a stretch of as many words as a template has. It meets the template if it holds at least
a given share of the template's different words. Words are ordered by how often the whole corpus
holds them, rarest first, which lets three filters pass over almost all text without losing a block:

* prefix -- a block that needs ``c`` of a template's ``m`` words holds one of its ``m - c + 1`` rarest;
* length -- a text of fewer than ``c`` words has no such block;
* position -- of the words a block can reach from there, ``c`` must be the template's.

Only around what is left are the different words of each block counted. A phrase is a template that
needs all its words, in their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.textbytes import NOT_LETTER_OR_DIGIT, Words, slices, words_of

# Phrases that name a license, and the labels they stand for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences with which authors put a work under a license, and the labels they stand for.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software; you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation": "gpl-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd-notice",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
}

MOST_WORDS = 1_000_000
_MATCHES = "matches array<struct<label:string,phrase:boolean,first:bigint,last:bigint,containment:double>>"


class Template(NamedTuple):
    """A template's word hashes as written, the different ones from rare to frequent, and how many
    of them a block needs."""

    label: str
    phrase: bool
    written: np.ndarray
    ordered: np.ndarray
    needed: int

    @property
    def prefix(self) -> np.ndarray:
        return self.ordered[:len(self.ordered) - self.needed + 1]


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), NOT_LETTER_OR_DIGIT, True).hashes


def word_counts(docs: DataFrame, hashes: np.ndarray) -> dict[int, int]:
    """How often all texts of ``docs`` together hold each of the words with these ``hashes``."""
    wanted = np.unique(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype="int64")
        for batch in batches:
            for part in slices(batch):
                found = words_of(part.column("text"), NOT_LETTER_OR_DIGIT, True).hashes
                at = np.searchsorted(wanted, found).clip(max=len(wanted) - 1)
                total += np.bincount(at[wanted[at] == found], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view("int64")), pa.array(total)], ["word", "n"])

    if not len(wanted):
        return {}
    rows = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect()
    return {word % (1 << 64): n for word, n in rows}


def templates(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str], containment_pct: int
              ) -> list[Template]:
    """The phrases and notices with their words in the order of their frequency in ``docs``."""
    written = [(label, True, _hashes(text)) for text, label in phrases.items()]
    written += [(label, False, _hashes(text)) for text, label in notices.items()]
    written = [w for w in written if len(w[2])]
    if sum(len(w[2]) for w in written) > MOST_WORDS:
        raise ValueError(f"the templates have more than {MOST_WORDS} words; scan for them in several calls")
    counts = word_counts(docs, np.concatenate([np.empty(0, "uint64"), *(w[2] for w in written)]))
    out = []
    for label, phrase, words in written:
        ordered = np.array(sorted(set(words.tolist()), key=lambda w: (counts.get(w, 0), w)), dtype="uint64")
        share = 100 if phrase else containment_pct
        out.append(Template(label, phrase, words, ordered, -(-len(ordered) * share // 100)))
    return out


def find_blocks(words: Words, template: Template, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of different template words of every block that meets ``template``.

    ``rare`` holds the places of words that belong to some template's prefix.
    """
    size, none = len(template.written), (np.empty(0, "int64"), np.empty(0, "int64"))
    seeds = rare[np.isin(words.hashes[rare], template.prefix)]
    text = np.searchsorted(words.offsets, seeds, side="right") - 1
    low = np.maximum(seeds - size + 1, words.offsets[text])
    high = np.minimum(seeds + size, words.offsets[text + 1])
    long_enough = words.offsets[text + 1] - words.offsets[text] >= template.needed
    low, high = low[long_enough], high[long_enough]
    if not len(low):
        return none

    # The words in reach of a seed, each once, and which of them are the template's.
    edge = np.zeros(len(words.hashes) + 1, dtype="int64")
    np.add.at(edge, low, 1)
    np.subtract.at(edge, high, 1)
    near = np.flatnonzero(np.cumsum(edge))
    at = np.searchsorted(np.sort(template.ordered), words.hashes[near]).clip(max=len(template.ordered) - 1)
    own = np.sort(template.ordered)[at] == words.hashes[near]
    held = np.append(0, np.cumsum(own))
    enough = held[np.searchsorted(near, high)] - held[np.searchsorted(near, low)] >= template.needed
    low, high = low[enough], high[enough]
    if not len(low):
        return none

    # A word counts in the blocks that begin after its last occurrence and still reach it.
    place, word = near[own], at[own]
    order = np.lexsort((place, word))
    before = np.full(len(place), -1)
    again = np.flatnonzero(word[order][1:] == word[order][:-1])
    before[order[again + 1]] = place[order[again]]
    text = np.searchsorted(words.offsets, place, side="right") - 1
    first = np.maximum(np.maximum(place - size + 1, before + 1), words.offsets[text])
    change = np.zeros(len(words.hashes) + 1, dtype="int64")
    np.add.at(change, first, 1)
    np.subtract.at(change, place + 1, 1)
    count = np.cumsum(change)

    # A block ends within its text; a text shorter than the template is a block by itself.
    begin = np.flatnonzero(count >= template.needed)
    text = np.searchsorted(words.offsets, begin, side="right") - 1
    last = words.offsets[text + 1] - size
    if template.phrase:
        begin = begin[begin <= last]
        begin = begin[(words.hashes[begin[:, None] + np.arange(size)] == template.written).all(axis=1)]
    else:
        begin = begin[begin <= np.maximum(last, words.offsets[text])]
    return begin, count[begin]


def _united(begin: np.ndarray, count: np.ndarray, size: int, end: int) -> Iterator[tuple[int, int, int]]:
    """First word, last word and greatest count of each group of overlapping blocks."""
    cuts = np.append(0, np.flatnonzero(np.diff(begin) >= size) + 1)
    for a, b in zip(cuts, [*cuts[1:], len(begin)]):
        yield int(begin[a]), min(int(begin[b - 1]) + size, end) - 1, int(count[a:b].max())


def _scan(known: list[Template]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = np.unique(np.concatenate([np.empty(0, "uint64"), *(t.prefix for t in known)]))
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), NOT_LETTER_OR_DIGIT, True)
                found: list[list[dict]] = [[] for _ in range(len(part))]
                rare = np.flatnonzero(np.isin(words.hashes, prefixes))
                for template in known if len(rare) else ():
                    begin, count = find_blocks(words, template, rare)
                    text = np.searchsorted(words.offsets, begin, side="right") - 1
                    for doc in np.unique(text).tolist():
                        start, end = int(words.offsets[doc]), int(words.offsets[doc + 1])
                        mine, size = text == doc, len(template.written)
                        blocks = (((b, b + size - 1, size) for b in begin[mine].tolist()) if template.phrase
                                  else _united(begin[mine], count[mine], size, end))
                        found[doc] += [{"label": template.label, "phrase": template.phrase, "first": a - start,
                                        "last": b - start, "containment": 1.0 if template.phrase
                                        else n / len(template.ordered)} for a, b, n in blocks]
                kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first", pa.int64()),
                                           ("last", pa.int64()), ("containment", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.offsets), "int64"), pa.array(found, kind)],
                    ["doc_id", "n_words", "matches"])
    return scan


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  containment_pct: int = 80) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` for each row of ``docs``.

    ``phrases`` and ``notices`` map a text to its label. A match has ``label``, ``phrase`` (whether it
    is one), ``first`` and ``last`` word (from 0) and ``containment``, the share of the template's
    different words that its best block holds. Every place of a phrase is a match; overlapping blocks
    of a notice are one. Words are runs of characters other than ASCII marks and white space, with
    A-Z in lower case. A null text has no words. Repeated rows and null ids are kept as they are,
    templates without words match nothing, and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = templates(docs, phrases, notices, containment_pct)
    return docs.select("doc_id", "text").mapInArrow(_scan(known), f"doc_id {kind}, n_words bigint, {_MATCHES}")
