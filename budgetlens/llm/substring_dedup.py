"""Removes passages that a document with a smaller id already holds, by seed and extend.

Winnowing picks anchors: short word sequences chosen so that any two equal stretches of ``length``
words share one at the same place. Documents are joined on their anchors, and each anchor is
extended both ways as far as a stretch of ``length`` words around it can reach:

1. If the whole surroundings of an anchor also stand in a smaller document, all of them go.
2. Otherwise the smallest document of each different surroundings is their example, and its
   single stretches of ``length`` words are compared with those of the other examples.

So copies are never paired with one another: each meets only the smallest document that agrees.
Stretches are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored
from budgetlens.llm.textbytes import (Words, slices, sliding, span_hashes, window_starts, word_sums,
                                      words_of)


def _anchors(words: Words, sums: np.ndarray, length: int) -> np.ndarray:
    """Word numbers where the winnowed anchors begin."""
    seed, width = length // 2, length - length // 2 + 1
    at = window_starts(words.offsets, seed)
    if len(at) < width:
        return at[:0]
    seeds = span_hashes(sums, at, at + seed) | np.uint64(1)
    least = sliding(np.minimum, seeds, width)
    least[at[width - 1:] - at[:1 - width] != width - 1] = 0
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))[at]
    least[text[width - 1:] != text[:1 - width]] = 0
    edge = np.zeros(width - 1, dtype="uint64")
    most = sliding(np.maximum, np.concatenate([edge, least, edge]), width)
    return at[most == seeds]


def _bounds(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number of each word in ``at``, with the first word and the end of that text."""
    text = np.searchsorted(words.offsets, at, side="right") - 1
    return text, words.offsets[text], words.offsets[text + 1]


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                sums = word_sums(words)
                at = _anchors(words, sums, length)
                text, first, end = _bounds(words, at)
                low, high = np.maximum(first, at + length // 2 - length), np.minimum(end, at + length)
                around = span_hashes(sums, low, high) + (at - low).astype("uint64")
                seeds = span_hashes(sums, at, at + length // 2)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), part.column("digest").take(pa.array(text)),
                     pa.array(seeds.view("int64")), pa.array(around.view("int64")),
                     pa.array((low - first).astype("int32")), pa.array((high - first).astype("int32")),
                     pa.array((at - first).astype("int32"))],
                    ["doc_id", "digest", "seed", "around", "low", "high", "at"])
    return find


def _find_windows(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                seeds = part.column("seeds")
                sizes = seeds.value_lengths().to_numpy(zero_copy_only=False)
                text = np.repeat(np.arange(len(part)), sizes)
                at = seeds.flatten().to_numpy() + words.offsets[text]
                near = (at[:, None] + np.arange(length // 2 - length, 1))
                inside = (near >= words.offsets[text][:, None]) & (
                    near + length <= words.offsets[text + 1][:, None])
                begin = np.unique(near[inside])
                text, first, _ = _bounds(words, begin)
                hashes = span_hashes(word_sums(words), begin, begin + length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), part.column("digest").take(pa.array(text)),
                     pa.array(hashes.view("int64")), pa.array((begin - first).astype("int32"))],
                    ["doc_id", "digest", "window", "low"])
    return find


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if spans:
                    gone = np.zeros(len(words) + 1, dtype="int64")
                    np.add.at(gone, [s >> 32 for s in spans], 1)
                    np.subtract.at(gone, [s & 0xFFFFFFFF for s in spans], 1)
                    words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, "int64"), pa.array(n_removed, "int64"),
                 pa.array(kept, "string")], ["doc_id", "n_words", "n_removed", "kept_text"])


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Stretches of ``docs`` (``doc_id``, ``digest``, ``text``) that a smaller document holds too:
    ``doc_id``, ``digest``, and word numbers ``low`` to ``high``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {kind}, digest bigint"
    known = docs.filter("doc_id is not null")
    anchors = known.mapInArrow(
        _find_anchors(length), f"{key}, seed bigint, around bigint, low int, high int, at int")
    anchors = stored(anchors, "anchors")

    classes = stored(anchors.groupBy("seed", "around").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "surroundings")
    mixed = classes.groupBy("seed").count().filter("count > 1").select("seed", F.lit(True).alias("mixed"))
    shared = classes.join(mixed, "seed", "left").filter("mixed or last > first")
    matched = stored(anchors.join(shared, ["seed", "around"])
                     .select("doc_id", "digest", "low", "high", "at", "first", "mixed"), "matched-anchors")
    whole = matched.filter("doc_id > first").select("doc_id", "digest", "low", "high")

    seeds = (matched.filter("doc_id = first and mixed").groupBy("doc_id", "digest")
             .agg(F.collect_set("at").alias("seeds")))
    windows = stored(known.join(seeds, ["doc_id", "digest"])
                     .mapInArrow(_find_windows(length), f"{key}, window bigint, low int"), "windows")
    firsts = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("last > first").select("window", "first"))
    single = (windows.join(firsts, "window").filter("doc_id > first")
              .select("doc_id", "digest", "low", (F.col("low") + length).alias("high")))
    return whole.unionAll(single)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Removes every word of a stretch of ``length`` words that a document with a smaller
    ``doc_id`` holds as well.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    other words joined by single spaces. Words are runs of characters other than ASCII white
    space. All stretches are judged on the input. A null text has no words. Rows that repeat a
    doc_id do not remove each other's words; a row without an id keeps all its words and removes
    none. Other columns are ignored.
    """
    if length < 4:
        raise ValueError("length must be at least 4 words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    spans = (repeated_spans(docs, length).groupBy("doc_id", "digest")
             .agg(F.collect_set(F.shiftleft(F.col("low").cast("bigint"), 32) + F.col("high")).alias("spans")))
    return (docs.join(spans, ["doc_id", "digest"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_keep_words, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string"))
