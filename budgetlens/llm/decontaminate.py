"""Removes benchmark passages from training text, with a suffix automaton of the test items.

The items' words, in lower case, go into one generalised suffix automaton. Each document's words
are streamed through it, so every place knows the longest stretch of some item that ends there.
Stretches of a full window, and whole items shorter than a window, are hits. Only runs of words
in which every neighbouring pair also stands side by side in an item are streamed; no other words
can hold a hit.

The automaton of a block of items is broadcast. A block has at most ``BLOCK_WORDS`` words, which
bounds its size; more items make more blocks, each a further pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored
from budgetlens.llm.textbytes import NOT_LETTER_OR_DIGIT, Words, slices, words_of

BLOCK_WORDS = 200_000
_FOUND = "n_words bigint, n_hit bigint, hits array<bigint>, items array<string>"


class PassageAutomaton:
    """Finds windows of ``window`` words of the added items, and whole items below that size."""

    def __init__(self, window: int):
        self.window, self.shortest = window, window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.held: list[set[str]] = [set()]
        self.whole: list[list[tuple[int, str]]] = [[]]
        self.pairs: set[tuple[int, int]] = set()
        self.words: dict[int, int] = {}
        self.added: list[tuple[str | None, list[int]]] = []

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.held.append(set())
        self.whole.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word`` whose longest text is one word longer than ``state``'s."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, item_id: str | None, hashes: list[int]) -> None:
        words = [self.words.setdefault(h, len(self.words)) for h in hashes]
        self.pairs.update(zip(words, words[1:]))
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
        if 0 < len(words) < self.window:
            self.shortest = min(self.shortest, len(words))
        self.added.append((item_id, words))

    def finish(self) -> PassageAutomaton:
        """Notes, after the last item, which items hold the text of each state."""
        for item_id, words in self.added:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= self.window:
                    self.held[self._anchor(state)].add(item_id)
            if 0 < len(words) < self.window:
                self.whole[state].append((len(words), item_id))
        self.vocabulary = np.array(sorted(self.words), dtype="uint64")
        self.number = np.array([self.words[h] for h in self.vocabulary.tolist()], dtype="int64")
        self.pair_keys = np.array(sorted(a << 32 | b for a, b in self.pairs), dtype="int64")
        del self.words, self.pairs, self.added
        return self

    def _anchor(self, state: int) -> int:
        """The state of the last ``window`` words of a match in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def runs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the words, and begin and end of the runs worth streaming."""
        at = np.searchsorted(self.vocabulary, words.hashes).clip(max=len(self.vocabulary) - 1)
        number = np.where(self.vocabulary[at] == words.hashes, self.number[at], -1)
        keys = number[:-1] << 32 | number[1:]
        joined = (number[:-1] >= 0) & (number[1:] >= 0)
        inner = words.offsets[1:-1]
        joined[inner[(inner > 0) & (inner < len(number))] - 1] = False
        if not len(self.pair_keys):
            joined[:] = False
        elif joined.any():
            place = np.searchsorted(self.pair_keys, keys[joined]).clip(max=len(self.pair_keys) - 1)
            joined[np.flatnonzero(joined)[self.pair_keys[place] != keys[joined]]] = False
        edge = np.concatenate([[False], joined, [False]])
        begin, end = np.flatnonzero(~edge[:-1]), np.flatnonzero(~edge[1:]) + 1
        keep = (end - begin >= self.shortest) & (number[begin] >= 0)
        return number, begin[keep], end[keep]

    def stream(self, numbers: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit stretches of a run of words, and the items they come from."""
        spans, items, state, length = [], set(), 0, 0
        for i, word in enumerate(numbers, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= self.window:
                spans.append((i - length, i))
                items |= self.held[self._anchor(state)]
            if self.shortest < self.window:
                at = state
                while at > 0:
                    for size, item in self.whole[at]:
                        if size <= length:
                            spans.append((i - size, i))
                            items.add(item)
                    at = self.link[at]
        return spans, items


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def automata(items: DataFrame, window: int, block_words: int = BLOCK_WORDS
             ) -> Iterator[PassageAutomaton]:
    """One automaton for each block of items, read one after another."""
    block, held = PassageAutomaton(window), 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        hashes = words_of(pa.array([text], "string"), NOT_LETTER_OR_DIGIT, True).hashes.tolist()
        if held and held + len(hashes) > block_words:
            yield block.finish()
            block, held = PassageAutomaton(window), 0
        if hashes:
            block.add(item_id, hashes)
            held += len(hashes)
    if held:
        yield block.finish()


def mark_passages(docs: DataFrame, items: DataFrame, window: int = 13,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``n_words``, ``n_hit``, ``hits`` (begins and
    ends of hit stretches, as word numbers) and ``items`` (ids of the items found, as strings).

    A null text has no words. Items without words match nothing; an item without an id is found
    but not listed; items that share an id are listed once.
    """
    schema = f"row {docs.select(F.struct('*').alias('row')).dtypes[0][1]}, {_FOUND}"

    def marker(shared):
        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.value if shared is not None else None
            for batch in batches:
                rows = batch.column(0)
                flat = pa.RecordBatch.from_arrays(
                    [pc.struct_field(rows, "text"), *batch.columns],
                    ["text", *batch.schema.names])
                for part in slices(flat):
                    yield _marked(automaton, part)
        return mark

    out = docs.select(F.struct("*").alias("row"), F.lit(0).cast("bigint").alias("n_words"),
                      F.lit(0).cast("bigint").alias("n_hit"),
                      F.array().cast("array<bigint>").alias("hits"),
                      F.array().cast("array<string>").alias("items"))
    passes = 0
    for automaton in automata(items, window, block_words):
        out = stored(out, "marked-passages") if passes else out
        out = out.mapInArrow(marker(docs.sparkSession.sparkContext.broadcast(automaton)), schema)
        passes += 1
    return out if passes else out.mapInArrow(marker(None), schema)


def _marked(automaton: PassageAutomaton | None, part: pa.RecordBatch) -> pa.RecordBatch:
    words = words_of(part.column("text"), NOT_LETTER_OR_DIGIT, True)
    hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
    if automaton is not None and len(words.hashes):
        number, begin, end = automaton.runs(words)
        text = np.searchsorted(words.offsets, begin, side="right") - 1
        fresh: dict[int, tuple[list, set]] = {}
        for a, b, doc in zip(begin.tolist(), end.tolist(), text.tolist()):
            spans, found = automaton.stream(number[a:b].tolist())
            if spans:
                a -= int(words.offsets[doc])
                both = fresh.setdefault(doc, ([], set()))
                both[0].extend((a + x, a + y) for x, y in spans)
                both[1].update(found)
        for doc, (spans, found) in fresh.items():
            old = hits[doc]
            hits[doc] = [x for s in _united([*zip(old[::2], old[1::2]), *spans]) for x in s]
            items[doc] = sorted({*items[doc], *found} - {None})
    n_hit = [sum(h[1::2]) - sum(h[::2]) for h in hits]
    return pa.RecordBatch.from_arrays(
        [part.column("row"), pa.array(np.diff(words.offsets), "int64"), pa.array(n_hit, "int64"),
         pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
        ["row", "n_words", "n_hit", "hits", "items"])


def over_limit(coverage_pct: int = 5):
    """True for a marked row with hits on at least ``coverage_pct`` percent of its words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= coverage_pct * F.col("n_words"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, coverage_pct: int = 5
                  ) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``hits``, ``items`` and
    ``contaminated``. Other columns are ignored; see :func:`mark_passages`."""
    return (mark_passages(docs.select("doc_id", "text"), items, window)
            .select("row.doc_id", "n_words", "n_hit", "hits", "items",
                    over_limit(coverage_pct).alias("contaminated")))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 13, coverage_pct: int = 5,
                    longest: int | None = None) -> DataFrame:
    """``docs`` without the rows whose hits reach ``coverage_pct`` percent of their words.

    With ``longest``, hit stretches of more words than that are also cut out of the rows that
    stay. All columns are kept.
    """
    kept = mark_passages(docs, items, window).filter(~over_limit(coverage_pct))
    if longest is None:
        return kept.select("row.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, hits in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                spans = [(a, b) for a, b in zip(hits[::2], hits[1::2]) if b - a > longest]
                if spans:
                    raw = texts[i].encode()
                    words = words_of(pa.array([texts[i]]), NOT_LETTER_OR_DIGIT)
                    for a, b in reversed(spans):
                        raw = raw[:words.starts[a]] + raw[words.ends[b - 1]:]
                    texts[i] = raw.decode()
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.column(at).type)).select(
                list(range(batch.num_columns - 1)))

    return kept.select("row.*", "hits").mapInArrow(cut, docs.schema)
