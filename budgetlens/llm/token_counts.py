"""Token counts under a SentencePiece BPE model, by merging many words at once.

Texts are cut where no vocabulary piece can reach across: before each run of spaces and around
line ends. The different cuts of a batch become one ragged array of symbols. In each round every
sequence merges its best-ranked adjacent pair, all sequences in the same few array operations,
until no pair is left; the surviving symbols are counted. In a sequence longer than any piece,
each pair that is best within the reach of a piece merges in the same round: no later merge can
take its symbols first, so the outcome is the same and long runs need few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.textbytes import CACHED_WORDS, distinct_spans, slices, sliding, span_texts, text_buffer

_NONE = np.iinfo("int64").max
_SPACE = "▁"


class PieceCounter:
    """Counts the tokens of word sequences as the model at ``path`` splits them.

    The model must be a BPE model with byte fallback, the identity normaliser and a leading
    space; others raise ``ValueError``.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        probe = "ﬁ  A"
        if (not any(map(model.is_byte, range(model.get_piece_size())))
                or any(map(model.is_unused, plain)) or model.decode(model.encode(probe)) != probe
                or model.encode("a", out_type=str)[0][:1] != _SPACE):
            raise ValueError(f"{path} is not a byte-fallback BPE model without normalisation")
        score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in score if len(p) > 1):
            raise ValueError(f"{path} has pieces that reach across words")
        symbols = {p: k for k, p in enumerate(dict.fromkeys([*score, *"".join(score)]))}
        self.reach = max(map(len, score))
        self.cost = np.array([1 if p in score else len(p.encode()) for p in symbols] + [2, 3, 4, 1])
        self.of_char = np.full(0x110000, len(symbols) + 1, dtype="int64")
        self.of_char[:0x80], self.of_char[0x80:0x800] = len(symbols) + 3, len(symbols)
        self.of_char[0x10000:] = len(symbols) + 2
        for p, k in symbols.items():
            if len(p) == 1:
                self.of_char[ord(p)] = k
        self.of_char[ord(" ")] = self.of_char[ord(_SPACE)]
        ranks = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs = sorted((symbols[p[:i]] * len(self.cost) + symbols[p[i:]], symbols[p], ranks[s])
                       for p, s in score.items() for i in range(1, len(p))
                       if p[:i] in symbols and p[i:] in symbols)
        keys, merged, rank = (np.array(x, dtype="int64") for x in zip(*pairs))
        bits = int(len(keys)).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        self.slots = np.full((1 << bits) + 64, -1, dtype="int64")
        self.value = np.zeros((len(self.slots), 2), dtype="int64")
        self.steps = 1
        for key, at, m, r in zip(keys, self._slot(keys), merged, rank):
            step = 1
            while self.slots[at] >= 0:
                at, step = at + 1, step + 1
            self.slots[at], self.value[at] = key, (m, r)
            self.steps = max(self.steps, step)
        self.known: dict[int, int] = {}

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype("int64")

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Slot of each pair that makes a piece, or -1."""
        keys = left * len(self.cost) + right
        at, found = self._slot(keys), np.full(len(keys), -1)
        left_over = np.arange(len(keys))
        for _ in range(self.steps):
            held = self.slots[at[left_over]]
            hit = held == keys[left_over]
            found[left_over[hit]] = at[left_over[hit]]
            left_over = left_over[~hit & (held >= 0)]
            if not len(left_over):
                break
            at[left_over] += 1
        return found

    def _best_near(self, order: np.ndarray) -> np.ndarray:
        """Places whose value is the least within ``reach`` places on either side."""
        width, least = self.reach, order
        wide = np.concatenate([np.full(width, _NONE), order, np.full(width, _NONE)])
        wide = sliding(np.minimum, wide, 2 * width + 1)
        return np.flatnonzero((wide == least) & (order < _NONE))

    def merge(self, symbols: np.ndarray, sequence: np.ndarray, total: int, long: bool) -> np.ndarray:
        """Tokens of each of ``total`` sequences; ``sequence`` numbers every symbol's, ascending."""
        counts = np.zeros(total, dtype="int64")
        while len(symbols):
            found = self._pairs(symbols[:-1], symbols[1:])
            found[sequence[1:] != sequence[:-1]] = -1
            found = np.append(found, -1)
            order = np.where(found >= 0, (self.value[found, 1] << 32) + np.arange(len(found)), _NONE)
            begins = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
            best = np.minimum.reduceat(order, begins)
            sizes = np.diff(np.append(begins, len(symbols)))
            at = self._best_near(order) if long else best[best < _NONE] & 0xFFFFFFFF
            symbols[at] = self.value[found[at], 0]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            ended = np.repeat(best == _NONE, sizes)
            counts += np.bincount(sequence[ended], self.cost[symbols[ended]], total).astype("int64")
            keep &= ~ended
            symbols, sequence = symbols[keep], sequence[keep]
        return counts

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, where a word may begin with spaces."""
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), dtype="uint32")]
        sizes = np.fromiter(map(len, words), "int64", len(words))
        sequence = np.repeat(np.arange(len(words)), sizes)
        long = np.repeat(sizes > 4 * self.reach, sizes)
        out = self.merge(symbols[~long], sequence[~long], len(words), False)
        return out + self.merge(symbols[long], sequence[long], len(words), True)

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null or empty text has none."""
        full = pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False) > 0
        spaced = pc.binary_join_element_wise(" ", texts.fill_null(""), "")
        spaced = pc.replace_substring(spaced, _SPACE, " ")
        data, at = text_buffer(spaced)
        space, line = data == 32, data == 10
        first = space.copy()
        first[1:] &= ~space[:-1]
        first |= line
        first[1:] |= line[:-1]
        first[at[:-1]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        keys, first, number = distinct_spans(data, starts, ends)
        each = np.fromiter(map(self.known.get, keys.tolist(), repeat(-1)), "int64", len(keys))
        fresh = np.flatnonzero(each < 0)
        if len(fresh):
            each[fresh] = self.count_words(span_texts(data, starts[first[fresh]], ends[first[fresh]]))
            self.known.update(zip(keys[fresh].tolist(), each[fresh].tolist()))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        each = each[number]
        return np.add.reduceat(each, np.searchsorted(starts, at[:-1])) * full


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def token_count(text: Column | str, model_path: str) -> Column:
    """Tokens of ``text`` as a column, for use beside other columns; see :func:`count_tokens`."""
    def count(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        counts = [_counter(model_path).count_texts(part.column(0)) for part in parts]
        return pa.array(np.concatenate([np.empty(0, "int64"), *counts]), "int64")

    return F.arrow_udf(count, "bigint")(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` to ``doc_id`` for each row of ``docs``.

    ``n_tokens`` counts the whole text without begin, end or other added tokens. A null text is
    empty and has 0 bytes and tokens. Repeated rows and null ids are kept as they are; other
    columns are ignored. ``model_path`` must be readable on every executor.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            for part in slices(batch):
                sizes = pc.binary_length(part.column(1).fill_null("")).cast("int64")
                tokens = pa.array(counter.count_texts(part.column(1)), "int64")
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, tokens],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))
