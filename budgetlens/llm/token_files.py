"""Token-id files with Elias-Fano coded document boundaries.

A file holds the token ids of many documents end to end, as fixed-width integers that a trainer
can map into memory. Where each document ends, and its id, are two non-decreasing sequences in
Elias-Fano form: about two bits and the low part of each value, with the position of every 256th
entry stored so that one boundary is found without decoding the rest.

Layout, little-endian: ``EFTOKEN1``; documents without an id, documents, tokens (3 x uint64);
smallest document id (int64); bytes per token id (uint64); the document ids and the ends, each as
an Elias-Fano sequence; the token ids.
An Elias-Fano sequence: entries, low bits per entry, bytes of the low part, bytes of the high part
(4 x uint64); both parts; the position of every 256th entry's bit in the high part (uint64 each).

A folder holds many files, in ascending order of document id, and a ``manifest`` table that lists
them. A task that is run again writes files of other names, and the manifest lists only those of
the run that finished, so lost executors leave no wrong data.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetlens.llm.textbytes import ASCII_SPACE, CACHED_WORDS, distinct_spans, slices, span_texts, text_buffer

MAGIC = b"EFTOKEN1"
STEP = 256


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes, samples: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.samples = (
            size, low_bits, low, high, samples)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype="uint64")
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype="uint64")
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype("uint8"),
                          bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype("int64") + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype="uint8")
        high[ones] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   ones[::STEP].astype("uint64"))

    def _low(self, begin: int, end: int) -> np.ndarray:
        first, last = begin * self.low_bits, end * self.low_bits
        raw = np.frombuffer(self.low, "uint8")[first // 8:-(-last // 8)]
        bits = np.unpackbits(raw, bitorder="little")[first % 8:][:last - first]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype="uint64")
        return (bits.reshape(end - begin, self.low_bits).astype("uint64") * weights).sum(
            axis=1, dtype="uint64")

    def decode(self) -> np.ndarray:
        """All values."""
        bits = np.unpackbits(np.frombuffer(self.high, "uint8"), bitorder="little")
        high = (np.flatnonzero(bits) - np.arange(self.size)).astype("uint64")
        return high << np.uint64(self.low_bits) | self._low(0, self.size)

    def select(self, i: int) -> int:
        """Value ``i``, read from one sampled position on."""
        at, left = int(self.samples[i // STEP]), i % STEP
        raw, byte = np.frombuffer(self.high, "uint8"), at // 8
        skip = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(raw[byte:byte + 64], bitorder="little")[skip:]) + skip
            if left < len(ones):
                break
            left, byte, skip = left - len(ones), byte + 64, 0
        high = byte * 8 + int(ones[left]) - i
        return high << self.low_bits | int(self._low(i, i + 1)[0])

    def to_bytes(self) -> bytes:
        head = np.array([self.size, self.low_bits, len(self.low), len(self.high)], dtype="<u8")
        return head.tobytes() + self.low + self.high + self.samples.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The sequence at the start of ``data``, and its length in bytes."""
        size, bits, low, high = map(int, np.frombuffer(data[:32], "<u8"))
        samples, at = -(-size // STEP), 32 + low + high
        return (cls(size, bits, bytes(data[32:32 + low]), bytes(data[32 + low:at]),
                    np.frombuffer(data[at:at + 8 * samples], "<u8")), at + 8 * samples)


class TokenFile:
    """One token file in memory: ``ids(i)`` are the token ids of its document ``i``."""

    def __init__(self, data: bytes):
        view = memoryview(data)
        if bytes(view[:8]) != MAGIC:
            raise ValueError("not a token file")
        self.without_id, self.documents, self.tokens = map(int, np.frombuffer(view[8:32], "<u8"))
        self.least_id = int(np.frombuffer(view[32:40], "<i8")[0])
        width = int(np.frombuffer(view[40:48], "<u8")[0])
        self._doc_ids, at = EliasFano.from_bytes(view[48:])
        self._ends, more = EliasFano.from_bytes(view[48 + at:])
        self._ids = np.frombuffer(view[48 + at + more:], f"<u{width}")

    @staticmethod
    def build(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray, width: int) -> bytes:
        known = [d for d in doc_ids if d is not None]
        least = known[0] if known else 0
        head = np.array([len(doc_ids) - len(known), len(doc_ids), len(ids)], dtype="<u8").tobytes()
        head += np.array([least], "<i8").tobytes() + np.array([width], "<u8").tobytes()
        gaps = np.array([d - least for d in known], dtype="uint64")
        return b"".join([MAGIC, head, EliasFano.encode(gaps).to_bytes(),
                         EliasFano.encode(np.cumsum(lengths)).to_bytes(),
                         ids.astype(f"<u{width}").tobytes()])

    def doc_ids(self) -> list[int | None]:
        return [None] * self.without_id + [int(x) + self.least_id for x in self._doc_ids.decode()]

    def bounds(self) -> np.ndarray:
        """Where each document begins, and the end of the last."""
        return np.append(0, self._ends.decode().astype("int64"))

    def ids(self, i: int) -> np.ndarray:
        return self._ids[self._ends.select(i - 1) if i else 0:self._ends.select(i)]

    def all_ids(self) -> np.ndarray:
        return self._ids


class Growing:
    """An array that grows at its end, copied only when its room has doubled."""

    def __init__(self, kind: str):
        self.room, self.size = np.empty(1024, kind), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            self.room = np.concatenate([self.room[:self.size], np.empty(2 * end - self.size, self.room.dtype)])
        self.room[self.size:end] = values
        self.size = end


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file, each different word once.

    Made for tokenizers that split at white space and after runs of letters, so that a word's ids
    do not depend on its neighbours. Marks that the tokenizer's special strings use never cut.
    A new word of ASCII letters goes straight to the tokenizer's model, which is all that is left to do
    if letters stay together and at most change case.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        letters = string.ascii_letters
        seen = letters if self.tokenizer.normalizer is None else self.tokenizer.normalizer.normalize_str(letters)
        cut = [] if self.tokenizer.pre_tokenizer is None else self.tokenizer.pre_tokenizer.pre_tokenize_str(seen)
        self.folds_case = seen == letters.lower()
        self.direct = seen in (letters, letters.lower()) and [piece for piece, _ in cut] == [seen]
        self.size = self.tokenizer.get_vocab_size()
        self.letter, self.mark, self.space = (np.zeros(256, dtype=bool) for _ in range(3))
        self.letter[[b for b in range(128) if chr(b).isalpha()]] = True
        self.mark[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in special]] = True
        self.space[list(ASCII_SPACE)] = True
        self.reset()

    def reset(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = Growing("uint32"), Growing("int64")
        self.ends.extend(np.zeros(1, "int64"))

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if self.direct and words[0].isascii() and words[0].isalpha():
            tokenize = self.tokenizer.model.tokenize
            ids = [[t.id for t in tokenize(w.lower() if self.folds_case else w)] for w in words]
        else:
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.known.update(zip(keys.tolist(), range(len(self.known), len(self.known) + len(words))))
        sizes = np.fromiter(map(len, ids), "int64", len(ids))
        self.ends.extend(self.ids.size + np.cumsum(sizes))
        self.ids.extend(np.fromiter(chain.from_iterable(ids), "uint32", sizes.sum()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text begins, with the end of the last."""
        data, at = text_buffer(texts)
        if not len(data):
            return np.empty(0, "uint32"), np.zeros(len(at), "int64")
        word = ~self.space[data]
        first, last = word.copy(), word.copy()
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = self.letter[data[:-1]] & self.mark[data[1:]]
        cut[at] = True
        first[1:] &= ~word[:-1] | cut[1:-1]
        last[:-1] &= ~word[1:] | cut[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        keys, first, number = distinct_spans(data, starts, ends)
        fresh = np.flatnonzero(np.fromiter(map(self.known.__contains__, keys.tolist()), bool, len(keys)) == 0)
        new = span_texts(data, starts[first[fresh]], ends[first[fresh]])
        plain = np.fromiter((w.isascii() and w.isalpha() for w in new), bool, len(new))
        for group in (plain, ~plain):
            if group.any():
                self._learn(keys[fresh[group]], list(compress(new, group)))
        entry = np.fromiter(map(self.known.__getitem__, keys.tolist()), "int64", len(keys))[number]
        begin = self.ends.room[entry]
        sizes = self.ends.room[entry + 1] - begin
        out = np.append(0, np.cumsum(sizes))
        ids = self.ids.room[np.arange(out[-1]) + np.repeat(begin - out[:-1], sizes)]
        if len(self.known) > CACHED_WORDS:
            self.reset()
        return ids, out[np.searchsorted(starts, at)]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1,
                      file_tokens: int = 1 << 24) -> DataFrame:
    """Writes the token ids of every row's ``text``, each followed by ``end_id``, to ``folder``.

    Documents are written in ascending order of ``doc_id`` (an integer; null ids come first, and
    rows that repeat an id stand side by side, ordered by text). A null text is empty and holds
    only ``end_id``. Other columns are ignored. A file ends after the document that brings it to
    ``file_tokens``. ``folder`` must be one that every executor can write, by a path or URI that
    pyarrow opens. Returns the manifest, one row per file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(tokenizer_path), TaskContext.get().partitionId()
        files, root = _open(folder)
        width = 2 if max(tokenizer.size, end_id + 1) <= 1 << 16 else 4
        doc_ids, lengths, ids, held, number = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            data = TokenFile.build(doc_ids, np.concatenate(lengths), np.concatenate(ids), width)
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(data)
            row = {"part": part, "number": number, "name": name, "n_docs": len(doc_ids),
                   "n_tokens": held}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for piece in slices(batch):
                found, at = tokenizer.encode(piece.column(1))
                ends = at[1:] + np.arange(1, len(at))
                full = np.full(len(found) + len(ends), end_id, dtype=f"uint{8 * width}")
                keep = np.ones(len(full), dtype=bool)
                keep[ends - 1] = False
                full[keep] = found
                doc_ids += piece.column(0).to_pylist()
                lengths.append(np.diff(at) + 1)
                ids.append(full)
                held += len(full)
                if held >= file_tokens:
                    yield flush()
                    doc_ids, lengths, ids, held, number = [], [], [], 0, number + 1
        if doc_ids:
            yield flush()

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "part bigint, number bigint, name string, n_docs bigint, n_tokens bigint")
     .write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document in ``folder``: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens``, ``ids_crc32`` (of its ids as little-endian 32-bit integers) and, if asked
    for, the ``ids`` themselves. A folder without documents gives no rows."""
    columns = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    columns += ", ids array<int>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        for batch in batches:
            for name, before in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                with files.open_input_stream(f"{root}/{name}") as source:
                    held = TokenFile(source.read())
                at, wide = held.bounds(), held.all_ids()
                crc = [zlib.crc32(wide[a:b].astype("<u4").tobytes()) for a, b in zip(at, at[1:])]
                out = [pa.array(held.doc_ids(), "int64"), pa.array(at[:-1] + before),
                       pa.array(np.diff(at)), pa.array(crc, "int64")]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(at.astype("int32"), wide.astype("int32")))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    manifest = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("n_tokens").over(Window.orderBy("part", "number")
                                    .rowsBetween(Window.unboundedPreceding, -1))
    listed = manifest.select("name", F.coalesce(before, F.lit(0)).alias("before"))
    return listed.repartition(max(1, manifest.count())).mapInArrow(read, columns)
