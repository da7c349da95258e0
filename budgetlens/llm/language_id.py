"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows, each filter keeps its
largest response in a window (max pooling), and a softmax layer turns these into languages. The
network is trained with numpy on labelled text. A document's score is the mean over all its windows.

A filter's response is a sum of one learned value per byte and place, so for prediction two
neighbouring places are merged into a table over byte pairs, and a window costs a few look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.textbytes import slices, text_buffer

WINDOW, WIDTHS, FILTERS = 256, (2, 4), 16
UNKNOWN = "und"
_BYTES, _SPACE = 256, 32
#: Bytes of letters: those of ASCII, and all of longer characters.
_LETTERS = np.array([bytes([b]).isalpha() or b > 127 for b in range(_BYTES)])


class Network(NamedTuple):
    """Filters as arrays of place, byte and filter; weights and biases of the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width, the responses of two neighbouring places to every pair of bytes."""
        return [[(f[j][:, None] + f[j + 1][None]).reshape(-1, FILTERS).astype("float32")
                 for j in range(0, len(f), 2)] for f in self.filters]


def _windows(text: str) -> np.ndarray:
    """Windows of ``WINDOW`` bytes that cover a text; the last is filled up with spaces."""
    data = text.encode()
    rows = -(-len(data) // WINDOW)
    return np.frombuffer(data.ljust(rows * WINDOW), "uint8").reshape(rows, WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 8, rate: float = 0.01, seed: int = 0
          ) -> Network:
    """Trains a network with Adam on the windows of ``texts``."""
    names, parts = sorted(set(languages)), list(map(_windows, texts))
    x = np.concatenate(parts)
    y = np.repeat([names.index(n) for n in languages], list(map(len, parts)))
    random = np.random.default_rng(seed)
    # A byte that no text holds says nothing.
    known = np.isin(np.arange(_BYTES), x)[:, None]
    values = [random.normal(0, 0.3, (w, _BYTES, FILTERS)) * known for w in WIDTHS]
    values += [random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))), np.zeros(len(names))]
    mean, square, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    share = np.bincount(y, minlength=len(names))
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 64)):
            batch, best, pooled = x[rows], [], []
            for kernel in values[:len(WIDTHS)]:
                size = WINDOW - len(kernel) + 1
                response = sum(k[batch[:, j:j + size]] for j, k in enumerate(kernel))
                best.append(response.argmax(axis=1))
                pooled.append(response.max(axis=1))
            hidden = np.concatenate(pooled, axis=1)
            error = _softmax(hidden @ values[-2] + values[-1])
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= (len(y) / len(names) / share[y[rows]] / len(rows))[:, None]
            back = error @ values[-2].T
            slopes = []
            for i, kernel in enumerate(values[:len(WIDTHS)]):
                slope, part = np.zeros_like(kernel), back[:, i * FILTERS:(i + 1) * FILTERS]
                for j in range(len(kernel)):
                    seen = np.take_along_axis(batch, best[i] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None]), part)
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for v, g, m, s in zip(values, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return Network(names, values[:len(WIDTHS)], values[-2], values[-1])


def labelled_sample(docs: DataFrame, label: str, rows_per_language: int, text_chars: int, seed: int = 0
                    ) -> tuple[list[str], list[str]]:
    """Texts and labels to learn from: about ``rows_per_language`` different texts of each language,
    drawn by a hash of the text, and of each a stretch of ``text_chars`` characters from a place drawn alike."""
    known = docs.filter(F.col(label).isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = known.select(label, F.xxhash64("text").alias("digest")).distinct().groupBy(label).count().collect()
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for row in counts for x in (row[0], min(1.0, rows_per_language / row[1]))])
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - text_chars, F.lit(1))) + 1
    rows = (known.filter(drawn < share[F.col(label)])
            .select(F.substring("text", begin.cast("int"), F.lit(text_chars)).alias("text"), label,
                    F.xxhash64("text").alias("digest")).distinct()
            .orderBy(label, "text").collect())
    return [r[0] for r in rows], [r[1] for r in rows]


def _predict(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        tables = network.pair_tables()
        weights, bias = network.weights.astype("float32"), network.bias.astype("float32")
        for batch in batches:
            for part in slices(batch, most=1 << 18):
                data, at = text_buffer(part.column("text"))
                rows = -(-np.diff(at) // WINDOW)
                first = np.append(0, np.cumsum(rows))
                x = np.full(first[-1] * WINDOW, _SPACE, dtype="uint16")
                x[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - at[:-1], np.diff(at))] = data
                x = x.reshape(-1, WINDOW)
                pairs = x[:, :-1] * np.uint16(_BYTES) + x[:, 1:]
                pooled = []
                for table in tables:
                    size = WINDOW - 2 * len(table) + 1
                    response = table[0][pairs[:, :size]]
                    for j, more in enumerate(table[1:], 1):
                        response += more[pairs[:, 2 * j:2 * j + size]]
                    pooled.append(response.max(axis=1))
                chance = _softmax(np.concatenate(pooled, axis=1) @ weights + bias)
                letters = (_LETTERS[x].sum(axis=1) + 1e-6).astype("float64")[:, None]
                sums = np.concatenate([np.zeros((1, chance.shape[1] + 1)),
                                       np.cumsum(np.hstack([chance * letters, letters]), axis=0)])
                sums = sums[first[1:]] - sums[first[:-1]]
                score = sums[:, :-1] / np.maximum(sums[:, -1:], 1e-9)
                best = score.argmax(axis=1)
                known = part.column("text").is_valid()
                names = pa.array([network.languages[i] for i in best], "string")
                score = pa.array(score[np.arange(len(best)), best].clip(0, 1), "float64")
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pc.if_else(known, names, UNKNOWN), pc.if_else(known, score, 0.0)],
                    ["row", "lang_pred", "score"])
    return predict


def predict(docs: DataFrame, network: Network | None, keep: Column | None = None) -> DataFrame:
    """``row`` (the struct ``keep``, all columns if not given), ``lang_pred`` and ``score`` (0 to 1)
    for each row of ``docs``, from its whole ``text``. A text that is null or has no letter is
    ``und`` with score 0; so is every text if there is no network."""
    keep = F.struct("*") if keep is None else keep
    some = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(keep.alias("row"), F.when(some, F.col("text")).alias("text"))
    if network is None:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(network)), schema)


def fit(docs: DataFrame, label: str = "lang", rows_per_language: int = 500, text_chars: int = 1024
        ) -> Network | None:
    """Trains on a bounded sample of the labelled rows of ``docs``; None if there is none."""
    texts, languages = labelled_sample(docs, label, rows_per_language, text_chars)
    return train(texts, languages) if texts else None


def keep_identified(docs: DataFrame, network: Network | None, least_score: float = 0.3) -> DataFrame:
    """``docs`` without the rows of no recognised language: ``und``, or a score below ``least_score``."""
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)
    return predict(docs, network).filter(known).select("row.*")
