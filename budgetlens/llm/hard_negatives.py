"""Hard negatives: rows of other labels that score just below an anchor's best rows of its own.

Vectors are scaled and rounded to integers, and a score is the inner product of two. Every row
stores its angles to a few reference directions. By the triangle inequality, the angle between two
vectors lies between the difference and the sum of their angles to the same direction; times both
lengths this bounds the score. Rows are compared in small blocks of neighbours, and a block whose
bounds miss what an anchor looks for is skipped. All other scores are exact integers.

Anchors meet the other rows in cells of a grid, each a part of the rows and a group of anchors, so
no task holds more than one of both, whatever the labels are. How much the bounds save depends on
the vectors: much if they gather around some directions, little if they point everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored

PART_ROWS, GROUP_ANCHORS, BLOCK_ROWS = 32_768, 8_192, 128
_DIRECTIONS = 16
_LONGEST = 2.0 ** 28
_SLACK = 1e-5
_EVERY = (-(1 << 62), 1 << 62)


def _matrix(lists: pa.ListArray, width: int, kind: str) -> np.ndarray:
    """The lists as rows of a matrix, filled up with zeros; a null entry is NaN."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), dtype=kind)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _joined(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _lists(matrix: np.ndarray, kind: str) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, "int32"), pa.array(matrix.ravel(), kind))


def _width(lists: pa.ListArray) -> int:
    return int(np.max(lists.value_lengths().to_numpy(zero_copy_only=False), initial=0))


def _measure(directions: list[list[float]], scale: int):
    """Rounds the vectors and measures their lengths and angles; drops those without a finite one."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            width = max(_width(lists), *map(len, directions), 0)
            x = np.floor(_matrix(lists, width, "float64") * scale)
            length = np.sqrt((x * x).sum(axis=1))
            keep = np.isfinite(x).all(axis=1) & (length < _LONGEST)
            x, length = x[keep], length[keep]
            angles = np.zeros((len(x), len(directions)))
            for k, direction in enumerate(directions):
                along = x[:, :len(direction)] @ np.array(direction)
                angles[:, k] = np.arccos(np.clip(along / np.maximum(length, 1e-9), -1, 1))
            rest = batch.filter(pa.array(keep)).drop_columns(["embedding"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, _lists(x, "int32"), pa.array(length), _lists(angles, "float32")],
                [*rest.schema.names, "vector", "length", "angles"])
    return measure


def _directions(rows: DataFrame, scale: int) -> list[list[float]]:
    """At most ``_DIRECTIONS`` vectors of length 1: those of the rows drawn by a hash of their ids."""
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_DIRECTIONS).select("embedding").collect()
    out = []
    for row in drawn:
        x = np.floor(np.array(row[0], dtype="float64") * scale)
        length = np.sqrt((x * x).sum())
        if np.isfinite(length) and length > 0:
            out.append((x / length).tolist())
    return out


def measured(vectors: DataFrame, anchor: Column, scale: int) -> DataFrame:
    """The rows that take part, written once: ``place`` (a number of the row), ``vec_id``, ``label``,
    ``anchor``, and the rounded ``vector`` with its ``length`` and ``angles``."""
    rows = vectors.filter("vec_id is not null and label is not null and embedding is not null").select(
        F.monotonically_increasing_id().alias("place"), "vec_id", "label",
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>").alias("embedding"))
    label = rows.schema["label"].dataType.simpleString()
    schema = (f"place bigint, vec_id bigint, label {label}, anchor boolean, vector array<int>, length double, "
              "angles array<float>")
    return stored(rows.withColumn("vec_id", F.col("vec_id").cast("bigint"))
                  .mapInArrow(_measure(_directions(rows, scale), scale), schema), "measured-vectors")


def score_bounds(angles: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray,
                 shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each vector can have with those of a block.

    ``low`` and ``high`` bound the block's angles to each direction, ``shortest`` and ``longest`` its
    lengths. Both results are widened beyond what rounding can change.
    """
    near = np.maximum(low - angles, angles - high).max(axis=1, initial=0)
    far = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1, initial=np.pi)
    best, worst = np.cos(np.maximum(near - _SLACK, 0)), np.cos(np.minimum(far + _SLACK, np.pi))
    top = lengths * np.where(best > 0, best * longest, best * shortest)
    bottom = lengths * np.where(worst > 0, worst * shortest, worst * longest)
    return np.floor(bottom * (1 - 1e-12 * np.sign(bottom))) - 1, np.ceil(top * (1 + 1e-12 * np.sign(top))) + 1


class _Best:
    """The best ``count`` rows found so far for each slot: highest score, then smallest id."""

    def __init__(self, low: np.ndarray, count: int):
        self.count, self.needed = count, low.copy()
        self.rows = [np.zeros((3, 0), dtype="int64")]
        self.held = self.kept = 0

    def add(self, slot: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        self.rows.append(np.array([slot, score, row_id]))
        self.held += len(slot)
        if self.held > 2 * self.kept + 1024:
            self.table()

    def table(self) -> np.ndarray:
        """Slot, score and id of the rows kept; raises the score that further rows need."""
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.flatnonzero(np.diff(rows[0], prepend=-1))
        rank = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.append(first, rows.shape[1])))
        last = rows[:, rank == self.count - 1]
        self.needed[last[0]] = np.maximum(self.needed[last[0]], last[1])
        self.rows = [rows[:, rank < self.count]]
        self.held = self.kept = self.rows[0].shape[1]
        return self.rows[0]


def _search(same_label: bool, count: int):
    """For one cell of the grid: the best ``count`` rows of each anchor's windows of scores."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        lists = [_joined(t["vector"]) for t in (rows, anchors)]
        width = max(map(_width, lists))
        length, reach = rows["length"].to_numpy(), anchors["length"].to_numpy()
        # Below 2**53 every sum is exact in floating point, which numpy multiplies far faster.
        exact = np.max(length, initial=0) * np.max(reach, initial=0) < 2.0 ** 53
        x, y = (_matrix(v, width, "float64" if exact else "int64") for v in lists)
        angles, seen = (_matrix(a, _width(a), "float64") for a in (_joined(t["angles"]) for t in (rows, anchors)))
        _, label = np.unique(np.concatenate([t["label"].to_numpy() for t in (rows, anchors)]), return_inverse=True)
        label, wanted = label[:len(x)], label[len(x):]
        ids, place, own_place = rows["vec_id"].to_numpy(), rows["place"].to_numpy(), anchors["place"].to_numpy()

        low, high = (_joined(anchors[c]) for c in ("low", "high"))
        sizes = low.value_lengths().to_numpy()
        low, high = low.flatten().to_numpy(), high.flatten().to_numpy()
        owner = np.repeat(np.arange(len(y)), sizes)
        best = _Best(low, count)
        near = angles.argmin(axis=1) if angles.shape[1] else np.zeros(len(x), "int64")
        order = np.lexsort((angles.min(axis=1, initial=np.pi), near))
        for begin in range(0, len(order), BLOCK_ROWS):
            at = order[begin:begin + BLOCK_ROWS]
            bottom, top = score_bounds(seen, reach, angles[at].min(axis=0), angles[at].max(axis=0),
                                       length[at].min(), length[at].max())
            slots = np.flatnonzero((top[owner] >= best.needed) & (bottom[owner] <= high))
            used, number = np.unique(owner[slots], return_inverse=True)
            score = (y[used] @ x[at].T).astype("int64")
            fits = ((label[at] == wanted[used][:, None]) == same_label) & (place[at] != own_place[used][:, None])
            score = np.where(fits, score, _EVERY[0] - 1)[number]
            i, j = np.nonzero((score >= best.needed[slots][:, None]) & (score <= high[slots][:, None]))
            best.add(slots[i], score[i, j], ids[at[j]])
        slot, score, row_id = best.table()
        first = np.append(0, np.cumsum(sizes))[owner]
        return pa.table({"anchor": own_place[owner[slot]], "slot": (slot - first[slot]).astype("int32"),
                         "found_id": row_id, "score": score})
    return search


def _best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``anchor`` (its ``place``), ``slot`` (number of the window), ``rank`` from 1, ``found_id`` and
    ``score`` of the best ``count`` rows in each of the anchors' windows ``low`` to ``high``."""
    spark = rows.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, -(-rows.count() // PART_ROWS))
    groups = max(1, -(-anchors.count() // GROUP_ANCHORS))
    cell = ["part", "group"]
    left = rows.select(F.pmod(F.xxhash64("place"), F.lit(parts)).alias("part"),
                       F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "*")
    right = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")).alias("part"),
                           F.pmod(F.xxhash64("place"), F.lit(groups)).cast("int").alias("group"), "*")
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        _search(same_label, count), "anchor bigint, slot int, found_id bigint, score bigint")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   low_pct: int = 50, high_pct: int = 95, scale: int = 256) -> DataFrame:
    """For each row of ``vectors`` where ``anchor`` holds, and each of its ``positives`` best rows of
    the same label: the ``negatives`` best rows of other labels that score ``low_pct`` to
    ``high_pct`` percent of the positive.

    ``vectors`` has ``vec_id`` (an integer), ``label`` and ``embedding`` (numbers); other columns are
    ignored. Equal scores come in order of the id. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; where fewer rows fit, there
    are fewer. Rows with a null id, label, vector or component take no part, nor do vectors that are
    not finite or, after rounding, 2**28 long. A shorter vector counts as filled up with zeros. Rows
    that repeat an id are rows of their own.
    """
    rows = measured(vectors, anchor, scale)
    chosen = rows.filter("anchor")
    every = chosen.select("*", *[F.array(F.lit(v).cast("bigint")).alias(n) for n, v in zip(("low", "high"), _EVERY)])
    near = stored(_best_rows(rows, stored(every, "anchors"), True, positives), "positives")

    share = F.col("score").cast("decimal(20,0)") / 100
    window = F.struct("rank", F.ceil(share * low_pct).cast("bigint").alias("low"),
                      F.floor(share * high_pct).cast("bigint").alias("high"))
    windows = (near.groupBy("anchor").agg(F.sort_array(F.collect_list(window)).alias("near"))
               .select(F.col("anchor").alias("place"), "near.low", "near.high"))
    found = _best_rows(rows, stored(chosen.join(windows, "place"), "anchors"), False, negatives)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("found_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return (found.join(pairs, ["anchor", "slot"])
            .join(chosen.select(F.col("place").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
