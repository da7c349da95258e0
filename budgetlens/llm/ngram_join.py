"""Near duplicates: an exact Jaccard join of documents on their word n-grams.

Documents are joined on their rarest n-grams, and the overlap of each pair found is counted on
their full sets. Pairs whose sizes rule out the similarity are dropped before. With a required
similarity ``t``, a set of ``n`` n-grams has at most ``m = n - ceil(t n)`` that a similar set lacks.
Five steps keep the join small, and none of them loses a link:

1. Equal sets are one row of the matrix.
2. In the order of the n-gram hashes, two similar sets share at least ``k`` of their first
   ``m + k`` n-grams, ``k`` being that of the smaller set. Sets that share fewer with all others
   together leave; most documents do.
3. Of those left, only each set's ``m + 1`` rarest n-grams are joined: similar sets share one.
4. Near copies are not paired with one another. Every set is first compared with one central set
   that it shares most of those n-grams with. Afterwards only pairs from different groups are
   counted, which finds every link that still joins groups.
5. Such a pair is dropped inside the join if the parities of its sets (how many n-grams fall on
   each of 512 bits, odd or even) differ in more bits than similar sets of their sizes differ in
   n-grams. Each n-gram that only one of them has changes one bit, so no similar pair is dropped.

Overlaps are counted on the full sets before they link. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.components import components
from budgetlens.llm.storage import stored
from budgetlens.llm.textbytes import mixed, slices, span_hashes, window_starts, word_sums, words_of
from budgetlens.operators.prepare import sized_broadcast


PARITY_WORDS = 8


def _sets(part: pa.RecordBatch, length: int) -> list[np.ndarray]:
    """The sorted n-gram hashes of each text; a text of fewer words has one n-gram."""
    words = words_of(part.column("text"), fold_case=True)
    sums, first = word_sums(words), words.offsets
    at = window_starts(first, length)
    grams, cuts = span_hashes(sums, at, at + length).view("int64"), np.searchsorted(at, first)
    out = [np.unique(grams[a:b]) for a, b in zip(cuts, cuts[1:])]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < length))
    for i, gram in zip(short, span_hashes(sums, first[short], first[short + 1]).view("int64")):
        out[i] = np.array([gram])
    return out


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set; equal sets have equal ones."""
    sums = [mixed(s.view("uint64")).sum(dtype="uint64") for s in sets]
    return mixed(np.array(sums, dtype="uint64")).view("int64")


def _sizes(length: int):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _sets(part, length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(_set_ids(sets)),
                     pa.array(list(map(len, sets)), "int64")], ["doc_id", "set_id", "n"])
    return sizes


def _shared(n, pct: int):
    """The ``k`` of step 2 for a set of ``n`` n-grams."""
    return 1 + n * (100 - pct) // 150


def _first_grams(length: int, pct: int):
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _sets(part, length)
                n = np.array(list(map(len, sets)), dtype="int64")
                take = np.minimum(n, n - -(-n * pct // 100) + _shared(n, pct))
                grams = np.concatenate([np.empty(0, "int64"), *(s[:t] for s, t in zip(sets, take))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams), pa.array(np.repeat(_set_ids(sets), take))], ["gram", "set_id"])
    return first


def _parities(sets: list[np.ndarray]) -> pa.Array:
    """Of each set, whether an odd number of its n-grams falls on each of the parity bits."""
    bits = 64 * PARITY_WORDS
    odd = [np.bincount(mixed(s.view("uint64")) % np.uint64(bits), minlength=bits) & 1 for s in sets]
    words = np.packbits(np.array(odd, dtype="uint8").reshape(-1, bits), axis=1).view("int64")
    return pa.FixedSizeListArray.from_arrays(pa.array(words.ravel()), PARITY_WORDS).cast(pa.list_(pa.int64()))


def _full_sets(length: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _sets(part, length)
                ends = np.cumsum([0, *map(len, sets)]).astype("int32")
                grams = pa.array(np.concatenate([np.empty(0, "int64"), *sets]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), pa.array(np.diff(ends).astype("int32")), _parities(sets),
                     pa.ListArray.from_arrays(pa.array(ends), grams)], ["set_id", "n", "parity", "grams"]
                ).filter(pc.equal(part.column("set_id"), pa.array(_set_ids(sets))))
    return full


def _linked(pairs: DataFrame, sets: DataFrame, pct: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose full sets are similar."""
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * both >= pct * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _close(pct: int):
    """Whether the sizes of two sets allow them to be similar."""
    return 100 * F.least("n_a", "n_b") >= pct * F.greatest("n_a", "n_b")


def _alike(pct: int):
    """Whether the parities of two sets allow them to be similar: they then differ in at most
    ``(1 - t) / (1 + t)`` of the sum of their sizes."""
    differ = reduce(add, [F.bit_count(F.get("parity_a", F.lit(k)).bitwiseXOR(F.get("parity_b", F.lit(k))))
                          for k in range(PARITY_WORDS)])
    return differ * (100 + pct) <= (F.col("n_a") + F.col("n_b")) * (100 - pct)


def in_several_sets(grams: DataFrame) -> DataFrame:
    """The rows ``gram``, ``set_id`` whose n-gram another set has too, with the number of its rows as ``held``.

    The rows are shuffled once. Counting and joining both read that shuffle, as they need the same columns of it.
    """
    dealt = grams.select("gram", "set_id").filter("gram is not null and set_id is not null").repartition("gram")
    held = (dealt.groupBy("gram").agg(F.count("*").alias("held"), F.min("set_id").alias("x"), F.max("set_id").alias("y"))
            .filter("x < y").select("gram", "held"))
    return dealt.join(held, "gram")


def set_links(docs: DataFrame, sizes: DataFrame, length: int, pct: int,
              broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Links ``a``, ``b`` between different sets, enough to reach all that similar sets reach."""
    first = docs.mapInArrow(_first_grams(length, pct), "gram bigint, set_id bigint")
    shared = in_several_sets(first).select("gram", "set_id").distinct().groupBy("set_id").count()
    least = F.ceil(F.col("n") * pct / 100)
    left = sizes.join(shared, "set_id").filter(F.col("count") >= 1 + F.floor(least * (100 - pct) / 150))
    # Once written, this table is cheap to count, and the texts are spared a shuffle if it is small.
    chosen = stored(left.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "candidates")
    texts = docs.join(sized_broadcast(chosen, broadcast_max_rows), "doc_id").select("set_id", "text")
    sets = texts.mapInArrow(_full_sets(length), "set_id bigint, n int, parity array<bigint>, grams array<bigint>")
    sets = stored(sets.dropDuplicates(["set_id"]), "gram-sets")

    # A set's n-grams that no other set has are its rarest. They take the first places without being sorted.
    grams = in_several_sets(sets.select("set_id", F.explode("grams").alias("gram"))).join(sets.select("set_id", "n"), "set_id")
    own = F.col("n") - F.count("*").over(Window.partitionBy("set_id"))
    place = own + F.row_number().over(Window.partitionBy("set_id").orderBy("held", "gram"))
    missing = F.col("n") - F.ceil(F.col("n") * pct / 100)
    rare = stored(grams.withColumn("place", place).filter(F.col("place") <= missing + 1)
                  .select("gram", "set_id", "n", "held"), "rare-grams")

    weight = rare.groupBy("set_id").agg(F.sum(F.log("held")).alias("weight"))
    centre = (rare.join(weight, "set_id").groupBy("gram")
              .agg(F.max_by(F.struct("set_id", "n"), F.struct("weight", "set_id")).alias("centre"))
              .select("gram", F.col("centre.set_id").alias("b"), F.col("centre.n").alias("n_b")))
    near = (rare.select("gram", F.col("set_id").alias("a"), F.col("n").alias("n_a")).join(centre, "gram")
            .filter((F.col("a") != F.col("b")) & _close(pct)).groupBy("a", "b").count()
            .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
    # Every link leads to a heavier set, so the links are trees; following them leads to their roots.
    group = stored(_linked(near, sets, pct), "central-links")
    for _ in range(3):
        ahead = group.select(F.col("a").alias("b"), F.col("b").alias("further"))
        group = stored(group.join(ahead, "b", "left").select("a", F.coalesce("further", "b").alias("b")), "groups")
    group = group.select(F.col("a").alias("set_id"), F.col("b").alias("root"))

    rows = stored(rare.join(group, "set_id", "left").select(
        "gram", "set_id", "n", F.coalesce("root", "set_id").alias("group")), "grouped-grams")
    main = (rows.groupBy("gram", "group").count().groupBy("gram")
            .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
            .filter("groups > 1").select("gram", "main"))
    rows = rows.join(main, "gram").join(sets.select("set_id", "parity"), "set_id")
    other = rows.filter("group != main").select("gram", F.col("set_id").alias("a"), F.col("n").alias("n_a"),
                                                F.col("group").alias("group_a"), F.col("parity").alias("parity_a"))
    every = rows.select("gram", F.col("set_id").alias("b"), F.col("n").alias("n_b"), "group", "main",
                        F.col("parity").alias("parity_b"))
    across = (other.join(every, "gram").filter(_close(pct) & _alike(pct)).filter("group != group_a and (group = main or a < b)")
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = stored(_linked(across, sets, pct), "links-across-groups")
    return group.select(F.col("set_id").alias("a"), F.col("root").alias("b")).unionAll(links)


def near_duplicates(docs: DataFrame, length: int = 5, similarity_pct: int = 80) -> DataFrame:
    """Groups documents whose sets of ``length``-word n-grams have a Jaccard similarity of at least
    ``similarity_pct`` percent, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest doc_id of its group. Words are runs of characters other than
    ASCII white space, with A-Z in lower case. A text of fewer words has one n-gram, all its words;
    a text without words (or null) has none and is alone. Rows that repeat a doc_id are judged by
    their own texts. A row without an id is alone and links nothing. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    sizes = stored(docs.mapInArrow(_sizes(length), f"doc_id {kind}, set_id bigint, n bigint"), "set-sizes")
    known = sizes.filter("doc_id is not null and n > 0")
    links = set_links(docs.filter("doc_id is not null"), known, length, similarity_pct)
    group = components(links)
    least = known.groupBy("set_id").agg(F.min("doc_id").alias("least"))
    named = (least.join(group.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    return (sizes.join(named, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNull() | (F.col("n") == 0), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, length: int = 5, similarity_pct: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest doc_id.

    Rows that repeat a doc_id with another text are documents of their own; rows without an id all
    stay.
    """
    known = docs.filter("doc_id is not null").select(
        F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc_id"), "text", F.struct("*").alias("row"))
    groups = near_duplicates(known, length, similarity_pct)
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return (known.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")
            .unionByName(docs.filter("doc_id is null")))
