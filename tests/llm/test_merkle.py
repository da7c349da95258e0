"""The manifest against a tree built in memory, on made-up rows."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from budgetlens.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """The last node, and for each leaf the digests left and right of its ancestors."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, place):
            begin = at // fanout * fanout
            path.append(("".join(nodes[begin:at]), "".join(nodes[at + 1:begin + fanout])))
        place = [at // fanout for at in place]
        nodes = [digest("".join(nodes[k:k + fanout])) for k in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout,groups", [(8, 10), (2, 3), (3, 1)])
def test_equals_a_tree_in_memory(spark, fanout, groups):
    rows = [(k * 7 % 300, None if k % groups == 1 else f"é{k % groups}", f"text {k}") for k in range(300)]
    rows += [(None, "é0", "a"), (None, "é0", None), (5, "é0", "again"), (5, "é0", "again"), (5, "alone", "")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, total int")
    got = merkle.manifest(frame, "lang", "doc_id", merkle.row_digest("doc_id", "text"), fanout)

    held = collections.defaultdict(list)
    for i, lang, text in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
        held[lang].append((i is not None, i or 0, leaf))
    trees = {lang: tree([leaf for *_, leaf in sorted(leaves)], fanout) for lang, leaves in held.items()}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, tops = tree([trees[lang][0] for lang in order], fanout)
    want = [(lang or "", leaf, path + top, trees[lang][0], root) for lang, top in zip(order, tops)
            for (*_, leaf), path in zip(sorted(held[lang]), trees[lang][1])]
    have = [(r.row.lang or "", r.digest, [tuple(s) for s in r.path], r.subroot, r.root) for r in got.collect()]
    assert sorted(have) == sorted(want)

    checked = got.select((merkle.folded(F.col("digest"), "path") == F.col("root")).alias("same"),
                         (merkle.folded(merkle.row_digest("row.doc_id", F.lit("forged")), "path") == F.col("root")).alias("forged"))
    assert {tuple(r) for r in checked.collect()} == {(True, False)}


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string")
    assert merkle.manifest(rows, "lang", "doc_id", merkle.row_digest("doc_id")).count() == 0
