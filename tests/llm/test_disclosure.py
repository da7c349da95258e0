"""Scores of revealing words against a direct computation. All names and addresses are made up for the test."""

from __future__ import annotations

import math
import random
import re
import time

from pyspark.sql import functions as F

from budgetlens.llm import disclosure


def entities(address):
    """The address, its name part, its domain, and its kind."""
    name, domain = address.split("@")
    return [address, name + "@", "@" + domain, "any"]


def words_of(text):
    return set(re.findall("[a-z]+", text.lower()))


def brute_force(docs, least_share, least_documents):
    """Disclosure of each word of each text, counted over all documents for every pair."""
    found = {t: set(re.findall(r"[a-z0-9]+@[a-z]+\.[a-z]+", t)) for t in docs}

    def holding(test):
        return [t for t in docs if test(t)]

    scores = {}
    for text in set(docs):
        for word in words_of(text):
            with_word = [t for t in docs if word in words_of(t)]
            for own in found[text]:
                n_own = len(holding(lambda t: own in found[t]))
                for entity in entities(own):
                    with_entity = holding(lambda t: any(entity in entities(a) for a in found[t]))
                    both = [t for t in with_entity if word in words_of(t)]
                    part = entity == own and word in words_of(own.split("@")[0])
                    if n_own == len(docs) or not (part or (len(both) >= least_documents and len(set(both)) > 1)):
                        continue
                    share = math.log(len(docs) * len(both) / (len(with_entity) * len(with_word))) / math.log(len(docs) / n_own)
                    if share >= least_share:
                        scores[text, word] = max(scores.get((text, word), 0.0), min(share, 1.0))
    return scores


def scored(spark, docs, least_share, least_documents):
    frame = spark.createDataFrame([(t,) for t in docs], "text string")
    texts = (frame.withColumn("digest", F.xxhash64("text")).withColumn("base", disclosure.identifiers(F.col("text")))
             .filter(F.size("base") > 0).groupBy("digest", "text", "base").agg(F.count("*").alias("copies")))
    words = (frame.select(F.explode(disclosure._words(F.lower("text"))).alias("word"))
             .groupBy("word").agg(F.count("*").alias("n_t")))
    found = disclosure.revealing_words(texts, words, len(docs), least_share, least_documents)
    return {(r.text, r.word): r.disclosure for r in found.join(texts, "digest").collect()}


def test_scores_equal_a_direct_count(spark):
    pick = random.Random(4)
    names, hosts = ["ann", "bob", "cy", "dee9"], ["red.org", "blue.net", "grey.com"]
    docs = []
    for _ in range(70):
        words = pick.choices("alpha beta gamma delta omega sigma ann bob cy".split(), k=pick.randint(1, 4))
        words += [f"{pick.choice(names)}@{pick.choice(hosts)}" for _ in range(pick.choice([0, 0, 0, 1, 2]))]
        docs += [" ".join(words)] * pick.choice([1, 1, 1, 3])
    for least_share, least_documents in [(0.3, 2), (0.6, 3)]:
        want = brute_force(docs, least_share, least_documents)
        got = scored(spark, docs, least_share, least_documents)
        assert len(want) > 10 and want.keys() == got.keys()
        assert all(math.isclose(want[k], got[k]) for k in want)


def test_long_lists_of_addresses(spark):
    listed = " ".join(f"user{k}x@host{k % 7}.org name{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)}" for k in range(10000))
    rows = [(1, listed), (2, listed + " end"), *[(k, "nothing to see") for k in range(3, 300)]]
    start = time.monotonic()
    out = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string"))
    sizes = {r.doc_id: r.n for r in out.select("doc_id", F.size("spans").alias("n")).collect()}
    assert sizes[1] >= 20000 and sizes[2] >= 20000 and sizes[3] == 0
    assert time.monotonic() - start < 120
