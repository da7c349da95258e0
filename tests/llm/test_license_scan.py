"""The license scan against a count over every block; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from budgetlens.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def brute_force(text, phrases, notices, pct):
    have, out = words(text), []
    for phrase, label in phrases.items():
        want = words(phrase)
        out += [(label, True, k, k + len(want) - 1, 1.0) for k in range(len(have)) if want and have[k:k + len(want)] == want]
    for notice, label in notices.items():
        want = words(notice)
        last = None
        for k in range(max(1, len(have) - len(want) + 1)) if want and have else ():
            n = len(set(have[k:k + len(want)]) & set(want))
            if 100 * n >= pct * len(set(want)):
                end, share = min(k + len(want), len(have)) - 1, n / len(set(want))
                if last and k <= last[3]:
                    last[3], last[4] = end, max(last[4], share)
                else:
                    last = [label, False, k, end, share]
                    out.append(last)
    return sorted(map(tuple, out))


def test_equals_a_count_over_every_block(spark):
    pick = random.Random(1)
    phrases = {"b a": "p1", "c, c D": "p2", "--": "none"}
    notices = {"a b c d e f a": "n1", "g h é a": "n2", "": "none", "k l m n o p q r s t": "n3"}
    rows = [(1, None), (2, ""), (3, "-- .."), (4, "G h"), (4, "G h"), (None, "b A"), (5, "h é g"), (6, "a " * 5000 + "b a")]
    rows += [(k, " ".join(pick.choice("abcdefghklmnopqrstAéx") for _ in range(pick.randint(1, 60)))) for k in range(10, 600)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, matches string")
    for pct in (60, 80, 100):
        got = license_scan.find_licenses(docs, phrases, notices, pct).collect()
        have = sorted((str(r.doc_id), r.n_words, sorted(map(tuple, r.matches))) for r in got)
        assert have == sorted((str(i), len(words(t)), brute_force(t, phrases, notices, pct)) for i, t in rows)


def test_known_notices(spark):
    texts = ["Released under the MIT License.", "Code licensed under the Apache Licence, version 2.0 (see below)",
             "permission to cook is granted to any person"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [m.label for m in r.matches] for r in license_scan.find_licenses(docs).collect()}
    assert got == {0: ["mit"], 1: ["apache-2.0"], 2: []}
    assert license_scan.find_licenses(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        license_scan.find_licenses(docs, {"a " * (license_scan.MOST_WORDS + 1): "long"})
