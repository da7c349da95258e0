"""Labels match a key whatever their case and outer white space."""

from __future__ import annotations

from budgetlens.functions.expressions import has_key


def test_only_whole_labels_match(spark):
    labels = ["F2", "\tf2 ", " F18 ", "F20", "AF2", "F 2", "", None]
    rows = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r[0] for r in rows.select(has_key("label", ["F18", "F2"])).collect()]
    assert got == [True, True, True, False, False, False, False, False]
    assert not any(r[0] for r in rows.select(has_key("label", [])).collect())
