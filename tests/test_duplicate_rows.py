"""Copies of a row: every column counts, null equals null only, and little but the key is shuffled."""

import re

from rakecast.operators.quality import duplicate_rows


def test_rows_are_copies_only_if_every_column_is_equal(spark):
    rows = [("a", "1", "x", "y")] * 3 + [("a", "1", "x", "z")] * 2  # the most copied row counts
    rows += [("b", "1", None, "x"), ("b", "1", "x", None), ("b", "1", "", "x"), ("b", "1", "x", "")]
    rows += [("c", "1", "x y", "z"), ("c", "1", "x", "y z"), ("d", "1", "X", "y"), ("d", "1", "x", "y"), ("d", "1", "x ", "y")]
    rows += [("e", None, None, None)] * 2 + [(None, None, "é", "")] * 2 + [("f", "1", "x", "y"), ("f", "2", "x", "y")]
    found = duplicate_rows(spark.createDataFrame(rows, "id string, leg string, p string, q string").repartition(5), ["id", "leg"])
    assert {tuple(r) for r in found.collect()} == {("a", "1", 3), ("e", None, 2), (None, None, 2)}
    assert found.count() == 3


def test_only_the_key_is_shuffled_as_text(spark):
    plan = duplicate_rows(spark.createDataFrame([("a", "x", "y")], "id string, p string, q string"), ["id"])._jdf.queryExecution().executedPlan()
    shuffled = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan.toString())
    assert len(shuffled) == 2 and not any(re.search(r"\b[pq]#", columns) for columns in shuffled)
