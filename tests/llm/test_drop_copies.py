"""Dropping copies where ids are null or repeat."""

from __future__ import annotations

from gridstrip.llm import exact_dedup


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    # Made-up rows.
    rows = [(1, "a"), (None, "a"), (None, "b"), (None, "c"), (None, "c"), (2, "d"), (2, "a"), (3, "e"), (3, "e"), (4, "d")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("a", 1), ("b", None), ("c", None), ("d", 2), ("e", 3)]
