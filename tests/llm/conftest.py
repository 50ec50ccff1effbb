"""Small hand-made tables with the rows that break careless code."""

from __future__ import annotations

import pytest

PROSE = "The harbour was quiet and the boats lay still under a grey morning sky while gulls argued over scraps. "


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeats, and columns named like the operators' own."""
    rows = [
        (1, PROSE * 3, "en", "a"), (1, PROSE * 3, "en", "a"), (2, None, "en", "a"), (3, "", None, None),
        (4, " \n\t ", "de", "b"), (5, PROSE * 4000, "en", "a"), (None, "Zwölf Boxkämpfer jagen Viktor", "de", None),
        (None, None, None, None), (6, "12345 67 !!", "en", "b"), (7, "x" * 300_000, "en", "b"), (1, "Another text", "en", "b"),
    ]
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    extra = "length(text) as n_chars", "1 as id", "2L as size", "'c' as label", "0 as row", "'k' as kept", "5 as fingerprint"
    return plain.selectExpr("*", *extra)


@pytest.fixture(scope="session")
def odd_labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, 0, None), (3, None, None), (None, 1, 0)],
                                 "doc_id long, quality int, toxic int")
