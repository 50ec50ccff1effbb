"""Gzipped, pipe-delimited files loaded into typed, conformed warehouse tables."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from boxoffice.config import fresh_location
from boxoffice.plans import files
from boxoffice.schema import SPECS
from boxoffice.sources.delimited import delimited_load, write_delimited
from tests.oracle import assert_same_bag


def _write_gz(lines) -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    with gzip.open(os.path.join(folder, "part.txt.gz"), "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_lines_are_split_once_however_many_rules_a_filter_checks(spark, capsys):
    # a made-up line with too few fields
    for rows in delimited_load(spark, _write_gz(["1|2"]), SPECS["ticket_sales"], mode="quarantine"):
        rows.explain()
        assert capsys.readouterr().out.count("split(") == 1


def test_warehouse_from_files_matches_reference_sql(spark, sf001):
    assert_same_bag(files.warehouse_load_from_files(spark, sf001), sf001, files.WAREHOUSE_LOAD_FROM_FILES_SQL)


def test_texts_that_lines_cannot_hold_are_set_aside(spark):
    rows = [(1, "a|b", "x"), (2, "a\nb", "x"), (3, " a ", None), (4, "", "\t"), (4, "", "\t"), (5, None, "x\r")]
    path = fresh_location(spark, "lines")
    aside = write_delimited(spark.createDataFrame(rows, "id int, a string, b string"), path)
    assert sorted(r["id"] for r in aside.collect()) == [1, 2, 5]
    assert sorted(r["value"] for r in spark.read.text(path).collect()) == ["3| a |", "4||\t", "4||\t"]
    empty = files.profile(aside.where("false"))
    assert sorted(map(tuple, empty.collect())) == [("a", 0, 0, 0), ("b", 0, 0, 0), ("id", 0, 0, 0)]


def test_bad_booleans_are_rejected_and_blanks_kept(spark):
    flags = "|".join(["Yes", "f"] * 5)
    # made-up members; the second has a word that is no truth value
    path = _write_gz([f"1|ann| Ann |B|C|NY|a@b.c|1|{flags}", f"2|bob|Bob|B|C|NY|a@b.c|1|{flags[:-1]}maybe"])
    good, rejected = delimited_load(spark, path, SPECS["members"], mode="quarantine")
    row = good.collect()
    assert [(r.userid, r.firstname, r.likesports, r.liketheatre) for r in row] == [(1, " Ann ", True, False)]
    assert [r.reason for r in rejected.collect()] == ["likemusicals"]
