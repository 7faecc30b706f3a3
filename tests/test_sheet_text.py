"""Whole numbers as sheets write them, and CSV files that order their columns differently."""

from __future__ import annotations

import os

import pytest

from cytocohort.functions.text import is_whole, whole_value
from cytocohort.schema import SHEET_STUDY_COLUMNS
from cytocohort.sources.sheets import read_wide_csv


def test_line_break_ends_no_whole_number(spark):
    df = spark.createDataFrame([("57",), ("57.0",), ("57\n",), ("57.\n",)], "cell string")
    assert [tuple(r) for r in df.select(is_whole("cell"), whole_value("cell")).collect()] == [(True, 57), (True, 57), (False, None), (False, None)]


def test_files_with_other_column_order_are_refused(spark, scratch):
    for name, columns in (("a", SHEET_STUDY_COLUMNS), ("b", SHEET_STUDY_COLUMNS[::-1])):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as out:
            out.write(",".join(columns) + "\n" + ",".join(f"{c} cell" for c in columns) + "\n")
    with pytest.raises(Exception):
        read_wide_csv(spark, [os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv")]).collect()
    one = read_wide_csv(spark, [os.path.join(scratch, "b.csv")]).first()
    assert one["project"] == "project cell" and one["line_no"] == 1
