"""The batch report: written outputs equal the individual queries."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import types as T

from cytocohort.plans import  report
from cytocohort.sources import fs
from cytocohort.sources.results import write_summary_json


def test_saved_results_view_of_absent_output_is_empty(spark, scratch):
    assert report.saved_results_view(spark, "unused", os.path.join(scratch, "none")).count() == 0


def test_summary_json_keeps_null_mean(spark, scratch):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("mean", T.DoubleType())])
    path = os.path.join(scratch, "summary")
    write_summary_json(spark.createDataFrame([("x", None)], schema), path)
    part = [p for p in os.listdir(path) if p.startswith("part-")][0]
    with open(os.path.join(path, part), encoding="utf-8") as fh:
        doc = json.loads(fh.read())
    assert doc == {"name": "x", "mean": None}
