"""Loading sheets: the hand-sized study, rejected inputs, merge and resume."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cytocohort.cohort import Cohort
from cytocohort.plans import frequencies
from cytocohort.schema import MANIFEST_SCHEMA, SHEET_SCHEMA
from cytocohort.sources.store import read_store

HEADER = (
    "project,subject,condition,age,sex,treatment,response,sample,sample_type,"
    "time_from_treatment_start,b_cell,cd8_t_cell,cd4_t_cell,nk_cell,monocyte"
)
# A made-up study of eight samples used only by these tests.
STUDY = """
prj1,u1,melanoma,61,M,miraclib,yes,s01,PBMC,0,100,250,300,150,200
prj1,u1,melanoma,61,M,miraclib,yes,s02,PBMC,7,120,240,310,140,190
prj2,u1,melanoma,62,X,miraclib,no,s03,WB,0,10,20,30,15,25
prj1,u2,melanoma,55,F,miraclib,no,s04,PBMC,0,90,260,280,160,210
prj3,u3,melanoma,70,M,miraclib,no,s05,PBMC,0,80,270,290,180,180
prj3,u4,melanoma,48,F,miraclib,NA,s06,PBMC,0,1,127,0,0,0
prj3,u5,healthy,33,F,none,,s07,PBMC,0,0,0,0,0,0
prj3,u6,melanoma,66,M,miraclib,yes,s08,PBMC,0,305,490,605,220,380
"""

COHORT = Cohort(treatment="miraclib")
BASE = Cohort(treatment="miraclib", responses=None, time=0)


def _lines(text: str):
    cols = HEADER.split(",")
    out = []
    for i, line in enumerate(text.strip().splitlines(), start=1):
        cells = line.split(",")
        row = dict(zip(cols, cells))
        out.append(("sheet_001.csv", i, *[row[c] for c in cols], None))
    return out


def write_sheet(spark, folder: str, lines, drop: tuple[str, ...] = ()) -> str:
    df = spark.createDataFrame(lines, SHEET_SCHEMA)
    df.drop(*drop).write.parquet(os.path.join(folder, "count_sheet.parquet"))
    files = sorted({r[0] for r in lines})
    manifest = [(f, "site-001", None, None, None) for f in files]
    (
        spark.createDataFrame(manifest, MANIFEST_SCHEMA)
        .withColumn("exported_at", F.to_timestamp(F.lit("2024-01-01 00:00:00")))
        .withColumn("received_at", F.to_timestamp(F.lit("2024-01-01 01:00:00")))
        .write.parquet(os.path.join(folder, "sheet_files.parquet"))
    )
    return folder


def _changed(index: int, column: str, value: str) -> str:
    cols = HEADER.split(",")
    lines = STUDY.strip().splitlines()
    cells = lines[index].split(",")
    cells[cols.index(column)] = value
    lines[index] = ",".join(cells)
    return "\n".join(lines)


def test_absent_store_fails_clearly(spark, scratch):
    with pytest.raises(FileNotFoundError, match="load the study first"):
        frequencies.study_long_rows(spark, os.path.join(scratch, "nothing"))


def _changed_text(text: str, index: int, column: str, value: str) -> str:
    cols = HEADER.split(",")
    lines = text.strip().splitlines()
    cells = lines[index].split(",")
    cells[cols.index(column)] = value
    lines[index] = ",".join(cells)
    return "\n".join(lines)


def test_wide_csv_reads_by_header_and_numbers_lines(spark, scratch):
    from cytocohort.sources.sheets import first_existing, read_wide_csv

    cols = HEADER.split(",")
    reordered = list(reversed(cols)) + ["notes"]
    lines = [dict(zip(cols, line.split(","))) for line in STUDY.strip().splitlines()]
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    path = os.path.join(folder, "sheet_001.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(reordered) + "\n")
        for i, row in enumerate(lines):
            # A made-up free-text note with a comma, a quote and a line break.
            note = '"see ""lab"" note,\nline two"' if i == 2 else ""
            out.write(",".join([row[c] for c in reversed(cols)] + [note]) + "\n")
    found = first_existing(spark, [os.path.join(folder, "absent.csv"), path])
    sheet = read_wide_csv(spark, [found]).orderBy("line_no").collect()
    assert [r["line_no"] for r in sheet] == list(range(1, 9))
    assert [r["sample"] for r in sheet] == [f"s0{i}" for i in range(1, 9)]
    assert sheet[2]["notes"] == 'see "lab" note,\nline two'
    assert sheet[5]["response"] == "NA" and sheet[6]["response"] is None
    with pytest.raises(FileNotFoundError):
        first_existing(spark, [os.path.join(folder, "absent.csv")])


def test_pipeline_from_csv_to_report(spark, scratch):
    from cytocohort.cohort import DEFAULT_COHORT
    from cytocohort.plans import report

    cols = HEADER.split(",")
    path = os.path.join(scratch, "cell-count.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(HEADER + "\n" + STUDY.strip().replace("miraclib", "zelvatinib") + "\n")
    assert DEFAULT_COHORT.treatment == "zelvatinib"
    store, results = os.path.join(scratch, "store"), os.path.join(scratch, "results")
    headline = report.run_pipeline(spark, [os.path.join(scratch, "absent.csv"), path], store, results).collect()[0]
    assert headline["significant_populations"] == "None"
    assert headline["b_cell_mean"] == "202.50"
    assert read_store(spark, store).cell_count.count() == 8 * len(cols[-5:])


def test_one_large_csv_is_numbered_across_tasks(spark, scratch):
    """Made-up lines of very different length, read in parts of about four kilobytes."""
    from cytocohort.sources.sheets import read_wide_csv

    panel = ["b_cell", "nkt_cell"]
    columns = ["sample", "sex", "age", "project", "subject", "condition", "treatment", "response", "sample_type", "time_from_treatment_start", *panel]
    path = os.path.join(scratch, "large.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(columns) + "\n")
        for i in range(1, 3001):
            out.write(f"s{i},M,5,p,{'u' * (i % 97)},c,t,,WB,0,1,{i}\n")
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "40"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = read_wide_csv(spark, [path], panel, line_breaks=False).select("line_no", "sample", "nkt_cell").collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted((r["line_no"], r["sample"], r["nkt_cell"]) for r in rows) == [(i, f"s{i}", str(i)) for i in range(1, 3001)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_samples_compare_contents_without_moving_them(spark, scratch):
    from cytocohort.plans.sheets import sheet_repeated_samples

    # Made-up lines: contents differ in NULL against the text null, and in which of two columns is NULL.
    line = lambda n, project, subject, sample, file="a": (file, n, project, subject, *["1"] * 5, sample, *["1"] * 7, None)
    lines = [line(1, "p", None, "s1"), line(2, None, "p", "s1"), line(3, "p", "null", "s1", "b"), line(3, "p", "null", "s1", "b"),
             line(4, "p", "u", "s2"), line(5, "p", "u", "s2"), line(6, "p", "u", "s3"), line(6, "p", "u", "s3"), line(7, "p", "u", "NA"), line(8, "p", "u", "NA")]
    found = sheet_repeated_samples(spark, write_sheet(spark, scratch, lines))
    assert "Expand" not in _plan(found)
    assert sorted(tuple(r) for r in found.collect()) == [("s1", 3, 3, "a", "b"), ("s2", 2, 1, "a", "a")]
