"""Delimited batches built by hand: odd headers, dirty fields, gaps, repeats and files
large enough to be read as several splits."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabgrade.plans import delimited_jobs as J
from tabgrade.settings import MEASUREMENTS
from tabgrade.sources import delimited as DL

BATCHES = "batch_id bigint, role string, arrives_as string, sep string, declared_rows bigint"
LINES = "batch_id bigint, line_no bigint, line string"

HEADER = "fixed acidity;volatile acidity;citric acid;residual sugar;chlorides;" \
         "free sulfur dioxide;total sulfur dioxide;density;pH;sulphates;alcohol;quality"
GOOD = "8.1;0.42;1;2.3;0.081;17;48;0.9961;3.27;0.63;10.2;5"


def _tables(spark, batches, lines):
    root = tempfile.mkdtemp(prefix="hand-tables-")
    spark.createDataFrame(batches, BATCHES).write.parquet(os.path.join(root, "lab_batches.parquet"))
    spark.createDataFrame(lines, LINES).repartition(3).write.parquet(
        os.path.join(root, "landing_lines.parquet"))
    return root


@pytest.fixture(scope="module")
def hand_root(spark):
    quoted = '"""""' + '"""";""""'.join(
        ["fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides",
         "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates",
         "alcohol"]) + '"""""'
    batches = [(1, "train", "delimited", ";", 5), (2, "Score", "delimited", ";", 2),
               (3, "test", "delimited", ",", 1), (4, "test", "delimited", ";", 1),
               (5, "train", "table", None, None)]
    lines = [
        # batch 1: plain header, dirty fields, a gap at line 5, a repeat, a trailing blank
        (1, 1, HEADER + "\r"), (1, 2, GOOD + "\r"), (1, 2, GOOD + "\r"),
        (1, 3, "NA;0.42; ;2.3;n/a;17;48;0.9961;3.27;0.63;10.2;6\r"),
        (1, 4, "8,1;0.42;1;2.3;0.081;17;48;0.9961;3.27;0.63;10.2;5\r"),
        (1, 6, "-- page break --\r"), (1, 7, GOOD.replace(";5", ";5.5") + "\r"),
        (1, 8, GOOD.replace(";5", ";6.0") + "\r"), (1, 9, "\r"),
        # batch 2: quoted header without the grade, columns reordered, an extra column
        (2, 1, quoted.replace('""""pH"""";', "") + ';sample ref;"pH"'),
        (2, 2, "8.1;0.42;1;2.3;0.081;17;48;0.9961;0.63;10.2;ref-1;3.27"),
        (2, 3, "6.8;0.55;2;1.7;0.074;21;66;0.9949;0.51;10.2;ref-2;3.4"),
        # batch 3: comma separated, upper case padded names, density twice
        (3, 1, " FIXED ACIDITY ,volatile acidity,citric acid,residual sugar,chlorides,"
               "free sulfur dioxide,total sulfur dioxide,density,DENSITY,pH,sulphates,"
               "alcohol,quality"),
        (3, 2, "8.1,0.42,1,2.3,0.081,17,48,0.9961,0.9961,3.27,0.63,10.2,5"),
        # batch 4: data whose header never comes
        (4, 2, GOOD),
    ]
    return _tables(spark, batches, lines)


def test_ingest_rules(spark, hand_root):
    typed = {r.line_no if r.batch_id == 1 else (r.batch_id, r.line_no): r
             for r in J.ingest_delimited_batches(spark, hand_root).collect()}
    assert set(typed) == {2, 3, 8, (2, 2), (2, 3)}
    assert typed[3].fixed_acidity is None and typed[3].citric_acid is None
    assert typed[3].chlorides is None and typed[3].quality == 6
    assert typed[8].quality == 6
    assert typed[(2, 2)].ph == 3.27 and typed[(2, 2)].sulphates == 0.63
    assert typed[(2, 2)].quality is None
    rejected = {(r.batch_id, r.line_no): (r.reason, r.line)
                for r in J.quarantine_bad_lines(spark, hand_root).collect()}
    assert rejected == {
        (1, 4): ("not_numeric", "8,1;0.42;1;2.3;0.081;17;48;0.9961;3.27;0.63;10.2;5"),
        (1, 6): ("field_count", "-- page break --"),
        (1, 7): ("not_numeric", GOOD.replace(";5", ";5.5")),
        (3, 2): ("bad_header", "8.1,0.42,1,2.3,0.081,17,48,0.9961,0.9961,3.27,0.63,10.2,5"),
        (4, 2): ("bad_header", GOOD),
    }


def test_headers_roles_and_alignment(spark, hand_root):
    names = {(r.batch_id, r.position): (r.name, r.collides)
             for r in J.normalize_headers(spark, hand_root).collect()}
    assert names[(2, 1)] == ("fixed_acidity", False)
    assert names[(2, 12)] == ("ph", False) and names[(2, 11)] == ("sample_ref", False)
    assert names[(3, 8)] == ("density", True) and names[(3, 9)] == ("density", True)
    assert 4 not in {b for b, _ in names}
    collisions = [(r.batch_id, r.name, r.positions)
                  for r in J.header_collisions(spark, hand_root).collect()]
    assert collisions == [(3, "density", [8, 9])]
    align = {r.batch_id: r for r in J.align_features(spark, hand_root).collect()}
    assert align[2].positions == [1, 2, 3, 4, 5, 6, 7, 8, 12, 9, 10]
    assert align[2].extra == ["sample_ref"] and not align[2].has_label and align[2].ok
    assert align[3].positions[7] is None and not align[3].ok and align[3].missing == []
    assert align[4].missing == list(MEASUREMENTS) and not align[4].ok
    roles = {(r.batch_id, r.position): r.role for r in J.feature_roles(spark, hand_root).collect()}
    assert roles[(1, 12)] == "label" and roles[(2, 11)] == "ignored"
    assert roles[(3, 8)] == roles[(3, 9)] == "ignored"


def test_schema_inference(spark, hand_root):
    types = {(r.batch_id, r.name): (r.type, r.nullable)
             for r in J.schema_report(spark, hand_root).collect()}
    assert types[(1, "fixed_acidity")] == ("string", False)
    assert types[(1, "citric_acid")] == ("int", True)
    assert types[(1, "volatile_acidity")] == ("double", False)
    assert types[(1, "quality")] == ("double", False)
    assert types[(2, "free_sulfur_dioxide")] == ("int", False)
    drift = {(r.batch_id, r.name): r.type for r in J.schema_drift(spark, hand_root).collect()}
    assert drift[(2, "free_sulfur_dioxide")] == "int"
    assert drift[(4, "alcohol")] is None


def test_scan_keeps_line_numbers_with_gaps_and_repeats(spark, hand_root):
    rows = {(r.batch_id, r.line_no): (r.n_fields, r.fields)
            for r in J.read_delimited(spark, hand_root).collect()}
    assert (1, 5) not in rows and (1, 9) not in rows and (1, 1) not in rows
    assert rows[(1, 6)] == (1, ["-- page break --"])
    assert rows[(1, 3)][1][2] == "" and rows[(1, 3)][0] == 12
    assert sorted(k for k in rows if k[0] == 1) == [(1, n) for n in (2, 3, 4, 6, 7, 8)]
    assert rows == {(r.batch_id, r.line_no): (r.n_fields, r.fields)
                    for r in J.read_delimited_uri(spark, hand_root).collect()}


def test_line_numbers_across_many_splits(spark):
    n = 20_000
    lines = spark.range(1, n + 1).select(
        F.lit(7).cast("bigint").alias("batch_id"), F.col("id").alias("line_no"),
        F.concat(F.lit("line "), F.col("id").cast("string"), F.lit(";x")).alias("line"),
        F.lit(";").alias("sep"))
    folder = tempfile.mkdtemp(prefix="split-files-")
    DL.write_batch_files(lines, folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = DL.read_numbered_lines(spark, [folder])
        assert numbered.rdd.getNumPartitions() > 4
        bad = numbered.where(F.col("value") != F.concat(
            F.lit("line "), F.col("line_no").cast("string"), F.lit(";x")))
        assert bad.count() == 0 and numbered.count() == n
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
