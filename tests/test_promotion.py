"""Promotion of better models, balanced training, tree rules, later grades and recovered lines."""

from __future__ import annotations

import os
import random

import pytest

from tabgrade.operators import models as MD
from tabgrade.operators import store as ST
from tabgrade.operators.later import next_event
from tabgrade.plans import delimited_jobs
from tabgrade.settings import MEASUREMENTS
from tabgrade.sources import headers as H
from tabgrade.sources import repairs as RP
from tabgrade.sources.tables import read_batches, samples_of_roles
from tests.oracle import check_against_sql


def test_next_event_matches_a_plain_search(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice([None, 1, 1, 1, 2, 3]), pick.choice([None, *range(12)])) for i in range(150)]
    events = [(pick.choice([None, 1, 1, 2, 4]), pick.choice([None, *range(14)]), pick.randrange(99)) for _ in range(60)]
    got = next_event(spark.createDataFrame(rows, "id int, k int, t int"), spark.createDataFrame(events, "k int, t int, v int"), "k", "t", "v")
    expected = {}
    for i, k, t in rows:
        later = [(u, v) for key, u, v in events if None not in (k, t, u) and key == k and u > t]
        if later:
            expected[i] = min(later)
    found = got.collect()
    assert {r.id: (r.next_at, r.v) for r in found} == expected and len(found) == len(expected)


def test_lines_are_recovered(spark, tmp_path):
    names = [*MEASUREMENTS, "density", "quality"]
    values = ["1"] * 11 + ["1.0", "5"]

    def line(sep=";", **changed):
        return sep.join(changed.get(f"f{i}", v) for i, v in enumerate(values))

    plain, short = ";".join([*MEASUREMENTS, "quality"]), ";".join(names[1:])
    files = {1: (";", [";".join(names), line(), line(f11="2"), line(f11="NA"), line(f7="n/a", f11=""), line(f0="-1,5"), line(f0="1,5,5"), line(f12="5,5"), line() + ";1"]),
             2: (";", [plain, ";".join(["1"] * 11 + ["5"]), ";".join(["1,25"] + ["1"] * 10 + ["5,0"]), ";".join(["x"] + ["1,5"] * 11)]),
             3: (",", [",".join(names), line(","), line(",", f0="1,5")]), 4: (";", [short, ";".join(["1"] * 12)])}
    lines = spark.createDataFrame([(b, i, text + "\r", sep) for b, (sep, all_lines) in files.items() for i, text in enumerate(all_lines, 1)],
                                  "batch_id long, line_no long, line string, sep string")
    table = str(tmp_path / "recovered")
    for _ in range(2):
        RP.recover(lines.union(lines), H.header_fields(lines), table)
    rows = read_batches(spark, table, RP.RECOVERED_SCHEMA).collect()
    got = {(r.batch_id, r.line_no): r for r in rows}
    comma, repeated = RP.DECIMAL_COMMA, RP.REPEATED_COLUMN
    assert len(rows) == len(got) and {k: r.repairs for k, r in got.items()} == {
        (1, 2): [repeated], (1, 4): [repeated], (1, 5): [repeated], (1, 6): [comma, repeated], (2, 3): [comma], (3, 2): [repeated]}
    assert (got[1, 4].density, got[1, 5].density, got[1, 6].fixed_acidity, got[2, 3].fixed_acidity, got[2, 3].quality) == (1.0, None, -1.5, 1.25, 5)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recovered_lines_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = delimited_jobs.recover_rejected_lines(spark, root)
    check_against_sql(got, root, delimited_jobs.RECOVER_REJECTED_LINES_SQL)
    assert got.join(delimited_jobs.ingest_delimited_batches(spark, root), ["batch_id", "line_no"]).count() == 0
