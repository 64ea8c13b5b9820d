"""Approximate profiles, checked against exact figures computed in DuckDB."""

from __future__ import annotations

import bisect

import pytest

from tabgrade.operators import profiling
from tabgrade.plans import data_checks as D
from tabgrade.settings import MEASUREMENTS
from tests.oracle import duck

ROLE_ROWS = """SELECT lower(trim(b.role)) AS role, s.* FROM lab_samples s
               JOIN lab_batches b ON s.batch_id = b.batch_id"""


def _rank_ok(con, table_sql, column, value, q, n):
    lo, hi = con.execute(
        f"SELECT COUNT(*) FILTER (WHERE {column} < ?) + 1, COUNT(*) FILTER (WHERE {column} <= ?) "
        f"FROM ({table_sql}) WHERE {column} IS NOT NULL AND NOT isnan({column})",
        [value, value]).fetchone()
    target = q * n
    # Ranks are whole numbers, so one rank of slack covers targets between two ranks.
    slack = 0.01 * n + 1
    return hi >= target - slack and lo <= target + slack and hi >= lo


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_deciles_within_rank_error(spark, root_name, mid_dir):
    root = mid_dir.replace("sf0.01", root_name)
    con = duck(root)
    got = D.approx_feature_quantiles(spark, root).collect()
    assert {(r.feature, round(r.q, 1)) for r in got} == {
        (m, round(0.1 * i, 1)) for m in MEASUREMENTS for i in range(1, 10)}
    for r in got:
        n = con.execute(f"SELECT COUNT(*) FROM lab_samples WHERE {r.feature} IS NOT NULL "
                        f"AND NOT isnan({r.feature})").fetchone()[0]
        if n == 0:
            assert r.value is None
            continue
        assert _rank_ok(con, "SELECT * FROM lab_samples", r.feature, r.value, r.q, n), r


def test_medians_by_grade(spark, mid_dir):
    con = duck(mid_dir)
    got = D.approx_median_by_grade(spark, mid_dir).collect()
    exact = dict(con.execute(
        f"SELECT quality, COUNT(*) FROM ({ROLE_ROWS}) WHERE role = 'train' "
        "AND quality BETWEEN 0 AND 10 GROUP BY quality").fetchall())
    assert {r.quality: r.n for r in got} == exact
    for r in got:
        group = f"SELECT * FROM ({ROLE_ROWS}) WHERE role = 'train' AND quality = {r.quality}"
        for col, value in (("alcohol", r.median_alcohol),
                           ("volatile_acidity", r.median_volatile_acidity)):
            m = con.execute(f"SELECT COUNT(*) FROM ({group}) WHERE {col} IS NOT NULL "
                            f"AND NOT isnan({col})").fetchone()[0]
            if m == 0:
                assert value is None
            else:
                assert _rank_ok(con, group, col, value, 0.5, m), (r, col)


def test_distinct_samples_within_five_percent(spark, mid_dir):
    con = duck(mid_dir)
    got = {r.role: r for r in D.approx_distinct_samples(spark, mid_dir).collect()}
    exact = con.execute(
        "SELECT lower(trim(b.role)), COUNT(*), COUNT(DISTINCT s.sample_id) FROM lab_samples s "
        "LEFT JOIN lab_batches b ON s.batch_id = b.batch_id GROUP BY 1").fetchall()
    assert set(got) == {role for role, _, _ in exact}
    for role, rows, distinct in exact:
        assert got[role].rows == rows
        assert abs(got[role].distinct_estimate - distinct) <= 0.05 * distinct


def test_split_candidates(spark, mid_dir):
    con = duck(mid_dir)
    got = {r.feature: r.thresholds for r in D.feature_split_candidates(spark, mid_dir).collect()}
    assert set(got) == set(MEASUREMENTS)
    for feature, thresholds in got.items():
        values = sorted(v for (v,) in con.execute(
            f"SELECT {feature} FROM ({ROLE_ROWS}) WHERE role = 'train' AND {feature} IS NOT NULL "
            f"AND NOT isnan({feature})").fetchall())
        distinct = sorted(set(values))
        mids = [(a + b) / 2 for a, b in zip(distinct, distinct[1:])]
        assert thresholds == sorted(set(thresholds))
        if len(distinct) <= 32:
            assert thresholds == pytest.approx(mids)
            continue
        assert len(thresholds) == 31 and all(t in mids for t in thresholds)
        n = len(values)
        heaviest = max(values.count(x) for x in set(values)) / n
        shares = [bisect.bisect_right(values, t) / n for t in thresholds]
        if heaviest <= 0.01:
            assert all(abs(s - j / 32) <= 0.02 for j, s in enumerate(shares, start=1)), feature


def _excess(shares, bins):
    return sum(max(abs(s - j / bins) - 0.02, 0) for j, s in enumerate(shares, start=1))


def test_split_candidates_are_the_best_increasing_cuts(spark):
    import itertools

    from tabgrade.operators.profiling import split_candidates
    # made-up values with heavy ties, so that the cuts cannot all meet the tolerance
    values = [1.0] * 30 + [2.0] * 5 + [3.0] * 25 + [4.0] * 3 + [5.0] * 20 + [6.0] * 2 + \
        [7.0] * 10 + [8.0] * 5 + [float("nan"), None]
    rows = spark.createDataFrame([(v,) for v in values], "alcohol double")
    (row,) = split_candidates(rows, features=["alcohol"], max_bins=4).collect()
    clean = sorted(v for v in values if v is not None and v == v)
    distinct = sorted(set(clean))
    mids = [(a + b) / 2 for a, b in zip(distinct, distinct[1:])]

    def shares(cuts):
        return [bisect.bisect_right(clean, t) / len(clean) for t in cuts]

    best = min(_excess(shares(c), 4) for c in itertools.combinations(mids, 3))
    assert len(row.thresholds) == 3
    assert _excess(shares(row.thresholds), 4) == pytest.approx(best)


def test_split_candidates_of_very_many_values_with_a_frequent_one(spark):
    """A third of the rows hold one value, the others 400,000 different ones: still 31 cuts, at their shares."""
    rows = spark.range(600_000).selectExpr("case when id % 3 = 0 then 5.0 else id / 7D end as alcohol")
    (row,) = profiling.split_candidates(rows, features=["alcohol"]).collect()
    assert len(row.thresholds) == 31 and row.thresholds == sorted(set(row.thresholds))
    at_or_below = [rows.where(f"alcohol <= {row.thresholds[j - 1]}").count() / 600_000 for j in (16, 24, 31)]
    assert at_or_below == pytest.approx([16 / 32, 24 / 32, 31 / 32], abs=0.001)
