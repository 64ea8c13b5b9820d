"""Metric operators on hand-made confusion cells with known answers."""

from __future__ import annotations

import pytest

from tabgrade.functions.columns import to_grade
from tabgrade.operators import metrics as M

# Confusion cells (label, prediction, n) with their known accuracy and
# weighted F1, to six places.
GOLDEN = [
    ([(3, 4, 1), (4, 5, 2), (5, 5, 62), (5, 6, 4), (6, 6, 65), (7, 6, 4), (7, 7, 18), (8, 6, 1),
      (8, 7, 3)], 0.906250, 0.888524),
    ([(3, 5, 1), (4, 5, 2), (5, 5, 66), (6, 6, 65), (7, 7, 22), (8, 7, 4)], 0.956250, 0.935625),
    ([(3, 3, 5), (3, 4, 4), (4, 3, 1), (4, 4, 19), (4, 5, 25), (5, 3, 2), (5, 5, 502), (5, 6, 25),
      (6, 5, 36), (6, 6, 479), (6, 7, 7), (7, 5, 2), (7, 6, 45), (7, 7, 114), (8, 7, 13)],
     0.874902, 0.865739),
    ([(3, 5, 9), (4, 4, 8), (4, 5, 37), (5, 5, 529), (6, 6, 522), (7, 7, 161), (8, 6, 1),
      (8, 7, 12)], 0.953870, 0.936090),
]


def _pairs(spark, cells):
    rows = [(lab, pred) for lab, pred, n in cells for _ in range(n)]
    return spark.createDataFrame(rows, "label int, prediction int").repartition(3)


@pytest.mark.parametrize("cells,acc,wf1", GOLDEN)
def test_golden_metrics(spark, cells, acc, wf1):
    m = M.quality_metrics(M.confusion(_pairs(spark, cells))).first()
    assert m.n == sum(n for _, _, n in cells)
    assert round(m.accuracy, 6) == acc
    assert round(m.micro_f1, 6) == acc
    assert round(m.weighted_f1, 6) == wf1


def test_no_rows_gives_zero_and_nulls(spark):
    empty = spark.createDataFrame([], "label int, prediction int")
    m = M.quality_metrics(M.confusion(empty)).first()
    assert (m.n, m.accuracy, m.micro_f1, m.weighted_f1) == (0, None, None, None)


def test_no_correct_prediction_gives_zero(spark):
    pairs = spark.createDataFrame([(5, 6), (6, 5)], "label int, prediction int")
    m = M.quality_metrics(M.confusion(pairs)).first()
    assert m.accuracy == 0.0 and m.weighted_f1 == 0.0


def test_class_only_predicted_is_on_both_axes(spark):
    pairs = spark.createDataFrame([(5, 5), (5, 7), (6, 6), (6, 6)], "label int, prediction int")
    cells = M.confusion(pairs)
    dense = {(r.label, r.prediction): r.n for r in M.confusion_dense(cells).collect()}
    assert set(dense) == {(a, b) for a in (5, 6, 7) for b in (5, 6, 7)}
    assert dense[(7, 7)] == 0 and dense[(5, 7)] == 1
    per = {r.grade: r for r in M.per_class_f1(cells).collect()}
    assert per[7].f1 == 0.0 and per[7].recall is None and per[7].support == 0
    wide = {r.label: r for r in M.confusion_wide(cells).collect()}
    assert wide[5].counts == {5: 1, 6: 0, 7: 1} and wide[5].total == 2


def test_duplicates_all_count_and_order_does_not_matter(spark):
    rows = [(5, 5)] * 3 + [(6, 5)] * 2
    a = M.quality_metrics(M.confusion(spark.createDataFrame(rows, "label int, prediction int")))
    b = M.quality_metrics(M.confusion(
        spark.createDataFrame(list(reversed(rows)), "label int, prediction int").repartition(5)))
    assert a.first() == b.first() and a.first().n == 5


def test_top_confusions_ranking(spark):
    pairs = spark.createDataFrame([(5, 6)] * 3 + [(4, 6)] * 3 + [(6, 5)] + [(5, 5)] * 5,
                                  "label int, prediction int")
    top = M.top_confusions(M.confusion(pairs), k=2).collect()
    assert [(r.rank, r.label, r.prediction, r.n) for r in top] == [(1, 4, 6, 3), (2, 5, 6, 3)]
    assert top[0].share == pytest.approx(3 / 12)


def test_to_grade_rounding_and_bounds(spark):
    df = spark.createDataFrame([(2.2,), (4.49,), (4.5,), (9.1,), (None,), (float("nan"),)],
                               "x double")
    got = [r.g for r in df.select(to_grade("x", 3, 8).alias("g")).collect()]
    assert got == [3, 4, 5, 8, None, None]


def test_assembly_rejects_missing_values_unless_skipped(spark):
    from tabgrade.operators.features import FeatureSpec, assemble

    # made-up rows: one complete, one with NaN, one with null
    df = spark.createDataFrame([(1.0, 2.0, 5), (float("nan"), 1.0, 6), (None, 3.0, 7)],
                               "a double, b double, y int")
    spec = FeatureSpec(("a", "b"), "y")
    with pytest.raises(Exception):
        assemble(df, spec).collect()
    kept = assemble(df, spec, on_invalid="skip").collect()
    assert [r.y for r in kept] == [5] and list(kept[0].features) == [1.0, 2.0]
