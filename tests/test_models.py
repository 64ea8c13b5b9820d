"""Model training, saving, scoring and evaluation: laws the results must obey."""

from __future__ import annotations

import logging
import tempfile

import pytest
from pyspark.ml.classification import (DecisionTreeClassificationModel,
                                       LogisticRegressionModel,
                                       RandomForestClassificationModel)
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from tabgrade.operators import models as MD
from tabgrade.operators import registry as RG
from tabgrade.operators import store as ST
from tabgrade.operators.features import FeatureSpec, feature_spec
from tabgrade.plans import model_jobs as J
from tabgrade.settings import MEASUREMENTS
from tabgrade.sources.tables import read_table, samples_of_roles


def _commonest_training_label(spark, root):
    train = J.labelled(samples_of_roles(spark, root, ["train"]))
    return train.groupBy("quality").count().orderBy(F.desc("count"), "quality").first().quality


@pytest.mark.parametrize("job", [J.fit_tree, J.fit_forest, J.fit_logistic, J.fit_boosted],
                         ids=lambda f: f.__name__)
def test_models_beat_the_commonest_label(spark, mid_dir, job):
    rows = job(spark, mid_dir)
    assert rows.columns == ["batch_id", "line_no", "label", "prediction"]
    top = _commonest_training_label(spark, mid_dir)
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
                     F.avg((F.col("label") == top).cast("double")).alias("base")).first()
    valid = J.labelled(samples_of_roles(spark, mid_dir, ["validation"])).count()
    assert stats.n == valid
    assert stats.acc > stats.base
    train_labels = {r.quality for r in J.labelled(samples_of_roles(spark, mid_dir, ["train"]))
                    .select("quality").distinct().collect()}
    assert {r.prediction for r in rows.select("prediction").distinct().collect()} <= train_labels


def test_saved_models_are_the_requested_ones(spark, mid_dir):
    store = J.model_store(spark, mid_dir)
    kinds = {"lgr": LogisticRegressionModel, "rfc": RandomForestClassificationModel,
             "dst": DecisionTreeClassificationModel, "gbt": GBTRegressionModel}
    for key, kind in kinds.items():
        _, model = ST.load_model(store, key)
        assert isinstance(model.stages[1], kind)
        assert MD.spec_of(model) == FeatureSpec(MEASUREMENTS, "quality")
    _, rfc = ST.load_model(store, "rfc")
    assert rfc.stages[1].getNumTrees == 60 and rfc.stages[1].getOrDefault("seed") == 42


def test_each_key_evaluates_its_own_model(spark, mid_dir):
    a = J.evaluate_holdout(spark, mid_dir, "rfc").first()
    b = J.evaluate_holdout(spark, mid_dir, "lgr").first()
    assert a.model_key == "rfc" and b.model_key == "lgr" and a.n == b.n
    direct = J.fit_forest(spark, mid_dir)
    acc = direct.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert a.accuracy == pytest.approx(acc)
    assert a.accuracy == pytest.approx(a.micro_f1)


def test_roundtrip_predicts_exactly_as_before(spark, mid_dir):
    rows = J.model_roundtrip(spark, mid_dir)
    assert rows.where(F.col("before") != F.col("after")).count() == 0
    assert rows.count() == J.labelled(samples_of_roles(spark, mid_dir, ["validation"])).count()


def test_scoring_binds_columns_by_name(spark, mid_dir):
    _, model = ST.load_model(J.model_store(spark, mid_dir, ["dst"]), "dst")
    rows = J.usable(read_table(spark, mid_dir, "lab_samples"))
    plain = MD.score(model, rows, keep=["batch_id", "line_no"], prediction="p1")
    shuffled = rows.select(*reversed(rows.columns)).withColumn("sample ref", F.lit("x"))
    other = MD.score(model, shuffled, keep=["batch_id", "line_no"], prediction="p2")
    joined = plain.join(other, ["batch_id", "line_no"])
    assert joined.where(F.col("p1") != F.col("p2")).count() == 0


def test_missing_feature_is_an_error(spark, mid_dir):
    _, model = ST.load_model(J.model_store(spark, mid_dir, ["dst"]), "dst")
    rows = J.usable(read_table(spark, mid_dir, "lab_samples")).drop("density")
    with pytest.raises(Exception, match="density"):
        MD.score(model, rows, keep=["batch_id"]).count()


def test_key_resolution(caplog):
    assert RG.resolve_key(None) == "dst"
    assert RG.resolve_key("gbt") == "gbt"
    with caplog.at_level(logging.WARNING):
        assert RG.resolve_key("DST") == "dst"
    assert "unknown model key" in caplog.text
    with pytest.raises(RG.UnknownModelKey):
        RG.resolve_key(" rfc", strict=True)


def test_no_usable_training_rows_fails_before_fitting(spark):
    empty = spark.createDataFrame([], ", ".join(f"{m} double" for m in MEASUREMENTS)
                                  + ", quality int")
    with pytest.raises(ValueError, match="no usable training rows"):
        J.fit_models(empty, MD.REGISTERED, ["dst"], tempfile.mkdtemp())


def test_label_is_never_a_feature():
    with pytest.raises(ValueError):
        FeatureSpec(("alcohol", "quality"), "quality")
    spec = feature_spec(["a", "b", "quality"])
    assert spec.label == "quality" and spec.features == ("a", "b")


def test_second_save_replaces_first(spark, mid_dir):
    store = tempfile.mkdtemp()
    train = J.labelled(samples_of_roles(spark, mid_dir, ["train"]))
    shallow = MD.ModelConfig("dst", MD.TREE, {"max_depth": 2, "max_bins": 32})
    J.fit_models(train, {"dst": MD.REGISTERED["dst"]}, ["dst"], store)
    J.fit_models(train, {"dst": shallow}, ["dst"], store)
    _, model = ST.load_model(store, "dst")
    assert model.stages[1].depth <= 2


def test_train_and_compare_ranks_and_matches_saved_models(spark, mid_dir):
    out = J.train_and_compare_job(spark, mid_dir).collect()
    assert sorted(r.model_key for r in out) == ["dst", "gbt", "lgr", "rfc"]
    assert sorted(r.rank for r in out) == [1, 2, 3, 4]
    assert len({r.n for r in out}) == 1
    best = min(out, key=lambda r: r.rank)
    assert best.weighted_f1 == max(r.weighted_f1 for r in out)
    held = {r.model_key: r for r in J.evaluate_holdout(spark, mid_dir, "gbt").collect()}
    gbt = next(r for r in out if r.model_key == "gbt")
    assert gbt.accuracy == pytest.approx(held["gbt"].accuracy)


def test_agreement_and_shift_laws(spark, mid_dir):
    agree = J.model_agreement(spark, mid_dir).collect()
    assert len(agree) == 6 and len({r.n for r in agree}) == 1
    assert all(0 <= r.agree <= 1 and r.model_a < r.model_b for r in agree)
    shift = J.prediction_shift(spark, mid_dir).collect()
    assert sum(r.train_share for r in shift) == pytest.approx(1.0)
    assert sum(r.predicted_share for r in shift) == pytest.approx(1.0)


def test_confusion_by_model_sums_to_usable_rows(spark, mid_dir):
    cells = J.confusion_by_model(spark, mid_dir)
    totals = {r.model_key: r.total for r in
              cells.groupBy("model_key").agg(F.sum("n").alias("total")).collect()}
    valid = J.labelled(samples_of_roles(spark, mid_dir, ["validation"])).count()
    assert totals == {k: valid for k in ("lgr", "rfc", "dst", "gbt")}


def test_boosted_grades_follow_raw_scores(spark, mid_dir):
    rows = J.boosted_raw_scores(spark, mid_dir)
    train = J.labelled(samples_of_roles(spark, mid_dir, ["train"]))
    lo, hi = train.agg(F.min("quality"), F.max("quality")).first()
    bad = rows.where(F.col("grade") != F.least(F.lit(hi), F.greatest(
        F.lit(lo), F.floor(F.col("raw_score") + 0.5))).cast("int"))
    assert bad.count() == 0


def test_save_model_describes_what_was_saved(spark, mid_dir):
    row = J.save_model(spark, mid_dir).first()
    assert row.model_key == "dst" and row.features == list(MEASUREMENTS)
    assert row.label == "quality"
    assert row.n_train == J.labelled(samples_of_roles(spark, mid_dir, ["train"])).count()


def test_model_jobs_run_on_odd_tables(spark, odd_dir):
    for job in (J.score_rows, J.score_unlabelled, J.evaluate_all_models, J.prediction_shift):
        job(spark, odd_dir).count()


def test_per_class_f1_by_model_agrees_with_totals(spark, mid_dir):
    per = J.per_class_f1_by_model(spark, mid_dir)
    totals = {r.model_key: (r.support, r.predicted, r.tp) for r in per.groupBy("model_key").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
        F.sum("tp").alias("tp")).collect()}
    scores = {r.model_key: r for r in J.evaluate_all_models(spark, mid_dir).collect()}
    valid = J.labelled(samples_of_roles(spark, mid_dir, ["validation"])).count()
    for key, (support, predicted, tp) in totals.items():
        assert support == predicted == valid
        assert tp / valid == pytest.approx(J.evaluate_holdout(spark, mid_dir, key).first().accuracy)
    assert set(totals) == set(scores)


def test_invalid_training_rows_fail_unless_skipped(spark, mid_dir):
    from tabgrade.operators.features import InvalidTrainingRows
    samples = read_table(spark, mid_dir, "lab_samples")
    batches = read_table(spark, mid_dir, "lab_batches")
    specs = read_table(spark, mid_dir, "model_specs")
    with pytest.raises(InvalidTrainingRows):
        J.train_and_compare(samples, batches, specs, tempfile.mkdtemp(), keys=["dst"],
                            skip_invalid=False)
    out = J.train_and_compare(samples, batches, specs, tempfile.mkdtemp(), keys=["dst"])
    assert [r.model_key for r in out.collect()] == ["dst"]


def test_large_tables_train_in_few_partitions(spark):
    assert J.spread(spark.range(1_000_000, numPartitions=8)).rdd.getNumPartitions() == 10
    assert J.spread(spark.range(1000)).rdd.getNumPartitions() == 1
    assert J.rows_per_partition(10**10) == 1_000_000
