"""Headed delimited files read with Spark's CSV reader, then trained on and scored."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabgrade.operators import models as MD
from tabgrade.operators.features import feature_spec
from tabgrade.plans import model_jobs as J
from tabgrade.settings import MEASUREMENTS
from tabgrade.sources import delimited as DL
from tabgrade.sources.tables import samples_of_roles

HEADER_NAMES = ["fixed acidity", "volatile acidity", "citric acid", "residual sugar",
                "chlorides", "free sulfur dioxide", "total sulfur dioxide", "density", "pH",
                "sulphates", "alcohol", "quality"]


def _write(path, header, rows):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(header + "\r\n")
        for r in rows:
            fh.write(";".join(str(v) for v in r) + "\r\n")


def _rows(spark, root, role):
    df = J.labelled(samples_of_roles(spark, root, [role])).select(*MEASUREMENTS, "quality")
    return [tuple(r) for r in df.collect()]


def test_quoted_and_plain_headers_give_the_same_names(spark):
    folder = tempfile.mkdtemp()
    quoted = '"' + ";".join(f'""""{n}""""' for n in HEADER_NAMES) + '"'
    _write(os.path.join(folder, "quoted.csv"), quoted, [(8.1, 0.42, 1, 2.3, 0.081, 17, 48,
                                                         0.9961, 3.27, 0.63, 10.2, 5)])
    _write(os.path.join(folder, "plain.csv"), ";".join(HEADER_NAMES),
           [(8.1, 0.42, 1, 2.3, 0.081, 17, 48, 0.9961, 3.27, 0.63, 10.2, 5)])
    a = DL.read_csv(spark, "file://" + os.path.join(folder, "quoted.csv"))
    b = DL.read_csv(spark, os.path.join(folder, "plain.csv"))
    assert a.columns == b.columns == [*MEASUREMENTS, "quality"]
    spec = feature_spec(a.columns)
    assert spec.label == "quality" and "quality" not in spec.features
    report = {r.name: r for r in DL.describe_schema(b).collect()}
    assert report["free_sulfur_dioxide"].type == "int" and report["alcohol"].type == "double"
    assert report["quality"].position == 12


def test_a_schema_binds_by_name(spark, tmp_path):
    _write(tmp_path / "x.csv", "B ;other;a", [(1, "z", 2)])
    read = DL.read_csv(spark, str(tmp_path / "x.csv"), schema="a int, b double")
    assert read.dtypes == [("a", "int"), ("b", "double")] and read.first() == (2, 1.0)
    with pytest.raises(ValueError, match="c"):
        DL.read_csv(spark, str(tmp_path / "x.csv"), schema="c int")


def test_colliding_names_are_an_error(spark):
    folder = tempfile.mkdtemp()
    _write(os.path.join(folder, "x.csv"), "pH;PH ;y", [(1, 2, 3)])
    with pytest.raises(ValueError, match="ph"):
        DL.read_csv(spark, os.path.join(folder, "x.csv"))


def test_train_on_csv_and_score_csv(spark, mid_dir):
    folder = tempfile.mkdtemp()
    _write(os.path.join(folder, "train.csv"), ";".join(HEADER_NAMES), _rows(spark, mid_dir, "train"))
    valid = _rows(spark, mid_dir, "validation")
    # the scoring file lists its columns in another order
    order = list(reversed(range(12)))
    _write(os.path.join(folder, "valid.csv"), ";".join(HEADER_NAMES[i] for i in order),
           [tuple(r[i] for i in order) for r in valid])
    train = DL.read_csv(spark, os.path.join(folder, "train.csv"))
    fitted = MD.fit(train, MD.REGISTERED["dst"], feature_spec(train.columns))
    scored = MD.score(fitted.model, DL.read_csv(spark, os.path.join(folder, "valid.csv")),
                      keep=["quality"])
    acc = scored.agg(F.avg((F.col("quality") == F.col("prediction")).cast("double"))).first()[0]
    assert scored.count() == len(valid) and acc > 0.4
