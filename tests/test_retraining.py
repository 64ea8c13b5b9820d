"""Training on files, logged batches, folds and months, and models passed between processes."""

from __future__ import annotations

import os
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabgrade.operators import models as MD
from tabgrade.operators import store as ST
from tabgrade.operators.exchange import with_exchanged
from tabgrade.plans import file_scoring, handover
from tabgrade.plans import model_jobs as J
from tabgrade.session import stable_folder
from tabgrade.settings import MEASUREMENTS
from tabgrade.sources.tables import read_table, samples_of_roles


@pytest.fixture
def tables(spark, small_dir, tmp_path):
    """The small tables with only the default tree among the configurations; a test may replace others."""
    def make(**changed):
        root = tmp_path / f"tables-{len(os.listdir(tmp_path))}"
        root.mkdir()
        changed.setdefault("model_specs", read_table(spark, small_dir, "model_specs").where("model_key = 'dst'"))
        for name in os.listdir(small_dir):
            table = name.removesuffix(".parquet")
            if table in changed:
                changed[table].write.parquet(str(root / name))
            else:
                (root / name).symlink_to(os.path.join(small_dir, name))
        return str(root)
    return make


def test_another_process_predicts_the_same(spark, tables, tmp_path):
    store = str(tmp_path / "models")
    row = handover.predict_in_new_process(spark, tables(), store, keys=["dst"]).first()
    assert row.n == row.agree > row.labelled * 0.9 and 0 < row.accuracy < 1
    assert ST.load_model(store, "dst")[1].stages


def test_a_broken_save_leaves_the_old_model(spark, small_dir, tmp_path, monkeypatch):
    store = str(tmp_path)
    train = J.labelled(samples_of_roles(spark, small_dir, ["train"]))
    model = J.fit_models(train, {"dst": MD.REGISTERED["dst"]}, ["dst"], store)["dst"].model
    before = ST.save_stamp(spark, store, "dst")
    monkeypatch.setattr(ST, "_last_save", lambda *_: 1 / 0)  # breaks off after the folder is written
    with pytest.raises(ZeroDivisionError):
        ST.save_model(model, store, "dst")
    monkeypatch.undo()
    assert len(os.listdir(tmp_path / "dst")) == 3 and ST.save_stamp(spark, store, "dst") == before
    ST.save_model(model, store, "dst")
    assert ST.save_stamp(spark, store, "dst") != before
    with pytest.raises(FileNotFoundError):
        ST.load_model(store, "rfc")


def test_stores_of_similar_paths_differ(spark):
    assert len({stable_folder(spark, "models", p) for p in ("/data/lab_1", "/data/lab/1", "/data/lab/1/")}) == 3


def test_fitting_follows_changed_labels(spark, small_dir, tables):
    changed = read_table(spark, small_dir, "lab_samples").withColumn("quality", F.lit(4))
    root = tables()
    J.model_store(spark, root, ["dst"])
    os.unlink(f"{root}/lab_samples.parquet")
    changed.write.parquet(f"{root}/lab_samples.parquet")
    assert [r.prediction for r in J.fit_tree(spark, root).select("prediction").distinct().collect()] == [4]


def test_exchange_keeps_every_value(spark):
    rows = spark.range(1000, numPartitions=7).selectExpr("id", "id % 5 as v").repartition(3)
    got = with_exchanged(rows, ["id", "v"]).select("id", "v", F.col("other.id").alias("i"), F.col("other.v").alias("w")).collect()
    assert sorted(r.id for r in got) == sorted(r.i for r in got) == list(range(1000))
    assert all(r.i % 5 == r.w for r in got) and sum(r.id == r.i for r in got) < 10


def test_files_are_graded_line_by_line(spark, small_dir, tmp_path):
    rows = J.labelled(samples_of_roles(spark, small_dir, ["train"]))
    model = MD.fit(rows, MD.REGISTERED["dst"]).model
    values = [[str(v) for v in r] for r in rows.select(*MEASUREMENTS).limit(30).collect()]
    header = [m.replace("_", " ") for m in MEASUREMENTS]
    files = {1: [";".join(header), *[";".join(v) for v in values], "junk", "", ";".join(["NA", *values[0][1:]])],
             2: [";".join(header[::-1]), *[";".join(v[::-1]) for v in values]], 3: [None, ";".join(values[0])]}
    lines = spark.createDataFrame([(b, i, line + "\r", ";") for b, text in files.items() for i, line in enumerate(text, 1) if line is not None],
                                  "batch_id long, line_no long, line string, sep string")
    grades = file_scoring.grade_lines(lines.union(lines), model)
    got = {(r.batch_id, r.line_no): r for r in grades.collect()}
    assert len(got) == grades.count() == 30 + 2 + 30 + 1
    assert [got[1, i].prediction for i in range(2, 32)] == [got[2, i].prediction for i in range(2, 32)]
    assert [got[k].reason for k in ((1, 32), (1, 34), (3, 2), (1, 2))] == ["field_count", "missing_value", "bad_header", None]
    file_scoring.write_graded_files(lines, grades, str(tmp_path / "graded"))
    folder = tmp_path / "graded" / "batch_id=1"
    text = "".join((folder / name).read_bytes().decode() for name in sorted(os.listdir(folder)) if name.startswith("part-"))
    expected = [f"{files[1][0]};predicted quality\r", *[f"{files[1][i - 1]};{got[1, i].prediction}\r" for i in range(2, 32)], "junk;\r", "\r", files[1][33] + ";\r"]
    assert text == "\n".join(expected) + "\n"
