"""Streaming jobs: final results equal plain SQL over the whole table, including after a
stop and a restart from the checkpoint with more data arriving in between."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tabgrade.plans import delimited_jobs as DJ
from tabgrade.plans import stream_jobs as S
from tabgrade.settings import MEASUREMENTS
from tabgrade.sources.tables import read_table
from tabgrade.streaming import ingest as SI
from tabgrade.streaming import jobs as SJ
from tests.oracle import assert_same_rows, check_against_sql, duck, rows_of_duck, rows_of_spark


def rounded_alcohol():
    """A grading rule made up for these tests: alcohol rounded down, minus five."""
    return (F.floor(F.col("alcohol")) - 5).cast("int")


DAILY_ACCURACY_SQL = """
WITH p AS (
  SELECT CAST(timezone('UTC', s.measured_at) AS DATE) AS day, s.quality AS label,
         CAST(FLOOR(s.alcohol) - 5 AS INTEGER) AS prediction
  FROM lab_samples s JOIN lab_batches b ON s.batch_id = b.batch_id
  WHERE lower(trim(b.role)) IN ('validation', 'test') AND s.quality BETWEEN 0 AND 10
    AND s.alcohol IS NOT NULL AND NOT isnan(s.alcohol) AND s.measured_at IS NOT NULL)
SELECT day, COUNT(*) AS n, AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p GROUP BY day"""


@pytest.mark.parametrize("job,sql", [
    (S.stream_hourly_arrivals, S.HOURLY_ARRIVALS_SQL),
    (S.stream_late_rows, S.LATE_ROWS_SQL),
    (S.stream_dedup_redeliveries, S.DEDUP_REDELIVERIES_SQL),
    (S.stream_ingest_lines, DJ.INGEST_DELIMITED_BATCHES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_matches_sql(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def _deliver_in_two_parts(df):
    """Split a table into two deliveries of rows in random order; returns a new source
    folder and the two parts."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    shuffled = df.withColumn("_r", F.rand(7))
    first = shuffled.where(F.col("_r") < 0.5).drop("_r")
    second = shuffled.where(F.col("_r") >= 0.5).drop("_r")
    return src, first, second


@pytest.mark.parametrize("name,sql", [
    ("hourly", S.HOURLY_ARRIVALS_SQL),
    ("daily", DAILY_ACCURACY_SQL),
    ("dedup", S.DEDUP_REDELIVERIES_SQL),
    ("late", S.LATE_ROWS_SQL),
])
def test_restart_neither_loses_nor_double_counts(spark, mid_dir, name, sql):
    samples = read_table(spark, mid_dir, "lab_samples")
    batches = read_table(spark, mid_dir, "lab_batches")
    src, first, second = _deliver_in_two_parts(samples)
    out = tempfile.mkdtemp(prefix="stream-out-")

    def run():
        pattern = f"{src}/*"
        if name == "hourly":
            return SJ.hourly_arrivals(spark, pattern, samples.schema, out, max_files_per_trigger=2)
        if name == "daily":
            return SJ.daily_accuracy(spark, pattern, samples.schema, batches, rounded_alcohol(),
                                     out, max_files_per_trigger=2)
        if name == "dedup":
            return SJ.dedup_redeliveries(spark, pattern, samples.schema, out,
                                         max_files_per_trigger=2)
        return SJ.late_rows(spark, pattern, samples.schema, out, max_files_per_trigger=2)

    first.repartition(4).write.parquet(f"{src}/delivery1")
    run()
    second.repartition(4).write.parquet(f"{src}/delivery2")
    result = run()
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck(mid_dir), sql))


def test_ingest_stream_holds_lines_until_header(spark, mid_dir):
    lines = read_table(spark, mid_dir, "landing_lines")
    batches = read_table(spark, mid_dir, "lab_batches")
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    # Data lines arrive first, headers afterwards.
    lines.where("line_no > 1").repartition(3).write.parquet(f"{src}/data")
    typed, _ = SI.ingest_lines_stream(spark, f"{src}/*", lines.schema, batches, out, 1)
    assert typed.count() == 0
    lines.where("line_no = 1").write.parquet(f"{src}/headers")
    lines.where("line_no > 1").sample(0.3, seed=3).write.parquet(f"{src}/repeats")
    typed, quarantine = SI.ingest_lines_stream(spark, f"{src}/*", lines.schema, batches, out, 1)
    con = duck(mid_dir)
    assert_same_rows(rows_of_spark(typed), rows_of_duck(con, DJ.INGEST_DELIMITED_BATCHES_SQL))
    assert_same_rows(rows_of_spark(quarantine), rows_of_duck(con, DJ.QUARANTINE_BAD_LINES_SQL))


def test_scoring_on_arrival_equals_batch_scoring(spark, mid_dir):
    from tabgrade.operators import models as MD
    from tabgrade.operators import store as ST
    from tabgrade.plans import model_jobs as J

    samples = read_table(spark, mid_dir, "lab_samples")
    batches = read_table(spark, mid_dir, "lab_batches")
    _, model = ST.load_model(J.model_store(spark, mid_dir, ["dst"]), "dst")
    src, first, second = _deliver_in_two_parts(samples)
    out = tempfile.mkdtemp(prefix="stream-out-")
    first.repartition(3).write.parquet(f"{src}/delivery1")
    SJ.score_arrivals(spark, f"{src}/*", samples.schema, batches, model, out, 2)
    second.repartition(3).write.parquet(f"{src}/delivery2")
    streamed = SJ.score_arrivals(spark, f"{src}/*", samples.schema, batches, model, out, 2)
    batch = MD.score(model, J.usable(J.samples_of_roles(spark, mid_dir, ["score"])),
                     keep=["batch_id", "line_no", "sample_id", "received_at"]).distinct()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_lines_delivered_again_add_nothing_on_disk(spark, tmp_path):
    from tabgrade.streaming.ingest import ingest_lines_stream

    header = ";".join(MEASUREMENTS)
    batches = spark.createDataFrame([(1, "delimited", ";"), (2, "delimited", ";")], "batch_id long, arrives_as string, sep string")
    data = [(1, i, ";".join([str(i)] * 11)) for i in range(2, 6)]
    deliveries = [data[:3], [*data, (2, 2, "early")], [(1, 1, header), data[0]], [(1, 1, header), *data], [(2, 1, header), (2, 2, "early")]]
    out, source = str(tmp_path / "out"), str(tmp_path / "in")
    for rows in deliveries:
        new = spark.createDataFrame(rows, "batch_id long, line_no long, line string").coalesce(1)
        new.write.mode("append").parquet(source)
        typed, bad = ingest_lines_stream(spark, source, new.schema, batches, out)
    assert sorted((r.batch_id, r.line_no) for r in typed.collect()) == [(1, i) for i in range(2, 6)]
    assert [(r.batch_id, r.line_no, r.reason) for r in bad.collect()] == [(2, 2, "field_count")]
    assert spark.read.parquet(f"{out}/typed").count() == 4 and spark.read.parquet(f"{out}/quarantine").count() == 1
