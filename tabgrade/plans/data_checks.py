"""Profiles and checks of the typed measurement rows and their batches.

These jobs look at the data before any model does: column profiles and
drift, class balance, repeated and re-measured rows, late arrivals, sample
numbers shared between training and holdout, leaked labels, and the rows
that cannot be used for features or labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrade.functions.columns import all_present, valid_label
from tabgrade.operators import batches as B
from tabgrade.operators import features as FT
from tabgrade.operators import profiling as P
from tabgrade.session import work_folder
from tabgrade.settings import HOLDOUT_ROLES, MEASUREMENTS, SCORE, TRAIN
from tabgrade.sources.tables import read_table, samples_of_roles, with_role, write_table

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement over all typed rows: rows, nulls, NaNs, min, max, mean, stddev."""
    return P.feature_summary(read_table(spark, root, "lab_samples"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (role, grade), null grade included, with the share within the role."""
    rows = with_role(read_table(spark, root, "lab_samples").select("batch_id", "quality"),
                     read_table(spark, root, "lab_batches"))
    counts = rows.groupBy("role", "quality").agg(F.count(F.lit(1)).alias("n"))
    return P.share_within(counts, ["role"]).select("role", "quality", "n", "share")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of each measurement in score batches against training batches."""
    rows = with_role(read_table(spark, root, "lab_samples"), read_table(spark, root, "lab_batches"),
                     how="inner")
    return P.drift(rows, F.col("role") == TRAIN, F.col("role") == SCORE)


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of every measurement (rank error at most 1e-4 of the rows)."""
    return P.approx_quantiles(read_table(spark, root, "lab_samples"), DECILES)


def approx_median_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Per grade of the training rows: exact rows and approximate medians of alcohol and
    volatile acidity."""
    rows = samples_of_roles(spark, root, [TRAIN]).where(valid_label())
    return P.approx_medians(rows, "quality", ["alcohol", "volatile_acidity"])


def approx_distinct_samples(spark: SparkSession, root: str) -> DataFrame:
    """Per role: exact rows and a HyperLogLog estimate (1% standard error) of distinct samples."""
    rows = with_role(read_table(spark, root, "lab_samples").select("batch_id", "sample_id"),
                     read_table(spark, root, "lab_batches"))
    return rows.groupBy("role").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("sample_id", rsd=0.01).cast("double").alias("distinct_estimate"))


def feature_split_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The 31 cut points per measurement that split training values into 32 even bins."""
    return P.split_candidates(samples_of_roles(spark, root, [TRAIN]), max_bins=32)


def label_leak_check(spark: SparkSession, root: str) -> DataFrame:
    """How far each measurement (and the label itself) determines the label on training rows."""
    rows = FT.training_rows(samples_of_roles(spark, root, [TRAIN]))
    return P.label_purity(rows)


def batch_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per table batch: role, rows, distinct lines, labelled rows, measurement range, late rows."""
    return B.batch_inventory(read_table(spark, root, "lab_batches"),
                             read_table(spark, root, "lab_samples"))


def declared_rows_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose announced row count differs from the lines received."""
    return B.declared_rows_mismatch(read_table(spark, root, "lab_batches"),
                                    read_table(spark, root, "lab_samples"),
                                    read_table(spark, root, "landing_lines"))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows, distinct rows, repeats and distinct sample numbers."""
    return B.duplicate_rows(read_table(spark, root, "lab_samples"))


def latest_measurement_per_sample(spark: SparkSession, root: str) -> DataFrame:
    """The current measurement row of every sample number, with its row count."""
    return B.latest_per_sample(read_table(spark, root, "lab_samples"))


def train_holdout_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Sample numbers with rows in both training and holdout batches."""
    rows = with_role(read_table(spark, root, "lab_samples"), read_table(spark, root, "lab_batches"),
                     how="inner")
    return B.train_holdout_overlap(rows, F.col("role") == TRAIN,
                                   F.col("role").isin(*HOLDOUT_ROLES))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature arrays of every row whose eleven measurements are present, label kept."""
    return FT.assemble_array(read_table(spark, root, "lab_samples"),
                             keep=("sample_id", "batch_id", "line_no"))


def validate_features(spark: SparkSession, root: str) -> DataFrame:
    """Rows that cannot be assembled, naming their null or NaN measurements.

    The rows are written to their own quarantine table, which is read back.
    """
    bad = FT.invalid_feature_rows(read_table(spark, root, "lab_samples"),
                                  keep=("sample_id", "batch_id", "line_no"))
    path = work_folder(spark, "feature_quarantine")
    write_table(bad, path)
    return spark.read.parquet(path)


def validate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Training rows whose label is null, negative or above 10, with the reason."""
    return FT.invalid_label_rows(samples_of_roles(spark, root, [TRAIN]),
                                 keep=("sample_id", "batch_id", "line_no"))


def training_rows_left_out(spark: SparkSession, root: str) -> DataFrame:
    """Per training batch: rows, rows left out for a missing measurement, rows left out for
    an unusable grade (null, negative or above 10), and the usable rows that remain."""
    rows = samples_of_roles(spark, root, [TRAIN])
    features_ok = all_present(MEASUREMENTS)
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~features_ok).alias("missing_measurement"),
        F.count_if(features_ok & ~valid_label()).alias("unusable_grade"),
        F.count_if(features_ok & valid_label()).alias("usable_rows"))


_ROLE_SQL = "lower(trim(b.role))"
_PRESENT = " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASUREMENTS)

FEATURE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS feature, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {m} IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE isnan({m})) AS nans,
       MIN({m}) FILTER (WHERE NOT isnan({m})) AS min, MAX({m}) FILTER (WHERE NOT isnan({m})) AS max,
       AVG({m}) FILTER (WHERE NOT isnan({m})) AS mean,
       STDDEV_SAMP({m}) FILTER (WHERE NOT isnan({m})) AS stddev
FROM lab_samples""" for m in MEASUREMENTS)

CLASS_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT {_ROLE_SQL} AS role, s.quality
           FROM lab_samples s LEFT JOIN lab_batches b ON s.batch_id = b.batch_id),
c AS (SELECT role, quality, COUNT(*) AS n FROM r GROUP BY role, quality)
SELECT role, quality, n, n / SUM(n) OVER (PARTITION BY role) AS share FROM c"""

FEATURE_DRIFT_SQL = "WITH r AS (SELECT " + _ROLE_SQL + """ AS role, s.*
  FROM lab_samples s JOIN lab_batches b ON s.batch_id = b.batch_id)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS feature, t.m AS train_mean, t.s AS train_stddev, c.m AS score_mean,
       c.s AS score_stddev, CASE WHEN t.s <> 0 THEN (c.m - t.m) / t.s END AS shift
FROM (SELECT AVG({m}) AS m, STDDEV_SAMP({m}) AS s FROM r
      WHERE role = 'train' AND NOT isnan({m})) t,
     (SELECT AVG({m}) AS m, STDDEV_SAMP({m}) AS s FROM r
      WHERE role = 'score' AND NOT isnan({m})) c""" for m in MEASUREMENTS)

BATCH_INVENTORY_SQL = """
WITH a AS (
  SELECT batch_id, COUNT(*) AS rows, COUNT(DISTINCT line_no) AS distinct_lines,
         COUNT(quality) AS labelled_rows, MIN(measured_at) AS first_measured,
         MAX(measured_at) AS last_measured,
         COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(measured_at)
                                > CAST(604800000000 AS BIGINT)) AS late_rows
  FROM lab_samples GROUP BY batch_id)
SELECT b.batch_id, lower(trim(b.role)) AS role, COALESCE(a.rows, 0) AS rows,
       COALESCE(a.distinct_lines, 0) AS distinct_lines,
       COALESCE(a.labelled_rows, 0) AS labelled_rows, a.first_measured, a.last_measured,
       COALESCE(a.late_rows, 0) AS late_rows
FROM lab_batches b LEFT JOIN a ON a.batch_id = b.batch_id
WHERE b.arrives_as = 'table'"""

DECLARED_ROWS_MISMATCH_SQL = r"""
WITH typed AS (SELECT batch_id, COUNT(DISTINCT line_no) AS n FROM lab_samples GROUP BY batch_id),
raw AS (SELECT batch_id, COUNT(DISTINCT line_no) AS n FROM landing_lines
        WHERE line_no > 1
          AND regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g') <> ''
        GROUP BY batch_id),
r AS (SELECT b.batch_id, b.declared_rows,
             CASE WHEN b.arrives_as = 'delimited' THEN COALESCE(raw.n, 0)
                  ELSE COALESCE(typed.n, 0) END AS received_rows
      FROM lab_batches b LEFT JOIN typed ON typed.batch_id = b.batch_id
      LEFT JOIN raw ON raw.batch_id = b.batch_id
      WHERE b.declared_rows IS NOT NULL)
SELECT batch_id, declared_rows, received_rows, received_rows - declared_rows AS diff
FROM r WHERE received_rows <> declared_rows"""

DUPLICATE_ROWS_SQL = """
WITH d AS (SELECT * , COUNT(*) AS copies FROM lab_samples GROUP BY ALL),
per AS (SELECT batch_id, SUM(copies) AS rows, COUNT(*) AS distinct_rows FROM d GROUP BY batch_id),
smp AS (SELECT batch_id, COUNT(DISTINCT sample_id) AS distinct_samples FROM lab_samples
        GROUP BY batch_id)
SELECT per.batch_id, CAST(rows AS BIGINT) AS rows, distinct_rows,
       CAST(rows - distinct_rows AS BIGINT) AS repeated, distinct_samples
FROM per JOIN smp USING (batch_id)"""

LATEST_MEASUREMENT_PER_SAMPLE_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY measured_at DESC NULLS LAST,
         received_at DESC, batch_id DESC, line_no DESC) AS rk,
         COUNT(*) OVER (PARTITION BY sample_id) AS n_rows
  FROM lab_samples)
SELECT sample_id, batch_id, line_no, measured_at, quality, alcohol, n_rows
FROM ranked WHERE rk = 1"""

_ROLE_ROWS = """
WITH r AS (SELECT lower(trim(b.role)) AS role, s.*
           FROM lab_samples s JOIN lab_batches b ON s.batch_id = b.batch_id)"""

TRAIN_HOLDOUT_OVERLAP_SQL = _ROLE_ROWS + """,
t AS (SELECT * FROM r WHERE role = 'train'),
h AS (SELECT * FROM r WHERE role IN ('validation', 'test')),
tc AS (SELECT sample_id, COUNT(*) AS train_rows FROM t GROUP BY sample_id),
hc AS (SELECT sample_id, COUNT(*) AS holdout_rows FROM h GROUP BY sample_id),
same AS (SELECT DISTINCT t.sample_id FROM t JOIN h ON t.sample_id = h.sample_id AND """ + \
    " AND ".join(f"t.{m} IS NOT DISTINCT FROM h.{m}" for m in MEASUREMENTS) + """)
SELECT tc.sample_id, train_rows, holdout_rows, same.sample_id IS NOT NULL AS identical
FROM tc JOIN hc USING (sample_id) LEFT JOIN same ON same.sample_id = tc.sample_id"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT sample_id, batch_id, line_no, [{', '.join(MEASUREMENTS)}]::DOUBLE[] AS features,
       quality AS label
FROM lab_samples WHERE {_PRESENT}"""

VALIDATE_FEATURES_SQL = f"""
SELECT sample_id, batch_id, line_no,
       list_filter([{', '.join(f"CASE WHEN {m} IS NULL OR isnan({m}) THEN '{m}' END"
                               for m in MEASUREMENTS)}], lambda x: x IS NOT NULL) AS bad_columns
FROM lab_samples WHERE NOT ({_PRESENT})"""

VALIDATE_LABELS_SQL = _ROLE_ROWS + """
SELECT sample_id, batch_id, line_no, quality,
       CASE WHEN quality IS NULL THEN 'null' WHEN quality < 0 THEN 'negative'
            ELSE 'out_of_range' END AS reason
FROM r WHERE role = 'train' AND (quality IS NULL OR quality < 0 OR quality > 10)"""

TRAINING_ROWS_LEFT_OUT_SQL = _ROLE_ROWS + f"""
SELECT batch_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE NOT ({_PRESENT})) AS missing_measurement,
       COUNT(*) FILTER (WHERE ({_PRESENT}) AND NOT COALESCE(quality BETWEEN 0 AND 10, FALSE))
         AS unusable_grade,
       COUNT(*) FILTER (WHERE ({_PRESENT}) AND quality BETWEEN 0 AND 10) AS usable_rows
FROM r WHERE role = 'train' GROUP BY batch_id"""

LABEL_LEAK_CHECK_SQL = _ROLE_ROWS + """,
u AS (SELECT * FROM r WHERE role = 'train' AND quality BETWEEN 0 AND 10 AND """ + _PRESENT + """),
l AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS candidate, CAST({c} AS DOUBLE) AS value, quality FROM u"
    for c in (*MEASUREMENTS, "quality")) + """),
pl AS (SELECT candidate, value, quality, COUNT(*) AS n FROM l GROUP BY ALL),
pv AS (SELECT candidate, value, MAX(n) AS top, SUM(n) AS n,
              BOOL_AND(value = CAST(quality AS DOUBLE)) AS same FROM pl GROUP BY ALL),
pc AS (SELECT candidate, COUNT(*) AS distinct_values, SUM(top) / SUM(n) AS purity,
              BOOL_AND(same) AS equals_label FROM pv GROUP BY candidate)
SELECT candidate, distinct_values, purity, purity = 1.0 AS determines, equals_label FROM pc"""
