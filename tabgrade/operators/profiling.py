"""Column profiles of the measurement rows.

Each profile is one aggregation: the measurement columns are unpivoted into
``(feature, value)`` pairs inside the scan stage, and a grouped aggregate with
map-side partial aggregation reduces them, so a hot batch or value never lands
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgrade.functions.columns import present
from tabgrade.session import checkpoint_root
from tabgrade.settings import LABEL, MEASUREMENTS

# Rank error of approximate quantiles as a share of the rows: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def long_values(df: DataFrame, features: Sequence[str] = MEASUREMENTS,
                ids: Sequence[str] = ()) -> DataFrame:
    """``(*ids, feature, value)`` with one row per row and measurement."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        list(ids), list(features), "feature", "value")


def feature_summary(samples: DataFrame, features: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Per measurement: rows, nulls, NaNs, and min/max/mean/sample stddev of present values."""
    v = F.col("value")
    ok = F.when(present(v), v)
    names = samples.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    found = (long_values(samples, features).groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.isnan(v)).alias("nans"),
        F.min(ok).alias("min"), F.max(ok).alias("max"),
        F.avg(ok).alias("mean"), F.stddev_samp(ok).alias("stddev")))
    return names.join(found, "feature", "left").fillna(0, ["rows", "nulls", "nans"])


def mean_and_spread(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, feature, mean, stddev)`` over present values of long-form measurements."""
    ok = F.when(present("value"), F.col("value"))
    return values.groupBy(*by, "feature").agg(F.avg(ok).alias("mean"),
                                              F.stddev_samp(ok).alias("stddev"))


def drift(rows: DataFrame, baseline: Column, current: Column,
          features: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Each measurement's mean and spread on ``current`` rows against ``baseline`` rows.

    ``baseline`` and ``current`` are conditions on ``rows``; one scan feeds
    both sides.  shift = (current mean − baseline mean) / baseline stddev,
    null when that stddev is zero or unknown.
    """
    side = F.when(baseline, F.lit("train")).when(current, F.lit("score"))
    tagged = rows.select(side.alias("side"), *features).where(F.col("side").isNotNull())
    stats = mean_and_spread(long_values(tagged, features, ids=["side"]), ["side"])
    per_feature = stats.groupBy("feature").agg(
        F.max(F.when(F.col("side") == "train", F.col("mean"))).alias("train_mean"),
        F.max(F.when(F.col("side") == "train", F.col("stddev"))).alias("train_stddev"),
        F.max(F.when(F.col("side") == "score", F.col("mean"))).alias("score_mean"),
        F.max(F.when(F.col("side") == "score", F.col("stddev"))).alias("score_stddev"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(per_feature, "feature", "left")
    shift = F.when(F.col("train_stddev") != 0,
                   (F.col("score_mean") - F.col("train_mean")) / F.col("train_stddev"))
    return out.select("feature", "train_mean", "train_stddev", "score_mean", "score_stddev",
                      shift.alias("shift"))


def approx_quantiles(samples: DataFrame, probabilities: Sequence[float],
                     features: Sequence[str] = MEASUREMENTS,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(feature, q, value)``: approximate quantiles of each measurement's present values.

    The rank error is at most ``N / accuracy``; quantile summaries are merged
    across tasks, so no task holds more than its own summary.
    """
    ok = F.when(present("value"), F.col("value"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    per_feature = long_values(samples, features).groupBy("feature").agg(
        F.percentile_approx(ok, probs, accuracy).alias("values"))
    names = samples.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (names.join(per_feature, "feature", "left")
            .select("feature", F.posexplode(probs).alias("i", "q"), "values")
            .select("feature", "q", F.col("values")[F.col("i")].alias("value")))


def approx_medians(rows: DataFrame, by: str, columns: Sequence[str],
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(by, n, median_<col>...)``: exact row count and approximate medians per group."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs.append(F.percentile_approx(F.when(present(c), F.col(c)), 0.5, accuracy)
                    .alias(f"median_{c}"))
    return rows.groupBy(by).agg(*aggs)


def _increasing_fit(share, targets, np, tolerance: float = 0.02):
    """Strictly increasing positions in ``share`` (a non-decreasing array), one per target,
    that minimise the total excess of |share - target| over ``tolerance`` and then the
    total deviation (a dynamic program over targets and positions)."""
    dev = np.abs(share[None, :] - targets[:, None])
    cost = np.maximum(dev - tolerance, 0.0) * 1e3 + dev
    positions = np.arange(share.size)
    total = cost[0].copy()
    links = []
    for j in range(1, targets.size):
        running = np.minimum.accumulate(total)
        at = np.maximum.accumulate(np.where(total == running, positions, -1))
        best_before = np.concatenate(([np.inf], running[:-1]))
        links.append(np.concatenate(([-1], at[:-1])))
        total = cost[j] + best_before
    picked = [int(np.argmin(total))]
    for link in reversed(links):
        picked.append(int(link[picked[-1]]))
    return np.array(picked[::-1])


def _cut_points(bins: int):
    """Cut points from the values of one measurement that lie near a target (a small pandas group)."""
    import numpy as np
    import pandas as pd

    def pick(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        v, place = pdf["value"].to_numpy(dtype=float), pdf["place"].to_numpy()
        followed = np.flatnonzero(np.diff(place) == 1)  # a cut lies between neighbouring values
        mids = (v[followed] + v[followed + 1]) / 2.0
        if pdf["n_distinct"].iloc[0] > bins:
            share = pdf["share"].to_numpy(dtype=float)[followed]
            mids = mids[_increasing_fit(share, np.arange(1, bins) / bins, np)]
        return pd.DataFrame({"feature": [pdf["feature"].iloc[0]],
                             "thresholds": [[float(x) for x in mids]]})

    return pick


def cumulative_shares(counts: DataFrame, accuracy: int = QUANTILE_ACCURACY, halvings: int = 6) -> DataFrame:
    """Add to ``(feature, value, n)``, one row per distinct value, its ``place`` from 1 and the
    ``share`` of rows at or below it.

    Values are halved ``halvings`` times into ranges of about equally many; ranges
    are summed first, so that no task orders a whole measurement.
    """
    parts = 2 ** halvings
    probs = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(halvings))])
    limits = counts.groupBy("feature").agg(F.percentile_approx("value", probs, accuracy).alias("limits"))
    ranged = (counts.join(F.broadcast(limits), "feature")  # one row per measurement
              .withColumn("part", F.aggregate(steps, F.lit(0), lambda at, step: F.when(
                  F.get("limits", at + step - 1) < F.col("value"), at + step).otherwise(at))).drop("limits"))
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    sums = ranged.groupBy("feature", "part").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values"))
    offsets = sums.select("feature", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                          F.coalesce(F.sum("values").over(before), F.lit(0)).alias("values_before"),
                          F.sum("rows").over(whole).alias("total"))
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(offsets), ["feature", "part"])  # at most ``parts`` rows per measurement
            .select("feature", "value", "n",
                    (F.col("values_before") + F.row_number().over(Window.partitionBy("feature", "part").orderBy("value"))).alias("place"),
                    ((F.col("rows_before") + F.sum("n").over(within)) / F.col("total")).alias("share")))


def split_candidates(rows: DataFrame, features: Sequence[str] = MEASUREMENTS,
                     max_bins: int = 32, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(feature, thresholds)``: up to ``max_bins - 1`` cut points per measurement, so that
    each bin holds about the same share of rows, as histogram-based tree learners bin
    continuous features.

    A measurement with at most ``max_bins`` distinct values gets the midpoints
    between consecutive values.  Otherwise there are ``max_bins - 1`` cuts, each
    the midpoint after a distinct value, chosen strictly increasing so that the
    share of values at or below cut j stays within 0.02 of j / max_bins
    wherever the ties allow, and as close as they allow elsewhere (a value
    holding a large share of rows can make 0.02 unreachable).

    Shares are exact.  As the other cuts take fewer than ``max_bins`` places, cut j
    lies within that many places of where the share passes j / max_bins; only those
    values are gathered per measurement, however many there are.
    """
    checkpoint_root(rows.sparkSession)  # both tables below are read several times
    values = long_values(rows, features).where(present("value"))
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    shares = cumulative_shares(counts, accuracy).checkpoint()
    passed = F.array(*[F.min(F.when(F.col("share") >= j / max_bins, F.col("place"))) for j in range(1, max_bins)])
    targets = shares.groupBy("feature").agg(passed.alias("passed"), F.max("place").alias("n_distinct"))
    near = (shares.join(F.broadcast(targets), "feature")  # one row per measurement
            .where(F.exists("passed", lambda p: F.abs(F.col("place") - p) <= max_bins)))
    found = (near.select("feature", "value", "place", "share", "n_distinct").groupBy("feature")
             .applyInPandas(_cut_points(max_bins), "feature string, thresholds array<double>"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (names.join(found, "feature", "left")
            .select("feature", F.coalesce("thresholds", F.array().cast("array<double>"))
                    .alias("thresholds")))


def label_purity(rows: DataFrame, features: Sequence[str] = MEASUREMENTS,
                 label: str = LABEL) -> DataFrame:
    """How far each candidate column determines the label on its own.

    For every measurement and the label itself: distinct values, purity (the
    share of rows whose label is the commonest label among rows with the same
    candidate value), ``determines`` (purity 1) and ``equals_label`` (the
    candidate equals the label on every row).  A measurement with purity 1 is
    a leaked label.
    """
    candidates = [*features, label]
    long = (rows.select(F.col(label).alias("_label"),
                        *[F.col(c).cast("double").alias(c) for c in candidates])
            .unpivot(["_label"], candidates, "candidate", "value"))
    per_label = long.groupBy("candidate", "value", "_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(F.col("value") == F.col("_label").cast("double")).alias("same"))
    per_value = per_label.groupBy("candidate", "value").agg(
        F.max("n").alias("top"), F.sum("n").alias("n"), F.bool_and("same").alias("same"))
    per_candidate = per_value.groupBy("candidate").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.try_divide(F.sum("top").cast("double"), F.sum("n")).alias("purity"),
        F.bool_and("same").alias("equals_label"))
    return per_candidate.select(
        "candidate", "distinct_values", "purity",
        F.coalesce(F.col("purity") == 1.0, F.lit(False)).alias("determines"),
        F.coalesce("equals_label", F.lit(False)).alias("equals_label"))


def share_within(df: DataFrame, by: Sequence[str], count_col: str = "n") -> DataFrame:
    """Add ``share`` = count / total count of the same ``by`` group (over aggregated rows)."""
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return df.withColumn("share", F.try_divide(F.col(count_col).cast("double"), total))
