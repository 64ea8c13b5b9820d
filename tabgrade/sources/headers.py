"""Header lines of delimited batches: clean names, collisions, roles and binding.

Senders spell the same header many ways (quoted four times over, upper case,
padded with blanks).  Names are normalised once, and columns are bound to the
training features by name, never by position, so reordered or extra columns
cannot shift a measurement into the wrong feature, and the label can never be
taken for a feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabgrade.functions.columns import normalize_name, split_fields, trim_blanks
from tabgrade.settings import LABEL, MEASUREMENTS


def header_fields(lines: DataFrame) -> DataFrame:
    """``(batch_id, position, raw_name, name, collides)`` for each header field.

    ``lines`` carries ``batch_id, line_no, line, sep``; the header is line 1
    (a header delivered twice is identical and counts once).  ``collides`` is
    true when another position of the batch has the same normalised name.
    """
    header = lines.where(F.col("line_no") == 1).select("batch_id", "line", "sep").distinct()
    fields = header.select("batch_id", F.posexplode(split_fields("line", F.col("sep")))
                           .alias("pos", "raw"))
    named = fields.select("batch_id", (F.col("pos") + 1).cast("int").alias("position"),
                          trim_blanks("raw").alias("raw_name"),
                          normalize_name("raw").alias("name"))
    same_name = Window.partitionBy("batch_id", "name")
    return named.withColumn("collides", F.count(F.lit(1)).over(same_name) > 1)


def header_collisions(fields: DataFrame) -> DataFrame:
    """``(batch_id, name, positions)`` for every name a batch's header repeats."""
    return (fields.where("collides").groupBy("batch_id", "name")
            .agg(F.array_sort(F.collect_list("position")).alias("positions")))


def column_roles(fields: DataFrame, features: Sequence[str] = MEASUREMENTS,
                 label: str = LABEL) -> DataFrame:
    """``(batch_id, position, name, role)``: 'label' for the label column (by name),
    'feature' for a measurement, 'ignored' otherwise and for any repeated name."""
    role = (F.when(F.col("collides"), F.lit("ignored"))
            .when(F.col("name") == label, F.lit("label"))
            .when(F.col("name").isin(*features), F.lit("feature"))
            .otherwise(F.lit("ignored")))
    return fields.select("batch_id", "position", "name", role.alias("role"))


def header_layout(fields: DataFrame, features: Sequence[str] = MEASUREMENTS,
                  label: str = LABEL) -> DataFrame:
    """One row per batch with a header: field count, the position of each feature and the
    label (null when absent or repeated), and whether the header blocks ingestion."""
    def pos_of(name: str):
        return F.max(F.when((F.col("name") == name) & ~F.col("collides"), F.col("position")))

    aggs = [F.count(F.lit(1)).alias("n_header"),
            F.bool_or("collides").alias("has_collision"),
            F.count_if(F.col("name") == label).alias("label_count")]
    aggs += [pos_of(n).alias(f"pos_{n}") for n in (*features, label)]
    aggs += [F.count_if(F.col("name") == n).alias(f"cnt_{n}") for n in features]
    layout = fields.groupBy("batch_id").agg(*aggs)
    missing = F.lit(False)
    for n in features:
        missing = missing | (F.col(f"cnt_{n}") == 0)
    return layout.withColumn("bad_header", F.col("has_collision") | missing)


def align(batch_ids: DataFrame, fields: DataFrame, features: Sequence[str] = MEASUREMENTS,
          label: str = LABEL) -> DataFrame:
    """Bind each batch's columns to the feature order by name.

    One row per batch in ``batch_ids``: ``positions`` (1-based header position
    of each feature in feature order; null when absent or repeated),
    ``missing`` features, ``extra`` names (other than the label, in header
    order), ``has_label`` and ``ok`` (nothing missing, no repeated name).
    """
    per_batch = fields.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "name", "collides"))).alias("cols"))
    feats = F.array(*[F.lit(n) for n in features])
    cols = F.coalesce(F.col("cols"), F.array().cast(per_batch.schema["cols"].dataType))

    def position_of(name):
        hits = F.filter(cols, lambda c: c["name"] == name)
        return F.when(F.size(hits) == 1, hits[0]["position"])

    positions = F.transform(feats, lambda f: position_of(f))
    missing = F.filter(feats, lambda f: ~F.exists(cols, lambda c: c["name"] == f))
    extra = F.transform(
        F.filter(cols, lambda c: ~F.array_contains(feats, c["name"]) & (c["name"] != label)),
        lambda c: c["name"])
    has_label = F.exists(cols, lambda c: c["name"] == label)
    ok = (F.size(missing) == 0) & ~F.exists(cols, lambda c: c["collides"])
    return batch_ids.join(per_batch, "batch_id", "left").select(
        "batch_id", positions.cast("array<int>").alias("positions"), missing.alias("missing"),
        extra.alias("extra"), has_label.alias("has_label"), ok.alias("ok"))
