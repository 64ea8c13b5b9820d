"""Model keys and the model-save log.

Keys are matched exactly: case and blanks count, so ``'DST'`` and ``' rfc'``
are unknown keys.  No key means the default model; an unknown key falls back
to the default with a warning, or fails when the request is strict.  A later
save under a key replaces the earlier one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrade.functions.columns import normalized_role, utc_month
from tabgrade.settings import DEFAULT_MODEL_KEY, MODEL_KEYS

log = logging.getLogger(__name__)


class UnknownModelKey(KeyError):
    """Raised for an unknown model key when strict resolution is asked for."""


def resolve_key(key: str | None, strict: bool = False) -> str:
    """Resolve one model key: None -> default; known -> itself; unknown -> default
    with a warning, or :class:`UnknownModelKey` when ``strict``."""
    if key is None:
        return DEFAULT_MODEL_KEY
    if key in MODEL_KEYS:
        return key
    if strict:
        raise UnknownModelKey(f"unknown model key {key!r}; known keys are {MODEL_KEYS}")
    log.warning("unknown model key %r, using %r instead", key, DEFAULT_MODEL_KEY)
    return DEFAULT_MODEL_KEY


def key_resolution(requests: DataFrame, key: str = "model_key", strict: str = "strict") -> DataFrame:
    """Add ``resolved_key``, ``fallback`` and ``error`` to every request.

    null key -> default; a known key -> itself; an unknown key -> default as a
    fallback, or no key and an error when the request is strict.
    """
    k = F.col(key)
    known = k.isin(*MODEL_KEYS)
    unknown = k.isNotNull() & ~known
    is_strict = F.coalesce(F.col(strict), F.lit(False))
    resolved = (F.when(k.isNull(), F.lit(DEFAULT_MODEL_KEY))
                .when(known, k)
                .when(~is_strict, F.lit(DEFAULT_MODEL_KEY)))
    return requests.select(
        "*", resolved.alias("resolved_key"),
        (unknown & ~is_strict).alias("fallback"),
        (unknown & is_strict).alias("error"))


def requests_per_key(requests: DataFrame) -> DataFrame:
    """Requests per UTC month and resolved key (null for failures), with fallbacks and failures."""
    resolved = key_resolution(requests)
    return resolved.groupBy(utc_month("requested_at").alias("month"), "resolved_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("fallback").alias("fallbacks"),
        F.count_if("error").alias("failures"))


def current_saves(saves: DataFrame) -> DataFrame:
    """The save in force per key: latest saved_at, ties to the larger save_id.

    Entries logged twice are identical and count once in ``n_saves``.  The
    choice is a ``max`` over an ordered struct, one partially aggregated pass.
    """
    latest = F.max(F.struct(
        F.col("saved_at").alias("k1"), F.col("save_id").alias("k2"),
        F.col("store_uri").alias("store_uri"), F.col("train_batches").alias("train_batches")))
    return saves.groupBy("model_key").agg(
        latest.alias("c"), F.count_distinct("save_id").alias("n_saves")).select(
        "model_key", F.col("c.k2").alias("save_id"), F.col("c.k1").alias("saved_at"),
        F.col("c.store_uri").alias("store_uri"), F.col("c.train_batches").alias("train_batches"),
        "n_saves")


def model_lineage(saves: DataFrame, batches: DataFrame, samples: DataFrame) -> DataFrame:
    """Per current model and distinct batch it was trained on: role (null if the batch is
    unknown) and the batch's row count (0 if it has none)."""
    current = current_saves(saves).select(
        "model_key", "save_id", F.explode(F.array_distinct("train_batches")).alias("batch_id"))
    rows = samples.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    roles = batches.select("batch_id", normalized_role("role").alias("role"))
    return (current.join(roles, "batch_id", "left").join(rows, "batch_id", "left")
            .select("model_key", "save_id", "batch_id", "role",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
