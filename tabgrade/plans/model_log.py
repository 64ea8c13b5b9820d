"""Jobs over the model-save log and the scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabgrade.operators import registry as RG
from tabgrade.sources.tables import read_table


def model_key_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every request's model key: default, fallback or strict-mode error."""
    resolved = RG.key_resolution(read_table(spark, root, "score_requests"))
    return resolved.select("request_id", resolved["model_key"].alias("requested_key"),
                           "resolved_key", "fallback", "error")


def requests_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Requests per month and resolved key, with fallbacks and failures."""
    return RG.requests_per_key(read_table(spark, root, "score_requests"))


def current_model_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The save in force under each model key."""
    return RG.current_saves(read_table(spark, root, "model_saves"))


def model_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The batches each current model was trained on, with role and size."""
    return RG.model_lineage(read_table(spark, root, "model_saves"),
                            read_table(spark, root, "lab_batches"),
                            read_table(spark, root, "lab_samples"))


_RESOLVED_SQL = """
r AS (SELECT *,
        CASE WHEN model_key IS NULL THEN 'dst'
             WHEN model_key IN ('lgr', 'rfc', 'dst', 'gbt') THEN model_key
             WHEN NOT COALESCE(strict, FALSE) THEN 'dst' END AS resolved_key,
        model_key IS NOT NULL AND model_key NOT IN ('lgr', 'rfc', 'dst', 'gbt')
          AND NOT COALESCE(strict, FALSE) AS fallback,
        model_key IS NOT NULL AND model_key NOT IN ('lgr', 'rfc', 'dst', 'gbt')
          AND COALESCE(strict, FALSE) AS error
      FROM score_requests)"""

MODEL_KEY_RESOLUTION_SQL = "WITH " + _RESOLVED_SQL + """
SELECT request_id, model_key AS requested_key, resolved_key, fallback, error FROM r"""

REQUESTS_PER_KEY_SQL = "WITH " + _RESOLVED_SQL + """
SELECT CAST(date_trunc('month', timezone('UTC', requested_at)) AS DATE) AS month, resolved_key,
       COUNT(*) AS requests, COUNT(*) FILTER (WHERE fallback) AS fallbacks,
       COUNT(*) FILTER (WHERE error) AS failures
FROM r GROUP BY ALL"""

_CURRENT_SQL = """
d AS (SELECT DISTINCT * FROM model_saves),
c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_key ORDER BY saved_at DESC, save_id DESC)
             AS rk, COUNT(*) OVER (PARTITION BY model_key) AS n_saves FROM d)"""

CURRENT_MODEL_PER_KEY_SQL = "WITH " + _CURRENT_SQL + """
SELECT model_key, save_id, saved_at, store_uri, train_batches, n_saves FROM c WHERE rk = 1"""

MODEL_LINEAGE_SQL = "WITH " + _CURRENT_SQL + """,
cur AS (SELECT model_key, save_id, UNNEST(list_distinct(train_batches)) AS batch_id
        FROM c WHERE rk = 1),
rows AS (SELECT batch_id, COUNT(*) AS n FROM lab_samples GROUP BY batch_id)
SELECT cur.model_key, cur.save_id, cur.batch_id, lower(trim(b.role)) AS role,
       CAST(COALESCE(rows.n, 0) AS BIGINT) AS rows
FROM cur LEFT JOIN lab_batches b ON b.batch_id = cur.batch_id
LEFT JOIN rows ON rows.batch_id = cur.batch_id"""
