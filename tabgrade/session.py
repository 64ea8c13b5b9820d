"""Session settings and the shared work folder.

Jobs that write intermediate tables, model stores or streaming checkpoints do
so below the folder the cluster names in ``spark.checkpoint.dir``, so that a
lost executor or a restarted driver finds them again.  Only a local session
(tests, a laptop) gets a private temporary folder when that setting is unset.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tabgrade",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session configured for these jobs (AQE, UTC, no UI, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Shuffle partitions are sized by adaptive execution towards this many
        # bytes each; set spark.sql.shuffle.partitions high (e.g. a few per core)
        # on a large cluster and let it coalesce.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a private temporary folder is set as the
    checkpoint directory; on a cluster an unset value is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabgrade-"))
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job's outputs."""
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", purpose)
    return f"{checkpoint_root(spark)}/{tag}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, purpose: str, *parts: str) -> str:
    """A folder below ``spark.checkpoint.dir`` whose name depends only on its arguments.

    Used for state that later jobs look up again, in other sessions too, such as
    the model store trained from one set of tables.
    """
    base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    names = [re.sub(r"[^A-Za-z0-9_.-]+", "_", p).strip("_") or "_" for p in (purpose, *parts)]
    # cleaned names may meet, digests of the full ones don't
    digest = hashlib.sha256("\0".join(parts).encode()).hexdigest()[:12]
    return "/".join([base.rstrip("/"), *names]) + f"-{digest}"
