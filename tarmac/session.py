"""Session helpers.

Library code never creates machine-local scratch space: intermediate tables and
stream checkpoints go to the shared folder named by ``spark.checkpoint.dir``. When a
session names none, they go under the catalog's warehouse folder
(``spark.sql.warehouse.dir``); on a cluster that must not be a local path.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make ``DataFrame.checkpoint`` use the cluster's shared checkpoint folder.

    The folder is read from the session; ``fallback`` is only used when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = shared_root(spark, fallback)
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def shared_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` when the session names it, else ``fallback``, else a
    ``_checkpoints`` folder under the warehouse folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    if fallback:
        return fallback
    warehouse = spark.conf.get(WAREHOUSE_CONF, None)
    one_machine = re.match(r"local(\[|$)", spark.sparkContext.master)
    if not warehouse or not one_machine and re.match("(file:)?/", warehouse):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    return f"{warehouse.rstrip('/')}/_checkpoints"


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    Nothing is created here; writers create the folder on first write.
    """
    root = shared_root(spark)
    return f"{root.rstrip('/')}/tarmac-{purpose}-{uuid.uuid4().hex[:12]}"
