"""Session helpers: recommended settings and the shared working folder.

Jobs that must write intermediate or output tables use the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). It is read from the session;
a private folder is created only when the setting is absent and Spark runs in
local mode, as on a laptop or in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "parcelrev",
                  extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (for laptops and tests)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a private one only locally."""
    context = spark.sparkContext
    path = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if not (path or current):
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="parcelrev-")
    if not current:
        # Spark adds a folder of its own under the path, so it is set once only.
        context.setCheckpointDir(path)
    return path or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "parcelrev-work", f"{name}-{uuid.uuid4().hex}")
