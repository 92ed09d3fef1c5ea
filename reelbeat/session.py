"""Session settings and the shared work folder the jobs write to.

Jobs never pick a machine-local folder on their own: intermediate tables, exports and stream
checkpoints go under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read
from the session. Only a local-mode session with no such folder gets a fresh one, so tests and
laptop runs work without setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of sides that turn out
# small, skew splitting, partition coalescing) and UTC as the wall-clock zone of the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "reelbeat", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key not in conf:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made on first use in local mode only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="reelbeat-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/reelbeat/{name}/{uuid.uuid4().hex}"
