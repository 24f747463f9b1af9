"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster launcher may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "larder",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_FOLDERS: dict[str, str] = {}


def _configured_folder(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also set as the
    context's checkpoint folder when it is not set yet.

    On a local session with no setting, a fresh folder is made once per
    application and used, so single-machine runs and tests work; a cluster
    session must name a shared folder, because a machine-local one does not
    survive a lost executor.
    """
    sc = spark.sparkContext
    base = _configured_folder(spark)
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running larder jobs on a cluster")
        base = _LOCAL_FOLDERS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="larder-checkpoint-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base


def work_path(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for a job's written tables, under the shared checkpoint folder.

    The path depends only on the setting and the job, so a later session
    finds the tables an earlier one wrote. ``fresh`` adds a unique run id,
    for outputs that must not be shared between runs (streaming checkpoints
    of independent runs).
    """
    base = checkpoint_dir(spark).rstrip("/") + "/larder/" + job
    return base + "/run-" + uuid.uuid4().hex if fresh else base
