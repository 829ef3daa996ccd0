"""Session settings and the shared work folder used for lineage cuts and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job: adaptive execution (partition
# coalescing, skew-join splitting, broadcast switch at run time), UTC time,
# Arrow transfer for the few pandas UDFs, and removal of checkpoint files
# by Spark's cleaner once no DataFrame refers to them any more.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster the caller passes its own master and a shuffle partition
    count sized to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.master(master).appName("lodestar")
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    If the session has no checkpoint folder (a local test run), a fresh
    temporary folder is made and set; on a cluster the setting must exist,
    because a machine-local folder would not be seen by other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lodestar-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the shared folder for a job's output tables.

    ``fresh=True`` adds a unique run id so that concurrent or repeated
    runs never write into each other's folders.
    """
    base = shared_dir(spark)
    pieces = [base, "lodestar"]
    if fresh:
        pieces.append(f"run-{uuid.uuid4().hex[:12]}")
    pieces.extend(parts)
    return "/".join(pieces)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system the session writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the session's file system ([] if absent)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 marker file (manifests, commit markers) through Hadoop FS."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where an expensive intermediate (current order state, user
    profiles) feeds several branches of one job: Catalyst prunes each branch
    differently, so without this the intermediate would be recomputed per
    branch.  The checkpoint lives in ``spark.checkpoint.dir``, so a lost
    executor costs a re-read, not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
