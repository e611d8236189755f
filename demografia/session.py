"""Session construction and the shared storage folder for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime join conversion,
# partition coalescing and skew-join splitting), UTC session time and Arrow
# transfer for the few pandas-backed steps. Streams keep their state, which grows
# with the register, in RocksDB instead of on the executors' heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "demografia",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster, leave ``master`` to spark-submit by passing ``None`` and
    size ``shuffle_partitions`` to the data: about one partition per
    128-256 MB of shuffled input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Folder for written tables, streaming checkpoints and lineage cuts.

    This is the shared folder the cluster names in ``spark.checkpoint.dir``.
    When the setting is absent, a local-mode session (tests, a laptop) gets a
    fresh scratch folder; any other session must configure it, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="demografia-"))
    return sc.getCheckpointDir().rstrip("/")


def dataset_folder(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for one derived table of the export found in ``source_dir``.

    Tables derived from different exports never share a folder, so a job on
    one export cannot overwrite another export's results.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([storage_root(spark), "demografia", tag, *parts])


def stored(table: DataFrame) -> DataFrame:
    """Write ``table`` to a new folder of the shared storage and read it back.

    For tables used more than once: they are computed once, from the data as
    it is now, survive the loss of an executor, and Spark knows their real size
    when it chooses how to join them. Unlike a persisted table, it is never
    found again by a later query with the same plan.
    """
    spark = table.sparkSession
    path = f"{storage_root(spark)}/demografia/stored/{uuid.uuid4().hex}"
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def path_is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a directory on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def path_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(latest modification time, total bytes, file count) of a file or of
    every file under a directory: changes whenever the data does."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hadoop_path)
    if not status.isDirectory():
        return status.getModificationTime(), status.getLen(), 1
    latest = total = count = 0
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        f = files.next()
        latest = max(latest, f.getModificationTime())
        total += f.getLen()
        count += 1
    return latest, total, count
