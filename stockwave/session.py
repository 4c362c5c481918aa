"""Session settings and the shared work folder for written tables.

Jobs that must persist results (tables, checkpoints, streaming state) write
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder is shared storage, so a lost executor never loses committed
output.  Only a local-mode session without the setting gets a fresh
temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at scale.  Adaptive execution re-plans joins
# from runtime sizes (broadcasting only sides measured below
# spark.sql.autoBroadcastJoinThreshold), splits skewed shuffle partitions
# and coalesces small ones toward the advisory size, so the initial shuffle
# partition count can be set high (about input bytes / 128 MB) without
# producing tiny tasks.  Scans split files into 256 MB partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state of many keys lives on disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings in RECOMMENDED_CONF on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder,
    which is then recorded in the session.  A cluster session without it is
    an error, because a machine-local folder would not survive executor loss.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    local = tempfile.mkdtemp(prefix="stockwave-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work folder for one run of ``name``."""
    return f"{work_dir(spark)}/stockwave/{name}/{uuid.uuid4().hex}"


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    The written table cuts the lineage: later stages and retries start from
    committed files instead of recomputing the whole plan.  Its columns are
    known, so no job has to look them up in the files.
    """
    spark = df.sparkSession
    target = path or new_run_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write committed (they hold ``_SUCCESS``), sorted."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return [] if found is None else sorted(str(s.getPath().getParent().toString()) for s in found)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder that this library wrote, creating the target's parent."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop.Path(target).getParent())
    if not fs.rename(hadoop.Path(source), hadoop.Path(target)):
        raise OSError(f"could not move {source} to {target}")
