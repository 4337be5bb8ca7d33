"""Session settings and shared work folders.

Every job reads and writes times in UTC, so :func:`use_utc` pins the session
zone before any date is formatted or truncated.

Jobs that land intermediate or final data write below the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage that all
executors and the driver can reach. :func:`work_root` reads that setting. Only
a local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Session settings for large inputs: adaptive execution with skew handling,
# input splits and shuffle partitions sized for executor memory.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
}


def tune_for_scale(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply :data:`SCALE_SETTINGS` (plus ``overrides``) to a session that reads large inputs.

    With adaptive execution the shuffle partition count is an upper bound:
    small stages are coalesced to about 256 MB per task, and skewed join
    partitions are split.
    """
    for key, value in {**SCALE_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs, checkpoints and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the session names it. A local-mode
    session without it gets a fresh folder, which is also registered as the
    context's checkpoint directory. On a cluster the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} must name a shared folder (for example on HDFS or S3) "
            "for jobs that write intermediate data"
        )
    folder = tempfile.mkdtemp(prefix="gridpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def content_version(spark: SparkSession, path: str) -> str:
    """A short name for the files of a table as they are now, by their paths, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    mark = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.lower(F.hex(F.coalesce(mark, F.lit(0))))).first()[0]


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def local_path(uri: str) -> str:
    """Local file-system path of a ``file:`` URI (other paths unchanged)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
