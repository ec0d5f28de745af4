"""Session helpers: shipping this package to executors and locating shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED_FLAG = "spark.courtline.shipped"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Make ``courtline`` importable in Python workers (once per session).

    The package is zipped next to the driver and handed to ``addPyFile``, which
    distributes it to every executor, so jobs work whatever directory or
    interpreter path the workers start with.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="courtline-code-")
    archive = os.path.join(archive_dir, "courtline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")


def limit_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches that Python workers get to ``BATCH_BYTES``, unless the session sets a limit.

    Spark else counts rows only, and 10,000 pages can take gigabytes.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """Cluster-visible folder for job state: the session's checkpoint directory.

    Falls back to the SQL warehouse directory when no checkpoint directory is set,
    and registers it as the checkpoint directory so ``checkpoint()`` works. On a cluster a
    local warehouse is no such folder, so ``spark.checkpoint.dir`` must be set there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_courtline"
        if base.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and cut its lineage, for jobs that iterate."""
    context = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the shared directory for one job run."""
    return f"{shared_dir(spark)}/courtline-runs/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "courtline") -> SparkSession:
    """A local session configured like the tests and benchmarks use it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
