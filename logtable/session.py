"""Spark session settings and the shared work folder.

Every job that writes (snapshots, reject tables, streaming sinks, checkpoints)
writes under the shared folder named by ``spark.checkpoint.dir``. On a cluster
that setting names a shared file system; only when it is unset (local runs and
tests) does :func:`work_root` fall back to a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution (coalescing
# small shuffles, splitting skewed join partitions) and Arrow for pandas work.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Generated methods above the JVM's JIT size limit (8000 bytes) run
    # interpreted; past this limit Spark compiles the operators one by one instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "logtable") -> SparkSession:
    """A session with the recommended settings; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               # Decode plans compile many small projections; keep them cached.
               .config("spark.sql.codegen.cache.maxEntries", "1000"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply settings the decode plans rely on, where the session leaves Spark's default.

    The Avro decode is a deep chain of projections; with the default method
    limit its generated code is too large for the JIT compiler.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "65535":
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    # JSON objects may name a field twice; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; set a local one only if unset."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="logtable-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder under the shared root where jobs keep their outputs and stream state."""
    return os.path.join(strip_scheme(checkpoint_root(spark)), "logtable")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of one job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def strip_scheme(path: str) -> str:
    """Local paths come back from Spark as file: URIs; keep other schemes as they are."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Workers unpickle functions that refer to the package by module name. On a
    cluster the package is shipped with ``--py-files`` when the job is
    submitted; in local mode this adds a zip of it once per context.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or getattr(sc, "_logtable_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="logtable-package-")
    archive = os.path.join(target, "logtable.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._logtable_shipped = True


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet under the shared work folder and continue from that copy.

    Used where a plan reads one expensive intermediate (a decoded topic) more
    than once: it is computed once, in one job, and its lineage is cut, so a
    lost executor re-reads the written copy instead of decoding the topic again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df, name: str, partition_by: list[str] | None = None, path: str | None = None):
    """Write ``df`` as a Parquet table (a fresh folder under the work root unless
    ``path`` is given) and return the table read back from storage.

    An existing ``path`` is an error: nothing is ever overwritten.
    """
    spark = df.sparkSession
    target = path or fresh_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    # The schema is given, so an empty table reads back as well.
    return spark.read.schema(df.schema).parquet(target)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names (local, HDFS, object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Full paths of the entries directly under ``path`` whose names start with ``prefix``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix):
            out.append(f"{path.rstrip('/')}/{name}")
    return sorted(out)


def write_batch_once(df, path: str) -> None:
    """Write one micro-batch's output to ``path`` unless a complete copy is there.

    A batch replayed after a restart produces the same rows; its earlier,
    complete output is kept. Output left incomplete by an earlier attempt of
    the same batch of the same query is replaced.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        # The stream keeps its state only if the batch is computed all the same.
        df.write.format("noop").mode("append").save()
        return
    df.write.mode("overwrite").parquet(path)


def stored_batch(spark: SparkSession, batch, name: str):
    """A micro-batch computed once and in full, which its state needs even in a replay, and read back with ``spark``.

    The session of a micro-batch has settings of its own, such as no adaptive plans.
    """
    path = fresh_dir(spark, name)
    batch.write.parquet(path)
    return spark.read.schema(batch.schema).parquet(path)
