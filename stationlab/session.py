"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "stationlab.output.dir"


def build_session(master: str | None = None, app_name: str = "stationlab",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session tuned for the station jobs.

    AQE is on so that shuffle partitions coalesce and skewed join partitions
    (one station can hold a large share of all observations) are split at
    run time. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own, so a cluster never
    writes to a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationlab-checkpoints-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/outputs"


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier run used, for jobs that must not overwrite."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


# A file stream skips files older than this, measured from the newest one it has
# seen. Copies may keep old timestamps, so no real delay may reach it.
MAX_FILE_AGE = "36500d"


def stream_source(path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming the files at ``path``.

    A streaming file source watches a folder. When ``path`` names a single
    file, the stream watches its folder and admits only that file name.
    """
    trimmed = path.rstrip("/")
    if os.path.isfile(trimmed):
        return os.path.dirname(trimmed), os.path.basename(trimmed)
    return trimmed, None


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage of iterative jobs like a reliable checkpoint, but
    computes the input a single time (an RDD checkpoint recomputes it when
    saving unless it was cached). Every call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession):
    """Gives a function like ``materialize`` whose tables are deleted when the block ends.

    Nothing that leaves the block may still read them.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/tables/scratch-{uuid.uuid4().hex}"

    def store(df, name: str):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    try:
        yield store
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
