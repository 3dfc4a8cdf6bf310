"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and ANSI casts so a malformed value fails instead of becoming NULL.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Day-partitioned history tables have thousands of folders; list them with
    # a bounded number of parallel tasks rather than one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "starcheck", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session for tests and single-machine runs; the web UI stays off.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` when the installation
    does not already name a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if checkpoint_dir and not SparkSession.getActiveSession():
        from pyspark import SparkConf

        if not SparkConf().get("spark.checkpoint.dir", None):
            builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Intermediate tables, stream state and default warehouse output live under
    it, so every executor can read what another one wrote.  The setting must
    be present; the library never falls back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_id() -> str:
    """A fresh identifier for one run of a job."""
    return uuid.uuid4().hex[:16]


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    A reliable checkpoint survives the loss of executors, unlike a local one,
    and lets two writes of one intermediate result read it instead of
    recomputing it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` as Parquet into the shared folder and continue from the files.

    They take a fraction of a checkpoint's space, readers load only the columns they
    need, and their size is known: a small table is broadcast, so what it is joined
    with need not be shuffled.  Order and partitioning of the rows are not kept.
    """
    path = f"{shared_dir(df.sparkSession)}/steps/{new_run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
