"""Session construction and the shared working folder used for checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "retainly",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect.

    Timestamps are handled in UTC and adaptive query execution is on, so
    shuffle partition counts and skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_WORK_DIRS: dict[str, str] = {}


def use_work_dir(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` as this application's work folder from now on."""
    folder = folder.rstrip("/")
    _WORK_DIRS[spark.sparkContext.applicationId] = folder
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{folder}/rdd-checkpoints")
    return folder


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job tables.

    The cluster names it in ``spark.checkpoint.dir``; a folder chosen with
    ``use_work_dir`` takes precedence. Without either, a checkpoint folder
    set on the SparkContext is used, and only a local-mode session gets a
    fresh private folder (a cluster run without a shared folder fails).
    """
    app = spark.sparkContext.applicationId
    if app in _WORK_DIRS:
        return _WORK_DIRS[app]
    configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return use_work_dir(spark, configured)
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        folder = context_dir.rstrip("/") + "/retainly"
        _WORK_DIRS[app] = folder
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder")
    return use_work_dir(spark, tempfile.mkdtemp(prefix="retainly-"))


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's output and checkpoint under the shared folder.

    Passing the same ``run_id`` again resumes that job where it stopped; a new
    id starts a fresh run.
    """
    return f"{work_dir(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of ``job`` and read back: computed once,
    however often it is used, and re-read if an executor is lost."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stable_run_id(*parts: str) -> str:
    """Run id derived from the job inputs, so running a job again resumes it."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def input_digest(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and modification times of the files at ``path``, so
    that what was derived from other files is not taken for current."""
    files = spark.read.format("binaryFile").load(path)
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime")
                                             .cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1]}"


def new_attempt(parent: str) -> str:
    """A fresh folder name under ``parent`` for one write attempt."""
    return f"{parent.rstrip('/')}/attempt={uuid.uuid4().hex}"


def log_attempt(spark: SparkSession, log_path: str, key: str, path: str) -> None:
    """Record that ``path`` holds a complete result for ``key`` (append-only)."""
    spark.createDataFrame([(key, path)], "key string, path string") \
        .write.mode("append").parquet(log_path)


def read_if_written(spark: SparkSession, schema, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path doesn't exist. Any other
    error is raised: a table that can't be read just now is not an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def find_attempt(spark: SparkSession, log_path: str, key: str) -> str | None:
    """The recorded complete result for ``key``, if any (the log is tiny)."""
    log = read_if_written(spark, "key string, path string", log_path)
    if log is None:
        return None
    row = log.where(log.key == key).agg({"path": "min"}).first()
    return None if row is None else row[0]


def make_importable_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package in a local-mode session.

    Workers take PYTHONPATH from the context's environment; the folder holding
    the package is added there. On a cluster the package is expected to be
    installed on the executors (or shipped with --py-files).
    """
    import os
    import retainly
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(retainly.__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (root, current) if p)
