"""Shared pieces of the streaming jobs: file sources, triggers and versioned tables.

Every job keeps its progress in a checkpoint folder. Sinks are either
Spark's file sink (exactly-once through its own commit log) or a
``foreachBatch`` writer that is idempotent per batch id: re-running a batch
after a failure rewrites the same output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retainly.session import job_dir, new_attempt, read_if_written, stable_run_id


def stream_files(spark: SparkSession, folder: str, schema: T.StructType,
                 pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (names matching ``pattern``) as a stream.

    The declared schema is applied; the source remembers which files it has
    read in the checkpoint, so a restart neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def delivered(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str]:
    """Folder and file-name pattern that ``table``'s files arrive under.

    A table of several files is a folder and is streamed itself. A table of one
    file is found by its name in the source folder, since a stream source must
    be a folder.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path, "*.parquet") if files.getFileStatus(at).isDirectory() else (
        source_dir, f"{table}.parquet")


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def default_paths(spark: SparkSession, job: str, *inputs: str) -> tuple[str, str]:
    base = job_dir(spark, job, stable_run_id(job, *inputs))
    return f"{base}/table", f"{base}/checkpoint"


class VersionedTable:
    """A table rewritten once per micro-batch, one version per batch id.

    ``write(df, batch_id)`` writes the version into a fresh attempt folder
    and only then appends (batch id, folder) to a small log. A version is
    visible to readers only once logged, so readers never see a half-written
    version; a batch replayed after a failure writes a new attempt instead of
    deleting the old one, and reads the version logged before its batch id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = f"{self.path}/_versions"

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, "batch_id long, path string", self.log)

    def latest_before(self, batch_id: int | None = None) -> str | None:
        log = self._log()
        if log is None:
            return None
        if batch_id is not None:
            log = log.where(F.col("batch_id") < batch_id)
        row = log.agg(F.max_by("path", F.struct("batch_id", "path"))).first()
        return None if row is None else row[0]

    def read(self, schema: T.StructType, before: int | None = None) -> DataFrame | None:
        path = self.latest_before(before)
        if path is None:
            return None
        return self.spark.read.schema(schema).parquet(path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = new_attempt(f"{self.path}/v={batch_id}")
        df.write.parquet(path)
        (self.spark.createDataFrame([(int(batch_id), path)], "batch_id long, path string")
         .write.mode("append").parquet(self.log))


class MergeOnReadTable:
    """A keep-the-latest-row-per-key table maintained as a base plus deltas.

    Each micro-batch writes only its own reduced rows as a delta (a fresh
    attempt folder) and logs the new version: (batch id, base folder, delta
    folders, row counts). Readers reduce base and deltas to the latest row
    per key. When the deltas hold more than ``compact_ratio`` times the base
    rows, the batch instead writes a new compacted base. Work per batch thus
    follows the batch size, with an occasional compaction; a replayed batch
    writes new attempts and reads the version logged before its batch id.
    """

    LOG_SCHEMA = ("batch_id long, base string, deltas array<string>, base_rows long, "
                  "delta_rows long")

    def __init__(self, spark: SparkSession, path: str, reduce, compact_ratio: float = 0.5):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = f"{self.path}/_versions"
        self.reduce = reduce
        self.compact_ratio = compact_ratio

    def _entry(self, before: int | None = None):
        log = read_if_written(self.spark, self.LOG_SCHEMA, self.log)
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        return log.orderBy(F.desc("batch_id"), "base").limit(1).first()

    def read(self, schema: T.StructType, before: int | None = None) -> DataFrame | None:
        entry = self._entry(before)
        if entry is None:
            return None
        paths = [entry["base"], *entry["deltas"]]
        rows = self.spark.read.schema(schema).parquet(*paths)
        return self.reduce(rows) if entry["deltas"] else rows

    def write(self, incoming: DataFrame, schema: T.StructType, batch_id: int) -> None:
        previous = self._entry(batch_id)
        delta_path = new_attempt(f"{self.path}/delta/b={batch_id}")
        reduced = self.reduce(incoming)
        reduced.write.parquet(delta_path)
        n_delta = self.spark.read.parquet(delta_path).count()
        if previous is None:
            entry = (int(batch_id), delta_path, [], n_delta, 0)
        else:
            deltas = [*previous["deltas"], delta_path]
            delta_rows = previous["delta_rows"] + n_delta
            if delta_rows > self.compact_ratio * max(previous["base_rows"], 1):
                base_path = new_attempt(f"{self.path}/base/b={batch_id}")
                rows = self.spark.read.schema(schema).parquet(previous["base"], *deltas)
                self.reduce(rows).write.parquet(base_path)
                entry = (int(batch_id), base_path, [],
                         self.spark.read.parquet(base_path).count(), 0)
            else:
                entry = (int(batch_id), previous["base"], deltas, previous["base_rows"],
                         delta_rows)
        self.spark.createDataFrame([entry], self.LOG_SCHEMA).write.mode("append").parquet(self.log)
