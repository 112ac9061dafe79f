"""Streaming jobs over delivered subscriber extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainly.functions.columns import churn_flag, rate_pct
from retainly.sources.tables import SUBSCRIBER_SCHEMA
from retainly.streaming.common import (
    MergeOnReadTable, VersionedTable, run_until_caught_up, stream_files,
)


class ExtractSchemaError(ValueError):
    """A delivered extract file does not carry the declared columns and types."""


def check_extract_files(spark: SparkSession, folder: str, pattern: str,
                        schema: T.StructType = SUBSCRIBER_SCHEMA) -> int:
    """Fail when any delivered file's columns or types differ from ``schema``.

    Only file footers are read: the file listing comes from Spark's
    ``binaryFile`` source with the content column pruned, and each file's
    schema from its Parquet footer. Returns the number of files checked.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .load(folder).select("path"))
    paths = [r.path for r in listing.collect()]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    for path in paths:
        got = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(path).schema.fields]
        if got != want:
            raise ExtractSchemaError(f"{path}: columns {got} differ from declared {want}")
    return len(paths)


def ingest_extracts(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                    pattern: str = "*.parquet", files_per_batch: int | None = None,
                    timeout_s: float | None = None) -> DataFrame:
    """Store every delivered extract row unchanged in the raw subscriber table.

    Files are validated against the declared schema, then streamed into a
    Parquet file sink whose commit log makes each file land exactly once,
    across restarts and re-runs over the same folder.
    """
    check_extract_files(spark, folder, pattern)
    stream = stream_files(spark, folder, SUBSCRIBER_SCHEMA, pattern, files_per_batch)
    query = (stream.writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName("ingest_subscriber_extract").start())
    run_until_caught_up(query, timeout_s)
    return spark.read.schema(SUBSCRIBER_SCHEMA).parquet(table_path)


def latest_per_customer(df: DataFrame) -> DataFrame:
    """Keep each customer's row with the greatest ``extracted_at``.

    An aggregate with map-side combine: a customer with many rows costs one
    partial row per input partition before the shuffle.
    """
    cols = df.columns
    latest = df.groupBy("customerID").agg(
        F.max_by(F.struct(*cols), F.col("extracted_at")).alias("_row"))
    return latest.select("_row.*")


def upsert_latest(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                  pattern: str = "*.parquet", files_per_batch: int | None = None,
                  timeout_s: float | None = None, compact_ratio: float = 0.5) -> DataFrame:
    """Merge streamed extracts into a current-state table, one row per customer.

    Each micro-batch is reduced to its newest row per customer and stored as
    a delta of a merge-on-read table (see ``MergeOnReadTable``); reading
    reduces base and deltas again, so an older extract never replaces a
    newer one and repeated deliveries change nothing. The base is compacted
    once the deltas exceed ``compact_ratio`` of its rows.
    """
    table = MergeOnReadTable(spark, table_path, latest_per_customer, compact_ratio)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, SUBSCRIBER_SCHEMA, batch_id)

    stream = stream_files(spark, folder, SUBSCRIBER_SCHEMA, pattern, files_per_batch)
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName("upsert_subscribers_stream").start())
    run_until_caught_up(query, timeout_s)
    current = table.read(SUBSCRIBER_SCHEMA)
    return current if current is not None else spark.createDataFrame([], SUBSCRIBER_SCHEMA)


KPI_SCHEMA = T.StructType([T.StructField("total_customers", T.LongType()),
                           T.StructField("churned", T.LongType())])


def live_churn_kpis(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                    pattern: str = "*.parquet", files_per_batch: int | None = None,
                    timeout_s: float | None = None) -> DataFrame:
    """Headline churn figures kept current as extracts stream in.

    A streaming global aggregate (its running totals live in the state store
    and survive restarts); every batch publishes the updated totals as a new
    version of a small table, and the current figures are the latest version.
    """
    stream = stream_files(spark, folder, SUBSCRIBER_SCHEMA, pattern, files_per_batch)
    totals = stream.agg(F.count(F.lit(1)).alias("total_customers"),
                        F.sum(churn_flag()).cast("long").alias("churned"))
    table = VersionedTable(spark, table_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("total_customers", "churned"), batch_id)

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName("stream_churn_kpis").start())
    run_until_caught_up(query, timeout_s)
    return current_kpis(spark, table_path)


def current_kpis(spark: SparkSession, table_path: str) -> DataFrame:
    latest = VersionedTable(spark, table_path).read(KPI_SCHEMA)
    if latest is None:
        latest = spark.createDataFrame([], KPI_SCHEMA)
    empty = spark.createDataFrame([(0,)], "_one int")
    row = empty.join(latest, F.lit(True), "left").select(
        F.coalesce("total_customers", F.lit(0)).cast("long").alias("total_customers"),
        F.coalesce("churned", F.lit(0)).cast("long").alias("churned"))
    return row.withColumn("churn_rate_pct",
                          rate_pct(F.col("churned"), F.col("total_customers"), 2))


# Check SQL (DuckDB dialect) for the final state of each stream.
INGEST_SUBSCRIBER_EXTRACT_SQL = "SELECT * FROM subscribers"
UPSERT_SUBSCRIBERS_STREAM_SQL = """
SELECT DISTINCT * FROM subscribers
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY customerID)"""
STREAM_CHURN_KPIS_SQL = """
SELECT count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE coalesce(Churn = 'Yes', false))::BIGINT AS churned,
       round(100.0 * count(*) FILTER (WHERE coalesce(Churn = 'Yes', false))
             / nullif(count(*), 0), 2)::DOUBLE AS churn_rate_pct
FROM subscribers"""
