"""Streaming jobs over the account event feed and the scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainly.functions.columns import (
    churn_probability, probability_label, round_to, utc_floor,
)
from retainly.sources.tables import EVENT_SCHEMA, REQUEST_SCHEMA
from retainly.streaming.common import MergeOnReadTable, run_until_caught_up, stream_files


def ingest_events(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                  pattern: str = "*.parquet", files_per_batch: int | None = None,
                  timeout_s: float | None = None) -> DataFrame:
    """Keep each event once in the event table, however late a replay arrives.

    Replays repeat an event row exactly, so de-duplication by ``event_id`` is
    enough. The seen ids live in the streaming state store (RocksDB, spread
    over executors by the hash of ``event_id``) and in the checkpoint; the
    Parquet file sink commits each batch exactly once.
    """
    stream = stream_files(spark, folder, EVENT_SCHEMA, pattern, files_per_batch)
    deduped = stream.dropDuplicates(["event_id"])
    query = (deduped.writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName("ingest_events_stream").start())
    run_until_caught_up(query, timeout_s)
    return spark.read.schema(EVENT_SCHEMA).parquet(table_path)


def cancellations_monthly(spark: SparkSession, folder: str, table_path: str,
                          checkpoint: str, pattern: str = "*.parquet",
                          files_per_batch: int | None = None,
                          timeout_s: float | None = None) -> DataFrame:
    """Cancellations and distinct cancelling accounts per month of event time.

    One stream counts distinct cancel events per month and account, so both
    figures always cover the same events. No watermark is set: an event counts
    however late it arrives. Each micro-batch emits only the counts it changed,
    as a delta of a merge-on-read table. Counts only grow, so the greatest one
    of a month and account is the current one.
    """
    table = MergeOnReadTable(spark, table_path, lambda rows: rows.groupBy("month", "customerID").agg(
        F.max("cancellations").alias("cancellations")))
    stream = stream_files(spark, folder, EVENT_SCHEMA, pattern, files_per_batch)
    counts = (stream.where(F.lower(F.trim("event_type")) == "cancel")
              .select("event_id", "customerID", utc_floor("event_ts", "month").alias("month"))
              .dropDuplicates(["event_id"]).groupBy("month", "customerID")
              .agg(F.count(F.lit(1)).alias("cancellations")))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: table.write(batch, CANCELLED_SCHEMA, batch_id))
             .option("checkpointLocation", f"{checkpoint}/by-account").trigger(availableNow=True)
             .queryName("stream_cancellations_monthly").start())
    run_until_caught_up(query, timeout_s)
    current = table.read(CANCELLED_SCHEMA)
    if current is None:
        current = spark.createDataFrame([], CANCELLED_SCHEMA)
    return current.groupBy("month").agg(F.sum("cancellations").alias("cancellations"),
                                        F.count(F.lit(1)).alias("accounts"))


CANCELLED_SCHEMA = T.StructType([T.StructField("month", T.TimestampType()),
                                 T.StructField("customerID", T.StringType()),
                                 T.StructField("cancellations", T.LongType())])


def account_status(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                   pattern: str = "*.parquet", files_per_batch: int | None = None,
                   timeout_s: float | None = None) -> DataFrame:
    """Current status and contract of every account in the event feed.

    An account's state holds its last cancellation or reactivation, its last plan change with
    a contract, and its latest event time, each by time of the event and then its id. All are
    maxima, so late and replayed events need no further care. Every micro-batch
    adds its accounts' states to a merge-on-read table.
    """
    def merged(states: DataFrame) -> DataFrame:
        return states.groupBy("customerID").agg(
            *[F.max(c).alias(c) for c in ("status_event", "plan_event", "last_event_ts")])

    table = MergeOnReadTable(spark, table_path, merged)
    kind = F.lower(F.trim("event_type"))
    states = stream_files(spark, folder, EVENT_SCHEMA, pattern, files_per_batch).select(
        "customerID",
        F.when(kind.isin("cancel", "reactivate"),
               F.struct("event_ts", "event_id", kind.alias("value"))).alias("status_event"),
        F.when((kind == "plan_change") & F.col("new_contract").isNotNull(),
               F.struct("event_ts", "event_id", F.col("new_contract").alias("value")))
        .alias("plan_event"),
        F.col("event_ts").alias("last_event_ts"))
    query = (states.writeStream
             .foreachBatch(lambda batch, batch_id: table.write(batch, ACCOUNT_SCHEMA, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName("account_status_stream").start())
    run_until_caught_up(query, timeout_s)
    current = table.read(ACCOUNT_SCHEMA)
    if current is None:
        current = spark.createDataFrame([], ACCOUNT_SCHEMA)
    return current.select(
        "customerID",
        F.when(F.col("status_event.value") == "cancel", "cancelled").otherwise("active")
        .alias("status"),
        F.col("status_event.event_ts").alias("status_since"),
        F.col("plan_event.value").alias("contract"), "last_event_ts")


_LAST_EVENT = T.StructType([T.StructField("event_ts", T.TimestampType()),
                            T.StructField("event_id", T.LongType()),
                            T.StructField("value", T.StringType())])
ACCOUNT_SCHEMA = T.StructType([T.StructField("customerID", T.StringType()),
                               T.StructField("status_event", _LAST_EVENT),
                               T.StructField("plan_event", _LAST_EVENT),
                               T.StructField("last_event_ts", T.TimestampType())])

ACCOUNT_STATUS_SQL = """
WITH e AS (SELECT *, lower(trim(event_type)) AS kind FROM account_events),
s AS (SELECT DISTINCT customerID, kind, event_ts FROM e WHERE kind IN ('cancel', 'reactivate')
      QUALIFY dense_rank() OVER (PARTITION BY customerID ORDER BY event_ts DESC, event_id DESC) = 1),
p AS (SELECT DISTINCT customerID, new_contract FROM e
      WHERE kind = 'plan_change' AND new_contract IS NOT NULL
      QUALIFY dense_rank() OVER (PARTITION BY customerID ORDER BY event_ts DESC, event_id DESC) = 1),
a AS (SELECT customerID, max(event_ts) AS last_event_ts FROM e GROUP BY customerID)
SELECT customerID, CASE WHEN s.kind = 'cancel' THEN 'cancelled' ELSE 'active' END AS status,
       s.event_ts AS status_since, p.new_contract AS contract, last_event_ts
FROM a LEFT JOIN s USING (customerID) LEFT JOIN p USING (customerID)"""


SCORED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("probability", T.DoubleType()), T.StructField("risk_pct", T.DoubleType()),
    T.StructField("risk_label", T.StringType())])


def score_requests(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                   pattern: str = "*.parquet", files_per_batch: int | None = None,
                   timeout_s: float | None = None) -> DataFrame:
    """Score each distinct request once with the dashboard probability formula.

    Retries repeat a request row exactly; the state store drops them by
    ``request_id`` and the file sink writes every scored request once.
    """
    stream = stream_files(spark, folder, REQUEST_SCHEMA, pattern, files_per_batch)
    p = churn_probability()
    scored = (stream.dropDuplicates(["request_id"])
              .select("request_id", "requested_at", p.alias("probability"))
              .select("request_id", "requested_at", "probability",
                      round_to(F.lit(100.0) * F.col("probability"), 1, True).alias("risk_pct"),
                      probability_label().alias("risk_label")))
    query = (scored.writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName("stream_score_requests").start())
    run_until_caught_up(query, timeout_s)
    return spark.read.schema(SCORED_SCHEMA).parquet(table_path)


# Check SQL (DuckDB dialect) for the final state of each stream.
INGEST_EVENTS_STREAM_SQL = "SELECT DISTINCT * FROM account_events"
STREAM_CANCELLATIONS_MONTHLY_SQL = """
WITH e AS (SELECT DISTINCT event_id, customerID, event_ts FROM account_events
           WHERE lower(trim(event_type)) = 'cancel')
SELECT date_trunc('month', event_ts) AS month, count(*)::BIGINT AS cancellations,
       count(DISTINCT customerID)::BIGINT AS accounts
FROM e GROUP BY 1"""
STREAM_SCORE_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT request_id, requested_at, Contract, tenure, SeniorCitizen,
                  InternetService FROM score_requests),
p AS (SELECT request_id, requested_at,
             CASE WHEN Contract IN ('Month-to-month', 'One year', 'Two year')
                   AND tenure IS NOT NULL THEN
               least(0.95, greatest(0.02,
                     CASE Contract WHEN 'Month-to-month' THEN 0.42 WHEN 'One year' THEN 0.11
                                   ELSE 0.03 END - 0.003 * tenure
                     + CASE WHEN SeniorCitizen = 'Yes' THEN 0.05 ELSE 0 END)
                     + CASE WHEN InternetService = 'Fiber optic' THEN 0.08 ELSE 0 END) END
               ::DOUBLE AS probability FROM d)
SELECT request_id, requested_at, probability, round_even(100 * probability, 1)::DOUBLE AS risk_pct,
       CASE WHEN probability > 0.4 THEN 'HIGH' WHEN probability > 0.2 THEN 'MEDIUM'
            WHEN probability IS NOT NULL THEN 'LOW' END AS risk_label
FROM p"""
