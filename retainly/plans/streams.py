"""Streaming jobs wired to a source folder, with tables under the shared work folder.

The table and checkpoint locations derive from the job name and the source
folder, so running a job again over the same folder resumes it: files
already taken are skipped and the result is the same as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainly.streaming import events, subscribers
from retainly.streaming.common import default_paths, delivered


def _args(spark: SparkSession, source_dir: str, name: str, table: str, checkpoint: str) -> tuple:
    folder, pattern = delivered(spark, source_dir, name)
    return folder, table, checkpoint, pattern


def ingest_subscriber_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    table, ckpt = default_paths(spark, "ingest_subscriber_extract", source_dir)
    return subscribers.ingest_extracts(spark, *_args(spark, source_dir, "subscribers", table, ckpt))


def upsert_subscribers_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    table, ckpt = default_paths(spark, "upsert_subscribers_stream", source_dir)
    return subscribers.upsert_latest(spark, *_args(spark, source_dir, "subscribers", table, ckpt))


def stream_churn_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    table, ckpt = default_paths(spark, "stream_churn_kpis", source_dir)
    return subscribers.live_churn_kpis(spark, *_args(spark, source_dir, "subscribers", table, ckpt))


def ingest_events_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    table, ckpt = default_paths(spark, "ingest_events_stream", source_dir)
    return events.ingest_events(spark, *_args(spark, source_dir, "account_events", table, ckpt))


def stream_cancellations_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    table, ckpt = default_paths(spark, "stream_cancellations_monthly", source_dir)
    return events.cancellations_monthly(
        spark, *_args(spark, source_dir, "account_events", table, ckpt))


def account_status_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    table, ckpt = default_paths(spark, "account_status_stream", source_dir)
    return events.account_status(spark, *_args(spark, source_dir, "account_events", table, ckpt))


def stream_score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    table, ckpt = default_paths(spark, "stream_score_requests", source_dir)
    return events.score_requests(spark, *_args(spark, source_dir, "score_requests", table, ckpt))
