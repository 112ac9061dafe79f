"""Streaming jobs: final state against check SQL, and stop/restart equivalence.

For the restart check the source table is split into several files that are
delivered in two batches of files (out of order for the subscriber extracts), with the
job stopped in between; the result must equal a single run over all files.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from retainly.plans import streams
from retainly.streaming import events, subscribers
from retainly.streaming.common import VersionedTable
from tests.compare import assert_same
from tests.conftest import data_root, duck

CASES = {
    "ingest_subscriber_extract": (streams.ingest_subscriber_extract,
                                  subscribers.INGEST_SUBSCRIBER_EXTRACT_SQL),
    "upsert_subscribers_stream": (streams.upsert_subscribers_stream,
                                  subscribers.UPSERT_SUBSCRIBERS_STREAM_SQL),
    "stream_churn_kpis": (streams.stream_churn_kpis, subscribers.STREAM_CHURN_KPIS_SQL),
    "ingest_events_stream": (streams.ingest_events_stream, events.INGEST_EVENTS_STREAM_SQL),
    "stream_cancellations_monthly": (streams.stream_cancellations_monthly,
                                     events.STREAM_CANCELLATIONS_MONTHLY_SQL),
    "stream_score_requests": (streams.stream_score_requests, events.STREAM_SCORE_REQUESTS_SQL),
    "account_status_stream": (streams.account_status_stream, events.ACCOUNT_STATUS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_final_state(spark, name, folder):
    source = os.path.join(data_root(), folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} sample")
    job, sql = CASES[name]
    got = job(spark, source).toPandas()
    assert_same(got, duck(source).sql(sql).df())
    # Running again over the same files resumes and changes nothing.
    assert_same(job(spark, source).toPandas(), got)


def _split(spark, source, table, parts, folder, order_col):
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    bucket = F.pmod(F.xxhash64(order_col), F.lit(parts))
    for i in range(parts):
        (df.where(bucket == i).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"_stage_{i}")))
    return [os.path.join(folder, f"_stage_{i}") for i in range(parts)]


def _deliver(stage_dir, landing, name):
    files = [f for f in os.listdir(stage_dir) if f.endswith(".parquet")]
    os.link(os.path.join(stage_dir, files[0]), os.path.join(landing, name))


RESTART = {
    "upsert": ("subscribers", "customerID", subscribers.upsert_latest,
               subscribers.UPSERT_SUBSCRIBERS_STREAM_SQL),
    "kpis": ("subscribers", "customerID", subscribers.live_churn_kpis,
             subscribers.STREAM_CHURN_KPIS_SQL),
    "ingest": ("subscribers", "customerID", subscribers.ingest_extracts,
               subscribers.INGEST_SUBSCRIBER_EXTRACT_SQL),
    "events": ("account_events", "event_id", events.ingest_events,
               events.INGEST_EVENTS_STREAM_SQL),
    "cancellations": ("account_events", "event_id", events.cancellations_monthly,
                      events.STREAM_CANCELLATIONS_MONTHLY_SQL),
    "requests": ("score_requests", "request_id", events.score_requests,
                 events.STREAM_SCORE_REQUESTS_SQL),
}


@pytest.mark.parametrize("case", sorted(RESTART))
def test_stop_and_restart_equals_one_run(spark, sf_small, case):
    table, key, job, sql = RESTART[case]
    work = tempfile.mkdtemp(prefix="retainly-restart-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    stages = _split(spark, sf_small, table, 4, work, key)
    out, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    # Round one: two of four files, delivered out of order; then stop.
    _deliver(stages[3], landing, "part-3.parquet")
    _deliver(stages[1], landing, "part-1.parquet")
    job(spark, landing, out, ckpt, files_per_batch=1)
    # Round two: the remaining files arrive and the job is started again.
    _deliver(stages[0], landing, "part-0.parquet")
    _deliver(stages[2], landing, "part-2.parquet")
    got = job(spark, landing, out, ckpt, files_per_batch=1).toPandas()
    want = duck(sf_small).sql(sql).df()
    assert_same(got, want)


@pytest.mark.parametrize("ratio", [0.0, 100.0])
def test_upsert_with_and_without_compaction(spark, sf_small, ratio):
    work = tempfile.mkdtemp(prefix="retainly-upsert-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Split by extract time, so one customer's rows arrive in different
    # batches and in no particular order.
    stages = _split(spark, sf_small, "subscribers", 3, work, "extracted_at")
    for i, stage in enumerate(stages):
        _deliver(stage, landing, f"part-{i}.parquet")
    got = subscribers.upsert_latest(spark, landing, os.path.join(work, "table"),
                                    os.path.join(work, "ckpt"), files_per_batch=1,
                                    compact_ratio=ratio).toPandas()
    assert_same(got, duck(sf_small).sql(subscribers.UPSERT_SUBSCRIBERS_STREAM_SQL).df())


@pytest.mark.parametrize("name", sorted(CASES))
def test_table_of_several_files_and_a_later_one(spark, name, tmp_path):
    job, sql = CASES[name]
    table = {"s": "subscribers", "e": "account_events", "r": "score_requests"}[
        "e" if any(w in name for w in ("event", "cancel", "account")) else
        "r" if "request" in name else "s"]
    rows = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{table}.parquet"))
    first, later = rows.randomSplit([0.8, 0.2], seed=1)
    path = str(tmp_path / f"{table}.parquet")
    first.repartition(3).write.parquet(path)
    for more in (None, later):
        if more is not None:
            more.coalesce(1).write.mode("append").parquet(path)
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        assert_same(job(spark, str(tmp_path)).toPandas(), con.sql(sql).df())


def test_storage_error_is_not_an_empty_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.read("n long") is None
    table.write(spark.range(3).toDF("n"), 0)
    assert table.read("n long").count() == 3
    broken = VersionedTable(spark, "nosuchstore://here")  # a made-up store that can't be read
    with pytest.raises(Exception):
        broken.read("n long")
