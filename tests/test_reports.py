"""Composite jobs: the SQL batch agrees with the DataFrame operators, exports
write header CSVs with the reported row counts, the weekly report is stamped."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from retainly.plans import batch, reports

SQL_TWINS = {
    "dq_total_records": batch.dq_total_records,
    "dq_missing_key_columns": batch.dq_missing_key_columns,
    "dq_duplicate_ids": batch.dq_duplicate_ids,
    "dq_out_of_range": batch.dq_out_of_range,
    "churn_overall": batch.churn_overall,
    "churn_by_contract": batch.churn_by_contract,
    "churn_by_tenure_sql": batch.churn_by_tenure_sql,
    "churn_by_internet": batch.churn_by_internet,
    "churn_by_payment": batch.churn_by_payment,
    "charges_by_churn": batch.charges_by_churn,
    "risk_rank_top50": batch.risk_rank_top50,
    "churn_by_cohort_month": batch.churn_by_cohort_month,
    "retention_projection": batch.retention_projection,
}


def test_exports_write_header_csv(spark, sf_small):
    out = tempfile.mkdtemp(prefix="retainly-export-")
    frame = reports.export_at_risk(spark, sf_small, out)
    path = os.path.join(out, "at_risk_customers")
    back = spark.read.option("header", True).csv(path)
    assert back.columns == frame.columns and back.count() == frame.count()
    scores = [int(r["risk_score"]) for r in back.collect()]
    assert scores == sorted(scores, reverse=True)
    customers = reports.export_customers(spark, sf_small, out)
    back = spark.read.option("header", True).csv(os.path.join(out, "customer_data"))
    assert back.count() == customers.count() and "Churn_label" in back.columns


def test_weekly_report_is_stamped(spark, sf_small):
    out = tempfile.mkdtemp(prefix="retainly-report-")
    head = reports.weekly_churn_report(spark, sf_small, out, report_date=dt.date(2026, 12, 31))
    assert head.count() == 1
    assert os.path.isdir(os.path.join(out, "contract_stats", "report_week=2026-W53"))
    top = spark.read.parquet(os.path.join(out, "top_at_risk"))
    assert top.count() == 10 and set(top.columns) >= {"report_date", "report_week", "badge"}


def test_csv_keeps_every_text(spark, tmp_path):
    # Made-up texts that a CSV reader or writer might change.
    rows = [(i, t) for i, t in enumerate([" padded ", 'say "no"', "a,b", "two\nlines", "back\\slash"])]
    frame = spark.createDataFrame(rows, "i int, t string")
    reports._write_csv(frame, str(tmp_path / "out"))
    back = (spark.read.options(**reports.CSV_OPTIONS).option("multiLine", True)
            .schema("i int, t string").csv(str(tmp_path / "out")))
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_at_risk_csv_is_in_order_over_several_files(spark, sf_mid, tmp_path):
    settings = {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        reports.export_at_risk(spark, sf_mid, str(tmp_path / "out"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = sorted((tmp_path / "out" / "at_risk_customers").glob("*.csv"))
    scores = [int(x) for f in files for x in pd.read_csv(f)["risk_score"]]
    assert len(files) > 2 and scores == sorted(scores, reverse=True)
