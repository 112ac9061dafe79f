"""Batch jobs over the raw tables, one per published figure or table.

Each job reads the tables it needs from ``source_dir`` with their declared
schemas and returns a DataFrame without collecting it. Most are lazy; the
jobs whose purpose includes storing a table (``clean_customers``,
``dq_report``) write it first and return it read back.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.operators import clean, drift, history, quality, retention, revenue, risk, segments, stats
from retainly.session import job_dir, new_attempt, stable_run_id
from retainly.sources import read_events, read_requests, read_subscribers

LOG = logging.getLogger(__name__)


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_subscribers(spark, source_dir)


def clean_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_customers(_raw(spark, source_dir))


# Cleaning
def clean_coerce_numeric(spark, source_dir):
    return clean.coerce_numeric(_raw(spark, source_dir))


def clean_dedup(spark, source_dir):
    return clean.dedup(clean.coerce_numeric(_raw(spark, source_dir)))


def clean_impute_median(spark, source_dir):
    return clean.impute_median(clean.dedup(clean.coerce_numeric(_raw(spark, source_dir))))


def clean_binary_target(spark, source_dir):
    return clean.clean_binary_target(_raw(spark, source_dir))


def clean_customers(spark, source_dir, output_dir: str | None = None):
    """Write the clean customer table, log its row count and churn share, and
    return the written table (reading it back cuts the cleaning lineage)."""
    out = output_dir or job_dir(spark, "clean_customers")
    clean_table(spark, source_dir).write.parquet(f"{out}/customers_clean")
    written = spark.read.parquet(f"{out}/customers_clean")
    summary = written.agg(F.count(F.lit(1)).alias("rows"), F.avg("Churn").alias("churn_share"))
    row = summary.first()
    LOG.info("clean customer table: %s rows, churn share %s", row["rows"], row["churn_share"])
    return written


def export_customers_frame(spark, source_dir):
    return clean.export_customers(clean_table(spark, source_dir))


# Data quality
def dq_total_records(spark, source_dir):
    return quality.dq_total_records(_raw(spark, source_dir))


def dq_missing_key_columns(spark, source_dir):
    return quality.dq_missing_key_columns(_raw(spark, source_dir))


def dq_missing_by_column(spark, source_dir):
    return quality.dq_missing_by_column(_raw(spark, source_dir))


def dq_duplicate_ids(spark, source_dir):
    return quality.dq_duplicate_ids(_raw(spark, source_dir))


def dq_duplicate_rows(spark, source_dir):
    return quality.dq_duplicate_rows(_raw(spark, source_dir))


def dq_out_of_range(spark, source_dir):
    return quality.dq_out_of_range(_raw(spark, source_dir))


def dq_type_issues(spark, source_dir):
    return quality.dq_type_issues(_raw(spark, source_dir))


def dq_report(spark, source_dir, output_dir: str | None = None):
    """Audit the raw table and store it with the run time: the summary, the
    per-column missing counts (columns with none left out) and the per-column
    type issue counts. Returns the summary row."""
    out = output_dir or job_dir(spark, "dq_report", stable_run_id(source_dir))
    run = new_attempt(f"{out}/runs")
    audited_at = datetime.now(timezone.utc)
    counts = quality.audit(_raw(spark, source_dir)).select(
        "*", F.lit(audited_at).alias("audited_at"))
    counts.write.parquet(f"{run}/summary")
    latest = spark.read.parquet(f"{run}/summary")
    quality.long_counts(latest, "missing__", "missing_count").withColumn(
        "audited_at", F.lit(audited_at)).write.parquet(f"{run}/missing_by_column")
    quality.long_counts(latest, "type__", "issue_count").withColumn(
        "audited_at", F.lit(audited_at)).write.parquet(f"{run}/type_issues")
    # The history of audits: one row per run, appended.
    latest.write.mode("append").parquet(f"{out}/history")
    return latest.select("missing_total", "duplicate_rows", "type_issues_total",
                         "total_issues")


def dq_issue_breakdown(spark, source_dir):
    return quality.dq_issue_breakdown(_raw(spark, source_dir))


def dq_by_extract_week(spark, source_dir):
    return quality.dq_by_extract_week(_raw(spark, source_dir))


def kpi_header(spark, source_dir):
    """Raw record count, total issues and the clean churn percentage (coerced, deduplicated)."""
    return quality.kpi_header(_raw(spark, source_dir))


# Segments
def churn_overall(spark, source_dir):
    return segments.churn_overall(_raw(spark, source_dir))


def churn_by_contract(spark, source_dir):
    return segments.churn_by_contract(_raw(spark, source_dir))


def churn_by_tenure_sql(spark, source_dir):
    return segments.churn_by_tenure_sql(_raw(spark, source_dir))


def churn_by_internet(spark, source_dir):
    return segments.churn_by_internet(_raw(spark, source_dir))


def churn_by_payment(spark, source_dir):
    return segments.churn_by_payment(_raw(spark, source_dir))


def charges_by_churn(spark, source_dir):
    return segments.charges_by_churn(_raw(spark, source_dir))


def churn_by_cohort_month(spark, source_dir):
    return segments.churn_by_cohort_month(_raw(spark, source_dir))


def report_contract_stats(spark, source_dir):
    return segments.report_contract_stats(_raw(spark, source_dir))


def report_tenure_stats(spark, source_dir):
    return segments.report_tenure_stats(_raw(spark, source_dir))


def report_payment_stats(spark, source_dir):
    return segments.report_payment_stats(_raw(spark, source_dir))


def viz_contract_rate(spark, source_dir):
    return segments.viz_contract_rate(_raw(spark, source_dir))


def viz_tenure_rate(spark, source_dir):
    return segments.viz_tenure_rate(_raw(spark, source_dir))


def viz_charges_tier_rate(spark, source_dir):
    return segments.viz_charges_tier_rate(_raw(spark, source_dir))


def contingency_contract(spark, source_dir):
    return segments.contingency_contract(_raw(spark, source_dir))


def contingency_internet(spark, source_dir):
    return segments.contingency_internet(_raw(spark, source_dir))


def charges_stats_by_contract(spark, source_dir):
    return segments.charges_stats_by_contract(_raw(spark, source_dir))


def charges_boxplot_by_contract(spark, source_dir):
    return segments.charges_boxplot_by_contract(_raw(spark, source_dir))


def segment_rate_ratio(spark, source_dir):
    return segments.segment_rate_ratio(_raw(spark, source_dir))


def segment_compound(spark, source_dir):
    return segments.segment_compound(_raw(spark, source_dir))


def churn_rate_by_extract_week(spark, source_dir):
    return segments.churn_rate_by_extract_week(_raw(spark, source_dir))


def class_distribution(spark, source_dir):
    raw = _raw(spark, source_dir)
    kept = clean.binary_target(clean.dedup(clean.coerce_numeric(raw)))
    return segments.class_distribution(kept)


# Risk
def risk_score_sql(spark, source_dir):
    return risk.risk_score_sql(_raw(spark, source_dir))


def risk_rank_top50(spark, source_dir):
    return risk.risk_rank_top50(_raw(spark, source_dir))


def risk_score_df(spark, source_dir):
    return risk.risk_score_df(_raw(spark, source_dir))


def risk_top10(spark, source_dir):
    return risk.risk_top10(_raw(spark, source_dir))


def at_risk_count(spark, source_dir):
    return risk.at_risk_count(_raw(spark, source_dir))


def top_quintile_cohort(spark, source_dir):
    return risk.top_quintile_cohort(_raw(spark, source_dir))


def export_at_risk_frame(spark, source_dir):
    return risk.highest_first(risk.at_risk_rows(_raw(spark, source_dir)))


def churn_probability(spark, source_dir):
    return risk.churn_probability_batch(read_requests(spark, source_dir))


# Money and trend
def revenue_at_risk(spark, source_dir):
    return revenue.revenue_at_risk(_raw(spark, source_dir))


def revenue_by_contract(spark, source_dir):
    return revenue.revenue_by_contract(_raw(spark, source_dir))


def retention_projection(spark, source_dir):
    return revenue.retention_projection(_raw(spark, source_dir))


def trend_monthly(spark, source_dir):
    return revenue.trend_monthly(_raw(spark, source_dir))


def trend_peak_change(spark, source_dir):
    return revenue.trend_peak_change(_raw(spark, source_dir))


# Tests
def chi2_contract_churn(spark, source_dir):
    return stats.chi2_contract_churn(_raw(spark, source_dir))


def chi2_internet_churn(spark, source_dir):
    return stats.chi2_internet_churn(_raw(spark, source_dir))


def anova_charges_contract(spark, source_dir):
    return stats.anova_oneway(_raw(spark, source_dir))


# Approximate figures for very large extracts
def approx_charges_quantiles(spark, source_dir):
    raw = _raw(spark, source_dir)
    m = F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges"))
    src = raw.where(F.col("Contract").isNotNull()).select("Contract", m.alias("m")) \
        .where(F.col("m").isNotNull())
    q = F.percentile_approx("m", [0.25, 0.5, 0.75], 10000)
    out = src.groupBy("Contract").agg(F.count(F.lit(1)).alias("n_charges"), q.alias("_q"))
    return out.select("Contract", "n_charges", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_distinct_customers(spark, source_dir, lg_k: int = 16):
    """Distinct customers in both tables from HLL sketches.

    Each task builds a 2^lg_k-register sketch and the sketches merge, so the
    estimate needs no shuffle of IDs. At lg_k 16 the relative standard error
    is about 0.4 %. The sketches are binary values that can also be stored and
    merged with later extracts.
    """
    subs = _raw(spark, source_dir).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customerID", lg_k)).alias("subscriber_customers"))
    events = read_events(spark, source_dir).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customerID", lg_k)).alias("event_customers"))
    return subs.crossJoin(events).select(
        F.col("subscriber_customers").cast("long"), F.col("event_customers").cast("long"))


def weekly_headline(spark, source_dir):
    return revenue.weekly_headline(_raw(spark, source_dir))


def dq_event_feed(spark, source_dir):
    return quality.dq_event_feed(read_events(spark, source_dir), _raw(spark, source_dir))


def sample_rows(spark, source_dir, n: int = 20):
    """The first ``n`` raw rows by customerID then extracted_at (a first look)."""
    return _raw(spark, source_dir).orderBy("customerID", "extracted_at").limit(n)


SAMPLE_ROWS_SQL = "SELECT * FROM subscribers ORDER BY customerID, extracted_at LIMIT 20"


def customer_activity_summary(spark, source_dir):
    from retainly.operators.activity import customer_activity_summary as summary
    return summary(read_events(spark, source_dir), _raw(spark, source_dir))


def subscriber_history(spark, source_dir, output_dir: str | None = None):
    """Write the history table of customer records and return it read back."""
    out = output_dir or job_dir(spark, "subscriber_history")
    history.subscriber_history(_raw(spark, source_dir)).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def retention_curve(spark, source_dir):
    return history.retention_curve(_raw(spark, source_dir))


def retention_advice(spark, source_dir):
    return risk.retention_advice(read_requests(spark, source_dir))


def churn_lead_indicators(spark, source_dir):
    from retainly.operators.activity import churn_lead_indicators as indicators
    return indicators(read_events(spark, source_dir))


def drift_by_extract_week(spark, source_dir):
    return drift.drift_by_extract_week(_raw(spark, source_dir))


def churn_label_audit(spark, source_dir):
    return retention.churn_label_audit(_raw(spark, source_dir), read_events(spark, source_dir))


def contract_upgrade_effect(spark, source_dir):
    return retention.contract_upgrade_effect(_raw(spark, source_dir), read_events(spark, source_dir))


def expected_revenue_12m(spark, source_dir):
    return retention.expected_revenue(_raw(spark, source_dir))


def find_churn_segments(spark, source_dir):
    return retention.churn_segments(_raw(spark, source_dir))
