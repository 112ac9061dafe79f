"""Composite jobs: the SQL analysis batch, the weekly report, the BI export and
the dashboard refresh. Each writes its tables under an output folder and
returns a small summary frame (or the headline figures)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.operators import clean, quality, revenue, risk, segments, stats
from retainly.plans import ml
from retainly.session import job_dir
from retainly.sources import read_requests, read_subscribers


def _out(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """The caller's output folder, else a fresh run folder under the work folder.

    Outputs are written with Spark's default save mode, so an existing
    output is never replaced: every run writes new folders."""
    return output_dir or job_dir(spark, job)


def _summary(spark: SparkSession, counts: list[tuple[str, int]], key: str) -> DataFrame:
    return spark.createDataFrame(counts, f"{key} string, row_count long")


# The SQL analysis batch
def sql_statements() -> list[tuple[str, str]]:
    """(name, statement) pairs of the SQL analysis, in file order."""
    text = resources.files("retainly.plans").joinpath("sql_analysis.sql").read_text()
    out = []
    for block in text.split("-- name: ")[1:]:
        name, body = block.split("\n", 1)
        lines = [ln for ln in body.splitlines() if not ln.strip().startswith("--")]
        out.append((name.strip(), "\n".join(lines).strip().rstrip(";")))
    return out


def run_sql_analysis(spark: SparkSession, raw: DataFrame) -> dict[str, DataFrame]:
    """Each statement's result over ``raw``. The statements on segments read the cells that
    the first statement counts in one scan and that are stored once."""
    (_, cells), *statements = sql_statements()
    cells = ml.materialize(spark.sql(cells, subscribers=raw), job_dir(spark, "segment-cells"))
    return {name: spark.sql(sql, **{k: v for k, v in (("subscribers", raw), ("cells", cells))
                                    if f"{{{k}}}" in sql}) for name, sql in statements}


def sql_analysis_run(spark: SparkSession, source_dir: str, output_dir: str | None = None
                     ) -> DataFrame:
    """Run the thirteen statements as one batch, writing each result table."""
    out = _out(spark, "sql_analysis_run", output_dir)
    counts = []
    for name, df in run_sql_analysis(spark, read_subscribers(spark, source_dir)).items():
        df.write.parquet(f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return _summary(spark, counts, "statement")


# Exports for a BI tool
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _write_csv(df: DataFrame, path: str,
               ordered: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Write ``df`` as CSV with every text unchanged, and return it from a stored copy, so
    it is computed once. Stored files have no order, so ``ordered`` sorts the copy: the CSV
    files follow it in the order of their names."""
    stored = ordered(ml.materialize(df, job_dir(df.sparkSession, "export")))
    stored.write.options(**CSV_OPTIONS).csv(path)
    return stored


def export_customers(spark: SparkSession, source_dir: str, output_dir: str | None = None
                     ) -> DataFrame:
    """Write the clean table with a readable churn label as a header CSV."""
    out = _out(spark, "export_customers", output_dir)
    frame = clean.export_customers(clean.clean_customers(read_subscribers(spark, source_dir)))
    return _write_csv(frame, f"{out}/customer_data")


def export_at_risk(spark: SparkSession, source_dir: str, output_dir: str | None = None
                   ) -> DataFrame:
    """Write raw rows with risk score >= 50, highest first, as a header CSV."""
    out = _out(spark, "export_at_risk", output_dir)
    frame = risk.at_risk_rows(read_subscribers(spark, source_dir))
    return _write_csv(frame, f"{out}/at_risk_customers", risk.highest_first)


def export_for_bi(spark: SparkSession, source_dir: str, output_dir: str | None = None
                  ) -> DataFrame:
    """Clean customers, model comparison, feature attributions and at-risk
    customers as four header CSV folders; returns rows written per export."""
    out = _out(spark, "export_for_bi", output_dir)
    raw = read_subscribers(spark, source_dir)
    frames = {
        "customer_data": clean.export_customers(clean.clean_customers(raw)),
        "model_comparison": ml.model_comparison(spark, source_dir).select(
            F.col("model").alias("Model"), F.col("accuracy").alias("Accuracy"),
            F.col("precision").alias("Precision"), F.col("recall").alias("Recall"),
            F.col("f1").alias("F1"), F.col("roc_auc").alias("ROC_AUC")),
        "feature_importance": ml.feature_importance(spark, source_dir).select(
            F.col("feature").alias("Feature"), F.col("mean_abs_value").alias("SHAP_Importance")),
        "at_risk_customers": risk.at_risk_rows(raw),
    }
    order = {"at_risk_customers": risk.highest_first,
             "feature_importance": lambda rows: rows.orderBy(F.desc("SHAP_Importance"), "Feature")}
    counts = [(name, _write_csv(df, f"{out}/{name}", order.get(name, lambda rows: rows)).count())
              for name, df in frames.items()]
    return _summary(spark, counts, "export_name")


# The weekly report
def iso_week_label(day: dt.date) -> str:
    year, week, _ = day.isocalendar()
    return f"{year}-W{week:02d}"


def weekly_report_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = read_subscribers(spark, source_dir)
    return {
        "headline": revenue.weekly_headline(raw),
        "contract_stats": segments.report_contract_stats(raw),
        "tenure_stats": segments.report_tenure_stats(raw),
        "payment_stats": segments.report_payment_stats(raw),
        "top_at_risk": risk.risk_top10(raw),
        "monthly_trend": revenue.trend_monthly(raw),
        "trend_peak": revenue.trend_peak_change(raw),
        "model_quality": ml.model_comparison(spark, source_dir),
    }


def weekly_churn_report(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        report_date: dt.date | None = None) -> DataFrame:
    """Write the week's report tables stamped with report date and ISO week;
    return the headline figures."""
    day = report_date or dt.datetime.now(dt.timezone.utc).date()
    week = iso_week_label(day)
    out = _out(spark, "weekly_churn_report", output_dir)
    for name, df in weekly_report_tables(spark, source_dir).items():
        stamped = df.withColumn("report_date", F.lit(day)).withColumn("report_week", F.lit(week))
        stamped.write.parquet(f"{out}/{name}/report_week={week}")
    return (spark.read.parquet(f"{out}/headline/report_week={week}")
            .drop("report_date", "report_week"))


# The dashboard
def dashboard_figures(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = read_subscribers(spark, source_dir)
    top = ml.attribution_global(spark, source_dir)
    return {
        "kpi_header": quality.kpi_header(raw),
        "missing_by_column": quality.dq_missing_by_column(raw),
        "issue_breakdown": quality.dq_issue_breakdown(raw),
        "sample_rows": raw.orderBy("customerID", "extracted_at").limit(20),
        "model_comparison": ml.model_comparison(spark, source_dir),
        "feature_importance_top12": top.where(F.col("rank") <= 12),
        "local_explanation": ml.attribution_local(spark, source_dir),
        "contract_rate": segments.viz_contract_rate(raw),
        "tenure_rate": segments.viz_tenure_rate(raw),
        "charges_tier_rate": segments.viz_charges_tier_rate(raw),
        "monthly_trend": revenue.trend_monthly(raw),
        "contingency_contract": segments.contingency_contract(raw),
        "chi2_contract": stats.chi2_contract_churn(raw),
        "contingency_internet": segments.contingency_internet(raw),
        "chi2_internet": stats.chi2_internet_churn(raw),
        "charges_stats": segments.charges_stats_by_contract(raw),
        "charges_boxplot": segments.charges_boxplot_by_contract(raw),
        "anova_charges": stats.anova_oneway(raw),
        "revenue_at_risk": revenue.revenue_at_risk(raw),
        "revenue_by_contract": revenue.revenue_by_contract(raw),
        "what_if_scores": risk.churn_probability_batch(read_requests(spark, source_dir)),
    }


def dashboard_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None
                      ) -> DataFrame:
    """Precompute and store every dashboard figure; returns rows per figure."""
    out = _out(spark, "dashboard_refresh", output_dir)
    counts = []
    for name, df in dashboard_figures(spark, source_dir).items():
        df.write.parquet(f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return _summary(spark, counts, "figure")


