"""Customers over time: versions of their records and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def subscriber_history(raw: DataFrame) -> DataFrame:
    """One row per version of a customer's record, with the period in which it held.

    Neighbouring extracts that agree in every attribute (null equals null) form one
    version; going back to an older state starts a new one. Repeated deliveries are
    reduced before the shuffle by customer, so a customer has at most one row per extract.
    """
    attributes = [c for c in raw.columns if c not in ("customerID", "extracted_at")]
    in_time = Window.partitionBy("customerID").orderBy("extracted_at")
    state = F.struct(*attributes)
    starts = (raw.distinct().withColumn("_before", F.lag(state).over(in_time))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)))
    following = F.lead("extracted_at").over(in_time)
    return starts.select(
        "customerID", F.row_number().over(in_time).alias("version"),
        F.col("extracted_at").alias("valid_from"), following.alias("valid_to"),
        following.isNull().alias("is_current"), *attributes)


def retention_curve(raw: DataFrame) -> DataFrame:
    """Share of customers still subscribed after each tenure, per contract type.

    The product-limit estimate: customers who haven't left count as at risk up to their
    present tenure. The windows run over one row per contract and distinct tenure.
    """
    latest = raw.groupBy("customerID").agg(
        F.max_by(F.struct("Contract", "tenure", "Churn"), "extracted_at").alias("_last")
    ).select("_last.*")
    known = latest.where((F.col("tenure") >= 0) & ~F.isnan("tenure"))
    steps = known.groupBy("Contract", "tenure").agg(
        F.count(F.lit(1)).alias("_customers"),
        F.count_if(F.col("Churn") == "Yes").alias("churned"))
    group = Window.partitionBy("Contract")
    at_risk = F.sum("_customers").over(
        group.orderBy(F.desc("tenure")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stay = F.lit(1.0) - F.col("churned") / F.col("at_risk")
    return steps.withColumn("at_risk", at_risk).select(
        "Contract", "tenure", "at_risk", "churned",
        F.product(stay).over(group.orderBy("tenure").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)).alias("retained_share"))


_ATTRIBUTES = """gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
  InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
  StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
  signup_ts"""

# Check SQL (DuckDB dialect) stating what each query returns.
SUBSCRIBER_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM subscribers),
s AS (SELECT *, row({_ATTRIBUTES})::VARCHAR AS state FROM r),
c AS (SELECT *, lag(state) OVER (PARTITION BY customerID ORDER BY extracted_at) AS before FROM s),
v AS (SELECT *, lead(extracted_at) OVER (PARTITION BY customerID ORDER BY extracted_at) AS valid_to
      FROM c WHERE before IS DISTINCT FROM state)
SELECT customerID, row_number() OVER (PARTITION BY customerID ORDER BY extracted_at)::INT AS version,
       extracted_at AS valid_from, valid_to, valid_to IS NULL AS is_current, {_ATTRIBUTES}
FROM v"""

RETENTION_CURVE_SQL = """
WITH l AS (SELECT DISTINCT customerID, Contract, tenure, Churn FROM subscribers
           QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY customerID)),
k AS (SELECT * FROM l WHERE tenure >= 0 AND NOT isnan(tenure)),
t AS (SELECT DISTINCT Contract, tenure FROM k),
n AS (SELECT t.Contract, t.tenure, count(*) AS at_risk,
             count(*) FILTER (WHERE k.tenure = t.tenure AND k.Churn = 'Yes') AS churned
      FROM t JOIN k ON k.Contract IS NOT DISTINCT FROM t.Contract AND k.tenure >= t.tenure
      GROUP BY t.Contract, t.tenure)
SELECT Contract, tenure, at_risk::BIGINT AS at_risk, churned::BIGINT AS churned,
       product(1 - churned / at_risk) OVER (PARTITION BY Contract ORDER BY tenure)::DOUBLE
         AS retained_share
FROM n"""
