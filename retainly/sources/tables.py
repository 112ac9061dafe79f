"""Raw table schemas and batch readers.

Every reader applies the declared schema instead of inferring one, so a file
whose column types differ fails at read time rather than drifting silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DoubleType(), T.TimestampType()

# The 23 columns of the weekly subscriber extract, in delivery order.
SUBSCRIBER_SCHEMA = T.StructType([
    T.StructField("customerID", S), T.StructField("gender", S),
    T.StructField("SeniorCitizen", S), T.StructField("Partner", S),
    T.StructField("Dependents", S), T.StructField("tenure", D),
    T.StructField("PhoneService", S), T.StructField("MultipleLines", S),
    T.StructField("InternetService", S), T.StructField("OnlineSecurity", S),
    T.StructField("OnlineBackup", S), T.StructField("DeviceProtection", S),
    T.StructField("TechSupport", S), T.StructField("StreamingTV", S),
    T.StructField("StreamingMovies", S), T.StructField("Contract", S),
    T.StructField("PaperlessBilling", S), T.StructField("PaymentMethod", S),
    T.StructField("MonthlyCharges", D), T.StructField("TotalCharges", D),
    T.StructField("Churn", S), T.StructField("signup_ts", TS),
    T.StructField("extracted_at", TS),
])

# The account activity feed.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("customerID", S),
    T.StructField("event_type", S), T.StructField("event_ts", TS),
    T.StructField("received_at", TS), T.StructField("channel", S),
    T.StructField("amount", D), T.StructField("new_contract", S),
    T.StructField("detail", S),
])

# Churn-risk scoring requests from the dashboard form and integrations.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", TS),
    T.StructField("caller", S), T.StructField("customerID", S),
    T.StructField("tenure", T.IntegerType()), T.StructField("MonthlyCharges", D),
    T.StructField("Contract", S), T.StructField("InternetService", S),
    T.StructField("PaymentMethod", S), T.StructField("SeniorCitizen", S),
    T.StructField("Partner", S), T.StructField("PaperlessBilling", S),
])

# What-if scoring requests with every attribute that the churn models use.
PROFILE_SCHEMA = T.StructType([
    *[REQUEST_SCHEMA[c] for c in ("request_id", "requested_at", "caller")],
    *[SUBSCRIBER_SCHEMA[c] for c in SUBSCRIBER_SCHEMA.names
      if c not in ("customerID", "Churn", "signup_ts", "extracted_at")],
])

SCHEMAS = {
    "subscribers": SUBSCRIBER_SCHEMA,
    "account_events": EVENT_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "profile_requests": PROFILE_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (one Parquet dataset each)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, column order as declared."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "subscribers")


def read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "account_events")


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "score_requests")


def read_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "profile_requests")
