"""Cleaning: numeric coercion, removal of repeated rows, exact median imputation
and the 0/1 churn target, in that order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainly.functions.columns import (
    NUMERIC_ATTRIBUTES, churn_flag, nan_to_null, text_to_double,
)
from retainly.functions.distributed import exact_medians


def coerce_numeric(raw: DataFrame, columns=NUMERIC_ATTRIBUTES) -> DataFrame:
    """Make ``columns`` double: NaN becomes null, non-numeric text becomes null.

    Every other column passes unchanged and the row count is kept.
    """
    out = []
    for field in raw.schema.fields:
        c = field.name
        if c not in columns:
            out.append(F.col(c))
        elif isinstance(field.dataType, T.StringType):
            out.append(text_to_double(c).alias(c))
        else:
            out.append(nan_to_null(F.col(c).cast("double")).alias(c))
    return raw.select(*out)


def dedup(df: DataFrame) -> DataFrame:
    """Keep rows identical in every column once (nulls compare equal)."""
    return df.dropDuplicates()


def impute_median(df: DataFrame, columns=NUMERIC_ATTRIBUTES,
                  medians: DataFrame | None = None) -> DataFrame:
    """Replace nulls in ``columns`` by each column's exact median.

    The medians form a one-row frame (see ``exact_medians``), joined to every
    row by broadcast, so the fill is a map-only step over the table. They are
    those of ``df`` itself unless given, as for rows that a model has not been
    trained on. A column with no values stays null.
    """
    medians = exact_medians(df, list(columns)) if medians is None else medians
    joined = df.crossJoin(F.broadcast(medians.select(
        *[F.col(c).alias(f"_median_{c}") for c in columns])))
    return joined.select(*[
        F.coalesce(F.col(c), F.col(f"_median_{c}")).alias(c) if c in columns else F.col(c)
        for c in df.columns])


def binary_target(df: DataFrame, column: str = "Churn") -> DataFrame:
    """Churn as int: 1 when exactly 'Yes', else 0 (null included)."""
    return df.withColumn(column, churn_flag(column))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Raw subscriber table -> clean modelling table (one row per distinct row)."""
    return binary_target(impute_median(dedup(coerce_numeric(raw))))


def clean_binary_target(raw: DataFrame) -> DataFrame:
    return raw.select("customerID", "extracted_at", churn_flag("Churn").alias("churn"))


def export_customers(clean: DataFrame) -> DataFrame:
    """Clean table plus a readable churn label."""
    return clean.withColumn("Churn_label", F.when(F.col("Churn") == 1, "Yes").otherwise("No"))


# Check SQL (DuckDB dialect) stating what each cleaning step returns.
_NUMERIC_TEXT_SQL = r"regexp_full_match(trim({c}), '[+-]?[0-9]+(\.[0-9]+)?')"
_TEXT_COLUMNS = ("customerID", "gender", "Partner", "Dependents", "PhoneService",
                 "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
                 "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
                 "Contract", "PaperlessBilling", "PaymentMethod")


def _coerced_select_sql() -> str:
    num = _NUMERIC_TEXT_SQL.format(c="SeniorCitizen")
    return f"""SELECT customerID, gender,
       CASE WHEN {num} THEN trim(SeniorCitizen)::DOUBLE END AS SeniorCitizen,
       Partner, Dependents, CASE WHEN NOT isnan(tenure) THEN tenure END AS tenure,
       PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
       DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
       PaperlessBilling, PaymentMethod,
       CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges,
       CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS TotalCharges,
       Churn, signup_ts, extracted_at
FROM subscribers"""


CLEAN_COERCE_NUMERIC_SQL = _coerced_select_sql()
CLEAN_DEDUP_SQL = f"SELECT DISTINCT * FROM ({_coerced_select_sql()})"

_IMPUTED_SQL = f"""
WITH d AS ({CLEAN_DEDUP_SQL}),
m AS (SELECT median(SeniorCitizen) AS s, median(tenure) AS t, median(MonthlyCharges) AS mc,
             median(TotalCharges) AS tc FROM d)
SELECT customerID, gender, coalesce(SeniorCitizen, m.s)::DOUBLE AS SeniorCitizen, Partner,
       Dependents, coalesce(tenure, m.t)::DOUBLE AS tenure, PhoneService, MultipleLines,
       InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport,
       StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
       coalesce(MonthlyCharges, m.mc)::DOUBLE AS MonthlyCharges,
       coalesce(TotalCharges, m.tc)::DOUBLE AS TotalCharges, {{churn}}, signup_ts, extracted_at
FROM d, m"""

CLEAN_IMPUTE_MEDIAN_SQL = _IMPUTED_SQL.format(churn="Churn")
CLEAN_CUSTOMERS_SQL = _IMPUTED_SQL.format(churn="coalesce(Churn = 'Yes', false)::INT AS Churn")
CLEAN_BINARY_TARGET_SQL = """
SELECT customerID, extracted_at, coalesce(Churn = 'Yes', false)::INT AS churn FROM subscribers"""
EXPORT_CUSTOMERS_SQL = f"""
SELECT *, CASE WHEN Churn = 1 THEN 'Yes' ELSE 'No' END AS Churn_label
FROM ({CLEAN_CUSTOMERS_SQL})"""
