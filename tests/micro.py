"""Hand-made subscriber tables with edge cases, written as Parquet for a test.

All rows are made up for the tests: bin edges of tenure and charges, junk
and variant labels, NaN, nulls, tied risk scores and repeated rows.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

COLUMNS = ["customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
           "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
           "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
           "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
           "signup_ts", "extracted_at"]
DOUBLES = {"tenure", "MonthlyCharges", "TotalCharges"}
TIMES = {"signup_ts", "extracted_at"}

TENURES = [None, -1.0, 0.0, 5.0, 6.0, 6.5, 7.0, 12.0, 24.0, 48.0, 72.0, 73.0, 121.0, 1.0, 2.0]
CHARGES = [None, -1.0, 35.0, 65.0, 85.0, 85.01, 120.0, 121.0, 20.5, 99.99, 0.0, 50.0, 50.0,
           18.25, 70.0]
CONTRACTS = ["Month-to-month", "One year", "Two year", None, "Weekly", "Month-to-month ",
             "One Year", "Month-to-month", "Two year", "One year", "Month-to-month",
             "Month-to-month", "two year", "One year", "Month-to-month"]
CHURN = ["Yes", "No", None, "Maybe", "yes", "No ", "Yes", "No", "Yes", "No", "Yes", "No",
         "Yes", "No", "Yes"]
SENIOR = ["0", "1", "unknown", "1.0", "NaN", " 1 ", "", None, "yes", "N/A", "-1", "+2",
          "1.0d", "0", "1\n"]
INTERNET = ["Fiber optic", "DSL", "No", None, "Fibre", "Fiber optic", "fiber optic", "DSL",
            "Fiber optic", "No", "Fiber optic", "DSL", "Fiber optic", "No", "Fiber optic"]
PAYMENT = ["Electronic check", "Mailed check", "Bank transfer (automatic)",
           "Credit card (automatic)", None, "Electronic Check", "Crédit card (automatic)",
           "Electronic check", "Mailed check", "Electronic check", "Electronic check",
           "Mailed check", "Electronic check", "Bank transfer (automatic)", "Electronic check"]


def edge_rows() -> list[dict]:
    base = dt.datetime(2026, 1, 5, 2, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(len(TENURES)):
        rows.append({
            "customerID": f"CUST-{i % 9:010d}", "gender": ["Male", "Female", None][i % 3],
            "SeniorCitizen": SENIOR[i], "Partner": ["Yes", "No"][i % 2],
            "Dependents": ["No", "Yes", None][i % 3], "tenure": TENURES[i],
            "PhoneService": "Yes", "MultipleLines": ["Yes", "No", "No phone service"][i % 3],
            "InternetService": INTERNET[i], "OnlineSecurity": "No", "OnlineBackup": "Yes",
            "DeviceProtection": "No internet service", "TechSupport": "No",
            "StreamingTV": "Yes", "StreamingMovies": "No", "Contract": CONTRACTS[i],
            "PaperlessBilling": "Yes", "PaymentMethod": PAYMENT[i],
            "MonthlyCharges": CHARGES[i],
            "TotalCharges": None if i == 4 else (float("nan") if i == 5 else 100.0 * i),
            "Churn": CHURN[i],
            "signup_ts": None if i == 6 else base - dt.timedelta(days=31 * i + 3),
            "extracted_at": base + dt.timedelta(days=7 * (i % 4), hours=i),
        })
    # An exact repeat, and a row re-sent an hour later with an 'unknown' senior flag.
    rows.append(dict(rows[0]))
    twin = dict(rows[1])
    twin |= {"SeniorCitizen": "unknown", "extracted_at": twin["extracted_at"] + dt.timedelta(hours=1)}
    rows.append(twin)
    rows.append(dict(twin))
    return rows


def write_subscribers(folder: str, rows: list[dict]) -> str:
    os.makedirs(folder, exist_ok=True)
    fields = []
    for c in COLUMNS:
        if c in DOUBLES:
            fields.append(pa.field(c, pa.float64()))
        elif c in TIMES:
            fields.append(pa.field(c, pa.timestamp("us", tz="UTC")))
        else:
            fields.append(pa.field(c, pa.string()))
    schema = pa.schema(fields)
    table = pa.Table.from_pylist(rows, schema=schema) if rows else schema.empty_table()
    pq.write_table(table, os.path.join(folder, "subscribers.parquet"))
    return folder
