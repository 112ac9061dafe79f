"""Column expressions on hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retainly.functions.columns import (
    churn_flag, churn_probability, is_numeric_text, probability_label, risk_score, text_to_double,
    utc_floor,
)

UTC = dt.timezone.utc


@pytest.mark.parametrize("text,number", [
    ("1", 1.0), ("1.0", 1.0), (" 1 ", 1.0), ("-1", -1.0), ("+2", 2.0), ("0.50", 0.5),
    ("unknown", None), ("", None), ("yes", None), ("N/A", None), ("1.", None), (".5", None),
    ("1e3", None), ("1.0d", None), ("NaN", None), ("\\t1", None), (None, None),
])
def test_numeric_text(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").select(
        text_to_double("t").alias("v"), is_numeric_text("t").alias("ok")).first()
    assert row["v"] == number
    assert bool(row["ok"]) == (number is not None)


def test_churn_flag_only_exact_yes(spark):
    # Made-up labels, including variants that must not count.
    labels = ["Yes", "yes", "Yes ", "No", None, "Maybe"]
    df = spark.createDataFrame([(x,) for x in labels], "Churn string")
    assert [r[0] for r in df.select(churn_flag()).collect()] == [1, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("ts,week,month", [
    (dt.datetime(2026, 1, 1, 2, 0, tzinfo=UTC), dt.datetime(2025, 12, 29), dt.datetime(2026, 1, 1)),
    (dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC), dt.datetime(2026, 2, 23), dt.datetime(2026, 3, 1)),
    (dt.datetime(2026, 3, 2, 23, 59, 59, tzinfo=UTC), dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 1)),
    (dt.datetime(2024, 2, 29, 12, 0, tzinfo=UTC), dt.datetime(2024, 2, 26), dt.datetime(2024, 2, 1)),
])
def test_utc_floor(spark, ts, week, month):
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = df.select(utc_floor("ts", "week").alias("w"), utc_floor("ts", "month").alias("m"),
                    F.unix_micros(utc_floor("ts", "week")).alias("wu")).first()
    assert row["wu"] == int(week.replace(tzinfo=UTC).timestamp() * 1_000_000)
    assert row["m"].replace(tzinfo=None) == month or row["m"] == month


def test_risk_score_rules(spark):
    rows = [("Month-to-month", 3.0, 90.0, "Fiber optic"), ("Weekly", None, None, None),
            ("Two year", 6.0, 85.0, "DSL"), (None, 5.9, float("nan"), "Fiber optic")]
    df = spark.createDataFrame(rows, "Contract string, tenure double, MonthlyCharges double, "
                                     "InternetService string")
    sql_rules = [r[0] for r in df.select(risk_score(5)).collect()]
    report_rules = [r[0] for r in df.select(risk_score(0)).collect()]
    assert sql_rules == [100, 5, 5, 45]
    assert report_rules == [100, 0, 5, 40]


def test_probability_formula_edges(spark):
    rows = [("Month-to-month", 0, "Yes", "Fiber optic"), ("Two year", 72, "No", "DSL"),
            ("Two year", -100, "No", "Fiber optic"), ("Weekly", 5, "Yes", "DSL"),
            ("One year", None, "No", "DSL")]
    df = spark.createDataFrame(rows, "Contract string, tenure int, SeniorCitizen string, "
                                     "InternetService string")
    out = df.select(churn_probability().alias("p")).select(
        "p", probability_label("p").alias("label")).collect()
    assert out[0]["p"] == pytest.approx(0.55) and out[0]["label"] == "HIGH"
    assert out[1]["p"] == pytest.approx(0.02) and out[1]["label"] == "LOW"
    assert out[2]["p"] == pytest.approx(0.41) and out[2]["label"] == "HIGH"
    assert out[3]["p"] is None and out[3]["label"] is None
    assert out[4]["p"] is None
