"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Attribute columns of the subscriber extract, as the churn models see them.
TEXT_ATTRIBUTES = (
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
)
NUMERIC_ATTRIBUTES = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")
FEATURES = TEXT_ATTRIBUTES + NUMERIC_ATTRIBUTES

# Text that counts as a number: optional sign, digits, optional decimal
# fraction, after trimming spaces ('1', '1.0', ' 1 ').
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def churned(c: str | Column = "Churn") -> Column:
    """True only when the label is exactly 'Yes'; null and variants are False."""
    return F.coalesce(col(c) == F.lit("Yes"), F.lit(False))


def churn_flag(c: str | Column = "Churn") -> Column:
    return churned(c).cast("int")


def is_numeric_text(c: str | Column) -> Column:
    """Whether text holds a plain decimal number; null stays null."""
    return F.trim(col(c)).rlike(NUMERIC_TEXT)


def text_to_double(c: str | Column) -> Column:
    """Numeric text as double, anything else (junk, blanks, null) as null."""
    c = col(c)
    return F.when(is_numeric_text(c), F.trim(c).try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def present(c: str | Column) -> Column:
    """Non-null and not NaN, written so the null test reaches the Parquet scan."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """A missing cell: SQL null, or NaN in a floating point column."""
    c = col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def rate_pct(numerator: Column, denominator: Column, digits: int | None = None,
             half_even: bool = False) -> Column:
    """100 * numerator / denominator as double, null when the divisor is 0.

    ``half_even`` picks banker's rounding (``bround``) over half-away-from-zero.
    """
    value = F.try_divide(F.lit(100.0) * numerator.cast("double"),
                         denominator.cast("double"))
    return round_to(value, digits, half_even)


def round_to(value: Column, digits: int | None, half_even: bool = False) -> Column:
    if digits is None:
        return value
    return F.bround(value, digits) if half_even else F.round(value, digits)


def contract_weight(default: int, c: str | Column = "Contract") -> Column:
    """Contract part of the heuristic risk score: 50 / 20 / 5, else ``default``."""
    c = col(c)
    return (F.when(c == "Month-to-month", 50).when(c == "One year", 20)
            .when(c == "Two year", 5).otherwise(default))


def risk_score(contract_default: int = 0, tenure: str = "tenure",
               charges: str = "MonthlyCharges",
               internet: str = "InternetService") -> Column:
    """Heuristic 0-100 churn risk score.

    Contract weight, plus 30 for tenure under 6 months, 10 for a monthly bill
    over 85 and 10 for fiber internet. A null (or NaN) input adds nothing.
    ``contract_default`` is what an unknown or null contract scores: 5 under
    the SQL rules, 0 under the report and export rules.
    """
    t, m = nan_to_null(tenure), nan_to_null(charges)
    return (contract_weight(contract_default)
            + F.when(t < 6, 30).otherwise(0)
            + F.when(m > 85, 10).otherwise(0)
            + F.when(col(internet) == "Fiber optic", 10).otherwise(0)).cast("int")


def risk_badge(score: str | Column = "risk_score") -> Column:
    s = col(score)
    return F.when(s >= 80, "high").when(s >= 50, "medium").otherwise("low")


def churn_probability(contract: str = "Contract", tenure: str = "tenure",
                      senior: str = "SeniorCitizen",
                      internet: str = "InternetService") -> Column:
    """Dashboard churn probability formula.

    Base rate by contract (0.42 / 0.11 / 0.03), minus 0.003 per month of
    tenure, plus 0.05 for seniors, floored at 0.02; then plus 0.08 for fiber,
    capped at 0.95. Null for an unknown contract or a null tenure.
    """
    c = col(contract)
    base = (F.when(c == "Month-to-month", 0.42).when(c == "One year", 0.11)
            .when(c == "Two year", 0.03))
    senior_add = F.when(col(senior) == "Yes", 0.05).otherwise(0.0)
    fiber_add = F.when(col(internet) == "Fiber optic", 0.08).otherwise(0.0)
    p = F.greatest(F.lit(0.02), base - F.lit(0.003) * col(tenure).cast("double") + senior_add)
    p = F.least(F.lit(0.95), p + fiber_add)
    return F.when(base.isNotNull() & col(tenure).isNotNull(), p)


def probability_label(p: str | Column = "probability") -> Column:
    p = col(p)
    return F.when(p > 0.4, "HIGH").when(p > 0.2, "MEDIUM").when(p.isNotNull(), "LOW")


_DAY_MICROS = 86_400_000_000


def utc_floor(ts: str | Column, unit: str) -> Column:
    """Start of the UTC day, ISO week (Monday) or calendar month of ``ts``.

    Computed from epoch days so the result does not depend on the session
    time zone.
    """
    days = F.floor(F.unix_micros(col(ts)) / F.lit(_DAY_MICROS))
    if unit == "day":
        start = days
    elif unit == "week":
        # 1970-01-01 was a Thursday: shift so Monday is day 0 of a week.
        start = days - F.pmod(days + F.lit(3), F.lit(7))
    elif unit == "month":
        start = F.unix_date(F.trunc(F.date_from_unix_date(days.cast("int")), "month"))
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return F.timestamp_micros(start.cast("long") * F.lit(_DAY_MICROS))
