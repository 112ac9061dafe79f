"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) if not (v is pd.NaT) else None for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, ordered: bool = False,
                rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (
        f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}")
    a, b = _rows(spark_pdf), _rows(duck_pdf)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        ok = all(_close(x, y, rel, abs_) for x, y in zip(ra, rb))
        assert ok, f"row {i} differs:\n spark {ra}\n sql   {rb}"
