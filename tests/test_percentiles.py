"""Exact percentiles: they agree with DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

from retainly.functions.distributed import exact_medians, exact_percentiles
from retainly.operators.clean import coerce_numeric, dedup
from retainly.plans import batch
from tests.compare import assert_same


def test_percentiles_match_quantile_cont(spark):
    rng = np.random.default_rng(2)
    # Made-up groups: one large with repeated values, one of size 1, one of size 2.
    values = np.round(rng.normal(50, 20, 3000), 1)
    pdf = pd.DataFrame({"g": ["big"] * 3000 + ["one"] + ["two"] * 2,
                        "v": list(values) + [7.0, 1.0, 4.0]})
    pdf.loc[5, "v"] = None
    df = spark.createDataFrame(pdf.astype({"v": "float64"}), "g string, v double")
    got = exact_percentiles(df, "v", [0.25, 0.5, 0.75], ["g"], ["q1", "med", "q3"]).toPandas()
    con = duckdb.connect()
    con.register("t", pdf)
    want = con.sql("""SELECT g, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
                             quantile_cont(v, 0.75) AS q3, count(v)::BIGINT AS n
                      FROM t WHERE v IS NOT NULL GROUP BY g""").df()
    assert_same(got, want, rel=1e-12, abs_=1e-9)


def test_medians_match_duckdb(spark, sf_mid):
    kept = dedup(coerce_numeric(batch._raw(spark, sf_mid)))
    cols = ["tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen"]
    rows = kept.select(cols).toPandas()
    con = duckdb.connect()
    con.register("t", rows)
    want = con.sql("SELECT " + ", ".join(
        f"quantile_cont({c}, 0.5) FILTER (NOT isnan({c})) AS {c}" for c in cols) + " FROM t").df()
    assert_same(exact_medians(kept, cols).toPandas(), want, rel=1e-12)
