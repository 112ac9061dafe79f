"""Approximate figures stay within their stated tolerances."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainly.plans import batch
from retainly.sources import read_events
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_two_percent(spark, folder):
    source = os.path.join(data_root(), folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} sample")
    got = batch.approx_distinct_customers(spark, source).first()
    subs = batch._raw(spark, source).agg(F.countDistinct("customerID")).first()[0]
    events = read_events(spark, source).agg(F.countDistinct("customerID")).first()[0]
    assert abs(got["subscriber_customers"] - subs) <= 0.02 * subs
    assert abs(got["event_customers"] - events) <= 0.02 * events


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_rank_error(spark, folder):
    source = os.path.join(data_root(), folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} sample")
    got = batch.approx_charges_quantiles(spark, source).toPandas()
    raw = batch._raw(spark, source).select("Contract", "MonthlyCharges").toPandas().dropna()
    for row in got.itertuples(index=False):
        values = np.sort(raw[raw["Contract"] == row.Contract]["MonthlyCharges"].to_numpy())
        n = len(values)
        assert row.n_charges == n
        for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            # Some rank held by the value lies within 0.01 n of p n.
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
