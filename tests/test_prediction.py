"""Live prediction, activity as a feature, drift and backtest: laws and brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retainly.functions.columns import FEATURES
from retainly.operators import drift, models
from retainly.plans import batch, ml
from retainly.sources import PROFILE_SCHEMA, SUBSCRIBER_SCHEMA, read_subscribers
from tests.compare import assert_same
from tests.conftest import data_root, duck

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def small_model(spark, sf_small):
    return models.fit(models.Boosted(rounds=5, depth=3), ml.prepared(spark, sf_small).train)


def test_predicted_profiles(spark, sf_small, small_model, tmp_path):
    # Made-up requests beside the sample's: a profile asked twice, text that no subscriber has,
    # and nothing known at all.
    known = spark.read.parquet(f"{sf_small}/profile_requests.parquet").limit(40)
    first = known.limit(1).withColumn("tenure", F.lit(float("nan"))).withColumn("SeniorCitizen", F.lit("unknown"))
    strange = first.withColumn("Contract", F.lit("Three year")).withColumn("gender", F.lit("?"))
    blank = first.select("request_id", "requested_at", "caller",
                         *[F.lit(None).cast(PROFILE_SCHEMA[c].dataType).alias(c) for c in PROFILE_SCHEMA.names[3:]])
    made_up = [f.withColumn("request_id", F.lit(i).cast("long")) for i, f in
               ((-1, first), (-1, first), (-2, first), (-3, strange), (-4, blank))]
    requests = known
    for frame in made_up:
        requests = requests.unionByName(frame)
    requests.write.parquet(str(tmp_path / "profile_requests.parquet"))
    os.symlink(f"{sf_small}/subscribers.parquet", tmp_path / "subscribers.parquet")
    got = ml.predict_profiles(spark, str(tmp_path), str(tmp_path / "out"), small_model).toPandas()
    assert list(got) == ["request_id", "probability", "risk_label", "base_value", "attribution_sum", "top_feature"]
    assert got.request_id.is_unique and len(got) == known.select("request_id").distinct().count() + 4
    logit = np.log(got.probability / (1 - got.probability))
    assert (got.base_value + got.attribution_sum - logit).abs().max() < 1e-6 and got.base_value.nunique() == 1
    label = np.select([got.probability > 0.4, got.probability > 0.2], ["HIGH", "MEDIUM"], "LOW")
    assert (got.risk_label == label).all()
    twins = got.set_index("request_id").loc[[-1, -2]]
    assert twins.iloc[0].equals(twins.iloc[1])
    strongest = spark.read.parquet(str(tmp_path / "out/strongest_features")).toPandas()
    assert (strongest.groupby("request_id").size() == 12).all() and set(strongest.request_id) == set(got.request_id)
    top = strongest[strongest["rank"] == 1].set_index("request_id").feature
    assert (top.loc[got.request_id].to_numpy() == got.top_feature).all()
    actions = spark.read.parquet(str(tmp_path / "out/retention_actions")).toPandas()
    assert sorted(actions.request_id) == sorted(3 * got.request_id[got.probability > 0.4].tolist())


def test_profiles_are_prepared_as_in_training(spark, sf_small):
    p = ml.prepared(spark, sf_small)
    test = p.test.toPandas().set_index(["customerID", "extracted_at"]).sort_index()
    raw = read_subscribers(spark, sf_small)
    medians = ml.exact_medians(ml.dedup(ml.coerce_numeric(raw)), ml.NUMERIC_ATTRIBUTES)
    again = models.unseen_features(raw.distinct(), medians, p.codes, p.stats, ["customerID", "extracted_at"])
    again = again.toPandas().set_index(["customerID", "extracted_at"]).loc[test.index]
    assert np.allclose(again[list(FEATURES)], test[list(FEATURES)])


def test_training_with_activity(spark, sf_small, tmp_path):
    got = ml.train_with_activity(spark, sf_small, str(tmp_path / "out"), rounds=5, depth=3).toPandas()
    rows = batch.clean_table(spark, sf_small).count()
    assert dict(zip(got.feature_set, got.features)) == {"profile": 19, "profile_activity": 24}
    assert (got.test_rows == math.ceil(rows / 5)).all() and (got.roc_auc > 50).all()
    assert spark.read.parquet(str(tmp_path / "out/activity_counts")).count() == rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_matches_sql(spark, folder):
    source = os.path.join(data_root(), folder)
    got = batch.drift_by_extract_week(spark, source).toPandas()
    assert_same(got, duck(source).sql(drift.DRIFT_BY_EXTRACT_WEEK_SQL).df())
    assert got.distance.dropna().between(0, 1).all()


def test_drift_of_made_up_weeks(spark):
    # Three weeks: the second is distributed like the first (twice as many rows), the third has
    # other contracts and no tenure at all.
    weeks = [0] * 3 + [1] * 6 + [2] * 2
    rows = [{"customerID": f"C{i}", "extracted_at": START + dt.timedelta(days=7 * w), "gender": None,
             "Contract": ["a", "b", None][i % 3] if w < 2 else "z", "tenure": float(i % 3) if w < 2 else None,
             "MonthlyCharges": float(i % 3 + 10 * w) if w == 2 else float(i % 3)} for i, w in enumerate(weeks)]
    frame = spark.createDataFrame([tuple(r.get(c) for c in SUBSCRIBER_SCHEMA.names) for r in rows], SUBSCRIBER_SCHEMA)
    got = {(r.week.day, r.feature): r.distance for r in drift.drift_by_extract_week(frame).collect()}
    assert len(got) == 38 and all(got[9, c] == 0 for c in ("gender", "Contract", "tenure", "MonthlyCharges"))
    assert [got[16, c] for c in ("gender", "Contract", "tenure", "MonthlyCharges")] == [0, 1, None, 1]
    assert got[9, "TotalCharges"] is None and drift.drift_by_extract_week(frame.where("false")).count() == 0


def test_backtest(spark, sf_small):
    got = ml.backtest_lift(spark, sf_small, rounds=5, depth=3).orderBy("decile").toPandas()
    assert got.decile.tolist() == list(range(1, 11)) and got.total.max() - got.total.min() <= 1
    assert got.captured_pct.is_monotonic_increasing and math.isclose(got.captured_pct.iloc[-1], 100)
    rows = batch.clean_table(spark, sf_small).count()
    assert got.total.sum() <= rows / 5
