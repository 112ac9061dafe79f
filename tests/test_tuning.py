"""Calibrated probabilities and tuned settings of the boosted model, on few rounds."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from retainly.operators import features, models
from retainly.plans import batch, ml


def test_classes_are_dealt_evenly(spark, sf_small):
    clean = batch.clean_table(spark, sf_small).withColumnRenamed("Churn", "churn")
    sizes = features.deal(clean, 5).groupBy("churn", "part").count().toPandas()
    assert len(sizes) == 10 and (sizes.groupby("churn")["count"].agg(np.ptp) <= 1).all()


def test_correction_pools_neighbours_that_fall(spark):
    # Made-up scores: churn falls from 0.2 to 0.3, so the two share their mean.
    scored = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.2, 1), (0.3, 0), (0.4, 1)], "score double, label int")
    found = models.fit_correction(scored).transform(scored.select("score").distinct()).orderBy("score").collect()
    assert np.allclose([r.calibrated for r in found], [0, 2 / 3, 2 / 3, 1])


def test_calibrated_probabilities(spark, sf_mid, tmp_path):
    got = ml.calibrate_churn_model(spark, sf_mid, str(tmp_path / "out"), rounds=20, depth=3).toPandas()
    assert list(got) == ["customerID", "extracted_at", "label", "score", "calibrated", "risk_label"]
    assert not got.duplicated(["customerID", "extracted_at"]).any() and len(got) > 1000
    assert got.score.between(0, 1).all() and got.calibrated.between(0, 1).all()
    assert (got.sort_values("score").calibrated.diff().dropna() >= -1e-12).all()
    assert abs(got.calibrated.mean() - got.label.mean()) < 0.03 < got.score.mean() - got.label.mean()
    assert (got.risk_label == np.select([got.calibrated > 0.4, got.calibrated > 0.2], ["HIGH", "MEDIUM"], "LOW")).all()
    assert IsotonicRegressionModel.load(str(tmp_path / "out/correction")).boundaries.size > 1


def test_tuned_settings(spark, sf_small, tmp_path):
    got = ml.tune_churn_model(spark, sf_small, str(tmp_path / "out"), rounds=8).toPandas()
    assert set(zip(got.max_depth, got.learning_rate)) == set(ml.TUNING_GRID)
    assert got.is_best.sum() == 1 and got.recall[got.is_best].iloc[0] == got.recall.max()
    assert got.recall.between(0, 100).all() and (got.roc_auc > 50).all()
    model = models.load_model(spark, models.BOOSTED, str(tmp_path / "out/model"))
    assert len(model.trees) == 9
    assert spark.read.parquet(str(tmp_path / "out/label_codes")).where(F.col("code") == 0).count() == 15
