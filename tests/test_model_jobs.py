"""Whole model jobs over a small table: what they return, write and agree on."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from retainly.functions.columns import FEATURES
from retainly.operators import models
from retainly.plans import batch, ml, reports
from tests.compare import assert_same

IDS = ["customerID", "extracted_at"]


def ids(frame: pd.DataFrame) -> list[tuple]:
    return sorted(frame[IDS].itertuples(index=False, name=None))


def test_prepared_rows_hold_every_clean_row_once(spark, sf_small):
    got = ml.prepare_training_data(spark, sf_small).toPandas()
    assert ids(got[~got.synthetic]) == ids(batch.clean_table(spark, sf_small).select(*IDS).toPandas())
    train, test = got[got.split == "train"], got[got.split == "test"]
    assert train.churn.value_counts().nunique() == 1 and not test.synthetic.any()
    assert got[got.synthetic].customerID.isna().all() and set(got[got.synthetic].churn) == {1}
    assert not got[list(FEATURES)].isna().any().any()


@pytest.mark.parametrize("job", [ml.train_rf, ml.train_gbt])
def test_tree_models_score_every_test_row(spark, sf_small, job):
    scored = job(spark, sf_small)
    got = scored.toPandas()
    assert ids(got) == ids(ml.prepared(spark, sf_small).test.select(*IDS).toPandas())
    assert got.score.between(0, 1).all() and (got.prediction == (got.score >= 0.5)).all()
    assert models.roc_auc(scored).first()[0] > 0.6


def test_training_writes_what_scoring_needs(spark, sf_small, tmp_path):
    out = str(tmp_path / "out")
    comparison = ml.train_churn_models(spark, sf_small, out).toPandas()
    assert set(comparison.model) == {models.LOGISTIC, models.FOREST, models.BOOSTED}
    saved = models.load_model(spark, models.BOOSTED, f"{out}/model/boosted")
    scored = models.score(saved, ml.prepared(spark, sf_small).test)
    assert_same(scored.toPandas(), ml.train_gbt(spark, sf_small).toPandas())
    names = spark.read.parquet(f"{out}/model/features").orderBy("position").toPandas()
    assert names.feature.tolist() == list(FEATURES)
    parts = spark.read.parquet(f"{out}/attributions").toPandas()
    sums = parts.groupby(IDS).agg(value=("value", "sum"), base=("base_value", "first")).reset_index()
    both = sums.merge(scored.toPandas(), on=IDS)
    assert len(both) == scored.count()
    assert np.allclose(both.value + both.base, np.log(both.score / (1 - both.score)), atol=1e-6)


def test_best_models_are_those_of_the_comparison(spark, sf_small):
    comparison = ml.model_comparison(spark, sf_small).toPandas().set_index("model")
    best = ml.best_model_by_metric(spark, sf_small).toPandas()
    assert set(best.metric) == set(comparison.columns)
    for row in best.itertuples():
        assert row.value == comparison[row.metric].max() == comparison.loc[row.model, row.metric]


def test_comparison_scores_each_model_once(spark, sf_small):
    plan = ml.model_comparison(spark, sf_small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "model-quality" in plan


def test_attributions_of_one_row_and_of_all(spark, sf_small):
    values = ml.attribution_values(spark, sf_small).toPandas()
    scored = ml.train_gbt(spark, sf_small).toPandas()
    top = scored.sort_values(["score", *IDS], ascending=[False, True, True]).iloc[0]
    own = values[(values.customerID == top.customerID) & (values.extracted_at == top.extracted_at)]
    local = ml.attribution_local(spark, sf_small).toPandas().sort_values("rank")
    assert local["rank"].tolist() == list(range(1, 13))
    assert np.allclose(local.value.abs(), np.sort(own.value.abs())[::-1][:12])
    assert (local.direction == np.where(local.value > 0, "up", "down")).all()
    totals = ml.attribution_totals(spark, sf_small).toPandas()
    assert ids(totals) == ids(scored) and totals.base_value.nunique() == 1
    assert np.allclose(totals.base_value + totals.attribution_sum,
                       np.log(totals.score / (1 - totals.score)), atol=1e-6)


def test_bi_export_writes_four_tables(spark, sf_small, tmp_path):
    counts = {r.export_name: r.row_count for r in reports.export_for_bi(spark, sf_small, str(tmp_path / "out")).collect()}
    assert set(counts) == {"customer_data", "model_comparison", "feature_importance", "at_risk_customers"}
    back = {}
    for name, rows in counts.items():
        files = sorted((tmp_path / "out" / name).glob("*.csv"))
        back[name] = pd.concat([pd.read_csv(f) for f in files], ignore_index=True)
        assert len(back[name]) == rows > 0
    assert back["at_risk_customers"].risk_score.is_monotonic_decreasing
    assert back["feature_importance"].SHAP_Importance.is_monotonic_decreasing
    assert sorted(back["feature_importance"].Feature) == sorted(FEATURES)
    assert list(back["model_comparison"]) == ["Model", "Accuracy", "Precision", "Recall", "F1", "ROC_AUC"]


def test_dashboard_tables_equal_their_queries(spark, sf_small, tmp_path):
    out = str(tmp_path / "out")
    counts = {r.figure: r.row_count for r in reports.dashboard_refresh(spark, sf_small, out).collect()}
    assert set(counts) == set(os.listdir(out)) and all(counts.values())
    for name, job in {"kpi_header": batch.kpi_header, "contract_rate": batch.viz_contract_rate,
                      "charges_boxplot": batch.charges_boxplot_by_contract,
                      "revenue_at_risk": batch.revenue_at_risk, "monthly_trend": batch.trend_monthly}.items():
        assert_same(spark.read.parquet(f"{out}/{name}").toPandas(), job(spark, sf_small).toPandas())


def test_classes_before_and_after_balancing(spark, sf_small):
    got = {(r.stage, r.churn): r.n for r in batch.class_distribution(spark, sf_small).collect()}
    labels = batch.clean_table(spark, sf_small).toPandas().Churn.value_counts()
    assert got == {**{("before", c): n for c, n in labels.items()},
                   **{("after", c): labels.max() for c in labels.index}}
