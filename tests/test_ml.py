"""Feature preparation laws, exact neighbours, AUC, models and attributions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retainly.functions.columns import FEATURES
from retainly.operators import balance, features, models, trees
from retainly.operators.balance import nearest_neighbours, search, smote
from retainly.plans import batch, ml
from tests.compare import assert_same
from tests.conftest import duck


@pytest.fixture(scope="module")
def clean(spark, sf_small):
    return batch.clean_table(spark, sf_small).persist()


def test_encode_labels_matches_sql(spark, sf_small, clean):
    got = features.encode_labels(clean).toPandas()
    want = duck(sf_small).sql(features.ENCODE_LABELS_SQL).df()
    assert_same(got, want)


def test_unseen_label_has_its_own_code(spark, clean):
    codes = features.label_codes(clean)
    made_up = clean.limit(3).withColumn("Contract", F.lit("Three year"))  # a label made up here
    coded = features.apply_codes(made_up, codes)
    assert {r["Contract"] for r in coded.select("Contract").collect()} == {features.UNSEEN}


def test_prepared_rows_follow_the_input(spark, sf_small, tmp_path):
    table = tmp_path / "subscribers.parquet"
    rows = spark.read.parquet(f"{sf_small}/subscribers.parquet")
    rows.write.parquet(str(table))
    before = ml.prepared(spark, str(tmp_path)).test.count()
    assert ml.prepared(spark, str(tmp_path)).test.count() == before
    # Made-up second delivery: the same accounts under other ids.
    rows.withColumn("customerID", F.concat("customerID", F.lit("-b"))).write.mode("append").parquet(
        str(table))
    assert ml.prepared(spark, str(tmp_path)).test.count() > 1.8 * before


def test_standard_scale_law_and_sql(spark, sf_small, clean):
    scaled = features.standard_scale(features.encode_labels(clean)).toPandas()
    for c in FEATURES:
        x = scaled[c].to_numpy()
        if np.allclose(x, 0):
            continue
        assert abs(x.mean()) < 1e-9 and abs(x.std(ddof=0) - 1) < 1e-9
    assert_same(scaled, duck(sf_small).sql(features.STANDARD_SCALE_SQL).df(), rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("seed", [1, 42])
def test_split_stratified_laws(spark, clean, seed):
    s = features.split_stratified(clean, seed=seed).toPandas()
    n = len(s)
    assert (s["split"] == "test").sum() == math.ceil(n / 5)
    for c, g in s.groupby("churn"):
        assert abs((g["split"] == "test").sum() - 0.2 * len(g)) <= 1
    assert s[["customerID", "extracted_at"]].drop_duplicates().shape[0] == n
    again = features.split_stratified(clean, seed=seed).toPandas()
    key = ["customerID", "extracted_at"]
    assert s.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def _brute_knn(x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    return d, [np.lexsort((np.arange(len(x)), d[i]))[:k] for i in range(len(x))]


@pytest.mark.parametrize("per_part", [40, 10_000])
def test_nearest_neighbours_exact(spark, per_part):
    rng = np.random.default_rng(7)
    # Made-up points on a coarse grid, so many distances tie and some points repeat.
    x = np.round(rng.normal(size=(300, 6)), 0)
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(len(x))], "id long, x array<double>")
    got = {r["id"]: [(round(c["dist"], 9), c["nid"]) for c in r["neighbours"]]
           for r in nearest_neighbours(df, 5, rows_per_branch=per_part).collect()}
    d, want = _brute_knn(x, 5)
    for i in range(len(x)):
        assert got[i] == [(round(d[i][j], 9), int(j)) for j in want[i]]


def test_neighbours_are_named_without_their_coordinates(spark):
    df = spark.createDataFrame([(i, [float(i)]) for i in range(8)], "id long, x array<double>")
    assert nearest_neighbours(df, 2).schema["neighbours"].dataType.elementType.names == ["dist", "nid"]


def test_search_skips_most_cells():
    rng = np.random.default_rng(2)
    # Made-up customers: twelve attributes with two or three values, and two continuous ones.
    x = np.column_stack([rng.integers(0, 2 + i % 2, 12_000) * (rng.random(12_000) < 0.3) * 2.0 for i in range(12)]
                        + [rng.normal(size=12_000) for _ in range(2)])
    found, compared = search(x, np.arange(len(x)), x, np.full(len(x), np.inf), 6)
    assert compared < 0.1
    for i in range(0, len(x), 400):
        distance = np.sqrt(((x - x[i]) ** 2).sum(1))
        assert found[i][1].tolist() == np.lexsort((np.arange(len(x)), distance))[:6].tolist()


def test_a_task_answers_some_questions_at_a_time(monkeypatch):
    # Made-up points; some places hold two of them.
    x = np.round(np.random.default_rng(8).normal(size=(500, 3)), 1)
    ids, at_once = np.arange(500) * 3, []

    def watched(points, names, asked, *rest):
        at_once.append(len(asked))
        return search(points, names, asked, *rest)

    monkeypatch.setattr(balance, "search", watched)
    whole = balance._answers(x, ids, ids, x, np.full(500, np.inf), 6)
    monkeypatch.setattr(balance, "QUESTIONS", 120)
    assert balance._answers(x, ids, ids, x, np.full(500, np.inf), 6).equals(whole)
    assert at_once == [500, 120, 120, 120, 120, 20]
    assert whole.num_rows == 3000 and whole["first"].to_numpy().nonzero()[0].tolist() == list(range(0, 3000, 6))


def test_smote_balances_and_interpolates(spark):
    rng = np.random.default_rng(3)
    # Made-up training rows: 60 of class 0, 13 of class 1.
    rows = [(f"C{i}", i, int(i >= 60), *rng.normal(size=3).round(2).tolist()) for i in range(73)]
    df = spark.createDataFrame(rows, "customerID string, ts int, churn int, a double, b double, c double")
    out = smote(df, ["a", "b", "c"], "churn", k=5, seed=9, id_cols=("customerID", "ts")).toPandas()
    assert (out["churn"] == 0).sum() == (out["churn"] == 1).sum() == 60
    minority = out[(out["churn"] == 1) & ~out["synthetic"]][["a", "b", "c"]].to_numpy()
    d, nn = _brute_knn(minority, 5)
    for p in out[out["synthetic"]][["a", "b", "c"]].to_numpy():
        ok = False
        for i in range(len(minority)):
            for j in nn[i]:
                seg = minority[j] - minority[i]
                t = np.dot(p - minority[i], seg) / max(np.dot(seg, seg), 1e-300)
                if -1e-9 <= t <= 1 + 1e-9 and np.allclose(minority[i] + t * seg, p, atol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok, f"synthetic point {p} is not between a row and one of its neighbours"


def test_roc_auc_matches_pair_count(spark):
    rng = np.random.default_rng(5)
    # Made-up scores with many ties.
    label = rng.integers(0, 2, 500)
    score = np.round(rng.random(500) * 10) / 10
    df = spark.createDataFrame(pd.DataFrame({"label": label, "score": score}))
    got = models.roc_auc(df).first()["roc_auc"]
    pos, neg = score[label == 1], score[label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert math.isclose(got, wins / (len(pos) * len(neg)), rel_tol=1e-12)
    one = spark.createDataFrame(pd.DataFrame({"label": [1, 1], "score": [0.1, 0.2]}))
    assert models.roc_auc(one).first()["roc_auc"] is None


def test_evaluate_edge_cases(spark):
    df = spark.createDataFrame(pd.DataFrame({"label": [1, 0, 1], "score": [0.1, 0.2, 0.3],
                                             "prediction": [0, 0, 0]}))
    r = models.evaluate(df).first()
    assert r["precision"] == 0.0 and r["recall"] == 0.0 and r["f1"] == 0.0


def test_evaluate_model_matches_sql(spark, sf_small):
    got = ml.evaluate_model(spark, sf_small).toPandas()
    assert_same(got, duck(sf_small).sql(models.EVALUATE_MODEL_SQL).df())


def test_logistic_beats_chance(spark, sf_small):
    scored = ml.train_lr(spark, sf_small)
    auc = models.roc_auc(scored).first()["roc_auc"]
    assert auc > 0.5
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def _coalition_value(tree, x, subset):
    def walk(node):
        if tree.left[node] < 0:
            return tree.value[node]
        f = tree.feature[node]
        l, r = tree.left[node], tree.right[node]
        if f in subset:
            return walk(l if x[f] <= tree.threshold[node] else r)
        c = tree.cover[node]
        return (tree.cover[l] * walk(l) + tree.cover[r] * walk(r)) / c
    return walk(0)


def _brute_shap(tree, x, n_features):
    used = sorted({int(f) for f in tree.feature if f >= 0})
    phi = np.zeros(n_features)
    m = len(used)
    for i in used:
        others = [f for f in used if f != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (_coalition_value(tree, x, set(s) | {i})
                               - _coalition_value(tree, x, set(s)))
    return phi


def test_best_model_by_metric_keeps_ties(spark):
    # Made-up figures of two models.
    found = models.best_by_metric(spark.createDataFrame(
        [("a", 80.0, 70.5, None), ("b", 81.0, 70.5, None)],
        "model string, accuracy double, recall double, f1 double"))
    assert {tuple(r) for r in found.collect()} == {
        ("accuracy", "b", 81.0), ("recall", "a", 70.5), ("recall", "b", 70.5)}


def test_nearest_neighbours_of_groups_far_apart(spark):
    rng = np.random.default_rng(4)
    # Made-up points in eight groups so far apart that none asks in another.
    x = rng.normal(size=(400, 3)) + 1000.0 * (np.arange(400) % 8)[:, None]
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(400)], "id long, x array<double>")
    _, want = _brute_knn(x, 5)
    for r in nearest_neighbours(df, 5, rows_per_branch=50).collect():
        assert [c["nid"] for c in r["neighbours"]] == want[r["id"]].tolist()


@pytest.mark.parametrize("n", [4, 200])
def test_nearest_neighbours_with_heavy_duplicates(spark, n):
    rng = np.random.default_rng(11)
    # Made-up points: half of them are one and the same point.
    x = np.round(rng.normal(size=(n, 4)), 1)
    x[: n // 2] = x[0]
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(n)], "id long, x array<double>")
    got = {r["id"]: [(round(c["dist"], 9), c["nid"]) for c in r["neighbours"]]
           for r in nearest_neighbours(df, 5, rows_per_branch=30).collect()}
    d, want = _brute_knn(x, 5)
    for i in range(n):
        assert got[i] == [(round(d[i][j], 9), int(j)) for j in want[i] if np.isfinite(d[i][j])]


def test_score_customers_batch_one_row_per_customer(spark, sf_small):
    scored = ml.score_customers_batch(spark, sf_small)
    pdf = scored.toPandas()
    assert pdf["customerID"].is_unique
    raw_ids = batch._raw(spark, sf_small).select("customerID").distinct().count()
    assert len(pdf) == raw_ids
    assert pdf["churn_probability"].between(0, 1).all()
    assert set(pdf["risk_label"]) <= {"HIGH", "MEDIUM", "LOW"}


def test_balance_before_split_option(spark, clean):
    p = models.prepare(clean, balance_before_split=True)
    train, test = p.train.toPandas(), p.test.toPandas()
    total = len(train) + len(test)
    counts = (clean.groupBy("Churn").count().toPandas().set_index("Churn")["count"])
    assert total == 2 * counts.max()
    assert len(test) == math.ceil(total / 5)
