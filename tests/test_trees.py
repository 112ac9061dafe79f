"""Tree ensembles: splits against an exhaustive search, quality, and repeatable fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from retainly.operators import models, trees

NAMES = ["a", "b", "c"]


def made_up_rows(n: int, seed: int = 5) -> pd.DataFrame:
    """Rows invented for the test: the label depends on a and, less, on whether b is positive."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)).round(1)
    chance = 1 / (1 + np.exp(-2 * x[:, 0] - (x[:, 1] > 0)))
    return pd.DataFrame(x, columns=NAMES).assign(churn=(rng.random(n) < chance).astype(int))


def test_first_split_is_the_best_of_all():
    rows = made_up_rows(90)
    x, y = rows[NAMES].to_numpy(), rows.churn.to_numpy(dtype=float)
    bins, bounds = trees.binned(x)
    gradient, hessian = 0.5 - y, np.full(len(y), 0.25)
    tree, leaf = trees.grow(bins, bounds, gradient, hessian, 1, lambda n: np.tile(np.arange(3), (n, 1)), 1.0, 1.0)

    def worth(part):
        return gradient[part].sum() ** 2 / (hessian[part].sum() + 1)

    found = {(f, t): worth(x[:, f] <= t) + worth(x[:, f] > t) for f in range(3) for t in np.unique(x[:, f])
             if min((x[:, f] <= t).sum(), (x[:, f] > t).sum()) >= 4}
    assert found[(tree.feature[0], tree.threshold[0])] == pytest.approx(max(found.values()))
    assert np.allclose(tree.predict(x), tree.value[leaf])
    for node in (1, 2):
        part = leaf == node
        assert tree.value[node] == pytest.approx(-gradient[part].sum() / (hessian[part].sum() + 1))
        assert tree.cover[node] == pytest.approx(hessian[part].sum())


def test_features_shared_by_all_nodes_give_the_same_tree():
    rows = made_up_rows(2000)
    x, y = rows[NAMES].to_numpy(), rows.churn.to_numpy(dtype=float)
    bins, bounds = trees.binned(x)
    features, weights = np.arange(3), (0.5 - y, np.full(len(y), 0.25))
    shared, leaf = trees.grow(bins, bounds, *weights, 6, features, 1.0, 1.0)
    single, same_leaf = trees.grow(bins, bounds, *weights, 6, lambda n: np.tile(features, (n, 1)), 1.0, 1.0)
    assert (leaf == same_leaf).all() and len(shared.left) > 20
    assert all((a == b).all() for a, b in zip(vars(shared).values(), vars(single).values()))


def test_rows_without_weight_follow_the_splits_but_take_no_part_in_sums(monkeypatch):
    rows = made_up_rows(3000)
    x, y = rows[NAMES].to_numpy(), rows.churn.to_numpy(dtype=float)
    bins, bounds = trees.binned(x)
    used = np.arange(len(y)) % 5 > 0
    summed, sums = [], trees._sums
    monkeypatch.setattr(trees, "_sums", lambda place, *rest: summed.append(len(place)) or sums(place, *rest))
    tree, leaf = trees.grow(bins, bounds, (0.5 - y) * used, 0.25 * used, 6, np.arange(3), 1.0, 1.0)
    assert max(summed) == used.sum()
    alone, _ = trees.grow(bins[:, used], bounds, 0.5 - y[used], np.full(used.sum(), 0.25), 6, np.arange(3), 1.0, 1.0)
    assert all((a == b).all() for a, b in zip(vars(tree).values(), vars(alone).values()))
    assert np.array_equal(tree.predict(x), tree.value[leaf])


def test_a_large_model_is_sent_in_parts(spark, monkeypatch):
    rows = made_up_rows(900)
    model = models.fit(trees.Forest(num_trees=7, trees_per_task=3), spark.createDataFrame(rows), NAMES)
    monkeypatch.setattr(trees, "NODES_AT_ONCE", model.nodes.count() // 3)
    assert [len(part.value) for part in model.shipped()] == [2, 2, 2, 1]
    found = models.probability(model, spark.createDataFrame(rows), NAMES, NAMES).toPandas()
    expected = sum(tree.predict(found[NAMES].to_numpy()) for tree in model.trees)
    assert np.allclose(found.probability, expected)


def test_scoring_takes_few_bytes_of_each_node(spark):
    model = models.fit(trees.Forest(num_trees=7, trees_per_task=3), spark.createDataFrame(made_up_rows(900)), NAMES)
    parts = model.splits()
    assert [len(left) for left, *_ in parts] == [len(tree.left) for tree in model.trees]
    assert sum(a.nbytes for tree in parts for a in tree) <= 14 * model.nodes.count()


@pytest.mark.parametrize("estimator", [trees.Boosted(rounds=40, depth=3),
                                       trees.Forest(num_trees=30, trees_per_task=8)])
def test_ensembles_rank_unseen_rows_and_repeat(spark, tmp_path, estimator):
    train = spark.createDataFrame(made_up_rows(1500))
    test = spark.createDataFrame(made_up_rows(1500, seed=6))
    model = models.fit(estimator, train, NAMES)
    scored = models.probability(model, test, [*NAMES, "churn"], NAMES)
    assert models.roc_auc(scored, "churn", "probability").first()[0] > 0.8
    assert scored.where("probability < 0 or probability > 1").isEmpty()
    again = models.fit(estimator, train.repartition(5), NAMES)
    assert model.nodes.exceptAll(again.nodes).isEmpty()
    models.save_model(model, str(tmp_path / "model"))
    kept = models.load_model(spark, models.BOOSTED if model.log_odds else models.FOREST, str(tmp_path / "model"))
    same = models.probability(kept, test, [*NAMES, "churn"], NAMES)
    assert same.exceptAll(scored).isEmpty()


def test_each_tree_numbered_once_and_rows_bounded(spark):
    rows = spark.createDataFrame(made_up_rows(3000))
    model = models.fit(trees.Forest(num_trees=7, trees_per_task=3, max_rows=300), rows, NAMES)
    assert len(model.trees) == 7
    assert all(200 < tree.cover[0] < 400 for tree in model.trees)
    assert len({tree.cover[0] for tree in model.trees}) > 1


def test_training_rows_of_one_class_or_none(spark):
    rows = spark.createDataFrame(made_up_rows(50))
    for estimator in (trees.Boosted(rounds=3), trees.Forest(num_trees=3)):
        stayed = models.fit(estimator, rows.where("churn = 0"), NAMES)
        assert models.probability(stayed, rows, [], NAMES).where("probability > 0.01").isEmpty()
        blank = models.fit(estimator, rows.where("false"), NAMES)
        assert models.probability(blank, rows, [], NAMES).count() == 50
