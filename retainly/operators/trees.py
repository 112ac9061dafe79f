"""Tree ensembles for churn: second-order boosting and a random forest.

Trees are grown inside tasks on rows whose features are cut into bins. Both ensembles use the
same splits: a node's value is -G / (H + penalty), with G and H the sums of the loss's first and
second derivatives over its rows, and the split with the largest gain is taken. With squared
loss that is the mean label and the fall in variance, which suits a forest.

The rows a task takes are bounded. A boosted ensemble needs all its rows in every round, so it
learns from at most ``Boosted.max_rows`` random rows. A forest's trees are independent: each task
grows a few of them on its own random rows, at most ``Forest.max_rows``, so a larger table adds
different rows, not more memory. Smaller tables are used whole. A table of nodes holds the model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.session import make_importable_on_workers, stored

NODES = ("tree int, node int, left int, right int, feature int, threshold double, "
         "value double, cover double")
BINS = 128
LEAST_GAIN = 1e-9
# Nodes that the driver holds at a time when it sends a model to the tasks, about.
NODES_AT_ONCE = 300_000


@dataclass
class Tree:
    left: np.ndarray        # child index or -1
    right: np.ndarray
    feature: np.ndarray     # split feature or -1 at leaves
    threshold: np.ndarray   # go left when x <= threshold
    value: np.ndarray       # what the node adds to the ensemble's sum
    cover: np.ndarray       # weight of the training rows reaching the node

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        rows = np.flatnonzero(self.left[node] >= 0)
        while len(rows):
            at = node[rows]
            goes_left = x[rows, self.feature[at]] <= self.threshold[at]
            node[rows] = np.where(goes_left, self.left[at], self.right[at])
            rows = rows[self.left[node[rows]] >= 0]
        return self.value[node]


class TreeModel:
    """A fitted ensemble. ``log_odds`` tells whether the trees' sum is a log-odds or a share."""

    def __init__(self, nodes: DataFrame, log_odds: bool):
        self.nodes, self.log_odds = nodes, log_odds

    @cached_property
    def trees(self) -> list[Tree]:
        nodes = self.nodes.toPandas().sort_values(["tree", "node"])
        return [Tree(*(g[c].to_numpy() for c in ("left", "right", "feature", "threshold", "value", "cover")))
                for _, g in nodes.groupby("tree")]

    def splits(self, first: int = 0, end: int = 1 << 31) -> list[tuple[np.ndarray, ...]]:
        """What scoring needs of each tree from number ``first`` to before ``end``: the left child
        (the right one follows it) or -1, the feature, and the threshold or a leaf's value."""
        table = self.nodes.where(F.col("tree").between(first, end - 1)).select(
            "tree", "node", "left", F.col("feature").cast("short").alias("feature"),
            F.when(F.col("left") < 0, F.col("value")).otherwise(F.col("threshold")).alias("number")).toArrow()
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        starts = np.flatnonzero(table["node"].to_numpy() == 0)
        columns = [table[c].to_numpy() for c in ("left", "feature", "number")]
        return list(zip(*(np.split(c, starts)[1:] for c in columns)))

    def shipped(self) -> list[Broadcast]:
        """``splits`` of all trees in order, sent to the tasks. A forest has millions of nodes, so the
        driver holds only those of a few trees at a time."""
        context = self.nodes.sparkSession.sparkContext
        trees, nodes = self.nodes.agg(F.coalesce(F.max("tree") + 1, F.lit(0)), F.count(F.lit(1))).first()
        step = max(1, NODES_AT_ONCE * trees // max(nodes, 1))
        return [context.broadcast(self.splits(first, first + step)) for first in range(0, trees, step)]

    def save(self, path: str) -> None:
        self.nodes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, log_odds: bool) -> TreeModel:
        return cls(spark.read.schema(NODES).parquet(path), log_odds)

    def probability(self, features: Sequence[str]) -> Column:
        """The churn probability of rows with the columns ``features``."""
        spark = self.nodes.sparkSession
        make_importable_on_workers(spark)
        shipped, log_odds = self.shipped(), self.log_odds

        @F.pandas_udf("double")
        def score(rows: pd.DataFrame) -> pd.Series:
            x = rows.to_numpy(dtype=float)
            total = np.zeros(len(x))
            for left, feature, number in chain.from_iterable(part.value for part in shipped):
                node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
                while len(rows := rows[left[node[rows]] >= 0]):
                    at = node[rows]
                    node[rows] = left[at] + (x[rows, feature[at]] > number[at])
                total += number[node]
            return pd.Series(1 / (1 + np.exp(-total)) if log_odds else np.clip(total, 0, 1))

        return score(F.struct(*features))


def binned(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Bin numbers (one line per feature) and each feature's inner bin bounds.

    A value's bin is the number of bounds below it, so bin <= b means value <= bounds[b].
    """
    bounds = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
              for column in x.T]
    return np.array([np.searchsorted(b, column) for b, column in zip(bounds, x.T)], dtype=np.uint8), bounds


def _sums(place: np.ndarray, weights: Sequence[np.ndarray], count: int) -> np.ndarray:
    """Sums of each of ``weights`` by node and bin."""
    return np.array([np.bincount(place, w, count * BINS).reshape(count, BINS) for w in weights])


def grow(bins: np.ndarray, bounds: list[np.ndarray], gradient: np.ndarray, hessian: np.ndarray,
         depth: int, candidates, penalty: float, least_weight: float) -> tuple[Tree, np.ndarray]:
    """One tree, grown level by level, and the leaf that each row ends in.

    ``candidates`` are the features that all nodes may split on, or a function that names those
    of each of ``n`` nodes, one line per node.
    """
    flat = bins.ravel()
    levels, leaf = [], np.zeros(bins.shape[1], dtype=np.int64)
    # Rows without weight only follow the splits; they come last and are left out of all sums.
    weighs = (gradient != 0) | (hessian != 0)
    rows, weighted = np.concatenate([np.flatnonzero(weighs), np.flatnonzero(~weighs)]), int(weighs.sum())
    node, first, count = np.zeros(bins.shape[1], dtype=np.int64), 0, 1
    g, h = gradient[rows[:weighted]], hessian[rows[:weighted]]
    shared = None if callable(candidates) else [bins[f][rows[:weighted]] for f in candidates]
    for level in range(depth + 1):
        at = node[:weighted]
        total_g, total_h = np.bincount(at, g, count), np.bincount(at, h, count)
        gain, feature, cut = np.full(count, LEAST_GAIN), np.full(count, -1), np.zeros(count, dtype=np.int64)
        if level == depth:
            options = ()
        elif callable(candidates):
            options = ((choice, _sums(at * BINS + flat[choice[at] * bins.shape[1] + rows[:weighted]], (g, h), count))
                       for choice in candidates(count).T)
        else:
            start = at * BINS
            options = ((np.full(count, f), _sums(start + column, (g, h), count))
                       for f, column in zip(candidates, shared))
        for choice, found in options:
            left_g, left_h = found[:, :, :-1].cumsum(2)
            right_g, right_h = total_g[:, None] - left_g, total_h[:, None] - left_h
            allowed = (left_h >= least_weight) & (right_h >= least_weight)
            with np.errstate(divide="ignore", invalid="ignore"):
                gains = np.where(allowed, left_g ** 2 / (left_h + penalty) + right_g ** 2 / (right_h + penalty)
                                 - (total_g ** 2 / (total_h + penalty))[:, None], 0)
            best = gains.argmax(1)
            value = gains[np.arange(count), best]
            better = value > gain
            gain[better], feature[better], cut[better] = value[better], choice[better], best[better]
        split = feature >= 0
        below = first + count + 2 * (np.cumsum(split) - 1)
        threshold = np.array([bounds[f][b] if f >= 0 else 0.0 for f, b in zip(feature, cut)])
        levels.append((np.where(split, below, -1), np.where(split, below + 1, -1), feature, threshold,
                       -total_g / (total_h + penalty), total_h))
        leaf[rows] = first + node
        if not split.any():
            break
        moves = split[node]
        if not moves.all():
            stay = moves[:weighted]
            g, h, weighted = g[stay], h[stay], int(stay.sum())
            shared = shared and [column[stay] for column in shared]
            rows, node = rows[moves], node[moves]
        goes_right = flat[feature[node] * bins.shape[1] + rows] > cut[node]
        node = below[node] + goes_right - first - count
        first, count = first + count, 2 * int(split.sum())
    return Tree(*(np.concatenate(parts) for parts in zip(*levels))), leaf


def _node_table(trees: Iterator[tuple[int, Tree]]) -> Iterator[pd.DataFrame]:
    for number, tree in trees:
        yield pd.DataFrame({"tree": number, "node": np.arange(len(tree.left)), **vars(tree)})


def _training_rows(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels in an order that doesn't depend on how the rows arrived, so that a
    repeated task grows the same trees."""
    values = rows.to_numpy(dtype=float)
    values = values[np.lexsort(values.T)]
    return values[:, :-1], values[:, -1]


def _fit_in_tasks(train: DataFrame, features: Sequence[str], label: str, tasks: int, max_rows: int,
                  seed: int, learn) -> DataFrame:
    """The stored nodes that ``learn(task, x, y)`` grows in each task on its own random rows."""
    make_importable_on_workers(train.sparkSession)
    rows = train.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double"))
    share = min(1.0, max_rows / max(train.count(), 1))
    dealt = rows.withColumn("_task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    if share < 1:
        dealt = dealt.where(F.rand(seed) < share)

    def run(key, group):
        x, y = _training_rows(group.drop(columns="_task"))
        return pd.concat(_node_table(learn(int(key[0]), x, y)))

    return stored(dealt.repartition(tasks, "_task").groupBy("_task").applyInPandas(run, NODES), "trees")


@dataclass(frozen=True)
class Boosted:
    """Boosting for log loss: every round fits a tree to the first and second derivatives."""
    rounds: int = 300
    step: float = 0.05
    depth: int = 6
    sample: float = 0.8             # share of rows, and of features, that a round uses
    penalty: float = 1.0            # on squared leaf values
    least_weight: float = 1.0       # of a node, as the sum of second derivatives
    seed: int = 42
    max_rows: int = 500_000

    def fit(self, train: DataFrame, features: Sequence[str], label: str = "churn") -> TreeModel:
        nodes = _fit_in_tasks(train, features, label, 1, self.max_rows, self.seed,
                              lambda _, x, y: enumerate(self.learn(x, y)))
        return TreeModel(nodes, log_odds=True)

    def learn(self, x: np.ndarray, y: np.ndarray) -> Iterator[Tree]:
        """The trees in order. The first is a single leaf, the log-odds of the label's mean."""
        rng = np.random.default_rng(self.seed)
        bins, bounds = binned(x)
        mean = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        start = np.log(mean / (1 - mean))
        none = np.array([-1])
        yield Tree(none, none, none, np.zeros(1), np.array([start]), np.array([float(len(y))]))
        margin = np.full(len(y), start)
        n_features = max(1, int(self.sample * x.shape[1]))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            used = rng.random(len(y)) < self.sample
            chosen = rng.choice(x.shape[1], n_features, replace=False)
            tree, leaf = grow(bins, bounds, (p - y) * used, p * (1 - p) * used, self.depth, chosen,
                              self.penalty, self.least_weight)
            tree = replace(tree, value=tree.value * self.step)
            margin += tree.value[leaf]
            yield tree


@dataclass(frozen=True)
class Forest:
    """Trees grown on bootstrap samples; each node chooses among a random few of the features."""
    num_trees: int = 200
    max_depth: int = 60
    seed: int = 42
    max_rows: int = 30_000
    trees_per_task: int = 10

    def fit(self, train: DataFrame, features: Sequence[str], label: str = "churn") -> TreeModel:
        tasks = -(-self.num_trees // self.trees_per_task)
        return TreeModel(_fit_in_tasks(train, features, label, tasks, self.max_rows, self.seed, self.learn),
                         log_odds=False)

    def learn(self, task: int, x: np.ndarray, y: np.ndarray) -> Iterator[tuple[int, Tree]]:
        bins, bounds = binned(x)
        few = max(1, int(np.sqrt(x.shape[1])))
        first = task * self.trees_per_task
        for number in range(first, min(first + self.trees_per_task, self.num_trees)):
            rng = np.random.default_rng([self.seed, number])
            times = np.bincount(rng.integers(len(y), size=len(y)), minlength=len(y))
            drawn = np.flatnonzero(times)
            weight = times[drawn].astype(float)
            tree, _ = grow(bins[:, drawn], bounds, -weight * y[drawn], weight, self.max_depth,
                           lambda n: rng.random((n, x.shape[1])).argsort(1)[:, :few], 0.0, 1.0)
            yield number, replace(tree, value=tree.value / self.num_trees)
