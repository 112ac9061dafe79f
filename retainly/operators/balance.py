"""Class balancing by synthetic minority rows (SMOTE), with exact neighbours.

Each synthetic row lies on the segment between a minority row and one of its
k nearest minority neighbours (Euclidean distance over the feature vector).

The exact search looks only where a nearer point can be:

1. Of the points at one place only the k + 1 with the smallest ids are kept, and
   one of them asks for all, so copies of a row never meet each other.
2. Places are dealt to branches by splits of the widest dimension, learnt from a
   sample. A task takes one branch and splits it on into small cells. Where there are
   fewer branches than cores, or many questions, several tasks share a branch.
3. Every cell and branch has a box, its smallest and largest value in every dimension.
   No point in a box is nearer than the box itself. Cells are visited from the nearest
   box on, until the next box is farther away than the k-th neighbour found.
4. A place whose k-th neighbour is farther than another branch's box asks there as
   well, and the nearest of all answers are kept. Ties go to the smaller id.

Attributes with a few values each leave wide gaps between boxes, so the more rows there
are, the smaller the share of cells that a search visits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainly.functions.distributed import global_row_number
from retainly.operators.trees import Tree
from retainly.session import make_importable_on_workers, stored

ROWS_PER_BRANCH = 200_000
# Bounds the table of boxes that goes to every task: 38 numbers for each branch.
MAX_BRANCHES = 4096
SAMPLE_PER_BRANCH = 64
CELL = 32
# Cells that a search reads at once: to find out how far to look, and from then on.
FIRST_CELLS, MORE_CELLS = 16, 64
# Questions that a task answers at once; it keeps only the finished answers of the others.
QUESTIONS = 50_000

_NEIGHBOUR = T.StructType([T.StructField("dist", T.DoubleType()),
                           T.StructField("nid", T.LongType())])
_FOUND = "qid long, radius double, first boolean, dist double, nid long"
_ANSWERS = pa.schema([("qid", pa.int64()), ("radius", pa.float64()), ("first", pa.bool_()),
                      ("dist", pa.float64()), ("nid", pa.int64())])


def split_cells(x: np.ndarray, size: int) -> tuple[Tree, list[np.ndarray]]:
    """Halve ``x`` along its widest dimension until at most ``size`` points, or one place, are left.

    Returns the splits, whose ``value`` is the number of the cell, and the positions in each cell.
    """
    nodes, cells, waiting = [], [], [(np.arange(len(x)), None, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        if parent is not None:
            nodes[parent][side] = len(nodes)
        part = x[rows]
        low, high = part.min(0), part.max(0)
        if len(rows) <= size or (low == high).all():
            nodes.append([-1, -1, -1, 0.0, len(cells)])
            cells.append(rows)
            continue
        widest = int((high - low).argmax())
        values = part[:, widest]
        middle = (len(values) - 1) // 2
        cut = np.partition(values, middle)[middle]
        if cut == high[widest]:
            cut = values[values < cut].max()
        waiting += [(rows[values > cut], len(nodes), 1), (rows[values <= cut], len(nodes), 0)]
        nodes.append([-1, -1, widest, cut, -1])
    left, right, feature, cut, value = (np.array(column) for column in zip(*nodes))
    return Tree(left, right, feature, cut, value, np.ones(len(nodes))), cells


def box_distance(low: np.ndarray, high: np.ndarray, low2: np.ndarray, high2: np.ndarray) -> np.ndarray:
    """Squared distance between boxes; a point is a box with equal bounds."""
    return (np.maximum(np.maximum(low - high2, low2 - high), 0) ** 2).sum(-1)


def search(x: np.ndarray, ids: np.ndarray, asked: np.ndarray, radius: np.ndarray, k: int
           ) -> tuple[list[tuple[np.ndarray, np.ndarray]], float]:
    """For each row of ``asked``, the distances and positions of its k nearest points within
    ``radius``, nearest first, and the share of cells that a row of ``asked`` met on average."""
    _, cells = split_cells(x, CELL)
    order = np.concatenate(cells)
    ends = np.cumsum([len(c) for c in cells])
    starts = np.append(0, ends[:-1])
    points = x[order]
    size = (points ** 2).sum(1)
    low, high = (f.reduceat(points, starts) for f in (np.minimum, np.maximum))
    _, blocks = split_cells(asked, CELL)
    out, compared = [None] * len(asked), 0
    for block in blocks:
        q, reach = asked[block], radius[block] ** 2
        own = (q ** 2).sum(1)
        away = box_distance(low, high, q.min(0), q.max(0))
        waiting = np.argsort(away, kind="stable")
        row, near, square = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        count = FIRST_CELLS
        while len(waiting := waiting[away[waiting] <= (reach + 1e-9 * (1 + reach)).max()]):
            if count > FIRST_CELLS:
                # The first cells told how far each row has to look.
                boxes = waiting[:count]
                met = box_distance(low[boxes, None], high[boxes, None], q, q) <= reach + 1e-9 * (1 + reach)
                now = boxes[met.any(1)]
            else:
                now = waiting[:count]
            waiting, count = waiting[count:], MORE_CELLS
            compared += len(now) * len(block)
            if not len(now):
                continue
            at = np.concatenate([np.arange(starts[c], ends[c]) for c in now])
            # A matrix product finds the pairs that may be near enough; these are measured exactly.
            y = points[at]
            rough = q @ (-2 * y.T) + (1 - 1e-9) * size[at] + (1 - 1e-9) * own[:, None]
            limit = reach
            if np.isinf(reach).any() and len(at) >= k:
                some = np.argpartition(rough, k - 1, 1)[:, :k]
                limit = np.minimum(reach, ((q[:, None] - y[some]) ** 2).sum(2).max(1))
            i, j = np.nonzero(rough <= (limit + 1e-9 * (1 + limit))[:, None])
            row, near = np.append(row, i), np.append(near, order[at[j]])
            square = np.append(square, ((q[i] - y[j]) ** 2).sum(1))
            sort = np.lexsort((ids[near], square, row))
            row, near, square = row[sort], near[sort], square[sort]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            kth = place == k - 1
            reach[row[kth]] = np.minimum(reach[row[kth]], square[kth])
            row, near, square = (a[place < k] for a in (row, near, square))
        last = np.searchsorted(row, np.arange(len(block) + 1))
        for n, position in enumerate(block):
            part = slice(last[n], last[n + 1])
            distance = np.sqrt(square[part])
            within = distance <= radius[position]
            out[position] = distance[within], near[part][within]
    return out, compared / (len(asked) * len(cells))


def _points(lists: pa.ChunkedArray) -> np.ndarray:
    """A line for each point, read from Arrow without making an object for each."""
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _answers(x: np.ndarray, ids: np.ndarray, qid: np.ndarray, asked: np.ndarray, radius: np.ndarray,
             k: int) -> pa.Table:
    answers = [_ANSWERS.empty_table()]
    for start in range(0, len(asked), QUESTIONS):
        part = slice(start, start + QUESTIONS)
        found, _ = search(x, ids, asked[part], radius[part], k)
        sizes = np.array([len(d) for d, _ in found])
        farthest = [d[-1] if len(d) == k else np.inf for d, _ in found]
        dist, near = (np.concatenate(column) for column in zip(*found))
        first = np.zeros(len(dist), bool)
        first[(sizes.cumsum() - sizes)[sizes > 0]] = True
        answers.append(pa.table([np.repeat(qid[part], sizes), np.repeat(farthest, sizes), first, dist, ids[near]],
                                schema=_ANSWERS))
    return pa.concat_tables(answers)


def nearest_neighbours(points: DataFrame, k: int = 5, rows_per_branch: int = ROWS_PER_BRANCH) -> DataFrame:
    """Exact k nearest neighbours of every point among ``points``.

    ``points`` has ``id`` (long, unique) and ``x`` (array<double>). Returns
    (id, x, neighbours) with ``neighbours`` an array of up to k structs
    (dist, nid) sorted by (dist, nid).
    """
    spark = points.sparkSession
    make_importable_on_workers(spark)
    copy = F.row_number().over(Window.partitionBy("x").orderBy("id"))
    places = stored(points.select("id", "x", copy.alias("copy")).where(F.col("copy") <= k + 1), "places")
    n = places.count()
    if n == 0:
        return points.select("id", "x", F.array().cast(T.ArrayType(_NEIGHBOUR)).alias("neighbours"))
    branches = min(MAX_BRANCHES, math.ceil(n / rows_per_branch))
    # With fewer branches than cores, several tasks share the questions of a branch.
    shares = math.ceil(spark.sparkContext.defaultParallelism / branches)
    sample = places.select("x").sample(min(1.0, branches * SAMPLE_PER_BRANCH / n), seed=7).toPandas()
    sample = np.stack(sample["x"]) if len(sample) else np.zeros((1, len(places.first()["x"])))
    splits, _ = split_cells(sample, math.ceil(len(sample) / branches))

    @F.pandas_udf("int")
    def branch_of(x: pd.Series) -> pd.Series:
        return pd.Series(splits.predict(np.stack(x))).astype("int32")

    placed = stored(places.withColumn("branch", branch_of("x")), "branches")
    value = [F.col("x")[i] for i in range(sample.shape[1])]
    boxes = placed.groupBy("branch").agg(F.array(*map(F.min, value)).alias("low"),
                                         F.array(*map(F.max, value)).alias("high")).toPandas()
    numbers, low, high = boxes["branch"].to_numpy(), np.stack(boxes["low"]), np.stack(boxes["high"])

    def inside(key, group):
        order = group["id"].to_numpy().argsort()  # the same order in all tasks that share a branch
        x, ids = _points(group["x"])[order], group["id"].to_numpy()[order]
        asks = np.flatnonzero(group["copy"].to_numpy()[order] == 1)
        _, cells = split_cells(x[asks], CELL)
        asks = asks[np.array_split(np.concatenate(cells), shares)[key[1].as_py()]]
        return _answers(x, ids, ids[asks], x[asks], np.full(len(asks), np.inf), k + 1)

    def elsewhere(batches):
        """Each row of ``batches`` with the positions of the other branches that it asks in."""
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                x, reach = np.stack(part["x"])[:, None], part["radius"].to_numpy()[:, None]
                asks = np.sqrt(box_distance(low, high, x, x)) <= reach * (1 + 1e-9)
                yield part, *np.nonzero(asks & (numbers != part["branch"].to_numpy()[:, None]))

    def count(batches):
        total = sum((np.bincount(box, minlength=len(numbers)) for _, _, box in elsewhere(batches)),
                    np.zeros(len(numbers), np.int64))
        yield pd.DataFrame({"branch": numbers, "questions": total})

    # A number of partitions that is asked for keeps Spark from joining branches to few tasks.
    shared = placed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    own = stored(shared.repartition(4 * branches * shares, "branch", "share").groupBy("branch", "share").applyInArrow(
        inside, _FOUND), "own-branch")
    asking = stored(placed.join(own.where("first").select(F.col("qid").alias("id"), "radius"), "id").select(
        "id", "x", "branch", "radius"), "asking")
    # Where many ask, each task answers a part of them, beside a copy of the branch.
    questions = asking.mapInPandas(count, "branch int, questions long").groupBy("branch").agg(
        F.sum("questions").alias("questions")).toPandas().set_index("branch")["questions"]
    parts = np.maximum(1, -(-questions.loc[numbers].to_numpy() // (2 * rows_per_branch)))

    def ask(batches):
        for part, row, box in elsewhere(batches):
            asked = part.iloc[row]
            yield asked.assign(branch=numbers[box], part=asked["id"].to_numpy() % parts[box])

    def repeat(batches):
        place = pd.Series(np.arange(len(numbers)), numbers)
        for batch in batches:
            times = parts[place.loc[batch["branch"]].to_numpy()]
            for part in range(times.max(initial=0)):
                yield batch[times > part].assign(part=part)

    def answer(group, questions):
        if not len(group) or not len(questions):
            return _ANSWERS.empty_table()
        return _answers(_points(group["x"]), group["id"].to_numpy(), questions["id"].to_numpy(),
                        _points(questions["x"]), questions["radius"].to_numpy(), k + 1)

    tasks = 2 * int(parts.sum())
    repeated = placed.select("id", "x", "branch").mapInPandas(
        repeat, "id long, x array<double>, branch int, part long").repartition(tasks, "branch", "part")
    asked = asking.mapInPandas(ask, "id long, x array<double>, branch int, radius double, part long").repartition(
        tasks, "branch", "part")
    others = repeated.groupBy("branch", "part").cogroup(asked.groupBy("branch", "part")).applyInArrow(answer, _FOUND)
    nearest = own.unionByName(others).groupBy("qid").agg(F.slice(F.array_sort(F.collect_list(
        F.struct("dist", "nid"))), 1, k + 1).alias("_near"))
    by_place = places.where("copy = 1").select(F.col("id").alias("qid"), "x").join(nearest, "qid").drop("qid")
    others_only = F.filter("_near", lambda near: near["nid"] != F.col("id"))
    return points.join(by_place, "x").select("id", "x", F.slice(others_only, 1, k).alias("neighbours"))


def smote(train: DataFrame, features: Sequence[str], label: str = "churn", k: int = 5,
          seed: int = 42, id_cols: Sequence[str] = ("customerID", "extracted_at")) -> DataFrame:
    """Add synthetic minority rows until both classes have the majority count.

    Each minority row gets floor(d / m) synthetic rows, and the first d mod m
    rows in a seeded hash order one more (d = majority - minority count,
    m = minority count). Synthetic row j of row x takes neighbour
    ``xxhash64(id, j, seed) mod k`` and gap ``g`` in [0, 1) from another seeded
    hash: x + g * (neighbour - x). Returns the training rows plus the
    synthetic ones (with null ids and ``synthetic`` = true).
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return train.withColumn("synthetic", F.lit(False))
    minority = min(counts, key=lambda c: (counts[c], c))
    majority_n, minority_n = max(counts.values()), counts[minority]
    deficit = majority_n - minority_n
    base = train.withColumn("synthetic", F.lit(False))
    if deficit == 0:
        return base
    minor = train.where(F.col(label) == minority)
    minor = minor.withColumn("_h", F.xxhash64(*id_cols, F.lit(seed)))
    numbered = global_row_number(minor, [F.col("_h"), *[F.col(c) for c in id_cols]], "_rank")
    points = numbered.select(F.col("_rank").alias("id"),
                             F.array(*[F.col(c).cast("double") for c in features]).alias("x"))
    points = stored(points, "minority")
    nn = nearest_neighbours(points, k)
    per_row, extra = divmod(deficit, minority_n)
    copies = F.lit(per_row) + F.when(F.col("id") <= extra, 1).otherwise(0)
    synth = nn.where(F.size("neighbours") > 0).withColumn("_copies", copies).where(F.col("_copies") > 0)
    synth = synth.select("id", "x", "neighbours",
                         F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_j"))
    pick = F.pmod(F.xxhash64("id", "_j", F.lit(seed)), F.size("neighbours")) + 1
    gap = (F.pmod(F.xxhash64("id", "_j", F.lit(seed), F.lit("gap")), F.lit(1 << 30))
           / F.lit(float(1 << 30)))
    chosen = synth.select("x", gap.alias("_g"), F.element_at("neighbours", pick.cast("int"))["nid"].alias("_nid"))
    synth = chosen.join(points.select(F.col("id").alias("_nid"), F.col("x").alias("_nx")), "_nid")
    new_x = F.zip_with("x", "_nx", lambda a, b: a + F.col("_g") * (b - a))
    synth = synth.withColumn("_new", new_x)
    cols = []
    for c in train.columns:
        if c in features:
            idx = list(features).index(c)
            cols.append(F.col("_new")[idx].cast(train.schema[c].dataType).alias(c))
        elif c == label:
            cols.append(F.lit(minority).cast(train.schema[c].dataType).alias(c))
        else:
            cols.append(F.lit(None).cast(train.schema[c].dataType).alias(c))
    return base.unionByName(synth.select(*cols, F.lit(True).alias("synthetic")))
