"""Searches and near-duplicates against brute force, on small rows made up here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from retainly.llm import components, near_texts, top_matches
from retainly.session import make_importable_on_workers


@pytest.fixture(scope="module", autouse=True)
def importable(spark):
    make_importable_on_workers(spark)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.1 * rng.standard_normal(16)).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(50)]  # copies
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 5]
    rows += [(500 + i, v) for i, v in enumerate(odd)]
    return rows, spark.createDataFrame([(i, v, "x") for i, v in rows],
                                       "vec_id long, embedding array<float>, score string")


@pytest.mark.parametrize("block", [top_matches.QUERY_BLOCK, 3])
def test_top_matches(vectors, monkeypatch, block):
    monkeypatch.setattr(top_matches, "QUERY_BLOCK", block)
    rows, frame = vectors
    usable = {i: np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 16 - len(v))))
              for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    got = top_matches.top_matches(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    want = []
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert top_matches.top_matches(frame.where("false"), frame, 5).count() == 0


def test_pairs_below_the_cutoff_are_dropped_before_all_lists_are_read(monkeypatch):
    rng = np.random.default_rng(12)
    queries, vectors = (np.floor(256 * rng.standard_normal((n, 64))) for n in (50, 800))
    vectors[:50] = queries + np.floor(20 * rng.standard_normal((50, 64)))
    full = queries @ vectors.T
    cutoff = full.max(1)
    resolved = []
    scores = top_matches._scores
    monkeypatch.setattr(top_matches, "_scores", lambda q, v, *pairs: resolved.append(
        (q.shape[1], len(pairs[0]))) or scores(q, v, *pairs))
    query, vector, score = top_matches._sufficient(queries, vectors, cutoff)
    assert query.tolist() == vector.tolist() == list(range(50)) and (score == cutoff).all()
    (width, pairs), = resolved
    assert width > 0 and pairs < full.size / 64
    for least in (-np.inf, 0, np.median(full)):
        query, vector, score = top_matches._sufficient(queries, vectors, np.full(50, least))
        assert (np.stack([query, vector]) == np.nonzero(full >= least)).all()
        assert (score == full[query, vector]).all()


def beside(rng, rows, cosine):
    """Unit rows and, for each, another one at the given cosine."""
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    off = rng.standard_normal(rows.shape)
    off -= (off * rows).sum(1, keepdims=True) * rows
    return rows, cosine * rows + (1 - cosine ** 2) ** 0.5 * off / np.linalg.norm(off, axis=1, keepdims=True)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 60)], "a long, b long")
    got = {r.node: r.root for r in components.components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}
    assert components.components(links.where("false")).count() == 0


@pytest.mark.parametrize("block", [near_texts.BLOCK, 2])
def test_near_texts(spark, monkeypatch, block):
    monkeypatch.setattr(near_texts, "BLOCK", block)
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(500)]
    texts = {}
    for group in range(12):  # made-up texts with chains of small edits
        text = list(rng.choice(words, 60 + 20 * group))
        for _ in range(6):
            texts[len(texts)] = " ".join(text)
            text[rng.integers(len(text))] = str(rng.choice(words))
    texts |= {100: None, 101: "", 102: " \n", 103: "One two", 104: "one  TWO", 105: "one", 106: texts[3]}
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, key int")
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: r for r in near_texts.near_duplicates(frame, words=4).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == root
    kept = near_texts.keep_one(frame, words=4)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in root if root[i] == i}
    assert near_texts.near_duplicates(frame.where("false")).count() == 0


def test_pairs_of_a_bucket_are_the_same_in_blocks_of_any_size(spark, monkeypatch):
    rng = np.random.default_rng(13)
    rows = [(band, f"{band}-{i}", str(rng.integers(1 + i // 2)), 9, [0] * 16)
            for band, size in ((1, 60), (2, 7), (3, 1)) for i in range(size)]
    placed = spark.createDataFrame(rows, "band long, key string, root string, n_shingles long, parity array<long>")
    want = {(a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[2] != b[2] and a[1] < b[1]}
    for block in (1024, 10, 3):
        monkeypatch.setattr(near_texts, "BLOCK", block)
        got = [tuple(r) for r in near_texts._apart(placed, 80).collect()]
        assert len(got) == len(want) and set(got) == want


def test_one_row_of_each_group_stays_where_an_id_is_repeated(spark):
    # Made-up texts: two different ones share an id, and one of them has a copy elsewhere.
    rows = [(1, "red green blue white black", "a"), (2, "red green  blue white black", "b"),
            (2, "one two three four five", "c"), (3, "six seven eight nine ten", "d"),
            (3, "six seven eight nine ten", "d"), (3, None, "e"), (None, "red green blue white black", "f")]
    kept = near_texts.keep_one(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r.row for r in kept.collect()) == ["a", "c", "d", "e", "f"]
