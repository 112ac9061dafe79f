"""Learnt models: accuracy on held-out documents, and defined results for odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainly.llm import context_tree, language, quality, toxicity
from retainly.session import make_importable_on_workers


@pytest.fixture(scope="module")
def odd(spark):
    make_importable_on_workers(spark)
    return spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "word " * 20_000)],
                                 "doc_id long, text string")


@pytest.mark.parametrize("job, label", [(toxicity.score_corpus, "toxic"), (quality.score_corpus, "quality")])
def test_labels_of_held_out_documents(spark, sf_mid, job, label):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = job(spark, sf_mid).where("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 40 and (rows.predicted == rows[label]).mean() > 0.93


def test_language_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    rows = language.identify_corpus(spark, sf_mid).where("held_out").join(docs, "doc_id").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.97


def test_odd_texts_have_defined_results(spark, sf_mid, odd):
    found = odd.select("doc_id", language.identify(F.col("text"), language.learnt(spark, sf_mid)).alias("l"))
    named = {r.doc_id: r.l.lang for r in found.collect()}
    assert named[1] == named[2] == named[3] == language.UNDETERMINED
    scored = odd.select("doc_id", toxicity.score(F.col("text"), toxicity.learnt(spark, sf_mid)).alias("s"))
    scores = {r.doc_id: r.s.score for r in scored.collect()}
    assert scores[1] == scores[2] < 0.01


def test_offending_sentence_is_located(spark):
    # Made-up texts: the word "grolp" makes a document toxic.
    rows = [(f"All is well. {'You grolp! ' if i % 3 == 0 else ''}Bye {i}.", int(i % 3 == 0))
            for i in range(120)]
    sample = spark.createDataFrame(rows, "text string, label int")
    model = toxicity.fit(sample)
    got = sample.select("label", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert all((r.s.score >= 0.5) == r.label for r in got)
    assert all(r.s.sentences == (["You grolp!"] if r.label else []) for r in got)


def test_quality_heeds_ordinary_words(spark):
    # Made-up texts: good and bad ones differ in nothing but which plain words they use.
    rng = np.random.default_rng(3)
    common = [f"{a}{b}" for a in "bdfgklmn" for b in ("ato", "eri", "olu", "ima", "usa")]
    own = {1: ["river", "stone", "winter", "letter", "garden"], 0: ["offer", "click", "bonus", "cheap", "order"]}
    rows = [(" ".join(rng.choice(common + 4 * own[i % 2], 60)) + ".", i % 2) for i in range(600)]
    frame = spark.createDataFrame(rows, "text string, label int")
    model = quality.fit(frame.limit(400))
    got = spark.createDataFrame(rows[400:], "text string, label int").select(
        "label", quality.score(F.col("text"), model).alias("s")).toPandas()
    assert ((got.s >= 0.5) == got.label).mean() > 0.95


def test_words_that_offend_only_together(spark):
    # Made-up texts, 1 % toxic: "zarn" and "vilk" are harmless alone and offend in one sentence.
    said = ["the zarn vilk"] * 60 + ["the zarn"] * 75 + ["the vilk"] * 75 + ["the day"] * 5790
    rows = [(f"All is well. It was {words} again.", int(i < 60)) for i, words in enumerate(said)]
    sample = spark.createDataFrame(rows, "text string, label int")
    model = toxicity.fit(sample)
    got = sample.distinct().select("label", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert len(got) == 4 and all((r.s.score >= 0.5) == r.label for r in got)


def whole_tree(texts):
    """The context tree of a few texts, grown in one piece."""
    codes, n = np.unique(context_tree.sequences([t.split() for t in texts])[0], return_counts=True)
    levels = context_tree.branch_levels(codes, n)
    return context_tree.crown(*levels[0].parents(context_tree.SHARED)).with_levels(levels)


def plain_probability(texts, code):
    """Context-tree weighting of one byte after five others, straight from its definition."""
    seen = context_tree.sequences([t.split() for t in texts])[0].tolist()
    context, byte = code >> 8, code & 255

    def estimate(bits):
        zeros, ones, p = 0, 0, 1.0
        for b in bits:
            p *= ((ones if b else zeros) + 0.5) / (zeros + ones + 1)
            zeros, ones = zeros + (b == 0), ones + (b == 1)
        return p

    def weighted(depth, past):  # past: (context, bit) in any order
        own = estimate([b for _, b in past])
        if depth == context_tree.DEPTH or not past:
            return own
        parts = {}
        for c, b in past:
            parts.setdefault(c >> 8 * depth & 255, []).append((c, b))
        return (own + np.prod([weighted(depth + 1, p) for p in parts.values()])) / 2

    total = 1.0
    for bit in range(7, -1, -1):
        past = [(c >> 8, c >> bit & 1) for c in seen if (c & 255) >> bit + 1 == byte >> bit + 1]
        total *= weighted(0, past + [(context, byte >> bit & 1)]) / weighted(0, past)
    return total


def test_context_tree_follows_its_definition():
    texts = [b"to be or not to be", b"to bee"]
    tree = whole_tree(texts)
    codes = np.unique(context_tree.sequences([t.split() for t in texts])[0])
    want = [np.log10(plain_probability(texts, int(c))) for c in codes]
    assert np.allclose(tree.evaluate(codes), want)


def test_context_tree_is_a_distribution_and_learns(spark, odd):
    texts = [b"the cat sat on the mat", b"the dog sat on the log"] * 30
    tree = whole_tree(texts)
    for context in (b"e cat", b"zzzzz", b"\xff" * 5):
        after = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert abs((10 ** tree.evaluate(after)).sum() - 1) < 1e-6
    score = [tree.evaluate(context_tree.sequences([t.split()])[0]).sum()
             for t in (b"the cat sat on the log", b"xq zv kkj wpp qq zx vvb")]
    assert score[0] > score[1] / 4
    rows = context_tree.score_documents(odd, F.lit(True)).toPandas()
    assert len(rows) == 4 and set(rows.train_tokens) == {20_006} and (rows.n_tokens == rows.n_known).all()


@pytest.mark.parametrize("slot_bits, room", [(22, 200_000), (6, 50)])
def test_scores_of_texts_equal_the_whole_tree(spark, monkeypatch, slot_bits, room):
    monkeypatch.setattr(context_tree, "BRANCH_ROOM", room)
    rng = np.random.default_rng(6)
    # Made-up texts; the last ones are held out and hold words of their own.
    words = ["river", "stone", "Ärger", "日本", "the", "a", "x\x00y"]
    rows = [(i, " ".join(rng.choice(words + ["otter"] * (i > 50), 12)), "x", 1) for i in range(60)] + [(60, None, "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string, score int").select("doc_id", "text")
    got = context_tree.score_documents(docs, F.col("doc_id") < 50, slot_bits).toPandas().set_index("doc_id")
    tree = whole_tree([b" ".join(context_tree.words_of(t)) for _, t, *_ in rows[:50]])
    counts = {}
    for _, t, *_ in rows[:50]:
        for w in [*context_tree.words_of(t), None]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, text, *_ in rows:
        found = context_tree.words_of(text or "")
        want = tree.evaluate(context_tree.sequences([found])[0]).sum()
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*found, None])
        assert np.isclose(got.score[i], want, rtol=1e-5) and np.isclose(got.base_score[i], base)
    untrained = context_tree.score_documents(docs, F.lit(False)).toPandas().set_index("doc_id")
    assert np.isclose(untrained.score[60], 8 * np.log10(0.5)) and (untrained.n_known == 0).all()
    assert context_tree.score_documents(docs.where("false"), F.lit(True)).count() == 0
