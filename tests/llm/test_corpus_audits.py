"""Resampling, source divergence and keep rules against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retainly.llm import divergence, importance, rules
from retainly.session import make_importable_on_workers

WORDS = ["river", "Stone", "blé", "x9", "the", "THE", "a", "winter-coat", "Ärger", "日本", "of", "and"]
ODD_TEXTS = [None, "", "   ", "!!", "one", "the the the the the the", "a\x00b\x7fc d", "\n\nthe a\n\nthe a\n",
             "$$$ ### | <b>", "x" * 300 + " end", "word " * 30_000]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 90))) for _ in range(150)] + ODD_TEXTS
    texts += texts[:20]  # repeated texts
    langs, sources = ["en", "fr", None, "qq"], ["a", "b", "é", None, "c"]
    found = [(i, t, langs[i % 7 % 3], sources[i % 5]) for i, t in enumerate(texts)]
    found += [found[3], found[3]]  # repeated rows
    return found + [(None, "the river of stone", "qq", "z"), (None, "the river", "qq", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    make_importable_on_workers(spark)
    extra = [(*r, "mine", 1, 2, "w") for r in rows]  # names that the operators use themselves
    return spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, "
                                        "term string, rank int, weight int, value string")


def test_crc_of_each_value():
    values = ["", "a", "abc", "é", "x" * 500, "abc", "日本 ab"]
    assert importance.crc32_each(pa.array(values)).tolist() == [zlib.crc32(v.encode()) for v in values]
    assert importance.crc32_each(pa.array(["zz", *values]).slice(1)).tolist() == [
        zlib.crc32(v.encode()) for v in values]


def test_resampling(spark, rows, docs):
    target = ["the river and the stone", None, "winter of 日本"]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    s = Counter(bucket(f) for r in rows for f in features(r[1])[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    want = []
    for doc_id, text, *_ in rows:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
                     for b in map(bucket, found)) // max(len(found), 1)
        drawn = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))
        want.append((doc_id, n, len(found), weight, score))
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranked = [(*r, i + 1) for i, r in enumerate(able[:len(able) // 4])]
    frame = spark.createDataFrame([(x,) for x in target], "text string")
    got = [tuple(r) for r in importance.resample(docs, frame).collect()]
    assert Counter(r[:5] for r in got) == Counter(want)
    assert sorted((r for r in got if r[5]), key=lambda r: r[5]) == ranked
    kept = importance.drawn(docs, frame)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in ranked}


@pytest.mark.parametrize("term_block, source_block", [(4096, 32), (3, 2)])
def test_divergence(rows, docs, monkeypatch, term_block, source_block):
    monkeypatch.setattr(divergence, "TERM_BLOCK", term_block)
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", source_block)
    seen, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        seen[lang or "", source or ""].update(map(lowered, terms))
        in_docs[lang or ""].update(set(map(lowered, terms)))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    want = []
    for lang, found in in_docs.items():
        kept = [t for t, n in found.items() if n >= 10]
        counts = {s: c for (x, s), c in seen.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share = {s: shares(c) for s, c in counts.items()}
        whole = shares(sum(counts.values(), Counter()))
        for s, p in share.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), o) for o, q in share.items() if o != s)
            terms = sorted((-apart(p[t], whole[t]), t) for t in kept if counts[s][t] and p[t] > whole[t])
            for part, items in (("pair", pairs), ("term", terms[:10])):
                want += [(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(items)]
    got = [tuple(r) for r in divergence.audit(docs).collect()]
    assert sorted(got) == sorted(want) and {r[0] for r in want if r[4] == 0} >= {"qq"}


def test_cells_name_a_pair_of_sources_in_one_order():
    cell = pa.table({"source": ["a", "b", "c"], "source_block": [0, 0, 0], "unused": [5, 7, 9], "terms": [2, 2, 2],
                     "places": [[0], [1], [0, 1]], "shares": [[20], [30], [40, 50]]})
    key = pa.scalar("en"), pa.scalar(0), pa.scalar(0)
    assert divergence._compare(key, cell) == divergence._compare(key, cell.take([2, 0, 1]))


def test_measures_of_rules(rows, docs):
    want = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        again = {k + i for k, run in enumerate(runs) if often[run] > 1 for i in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        want.setdefault((i, text), (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                    len(lines) - len(set(lines)), len(again), failed, None, not failed))
    got = docs.select("doc_id", "text", rules.judge(F.col("text"), None).alias("j")).collect()
    assert len(got) == len(rows) and all(tuple(r.j) == want[r.doc_id, r.text] for r in got)


def test_rules_of_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    held = labels.where("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0")
    found = rules.judge_corpus(spark, sf_mid).join(held, "doc_id").toPandas()
    good = found.quality == 1
    assert len(found) > 40 and ((found.probability >= rules.THRESHOLD) == good).mean() > 0.93
    # Calibrated: the probabilities add up to about as many good documents as there are.
    assert abs(found.probability.mean() - good.mean()) < 0.1


def test_rules_without_differing_labels(spark):
    frame = spark.createDataFrame([("a b c", 1), (None, 1)], "text string, label int")
    assert rules.fit(frame) is None and rules.fit(frame.where("false")) is None


def test_empty_tables(spark, docs):
    nothing = docs.where("false")
    assert divergence.audit(nothing).count() == 0
    assert importance.resample(nothing, nothing.select("text")).count() == 0
    assert nothing.select(rules.judge(F.col("text"), None)).count() == 0
