"""Toxicity of texts, learnt from labelled documents, found in their sentences.

Multiple-instance learning: only whole documents are labelled, but one bad
sentence makes a document toxic. A sentence's score is a logistic function of
its words and word beginnings; a document's score is the noisy-or of its
sentences' scores. Both are fitted together to the documents' labels, so the
fitted model also tells which sentences offend.

A null or empty text scores like a sentence of no known word, close to 0. Without any labelled toxic
document everything scores close to 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.common import (
    Memo, corpus_table, each_text, fit_in_one_task, id_hash, labelled_sample, text_batches,
)

#: Labelled documents that the model is fitted to, at most.
SAMPLE_ROWS = 20_000
#: Documents that a word feature needs to speak for or against toxicity.
LEAST_DOCS = 3
#: Standard errors by which a feature's log-odds must differ from those of documents without it.
CLEAR = 2.5
#: A document, or a sentence, is toxic from this score on.
THRESHOLD = 0.5
EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "…«»“”„‘’¡¿"
SENTENCE_END = (".", "!", "?", "…")


def word_features(chunk: str) -> tuple[str, ...]:
    """The word itself and its first four and five letters (for inflected words)."""
    word = chunk.lower().strip(EDGE)
    return (word, *(word[:n] + "~" for n in (4, 5) if len(word) > n)) if word else ()


@dataclass
class Model:
    """Weight of each word feature, and the score (log-odds) of a sentence without any."""

    weights: dict[str, float]
    bias: float


def _sentences(texts: pa.Array, per_chunk: Memo) -> tuple[np.ndarray, ...]:
    """Per chunk: its text's number, its sentence's number and what ``per_chunk`` has for it;
    and the chunks."""
    bags = pc.ascii_split_whitespace(texts)
    coded = bags.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    codes = coded.indices.to_numpy()
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(bags).to_numpy())
    closes = np.fromiter((w.endswith(SENTENCE_END) for w in words), bool, len(words))[codes]
    starts = np.ones(len(codes), bool)
    starts[1:] = closes[:-1] | (doc[1:] != doc[:-1])
    return doc, np.cumsum(starts) - 1, [per_chunk[w] for w in words], codes, words


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents with each word feature."""
    features = Memo(word_features)
    for batch in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            found = {f for chunk in set((text or "").split()) for f in features[chunk]}
            seen.update(found)
            if label:
                toxic.update(found)
        yield pa.RecordBatch.from_pydict({
            "feature": list(seen), "docs": list(seen.values()), "toxic": [toxic[f] for f in seen]})


def _instances(numbers: dict[str, int]):
    """For each text: how many sentences have no known feature, and the others' features
    (numbers, with a -1 after each sentence)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(lambda chunk: [numbers[f] for f in word_features(chunk) if f in numbers])
        for batch in batches:
            labels, done = batch["label"].to_pylist(), 0
            for texts in text_batches(batch["text"]):
                doc, sentence, found, codes, _ = _sentences(texts, memo)
                known = np.fromiter(map(bool, found), bool, len(found))[codes]
                features = [[] for _ in range(len(texts))]
                last = -1
                for i in np.flatnonzero(known):
                    if sentence[i] != last and features[doc[i]]:
                        features[doc[i]].append(-1)
                    features[doc[i]] += found[codes[i]]
                    last = sentence[i]
                firsts = np.flatnonzero(np.diff(sentence, prepend=-1))
                total = np.bincount(doc[firsts], minlength=len(texts))
                plain = [int(t) - (f.count(-1) + bool(f)) for t, f in zip(total, features)]
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array(labels[done:done + len(texts)], pa.int32()),
                    "plain": pa.array(plain, pa.int32()),
                    "features": pa.array(features, pa.list_(pa.int32()))})
                done += len(texts)

    return run


def _fit_bags(bags: pa.Table, start: np.ndarray, steps: int = 500, rate: float = 0.1,
              decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that make the noisy-or of sentences fit the labels (Adam steps on
    the mean log loss with an L2 term)."""
    labels, plain = bags["label"].to_numpy(), bags["plain"].to_numpy()
    found = bags["features"].combine_chunks()
    column = found.flatten().to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False))
    first = np.ones(len(column), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (column[:-1] == -1)
    bag, rows = owner[first], int(first.sum())
    row, column = (np.cumsum(first) - 1)[column >= 0], column[column >= 0]
    values = np.concatenate([start, [-6.0]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        z = values[-1] + np.bincount(row, values[column], rows)
        p, p0 = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-values[-1]))
        clean = np.bincount(bag, np.logaddexp(0, z), len(labels)) - plain * np.log1p(-p0)
        pull = np.where(labels > 0, -1 / np.maximum(np.expm1(clean), 1e-9), 1.0) / len(labels)
        pull = np.clip(pull, -1, 1)
        by_row = pull[bag] * p
        slope = np.append(np.bincount(column, by_row[row], len(start)),
                          by_row.sum() + (pull * plain).sum() * p0) + decay * values
        slope[-1] -= decay * values[-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        values = values - rate * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return values[:-1], float(values[-1])


def fit(sample: DataFrame) -> Model:
    """Fit to a bounded sample (text, label) of labelled documents."""
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = sample.mapInArrow(_feature_counts, "feature string, docs long, toxic long")
    bad, good = F.col("toxic") + 0.5, F.col("docs") - F.col("toxic") + 0.5
    other_bad, other_good = toxic + 1 - bad, n - toxic + 1 - good
    error = F.sqrt(1 / bad + 1 / good + 1 / other_bad + 1 / other_good)
    strong = (counts.groupBy("feature").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
              .where(F.col("docs") >= LEAST_DOCS)
              .select("feature", F.log(bad * other_good / (good * other_bad)).alias("odds"),
                      error.alias("error"))
              .where(F.abs("odds") >= CLEAR * F.col("error")).orderBy("feature").collect())
    names = [r["feature"] for r in strong]
    bags = sample.mapInArrow(_instances({f: i for i, f in enumerate(names)}),
                             "label int, plain int, features array<int>")
    start = np.array([r["odds"] for r in strong], float)
    weights, bias = fit_in_one_task(bags, lambda rows: _fit_bags(rows, start))
    return Model({f: float(w) for f, w in zip(names, weights)}, bias)


def score(text: Column, model: Model) -> Column:
    """Struct of ``score`` (0 to 1) and, for a toxic text, its offending ``sentences``."""
    def per_task():
        weight = model.weights.get
        memo = Memo(lambda chunk: sum(weight(f, 0.0) for f in word_features(chunk)))

        def work(texts: pa.Array) -> pa.Array:
            doc, sentence, found, codes, words = _sentences(texts, memo)
            firsts = np.flatnonzero(np.diff(sentence, prepend=-1))
            z = model.bias + np.bincount(sentence, np.array(found)[codes])
            owner = doc[firsts]
            scores = -np.expm1(-np.bincount(owner, np.logaddexp(0, z), len(texts)))
            bad = [[] for _ in range(len(texts))]
            stops = np.append(firsts[1:], len(codes))
            for i in np.flatnonzero((z >= 0) & (scores[owner] >= THRESHOLD)):
                bad[owner[i]].append(" ".join(words[c] for c in codes[firsts[i]:stops[i]]))
            return pa.StructArray.from_arrays(
                [pa.array(scores), pa.array(bad, pa.list_(pa.string()))], ["score", "sentences"])

        return work

    return each_text(per_task, "struct<score:double,sentences:array<string>>")(text)


def learnt(spark: SparkSession, source_dir: str) -> Model:
    """The model of the labelled documents that are not held out for testing."""
    labels = corpus_table(spark, source_dir, "labels").where(id_hash(F.col("doc_id"), 5) != 0)
    return fit(labelled_sample(corpus_table(spark, source_dir, "documents"), labels, "toxic",
                               SAMPLE_ROWS))


def score_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted and offending sentences."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", score(F.col("text"), learnt(spark, source_dir)).alias("s"))
    return scored.select(
        "doc_id", (id_hash(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("s.score"),
        (F.col("s.score") >= THRESHOLD).cast("int").alias("predicted"), F.col("s.sentences"))
