"""Rules that keep a text for training or drop it.

Two fixed rules come first: a text with too few words fails, and so does one
whose words mostly lie in runs that it repeats. What passes is judged by a
logistic regression on labelled documents. It sees hashed words, pairs of words
and short byte sequences. A part of the labelled documents is set aside to
calibrate its scores, so that they can be read as probabilities, and a text is
kept from a fixed probability on.

Words lie between ASCII white space. A null or empty text has no words and
fails. Rows are judged one by one, so repeated rows have equal results. Where
all labels agree or there are none, only the fixed rules decide.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.common import (
    Memo, corpus_table, each_text, fit_in_one_task, id_hash, labelled_sample, text_batches,
)
from retainly.llm.words import Words, numbered, split_words

#: A text has at least so many words, and at most so many percent of them in repeated runs.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Words in a run.
RUN = 3
SYMBOLS = "[#*$%&|<>]"
#: Probability of good quality from which on a text is kept.
THRESHOLD = 0.3
#: Labelled documents that the model is fitted to, at most; each fifth one calibrates it.
SAMPLE_ROWS = 8192
#: Hashed words and pairs of words, and hashed byte sequences, each.
BUCKETS, SEQUENCE = 2048, 4


def run_words(words: Words) -> np.ndarray:
    """Whether each word lies in a run of words that occurs more than once in its text."""
    inside = np.zeros(len(words.codes), bool)
    starts = np.flatnonzero(words.doc[RUN - 1:] == words.doc[:len(words.doc) - RUN + 1])
    run, _ = numbered(words.doc[starts], *[words.codes[starts + i] for i in range(RUN)])
    again = starts[np.bincount(run)[run] > 1] if len(run) else starts
    for i in range(RUN):
        inside[again + i] = True
    return inside


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy())
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]")
    real = worded.to_numpy(zero_copy_only=False)[codes]
    doc, codes = doc[real], codes[real]
    _, first = numbered(doc, codes)
    return np.bincount(doc, minlength=len(texts)) - np.bincount(doc[first], minlength=len(texts))


def measures(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """What the fixed rules look at, and what a reader wants to know beside it."""
    def per_text(of_word: np.ndarray) -> np.ndarray:
        return np.bincount(words.doc, of_word, len(texts)).astype(np.int64)

    def each(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[words.codes]

    return {"n_words": np.bincount(words.doc, minlength=len(texts)),
            "word_chars": per_text(each(pc.utf8_length(words.distinct))),
            "n_symbols": per_text(each(pc.count_substring_regex(words.distinct, SYMBOLS))),
            "n_dup_lines": repeated_lines(texts),
            "n_repeat_words": per_text(run_words(words))}


def grams(texts: pa.Array, words: Words, hashes: Memo) -> np.ndarray:
    """Unit vectors of damped counts: hashed words and pairs of words, then byte sequences."""
    of_word = np.array([hashes[w] for w in words.distinct.to_pylist()], np.uint32)[words.codes]
    pair = (of_word[:-1] * np.uint32(31) + of_word[1:])[words.follows()]
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8).astype(np.uint32)
    doc = np.repeat(np.arange(len(texts)), pc.binary_length(texts).to_numpy(zero_copy_only=False))
    sequence = np.zeros(max(0, len(data) - SEQUENCE + 1), np.uint32)
    for i in range(SEQUENCE):
        sequence = sequence << np.uint32(8) | data[i:len(sequence) + i]
    whole = doc[:len(sequence)] == doc[SEQUENCE - 1:][:len(sequence)]
    parts = []
    for where, values in ((np.concatenate([words.doc, words.doc[1:][words.follows()]]),
                           np.concatenate([of_word, pair])), (doc[:len(sequence)][whole], sequence[whole])):
        places = where * BUCKETS + (values * np.uint32(0x9E3779B1) >> np.uint32(21))
        counts = np.sqrt(np.bincount(places, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS),
                         dtype=np.float32)
        parts.append(counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9))
    return np.hstack(parts)


@dataclass
class Model:
    """Weight of each bucket, and slope and offset that turn a weighted sum into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (vectors @ self.weights) + self.offset, -500, 500)))


def _regress(rows: np.ndarray, labels: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Weights (the last one is the offset) of a logistic regression with an L2 penalty, by
    accelerated gradient steps."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    step = rows.dtype.type(4 / np.square(rows).sum(1).max())
    shrink = np.append(np.full(rows.shape[1] - 1, penalty), 0).astype(rows.dtype)
    for i in range(steps):
        off = (1 / (1 + np.exp(-np.clip(rows @ ahead, -60, 60))) - labels) / rows.dtype.type(len(rows))
        after = ahead - step * (rows.T @ off + shrink * ahead)
        ahead = after + rows.dtype.type(i / (i + 3)) * (after - weights)
        weights = after
    return weights


def _fit(sample: pa.Table) -> Model | None:
    labels = sample["label"].to_numpy().astype(np.float32)
    if len(np.unique(labels)) < 2:
        return None
    hashes, rows = Memo(lambda w: zlib.crc32(w.encode())), []
    for chunk in sample["text"].chunks:
        rows += [grams(t, split_words(t), hashes) for t in text_batches(chunk)]
    rows = np.vstack(rows)
    aside = np.zeros(len(rows), bool)
    for label in (0, 1):
        aside[np.flatnonzero(labels == label)[4::5]] = True
    weights = _regress(rows[~aside], labels[~aside], 1e-5, 300)[:-1]
    if len(np.unique(labels[aside])) < 2:
        aside[:] = True
    sums = (rows[aside] @ weights).astype(float)
    centre, width = sums.mean(), max(sums.std(), 1e-9)
    # Labels moved inwards by the size of their class, so that a clean cut has finite odds.
    known = labels[aside] > 0
    soft = np.where(known, (known.sum() + 1) / (known.sum() + 2), 1 / ((~known).sum() + 2))
    slope, offset = _regress(((sums - centre) / width)[:, None], soft, 0.0, 2000)
    return Model(weights, slope / width, offset - slope * centre / width)


def fit(sample: DataFrame) -> Model | None:
    """Fit to a bounded sample (text, label); None if its labels don't differ."""
    return fit_in_one_task(sample, _fit)


def judge(text: Column, model: Model | None) -> Column:
    """Struct of each whole text's measures, ``base_failed``, ``probability`` (null without a
    model) and ``kept``."""
    def per_task():
        hashes = Memo(lambda w: zlib.crc32(w.encode()))

        def work(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            found = measures(texts, words)
            failed = ((found["n_words"] < LEAST_WORDS)
                      | (100 * found["n_repeat_words"] > MOST_REPEATED * found["n_words"]))
            if model is None:
                good, kept = pa.nulls(len(texts), pa.float64()), ~failed
            else:
                good = model.probability(grams(texts, words, hashes)).astype(float)
                kept = ~failed & (good >= THRESHOLD)
            columns = found | {"base_failed": failed, "probability": good, "kept": kept}
            return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))

        return work

    kind = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
            "base_failed:boolean,probability:double,kept:boolean>")
    return each_text(per_task, kind)(text)


def judge_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document, learnt from labelled ones that are not held out."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, source_dir, "labels").where(id_hash(F.col("doc_id"), 5) != 0)
    model = fit(labelled_sample(docs, labels, "quality", SAMPLE_ROWS))
    return docs.select("doc_id", judge(F.col("text"), model).alias("j")).select("doc_id", "j.*")
