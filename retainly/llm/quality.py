"""Text quality by the votes of similar labelled documents.

A document is described by its *terms*: its words and pairs of words, the shapes
of its words (letters, capitals, digits, marks) and whether a word repeats the
one before. Terms are hashed, weighted by how few documents have them, and taken
to latent dimensions by singular value decompositions of labelled documents, one
of the shapes and one of the words, which count alike. Those documents' vectors, a bounded number, are sent to every task; each text is
compared with all of them, block by block, and its nearest neighbours vote
with their similarity as weight.

A null or empty text has no terms; its score is the share of good documents
among the labelled ones. Without any labelled document the score is 0.5.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.common import Memo, corpus_table, each_text, id_hash, labelled_sample

#: Labelled documents that vote, at most.
SAMPLE_ROWS = 8192
NEIGHBOURS = 15
#: Hashed terms and latent dimensions of the shapes, and of the words and pairs of words.
TERMS, LATENT = 256, 24
WORD_TERMS, WORD_LATENT = 2048, 64
#: A document is good from this score on.
THRESHOLD = 0.3
SHAPES = [(re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"),
          (re.compile(r"\d+"), lambda m: "9"), (re.compile(r"([^aA9])\1+"), r"\1\1")]

MARKS = re.compile(r"[\W_]+")


def shape_term(word: str) -> int:
    """Number of the hashed shape of a word; 0 is kept for repeated words."""
    for pattern, shape in SHAPES:
        word = pattern.sub(shape, word)
    return 1 + zlib.crc32(word.encode()) % (TERMS - 1)


def word_terms(word: str) -> tuple[int, int]:
    """Number of a word's shape, and a hash of its letters and digits in lower case."""
    return shape_term(word), zlib.crc32(MARKS.sub("", word.lower()).encode())


def term_counts(texts: pa.Array, known: Memo) -> np.ndarray:
    """Damped counts of each text's terms, one row per text: shapes, then words and pairs."""
    bags = pc.ascii_split_whitespace(texts)
    coded = bags.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(bags).to_numpy())
    terms = np.array([known[w] for w in coded.dictionary.to_pylist()], np.int64).reshape(-1, 2)
    shapes, words = terms[codes].T
    follows = doc[1:] == doc[:-1]
    shapes[1:][(codes[1:] == codes[:-1]) & follows] = 0
    pairs = (words[:-1] * 31 + words[1:])[follows] * 0x9E3779B1 >> 16
    width = TERMS + WORD_TERMS
    places = np.concatenate([doc * width + shapes, doc * width + TERMS + words % WORD_TERMS,
                             doc[1:][follows] * width + TERMS + pairs % WORD_TERMS])
    counts = np.bincount(places, minlength=len(texts) * width)
    return np.sqrt(counts.reshape(-1, width), dtype=np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def vectors(counts: np.ndarray, latent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Unit vectors of texts, in which shapes and words have the same weight."""
    return unit(np.hstack([unit(counts[:, :TERMS] @ latent[0]), unit(counts[:, TERMS:] @ latent[1])]))


@dataclass
class Model:
    """Term weights times latent directions, of shapes and of words, and the voters' vectors
    and labels."""

    latent: tuple[np.ndarray, np.ndarray]
    voters: np.ndarray
    labels: np.ndarray


def fit(sample: DataFrame) -> Model:
    """Latent directions and voters from a bounded sample (text, label)."""
    counts = each_text(lambda: _lists(Memo(word_terms)), "array<float>")
    found = sample.select(counts(F.col("text")).alias("terms"), "label").toArrow()
    rows = found["terms"].combine_chunks().flatten().to_numpy().reshape(-1, TERMS + WORD_TERMS)
    labels = np.array(found["label"].to_pylist(), float)
    weights = (np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))) + 0.1).astype(np.float32)
    latent = []
    for part, size in ((slice(TERMS), LATENT), (slice(TERMS, None), WORD_LATENT)):
        weighted = unit(rows[:, part] * weights[part])
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        latent.append(weights[part, None] * directions[:, :-size - 1:-1])
    return Model(tuple(latent), vectors(rows, latent), labels)


def _lists(known: Memo):
    return lambda texts: pa.array(list(term_counts(texts, known)), pa.list_(pa.float32()))


def votes(vectors: np.ndarray, model: Model, block: int = 512) -> np.ndarray:
    """Share of good labels among each vector's nearest voters, weighted by cosine."""
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    k = min(NEIGHBOURS, len(model.labels))
    scores = np.full(len(vectors), model.labels.mean())
    for start in range(0, len(vectors), block):
        near = vectors[start:start + block] @ model.voters.T
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 4
        total = weight.sum(1)
        share = (weight * model.labels[best]).sum(1) / np.maximum(total, 1e-12)
        scores[start:start + block] = np.where(total > 1e-12, share, scores[start:start + block])
    return np.clip(scores, 0, 1)


def score(text: Column, model: Model) -> Column:
    """Quality (0 to 1, higher is better) of each whole text."""
    def per_task():
        known = Memo(word_terms)
        return lambda texts: pa.array(
            votes(vectors(term_counts(texts, known), model.latent), model).astype(float))

    return each_text(per_task, "double")(text)


def score_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled ones that are not held out."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, source_dir, "labels").where(id_hash(F.col("doc_id"), 5) != 0)
    model = fit(labelled_sample(docs, labels, "quality", SAMPLE_ROWS))
    scored = docs.select("doc_id", (id_hash(F.col("doc_id"), 5) == 0).alias("held_out"),
                         score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
