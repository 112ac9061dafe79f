"""Language of texts: the family first, then the language within it.

A text is described by the hashed three-byte sequences of its lower-cased form.
Linear support vector machines separate each language family from the others;
within a family, one machine for each pair of its languages decides between
the two, and the language with the largest sum of margins wins. Each machine is
fitted to a bounded sample of labelled texts.

A null text and one without letters is of undetermined language, with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.common import corpus_table, each_text, id_hash

#: Texts of each language that the machines are fitted to, at most.
SAMPLE_PER_LANGUAGE = 1000
BUCKETS = 2048
UNDETERMINED = "und"
#: From this score on, a decision is clear.
SURE = 0.9
#: Closely related languages by their ISO 639-1 codes; any other code is a family of its own.
FAMILIES = {
    "germanic": "en de nl af da sv no nb nn is fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "indo-aryan": "hi ur bn pa mr gu ne",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "semitic": "ar he am mt",
}


def family(language: str) -> str:
    code = language.lower().split("-")[0].split("_")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


def trigram_vectors(texts: pa.Array) -> np.ndarray:
    """Unit vector of damped counts of hashed three-byte sequences, one row per text."""
    raw = [f" {t.lower()} ".encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
    doc = np.repeat(np.arange(len(raw)), [len(r) for r in raw])[2:]
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:])
    buckets = codes * np.uint32(2654435761) >> np.uint32(21)
    counts = np.bincount(doc * BUCKETS + buckets, minlength=len(raw) * BUCKETS)
    rows = np.sqrt(counts.reshape(-1, BUCKETS).astype(np.float32))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, signs: np.ndarray, steps: int = 120, cost: float = 30.0
                ) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine with squared
    hinge loss; both sides weigh the same. Accelerated gradient steps."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    share = np.where(signs > 0, 0.5 / max((signs > 0).sum(), 1), 0.5 / max((signs < 0).sum(), 1))
    signs, share = signs.astype(rows.dtype), share.astype(rows.dtype)
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    step = np.float32(1 / (1 + 4 * cost))
    for i in range(steps):
        short = np.maximum(0, 1 - signs * (rows @ ahead))
        after = ahead - step * (ahead - np.float32(2 * cost) * (rows.T @ (share * signs * short)))
        ahead = after + np.float32(i / (i + 3)) * (after - weights)
        weights = after
    return weights


@dataclass
class Model:
    """Languages with their families, and the machines as columns of one matrix."""

    languages: list[str]
    families: list[str]
    pairs: list[tuple[int, int]]
    machines: np.ndarray


def fit(sample: DataFrame) -> Model:
    """Fit to a bounded sample (text, lang)."""
    vectors = each_text(lambda: lambda t: pa.array(list(trigram_vectors(t)), pa.list_(pa.float32())),
                        "array<float>")
    found = sample.select(vectors(F.col("text")).alias("v"), "lang").toArrow()
    flat = found["v"].combine_chunks().flatten().to_numpy() if len(found) else np.zeros(0, np.float32)
    rows, lang = flat.reshape(-1, BUCKETS), np.array(found["lang"].to_pylist(), object)
    languages = sorted(set(lang))
    of_row = np.array([family(x) for x in lang], object)
    families = sorted(set(of_row))
    machines = [fit_machine(rows, np.where(of_row == f, 1.0, -1.0)) for f in families]
    pairs = [(i, j) for i, j in combinations(range(len(languages)), 2)
             if family(languages[i]) == family(languages[j])]
    for i, j in pairs:
        both = (lang == languages[i]) | (lang == languages[j])
        machines.append(fit_machine(rows[both], np.where(lang[both] == languages[i], 1.0, -1.0)))
    return Model(languages, families, pairs,
                 np.array(machines, np.float32).reshape(-1, BUCKETS + 1).T)


def decide(vectors: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's language, and the confidence of both decisions (0 to 1)."""
    margins = vectors @ model.machines[:-1] + model.machines[-1]
    by_family = margins[:, :len(model.families)]
    chosen = by_family.argmax(1)
    member = np.array([[family(x) == f for x in model.languages] for f in model.families])
    points = np.zeros((len(vectors), len(model.languages)))
    for (i, j), margin in zip(model.pairs, margins[:, len(model.families):].T):
        points[:, i] += margin
        points[:, j] -= margin
    points = np.where(member[chosen], points, -np.inf)
    best = points.argmax(1)
    first = points.max(1)
    points[np.arange(len(best)), best] = -np.inf
    lead = np.where(np.isfinite(second := points.max(1, initial=-np.inf)), first - second, 20.0)
    sure = 1 / (1 + np.exp(-3 * by_family.max(1))) / (1 + np.exp(-1.5 * np.clip(lead, -20, 20)))
    return best, sure


def identify(text: Column, model: Model) -> Column:
    """Struct of ``lang`` (a learnt one) and ``score`` for each whole text."""
    names = np.array(model.languages, object)

    def work(texts: pa.Array) -> pa.Array:
        best, sure = (decide(trigram_vectors(texts), model) if len(texts)
                      else (np.zeros(0, int), np.zeros(0)))
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(sure, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    found = each_text(lambda: work, "struct<lang:string,score:double>")(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)


def learnt(spark: SparkSession, source_dir: str) -> Model:
    """The model of the documents that are not held out for testing: of each language the
    texts with the smallest hash of their id."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
                        & (id_hash(F.col("doc_id"), 4) != 2))
    languages = [r[0] for r in usable.select("lang").distinct().collect()]
    drawn = None
    for language in sorted(languages):
        part = (usable.where(F.col("lang") == language).select("doc_id", "lang")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LANGUAGE))
        drawn = part if drawn is None else drawn.unionByName(part)
    if drawn is None:
        return Model([], [], [], np.zeros((BUCKETS + 1, 0), np.float32))
    return fit(usable.join(F.broadcast(drawn.distinct()), ["doc_id", "lang"]).select("text", "lang"))


def identify_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred and score."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    named = docs.select("doc_id", (id_hash(F.col("doc_id"), 4) == 2).alias("held_out"),
                        identify(F.col("text"), learnt(spark, source_dir)).alias("l"))
    return named.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")
