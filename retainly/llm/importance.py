"""Importance resampling of a corpus towards a target distribution.

Texts are described by their features: all runs of one and two words. A feature
belongs to the bucket that its CRC-32 names. A bucket's *gain* says how much
more frequent its features are in the target texts than in the corpus (1000
times the log of the ratio). A document's *weight* is the mean gain of its
features. A share of the documents is then drawn without replacement, with odds
that follow from the weights: each weight gets a Gumbel-distributed addition
that depends on the document's id only, and the highest sums win.

The CRCs of a batch are computed together: distinct features of equal length
form the columns of a byte matrix, and each row of bytes updates all of them.

Only A-Z are lower-cased; words consist of letters a-z, digits and all
characters beyond ASCII. A null text has no words and weighs 0. Rows are
documents, also where they repeat or share an id; a null id counts as an empty
text. Without documents nothing is drawn, and without target texts all gains
follow from the corpus alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.functions.distributed import global_row_number
from retainly.llm.common import corpus_table, each_text, stored, text_batches
from retainly.llm.words import byte_table, numbered, split_words

BUCKETS = 10_000
#: Documents with fewer words can't be drawn.
LEAST_WORDS = 20
#: Percent of the other documents that are drawn, and the seed of the draw.
SHARE, SEED = 25, 7
#: Longer features (bytes) are rare and get their CRC one at a time.
LONGEST_COLUMN = 96
SPLIT = byte_table(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", lower=True)


def _crc_table() -> np.ndarray:
    """What each byte value contributes to a CRC-32 (reflected polynomial 0xEDB88320)."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = crc >> 1 ^ np.where(crc & 1, np.uint32(0xEDB88320), np.uint32(0))
    return crc


CRC_TABLE = _crc_table()


def crc32_each(values: pa.Array) -> np.ndarray:
    """CRC-32 of the bytes of each text."""
    ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    starts, sizes = ends[:-1].astype(np.int64), np.diff(ends)
    found = np.zeros(len(values), np.uint32)
    order = np.argsort(sizes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = sizes[rows[0]] if len(rows) else 0
        if size > LONGEST_COLUMN:
            found[rows] = [zlib.crc32(data[starts[i]:starts[i] + size]) for i in rows]
        elif size:
            crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
            for column in data[starts[rows] + np.arange(size)[:, None]]:
                crc = CRC_TABLE[(crc ^ column) & 255] ^ crc >> 8
            found[rows] = ~crc
    return found


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each feature of the texts, its text's number and its bucket; and the number of
    words of each text."""
    words = split_words(texts, SPLIT)
    follows = words.follows()
    first, second = words.codes[:-1][follows], words.codes[1:][follows]
    pair, at = numbered(first, second)
    pairs = pc.binary_join_element_wise(
        words.distinct.take(pa.array(first[at])), words.distinct.take(pa.array(second[at])), " ")
    single = (crc32_each(words.distinct) % BUCKETS).astype(np.int64)
    double = (crc32_each(pairs) % BUCKETS).astype(np.int64)
    return (np.concatenate([words.doc, words.doc[1:][follows]]),
            np.concatenate([single[words.codes], double[pair]]),
            np.bincount(words.doc, minlength=len(texts)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in text_batches(batch["text"]):
            total += np.bincount(features(texts)[1], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all ``texts`` (text) in each bucket."""
    found = (texts.select("text").mapInArrow(_count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gain: np.ndarray) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight`` of each whole text."""
    def work(texts: pa.Array) -> pa.Array:
        doc, bucket, n_words = features(texts)
        n = np.bincount(doc, minlength=len(texts))
        total = np.bincount(doc, gain[bucket], len(texts)).astype(np.int64)
        weight = np.where(n > 0, total // np.maximum(n, 1), 0)
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n), pa.array(weight)],
                                          ["n_words", "n_features", "weight"])

    return each_text(lambda: work, "struct<n_words:long,n_features:long,weight:long>")(text)


def gumbel(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel-distributed number that ``doc_id`` and ``seed`` fix."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED,
             least_words: int = LEAST_WORDS) -> DataFrame:
    """Draw ``share`` percent of ``docs`` (doc_id, text), those most like ``target`` (text)
    with the best odds.

    Columns: doc_id, n_words, n_features, weight, score and rank (1 for the highest score,
    ties by smaller doc_id; null where a document wasn't drawn).
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    weighed = stored(docs.select("doc_id", weigh(F.col("text"), gain).alias("w"))
                     .select("doc_id", "w.*")
                     .withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)),
                     "importance")
    eligible = F.col("n_words") >= least_words
    room = weighed.where(eligible).count() * share // 100
    placed = global_row_number(weighed, [eligible.desc(), F.desc("score"), F.col("doc_id")], "rank")
    return placed.withColumn("rank", F.when(F.col("rank") <= room, F.col("rank")))


def drawn(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that ``resample`` draws, with all their columns."""
    chosen = resample(docs.select("doc_id", "text"), target, **options).where("rank is not null")
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def resample_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw documents that resemble the benchmark texts: doc_id, n_features, weight, score, rank."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    target = corpus_table(spark, source_dir, "benchmark").select("text")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
