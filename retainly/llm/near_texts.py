"""Near-duplicate texts by HyperMinHash sketches and verified links.

A text's set holds its distinct word shingles, as 64-bit hashes. The sketch
deals the hashes out to registers by their first bits and keeps the smallest
one of each register, shortened to its count of leading zeros and a few
mantissa bits. Registers agree with a chance that equals the Jaccard
similarity of the two sets.

1. Texts with the same words are one text from here on.
2. Bands of registers are the keys of buckets. In every bucket all texts are
   paired with one of them, drawn by hash, so a bucket of any size gives one
   pair for each text, and a text meets another partner in each of its buckets.
3. The sketches of a pair give an estimate of its similarity, corrected for
   shortened registers that agree by accident. Pairs clearly below the
   threshold are dropped here; all others are verified on the full sets.
4. Where links leave a bucket in several parts, all its texts meet the one that
   has the most links so far.
5. What still isn't connected is compared in full with the other parts of its
   bucket. Bitmaps of the sets bound how much two texts can have in common and
   rule out most pairs before they leave the join. So no link between two groups
   is missed, whatever the bucket's size.

Upper-case ASCII letters count as lower case; words are separated by ASCII
white space. A text with fewer words than a shingle has is one shingle. A null
text, one without words, and a row without id link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainly.llm.common import corpus_table, each_text, stored
from retainly.llm.components import components

WORDS, SIMILARITY = 5, 0.8
REGISTERS, MANTISSA_BITS = 128, 10
#: Bands of registers: two sets of similarity 0.8 miss each other in all with a chance of 5e-5.
BANDS, BAND_REGISTERS = 25, 5
#: Bits of the bitmap of a set; each says whether an odd number of hashes fall on it.
PARITY_BITS = 1024
#: Texts of a bucket that are compared with as many others under one key, about.
BLOCK = 1024
#: Chance that the shortened registers of two unlike sets agree.
ACCIDENT = 2.0 ** -MANTISSA_BITS / 3
#: Pairs whose estimate is lower by so many standard deviations are dropped unverified.
DEVIATIONS = 4.5
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (splitmix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse, modulo 2**64, to the powers 0 to length."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.concatenate(
        [np.ones(1, np.uint64), np.full(length, b, np.uint64)])) for b in (BASE, inverse))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def shingles(words: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of each ``size`` words in a row; words have one space between."""
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(words, np.uint8)
    power, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        BYTE_VALUES[data] * power[:len(data)], dtype=np.uint64)])
    spaces = np.flatnonzero(data == 32)
    starts, stops = np.append(0, spaces + 1), np.append(spaces, len(data))
    if len(starts) > size:
        starts, stops = starts[:len(starts) - size + 1], stops[size - 1:]
    else:
        starts, stops = starts[:1], stops[-1:]
    return np.unique(mix((sums[stops] - sums[starts]) * inverse[starts]
                         + (stops - starts).astype(np.uint64)))


@lru_cache(1)
def _lenders() -> np.ndarray:
    """For every register, how soon it borrows from each other one when empty."""
    return np.random.default_rng(5).random((REGISTERS, REGISTERS))


def registers(hashes: np.ndarray) -> np.ndarray:
    """Sketch of a non-empty set: leading zeros and mantissa of each register's smallest hash."""
    shift = np.uint64(65 - REGISTERS.bit_length())
    firsts = np.searchsorted(hashes, np.arange(REGISTERS, dtype=np.uint64) << shift)
    full = np.flatnonzero(np.diff(firsts, append=len(hashes)))
    rest = hashes[firsts[full]] & (np.uint64(1) << shift) - np.uint64(1)
    fraction, exponent = np.frexp(rest.astype(float))
    zeros = int(shift) - exponent
    short = zeros << MANTISSA_BITS | ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64) \
        & (1 << MANTISSA_BITS) - 1
    found = np.zeros(REGISTERS, np.uint16)
    found[full] = short
    if len(full) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), full, assume_unique=True)
        found[empty] = found[full[_lenders()[np.ix_(empty, full)].argmin(1)]]
    return found


def bands(sketch: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of registers."""
    rows = sketch[:BANDS * BAND_REGISTERS].reshape(BANDS, BAND_REGISTERS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for register in rows.T:
        key = mix(key * np.uint64(BASE) + register)
    return key


def parity(hashes: np.ndarray) -> np.ndarray:
    """Bitmap of a set, as 64-bit numbers."""
    places = (hashes & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=PARITY_BITS) & 1).view(np.int64)


def normal(text: str) -> bytes:
    return b" ".join(text.encode().lower().split())


def _sketched(size: int):
    def work(texts: pa.Array) -> pa.Array:
        keys, sizes, sketches, buckets, bitmaps = [], [], [], [], []
        for text in texts.to_pylist():
            words = normal(text)
            hashes = shingles(words, size)
            sketch = registers(hashes) if len(hashes) else None
            keys.append(md5(words).digest())
            sizes.append(len(hashes))
            sketches.append(None if sketch is None else sketch.tobytes())
            bitmaps.append(parity(hashes))
            buckets.append(None if sketch is None else bands(sketch).view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(sketches, pa.binary()), pa.array(buckets, pa.list_(pa.int64())),
             pa.array(bitmaps, pa.list_(pa.int64()))],
            ["key", "n_shingles", "sketch", "bands", "parity"])

    return work


def sketch(text: Column, words: int = WORDS) -> Column:
    """Struct of ``key`` (digest of the words), ``n_shingles``, ``sketch``, ``bands`` and ``parity``."""
    return each_text(lambda: _sketched(words),
                     "struct<key:binary,n_shingles:long,sketch:binary,bands:array<long>,"
                     "parity:array<long>>")(text)


def _keyed_sets(size: int):
    def work(texts: pa.Array) -> pa.Array:
        words = [normal(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([md5(w).digest() for w in words], pa.binary()),
             pa.array([shingles(w, size).view(np.int64) for w in words], pa.list_(pa.int64()))],
            ["key", "hashes"])

    return work


@F.arrow_udf(T.DoubleType())
def similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Estimated Jaccard similarity of two sketches."""
    for pair in batches:
        a, b = (np.frombuffer(b"".join(s.to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for s in pair)
        yield pa.array(((a == b).mean(1) - ACCIDENT) / (1 - ACCIDENT))


def can_link(a: str, b: str, percent: int) -> Column:
    """Whether sets with ``n_shingles`` and ``parity``, under names that end in ``a`` and ``b``,
    could have ``percent`` of their union in common. A bit that differs is a hash that only
    one of them has, so this never rules out a link."""
    x, y = F.col(f"parity{a}"), F.col(f"parity{b}")
    differ = sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    n, m = F.col(f"n_shingles{a}"), F.col(f"n_shingles{b}")
    return (F.greatest(differ, F.abs(n - m)) * (100 + percent) <= (n + m) * (100 - percent))


class _Links:
    """Candidate pairs in, verified links out."""

    def __init__(self, docs: DataFrame, texts: DataFrame, words: int, percent: int):
        self.docs, self.texts, self.words, self.percent = docs, texts, words, percent

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) of keys whose full sets have at least ``percent`` of their union in
        common."""
        sketches = self.texts.select("key", "sketch", "n_shingles", "parity")
        a, b = (sketches.select(*(F.col(c).alias(c + side) for c in sketches.columns))
                for side in ("_a", "_b"))
        least = self.percent / 100
        slack = DEVIATIONS * (least * (1 - least) / REGISTERS) ** 0.5
        likely = stored(
            pairs.join(a, F.col("a") == F.col("key_a")).join(b, F.col("b") == F.col("key_b"))
            .where(can_link("_a", "_b", self.percent))
            .where(similarity("sketch_a", "sketch_b") >= least - slack).select("a", "b"),
            "near-text-pairs")
        needed = likely.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        ids = self.texts.join(needed, "key", "left_semi").select("doc_id")
        sets = (self.docs.join(ids, "doc_id", "left_semi")
                .select(each_text(lambda n=self.words: _keyed_sets(n),
                                  "struct<key:binary,hashes:array<long>>")(F.col("text")).alias("s"))
                .select("s.*").groupBy("key").agg(F.first("hashes").alias("hashes")))
        sets = stored(sets, "near-text-sets")
        a, b = (sets.select(F.col("key").alias(side), F.col("hashes").alias(f"hashes_{side}"))
                for side in "ab")
        both = F.size(F.array_intersect("hashes_a", "hashes_b"))
        union = F.size("hashes_a") + F.size("hashes_b") - both
        return stored(likely.join(a, "a").join(b, "b").where(both * 100 >= union * self.percent)
                      .select("a", "b"), "near-text-links")


def near_duplicates(docs: DataFrame, words: int = WORDS, least: float = SIMILARITY) -> DataFrame:
    """Groups of near-duplicate documents (doc_id, text), from similarity ``least`` on.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that links reach, itself
    included) and kept (whether that is its own).
    """
    docs = docs.select("doc_id", "text")
    rows = stored(docs.select("doc_id", sketch(F.col("text"), words).alias("s"))
                  .select("doc_id", "s.*"), "near-text-sketches")
    texts = stored(rows.where("n_shingles > 0 and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.first("bands").alias("bands"),
        F.first("parity").alias("parity")), "near-texts")
    links = _Links(docs, texts, words, round(100 * least))

    members = texts.select("key", F.explode("bands").alias("band"))
    several = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(members.join(several.select("band"), "band"), "near-text-buckets")
    pairs = stored(_with_first(shared.withColumn("root", F.col("key")), F.xxhash64("key", "band")),
                   "near-text-candidates")
    found = links.verified(pairs)
    roots = components(found)

    # Buckets that links leave in several parts; two texts have met in any case.
    parts = _placed(shared, roots).groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    degrees = found.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("degree"))
    split = stored(shared.join(parts.where("n > 2 and low <> high").select("band"), "band")
                   .join(texts.select("key", "n_shingles", "parity"), "key")
                   .join(degrees, "key", "left"), "near-text-split-buckets")
    central = F.struct(-F.coalesce("degree", F.lit(0)), F.xxhash64("key"))
    for meet in (lambda placed: _with_first(placed, central),
                 lambda placed: _apart(placed, links.percent)):
        new = stored(meet(_placed(split, roots)).join(pairs, ["a", "b"], "left_anti"),
                     "near-text-candidates")
        found, pairs = found.unionByName(links.verified(new)), pairs.unionByName(new)
        roots = components(found)

    grouped = texts.select("key", "doc_id").join(
        roots.select(F.col("node").alias("key"), "root"), "key", "left")
    first = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    named = grouped.join(first, "root", "left").select(
        "key", F.coalesce("first", "doc_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return rows.select("doc_id", "key", "n_shingles").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"),
        F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, words: int = WORDS, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that of the smallest id,
    and one row of it if it is repeated. Different texts under one id are documents of their
    own. Rows without id all stay."""
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), words, least)
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias("row")).distinct()
    left = docs.select(row.alias("row"), F.struct("*").alias("doc")).join(gone, "row", "left_anti")
    return left.where("row is not null").dropDuplicates(["row"]).unionByName(
        left.where("row is null")).select("doc.*")


def _placed(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts of buckets with the ``root`` of their component, or themselves."""
    return shared.join(roots.select(F.col("node").alias("key"), "root"), "key", "left").withColumn(
        "root", F.coalesce("root", "key"))


def _with_first(placed: DataFrame, order: Column) -> DataFrame:
    """Each text of a bucket with the bucket's first one in ``order``, unless connected."""
    first = placed.groupBy("band").agg(F.min(F.struct(order.alias("o"), "key", "root")).alias("f"))
    first = first.select("band", F.col("f.key").alias("first"), F.col("f.root").alias("first_root"))
    return _ordered(placed.join(first, "band").where("root <> first_root"), "key", "first")


def _apart(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs of a bucket that could link two components. The bucket's largest part
    needs no pairs within itself. A large bucket is dealt out in blocks, and each pair of
    blocks is a key of its own, so no task has to join a whole bucket."""
    parts = placed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    buckets = parts.groupBy("band").agg(
        F.max(F.struct("n", "root"))["root"].alias("largest"),
        F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    dealt = placed.join(buckets, "band").withColumn(
        "own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    texts = dealt.select("band", F.col("own").alias("row"), each.alias("column"),
                         "key", "root", "n_shingles", "parity")
    apart = dealt.where("root <> largest").select(
        "band", each.alias("row"), F.col("own").alias("column"),
        *(F.col(c).alias(f"{c}_b") for c in ("key", "root", "n_shingles", "parity")))
    able = (F.col("root") != F.col("root_b")) & can_link("", "_b", percent)
    return _ordered(texts.join(apart, ["band", "row", "column"]).where(able), "key", "key_b")


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def group_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words."""
    return near_duplicates(corpus_table(spark, source_dir, "documents"), words=4)
