"""Log-probability of texts under a context tree of bytes.

A text is its lower-cased words with one space between and an end mark. Each
byte is eight binary decisions. A decision has one estimate for every length of
context from none to ``DEPTH`` bytes, each by Krichevsky and Trofimov from how
often the decision went either way after that context in the training texts.
Context-tree weighting mixes them: the weight of a length follows from how well
the estimates of all longer contexts together predicted the training texts. So
short contexts decide where data is thin, and long ones where it is plentiful.

The tree holds every context of the training texts, however rare. Sequences with
the same ``SHARED`` latest bytes of context form a branch that one task can weigh
alone; the driver joins the branches at their few short contexts, and a second
pass takes the weights back down to a probability for every byte sequence of the
corpus. The most frequent sequences, one for each slot of a table of fixed size,
go to all tasks that score texts; the others are joined by sequence.

A unigram model of whole words gives a base score to compare with. Its frequent
words, a bounded number, go to all tasks; the others are joined by word.

A null text has no words: only its end is scored. Rows are scored one by one, also
where they repeat or share an id. Without training texts each decision is even.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.common import BATCH_BYTES, corpus_table, each_text, id_hash, stored, text_batches

#: Bytes of context, and the mark before and after each text (never part of UTF-8).
DEPTH, MARK = 5, 0xFF
#: Latest bytes of context that the sequences of a branch share. A branch has at most 2**24.
SHARED = 3
#: Sequences that a task weighs together, about.
BRANCH_ROOM = 200_000
#: Frequent words that go to all tasks, at most.
MAX_WORDS = 300_000
#: Slots (as a power of two) of the table of frequent sequences, and the mark of an empty one.
SLOT_BITS, FREE = 22, np.uint64(2 ** 64 - 1)
#: Weight that the base model adds to each word's count.
SMOOTHING = 0.1
END = chr(MARK)


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().split()


def sequences(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: the byte with its context as one number, the
    latest byte lowest; and where each text's numbers begin and the last one's stop."""
    pad = bytes([MARK]) * DEPTH
    raw = [pad + b" ".join(words) + bytes([MARK]) for words in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    stops = np.cumsum([0, *map(len, raw)])
    found = np.zeros(len(data), np.uint64)
    for back in range(DEPTH + 1):
        part = data[:len(data) - back].astype(np.uint64)
        part <<= np.uint64(8 * back)  # in place: these arrays are the largest of a task
        found[back:] |= part
    del part
    scored = np.ones(len(data), bool)
    scored[(stops[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return found[scored], stops - DEPTH * np.arange(len(stops))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0: Stirling's series after eight steps up."""
    up = x + 8
    series = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up ** 3)
    return series - np.log(reduce(np.multiply, [x + i for i in range(8)]))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones in a row."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi)
            - log_gamma(zeros + ones + 1.0))


def decisions(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The eight binary decisions of each sequence's last byte: the node (context, then the
    bits so far after a leading one) and the bit."""
    context, byte = codes & ~np.uint64(255), codes & np.uint64(255)
    for bit in range(7, -1, -1):
        node = context | (byte | np.uint64(256)) >> np.uint64(bit + 1)
        yield node, byte >> np.uint64(bit) & np.uint64(1)


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted number in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def without_oldest(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Nodes of contexts of ``depth`` bytes without their first byte."""
    return nodes & np.uint64((1 << 8 * depth) - 1)


@dataclass
class Level:
    """The sorted nodes of contexts of one length, how often a zero and a one came after them,
    and the log-probability that the subtree from there gives all these bits (``weighted``).
    ``share`` is the weight that the node's own estimate has against longer contexts."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    share: np.ndarray

    @classmethod
    def weigh(cls, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
              below: np.ndarray | None = None) -> Level:
        """``below`` has the summed log-probabilities of the next longer contexts, if there are any."""
        own = log_estimate(zeros, ones)
        if below is None:
            return cls(nodes, zeros, ones, own, np.ones(len(own)))
        weighted = np.logaddexp(own, below) - np.log(2)
        return cls(nodes, zeros, ones, weighted, np.exp(own - np.log(2) - weighted))

    def parents(self, depth: int) -> tuple[np.ndarray, ...]:
        """Nodes without the oldest of their ``depth`` bytes, with the sums of their zeros, ones
        and weighted log-probabilities."""
        nodes, where = np.unique(without_oldest(self.nodes, depth), return_inverse=True)
        return nodes, *(np.bincount(where, x, len(nodes)).astype(float)
                         for x in (self.zeros, self.ones, self.weighted))


def branch_levels(codes: np.ndarray, seen: np.ndarray) -> list[Level]:
    """Levels of the contexts from ``SHARED`` to ``DEPTH`` bytes of one or more branches."""
    parts = list(decisions(codes))
    nodes = np.unique(np.concatenate([n for n, _ in parts]))
    sides = np.zeros((2, len(nodes)))
    for node, bit in parts:
        where = np.searchsorted(nodes, node)
        for side in (0, 1):
            sides[side] += np.bincount(where, seen * (bit == side), len(nodes))
    levels = [Level.weigh(nodes, *sides)]
    for depth in range(DEPTH, SHARED, -1):
        levels.insert(0, Level.weigh(*levels[0].parents(depth)))
    return levels


@dataclass
class Tree:
    """By context length, shortest first: the sorted nodes, the probability of a one mixed from
    the contexts up to there, and the weight left to longer ones."""

    nodes: list[np.ndarray]
    mixed: list[np.ndarray]
    rest: list[np.ndarray]

    def with_levels(self, levels: list[Level]) -> Tree:
        """This tree and the next longer contexts."""
        tree = Tree(list(self.nodes), list(self.mixed), list(self.rest))
        for level in levels:
            mixed, rest = np.zeros(len(level.nodes)), np.ones(len(level.nodes))
            if depth := len(tree.nodes):
                parent = find(tree.nodes[-1], without_oldest(level.nodes, depth))
                mixed, rest = tree.mixed[-1][parent], tree.rest[-1][parent]
            one = (level.ones + 0.5) / (level.zeros + level.ones + 1)
            tree.nodes.append(level.nodes)
            tree.mixed.append(mixed + rest * level.share * one)
            tree.rest.append(rest * (1 - level.share))
        return tree

    def evaluate(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence's last byte after the others."""
        total = np.zeros(len(codes))
        for node, bit in decisions(codes):
            one = np.full(len(codes), 0.5)
            open_ = np.arange(len(codes))
            for depth in range(len(self.nodes) - 1, -1, -1):
                at = find(self.nodes[depth], without_oldest(node[open_], depth + 1))
                known, at = open_[at >= 0], at[at >= 0]
                one[known] = self.mixed[depth][at] + self.rest[depth][at] * 0.5
                open_ = np.setdiff1d(open_, known, assume_unique=True)
            one = np.clip(one, 1e-9, 1 - 1e-9)
            total += np.log10(np.where(bit == 1, one, 1 - one))
        return total


def crown(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> Tree:
    """The tree of contexts shorter than ``SHARED``, from the summed branches of its longest ones."""
    levels = [Level.weigh(nodes, zeros, ones, below)]
    for depth in range(SHARED - 1, 0, -1):
        levels.insert(0, Level.weigh(*levels[0].parents(depth)))
    return Tree([], [], []).with_levels(levels)


def slot(codes: np.ndarray, bits: int) -> np.ndarray:
    return codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)


def _most(counts: DataFrame, room: int) -> Column:
    """Condition for rows of (.., n) whose n is at least the lowest power of two that at
    most ``room`` rows reach."""
    by_size = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    least, rows = 64, 0
    for power, n in sorted(((r["power"], r["count"]) for r in by_size), reverse=True):
        rows += n
        if rows > room:
            break
        least = power
    return F.col("n") >= 2.0 ** least


HELD_OUT = np.uint64(1 << 8 * (DEPTH + 1))


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte sequences and how often they occur; those of held-out texts carry a mark."""
    for batch in batches:
        mark = np.where(batch["training"].to_numpy(zero_copy_only=False), np.uint64(0), HELD_OUT)
        done = 0
        for texts in text_batches(batch["text"], 2 * BATCH_BYTES):
            codes, stops = sequences([words_of(t) for t in texts.to_pylist()])
            codes |= np.repeat(mark[done:done + len(texts)], np.diff(stops))
            done += len(texts)
            codes.sort()
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[first].view(np.int64)), pa.array(np.diff(first, append=len(codes)))],
                ["code", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_batches(batch["text"], 4 * BATCH_BYTES):
            found = Counter()
            for text in texts.to_pylist():
                found.update(words_of(text))
            found[END.encode("latin-1")] = len(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                ["word", "n"])


def _branch_sums(branch: pa.Table) -> pa.Table:
    seen = branch["seen"].to_numpy()
    level = branch_levels(branch["code"].to_numpy().view(np.uint64)[seen > 0], seen[seen > 0])[0]
    nodes, *sums = level.parents(SHARED)
    return pa.table([pa.array(nodes.view(np.int64)), *map(pa.array, sums)],
                    ["node", "zeros", "ones", "below"])


def sequence_scores(docs: DataFrame, slot_bits: int) -> DataFrame:
    """log10 probability (score) of the last byte of every sequence (code) of ``docs`` (text,
    training) under the tree of the training texts; with how often it occurs (n) and its slot."""
    marked = docs.mapInArrow(_count_sequences, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    held_out = F.col("code") >= int(HELD_OUT)
    counts = stored(marked.groupBy(F.col("code").bitwiseAND(F.lit(int(HELD_OUT) - 1)).alias("code")).agg(
        F.sum("n").alias("n"), F.sum(F.when(held_out, 0).otherwise(F.col("n"))).alias("seen")),
        "byte-sequences")
    context = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    branch = F.pmod(F.xxhash64(context), F.lit(counts.count() // BRANCH_ROOM + 1))
    sums = (counts.groupBy(branch).applyInArrow(_branch_sums, "node long, zeros double, ones double, below double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).orderBy("node").toArrow())
    top = docs.sparkSession.sparkContext.broadcast(crown(
        sums["node"].to_numpy().view(np.uint64), *[sums[c].to_numpy() for c in ("zeros", "ones", "below")]))

    def evaluate(branch: pa.Table) -> pa.Table:
        codes, seen = branch["code"].to_numpy().view(np.uint64), branch["seen"].to_numpy()
        tree = top.value.with_levels(branch_levels(codes[seen > 0], seen[seen > 0]))
        return pa.table([branch["code"], branch["n"], pa.array(slot(codes, slot_bits).astype(np.int64)),
                         pa.array(tree.evaluate(codes))], ["code", "n", "slot", "score"])

    return stored(counts.groupBy(branch).applyInArrow(evaluate, "code long, n long, slot long, score double"),
                  "sequence-scores")


def slot_table(scores: DataFrame, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent sequence of each slot, and its score."""
    best = scores.groupBy("slot").agg(F.max(F.struct("n", "code", "score")).alias("b")).select(
        "slot", "b.code", F.col("b.score").cast("float").alias("score")).toArrow()
    known, values = np.full(1 << slot_bits, FREE), np.zeros(1 << slot_bits, np.float32)
    known[best["slot"].to_numpy()] = best["code"].to_numpy().view(np.uint64)
    values[best["slot"].to_numpy()] = best["score"].to_numpy()
    return known, values


def score_documents(docs: DataFrame, training: Column, slot_bits: int = SLOT_BITS) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text) under models of those where ``training`` holds.

    Columns: doc_id, n_tokens (words and the end), n_known (of them seen in training),
    train_tokens, base_score (log10 by the word model) and score (log10 by the context tree).
    """
    learnt_from = docs.where(training).select("text")
    counts = stored(learnt_from.mapInArrow(_count_words, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    weigh = np.log10(total + SMOOTHING * (distinct + 1))
    often = counts.where(_most(counts, MAX_WORDS)).toArrow()
    often = dict(zip(often["word"].to_pylist(), np.log10(often["n"].to_numpy() + SMOOTHING).tolist()))
    by_sequence = sequence_scores(docs.select("text", F.coalesce(training, F.lit(False)).alias("training")),
                                  slot_bits)
    model = docs.sparkSession.sparkContext.broadcast((often, slot_table(by_sequence, slot_bits)))

    def per_task():
        frequent, (sequence, value) = model.value
        known = frequent.get
        ended = END.encode("latin-1")

        def work(texts: pa.Array) -> pa.Array:
            words = [words_of(t) for t in texts.to_pylist()]
            codes, stops = sequences(words)
            slots = slot(codes, slot_bits)
            hit = sequence[slots] == codes
            sums = np.concatenate([[0.0], np.cumsum(np.where(hit, value[slots], 0), dtype=float)])
            others = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(~hit)])[stops].astype(np.int32)),
                pa.array(codes[~hit].view(np.int64)))
            tokens, seen, base, rare = [], [], [], []
            for found in words:
                found.append(ended)
                scores = list(map(known, found))
                missing = scores.count(None)
                tokens.append(len(found))
                seen.append(len(found) - missing)
                rare.append([w for w, s in zip(found, scores) if s is None] if missing else [])
                base.append(sum(s for s in scores if s is not None) if missing else sum(scores))
            return pa.StructArray.from_arrays(
                [pa.array(tokens, pa.int64()), pa.array(seen, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(sums[stops[1:]] - sums[stops[:-1]]), pa.array(rare, pa.list_(pa.binary())),
                 others], ["n_tokens", "seen", "base", "score", "rare", "others"])

        return work

    scored = each_text(per_task, "struct<n_tokens:long,seen:long,base:double,score:double,"
                                 "rare:array<binary>,others:array<long>>")
    rows = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                              scored(F.col("text")).alias("s")).select("doc_id", "row", "s.*"),
                  "text-scores")
    rare = rows.select("row", F.explode("rare").alias("word"))
    found = (rare.join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rest")))
    others = (rows.select("row", F.explode("others").alias("code")).join(by_sequence, "code")
              .groupBy("row").agg(F.sum(by_sequence["score"]).alias("less_frequent")))
    return rows.join(found, "row", "left").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * float(weigh))
        .alias("base_score"),
        (F.col("score") + F.coalesce("less_frequent", F.lit(0.0))).alias("score"))


def score_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document under models of those that are not held out."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = id_hash(F.col("doc_id"), 10) == 0
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
