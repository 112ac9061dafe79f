"""Audit of how the sources of a corpus differ in their words.

For every language, the terms found in enough of its documents are *kept*. Each
source gives every kept term a smoothed share (in billionths), and so does the
language as a whole. Two sources diverge by the sum over all kept terms of
(p - q)^2 / (p + q). Beside the divergence of each pair of sources, the audit
lists the terms by which a source stands out from its language.

The comparison is a cube of cells: a task owns two blocks of sources and one
block of terms. Each source's shares are cut into slices by term block, a slice
is sent to the cells of its source block, a cell sums what its terms contribute
to each of its pairs, and the sums are added up along the terms. So no task
holds all terms of a source or all sources, however large a language is.

All shares and sums are whole numbers, so results don't depend on the order of
additions. Null texts, languages and sources count as empty ones; rows are
documents, also where they repeat. Columns of other names are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.llm.common import BATCH_BYTES, corpus_table, stored, text_batches
from retainly.llm.words import byte_table, numbered, split_words

#: Documents of a language in which a kept term occurs, at least.
LEAST_DOCS = 10
#: Terms that stand out, reported for each source.
TOP_TERMS = 10
#: Sources and terms in a block of the cube, about.
SOURCE_BLOCK, TERM_BLOCK = 32, 4096
SPLIT = byte_table(r"[\x00-\x40\x5B-\x60\x7B-\x7F]", lower=True)
GROUP = ["lang", "source"]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by group. An empty term stands for the
    group itself, which may have no other."""
    for batch in batches:
        lang, source = (batch[c].dictionary_encode() for c in GROUP)
        group, at = numbered(lang.indices.to_numpy(), source.indices.to_numpy())
        done = 0
        for texts in text_batches(batch["text"], 4 * BATCH_BYTES):
            words = split_words(texts, SPLIT)
            in_doc, first = numbered(words.doc, words.codes)
            n = np.bincount(in_doc)
            owner, term = group[done + words.doc[first]], words.codes[first]
            pair, place = numbered(owner, term)
            done += len(texts)
            yield pa.RecordBatch.from_arrays(
                [batch[c].take(pa.array(at[owner[place]])) for c in GROUP]
                + [words.distinct.take(pa.array(term[place])),
                   pa.array(np.bincount(pair, n).astype(np.int64)), pa.array(np.bincount(pair))],
                [*GROUP, "term", "n", "docs"])
        none = pa.array(np.zeros(len(at), np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch[c].take(pa.array(at)) for c in GROUP] + [pa.array([""] * len(at), pa.string()), none, none],
            [*GROUP, "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (n) of each term of ``docs`` (text, lang, source) in each group, and its
    documents."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          for c in ("text", *GROUP)])
    found = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    return found.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of ``n`` in ``total`` in billionths, rounded down; exact."""
    whole = [x.cast("decimal(19,0)") for x in (n + 2, total + 2 * terms)]
    return 1 + F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * whole[0], whole[1])


def contribution(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def block_of(name: str, count: Column) -> Column:
    return F.pmod(F.xxhash64(name), count).cast("int")


def _compare(key: tuple, cell: pa.Table) -> pa.Table:
    """What the terms of one cell add to each pair of its sources, beyond what they would if
    no source had them; and that much for all terms (``base``)."""
    cell = cell.sort_by("source")  # so that all cells name a pair in the same order
    names, block = cell["source"].to_pylist(), cell["source_block"].to_numpy()
    unused, terms = cell["unused"].to_numpy(), cell["terms"].to_numpy()
    at = [np.asarray(x, np.int64) for x in cell["places"].to_pylist()]
    row = np.repeat(np.arange(len(at)), [len(x) for x in at])
    used, column = np.unique(np.concatenate(at), return_inverse=True)
    shares = np.repeat(unused[:, None], len(used), 1)
    shares[row, column] = np.concatenate([np.asarray(x, np.int64) for x in cell["shares"].to_pylist()])
    low, high = key[1].as_py(), key[2].as_py()
    left, right, base, part = [], [], [], []
    for i in np.flatnonzero(block == low):
        others = np.flatnonzero(block == high)
        if low == high:
            others = others[others > i]
        plain = (unused[i] - unused[others]) ** 2 // (unused[i] + unused[others])
        apart = (shares[i] - shares[others]) ** 2 // (shares[i] + shares[others])
        left += [names[i]] * len(others)
        right += [names[j] for j in others]
        base.append(terms[i] * plain)
        part.append(apart.sum(1) - len(used) * plain)
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(left), pa.string()), "left": pa.array(left, pa.string()),
        "right": pa.array(right, pa.string()),
        "base": pa.array(np.concatenate([np.zeros(0, np.int64), *base])),
        "part": pa.array(np.concatenate([np.zeros(0, np.int64), *part]))})


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Divergence of each source from each other one of its language."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / TERM_BLOCK))
    slices = shares.groupBy(*GROUP, "term_block").agg(
        F.collect_list("place").alias("places"), F.collect_list("p").alias("shares"))
    # A source without any term of a block still has a slice there.
    every = groups.withColumn("term_block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    cut = every.join(slices, [*GROUP, "term_block"], "left").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
    cells = cut.select(
        "lang", F.least("source_block", "partner").alias("low"),
        F.greatest("source_block", "partner").alias("high"), "term_block", "source", "source_block",
        "unused", "terms", *[F.coalesce(c, F.array().cast(t)).alias(c)
                             for c, t in (("places", "array<int>"), ("shares", "array<long>"))])
    found = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
        _compare, "lang string, left string, right string, base long, part long")
    summed = found.groupBy("lang", "left", "right").agg(
        (F.max("base") + F.sum("part")).alias("value"))
    return summed.select("lang", F.explode(F.array(
        F.struct(F.col("left").alias("source"), F.col("right").alias("item")),
        F.struct(F.col("right").alias("source"), F.col("left").alias("item")))).alias("pair"),
        "value").select("lang", "pair.*", "value")


def audit(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of the sources of ``docs`` (text, lang, source).

    Columns: lang, source, part, item, value and rank (by descending value, ties by item).
    Part ``pair`` has a row for each other source of the language, part ``term`` one for each
    of the ``top_terms`` kept terms that the source uses more than its language does.
    """
    counts = stored(term_counts(docs), "group-terms")
    kept = stored(counts.where("term != ''").groupBy("lang", "term")
                  .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    # Stored, so that Spark knows its size and sends it to the terms where that is small.
    sizes = stored(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"),
                                            F.sum("lang_n").alias("lang_total")), "language-sizes")
    placed = kept.join(sizes.select("lang", "terms"), "lang").withColumn(
        "term_block", block_of("term", F.ceil(F.col("terms") / TERM_BLOCK))).drop("terms").withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", "term_block").orderBy("term")) - 1)
    known = stored(counts.join(placed, ["lang", "term"]).select(
        *GROUP, "term", "n", "lang_n", "term_block", "place"), "known-terms")
    totals = known.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    named = counts.where("term = ''").select(*GROUP)
    sources = named.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCE_BLOCK).cast("int").alias("source_blocks"))
    groups = named.join(totals, GROUP, "left").join(sizes, "lang", "left").join(sources, "lang")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]).withColumn(
        "source_block", block_of("source", F.col("source_blocks"))).withColumn(
        "unused", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))
        .otherwise(1)), "groups")
    shares = stored(known.join(groups.select(*GROUP, "total", "terms", "lang_total"), GROUP).select(
        *GROUP, "term", "term_block", "place", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")), "term-shares")

    ranking = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    terms = (shares.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                                          contribution(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top_terms))
    pairs = _pairs(groups, shares).select(*GROUP, F.lit("pair").alias("part"), "item", "value").withColumn(
        "rank", F.row_number().over(ranking))
    return pairs.unionByName(terms)


def audit_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, and the terms that make them stand out."""
    return audit(corpus_table(spark, source_dir, "documents"))
