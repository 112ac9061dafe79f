"""Token counts of texts without their ids.

A text is a bag of pre-tokens (stretches without white space). Each batch of
texts is turned into a table of its distinct pre-tokens and, per document, the
codes of those it holds. The pieces of a pre-token are counted once, joined to
the documents by code, and summed; no list of ids exists. The counts of
frequent pre-tokens stay in a bounded memo between batches. All of this stays
inside a task, so no word moves between machines and no frequent word gathers
in one place.

A null or empty text has no tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.common import Memo, corpus_table, each_text, tokenizer_file
from retainly.llm.word_pieces import word_pieces

#: Documents with more tokens than this are marked as over the limit.
TOKEN_LIMIT = 2048


@lru_cache(1)
def _piece_counts(path: str) -> Memo:
    pieces = word_pieces(path)
    return Memo(lambda word: len(pieces.ids(word)))


def batch_counts(texts: pa.Array, pieces: Memo) -> pa.Array:
    """Tokens of each text: distinct pre-tokens counted once, joined by code, summed."""
    bags = pc.ascii_split_whitespace(texts)
    coded = bags.flatten().dictionary_encode()
    per_word = np.fromiter(map(pieces.__getitem__, coded.dictionary.to_pylist()), np.int64,
                           len(coded.dictionary))
    totals = np.concatenate([[0], np.cumsum(per_word[coded.indices.to_numpy()])])
    ends = np.cumsum([0, *pc.list_value_length(bags).to_numpy()])
    return pa.array(totals[ends[1:]] - totals[ends[:-1]], pa.int64())


def count_tokens(text: Column, tokenizer: str) -> Column:
    """Tokens of each whole text by the tokenizer file at ``tokenizer``, without those
    that a tokenizer adds at the ends."""
    def per_task():
        pieces = _piece_counts(tokenizer)
        return lambda texts: batch_counts(texts, pieces)

    return each_text(per_task, "long")(text)


def count_corpus_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT``."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
