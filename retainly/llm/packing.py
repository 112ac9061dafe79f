"""Packing documents into training sequences along a space-filling curve.

Each document's token ids are hashed into a vector, which a fixed random
projection takes to three dimensions. The position of that point on a Hilbert
curve is the document's place: documents with similar vocabulary are near each
other on the curve. The corpus is range-sorted by place, and each range is
packed in order, so a sequence holds neighbours of the curve.

Documents are cut where a sequence is full, so all sequences but the last of a
range are full. The ids left at the end of a range go into sequences whose
lengths are powers of two, which need no padding.

Ties in place are broken by a number given to every row, so many copies of a
document spread over several ranges. A null or empty text is a document that
has only the separator.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from retainly.llm.common import (
    BATCH_BYTES, Memo, corpus_table, each_text, stored, take_lists, tokenizer_file,
)
from retainly.llm.word_pieces import word_pieces

SEQUENCE_LENGTH = 4096
#: Id that ends every document.
SEPARATOR = 2
HASH_BUCKETS, DIMENSIONS, BITS = 256, 3, 12
#: Coordinates beyond this many standard deviations are at the edge of the cube.
REACH = 4.0


def hilbert_place(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell coordinates below 2**bits.

    From the highest bit down, the cube is reflected or has its axes swapped as the
    curve's next smaller copy asks (Skilling's transform, for all rows at once); the
    coordinates' bits are then Gray-decoded and interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            up = (axis >> bit & 1).astype(bool)
            swapped = np.where(up, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(up, low, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def places(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Place on the curve of each document, whose ids are ``ids[ends[i]:ends[i + 1]]``."""
    mixed = ids.astype(np.uint32) * np.uint32(2654435761)
    n = len(ends) - 1
    cells = np.repeat(np.arange(n) * HASH_BUCKETS, np.diff(ends)) + (mixed >> np.uint32(24))
    signs = np.where(mixed >> np.uint32(23) & np.uint32(1), 1.0, -1.0)
    vectors = np.bincount(cells, signs, n * HASH_BUCKETS).reshape(n, HASH_BUCKETS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    points = vectors @ np.random.default_rng(7).standard_normal((HASH_BUCKETS, DIMENSIONS))
    scaled = (np.clip(points / REACH, -1, 1) + 1) / 2 * (1 << BITS)
    return hilbert_place(np.minimum(scaled.astype(np.int64), (1 << BITS) - 1))


@lru_cache(1)
def _chunk_ids(path: str) -> Memo:
    pieces = word_pieces(path)
    return Memo(lambda chunk: np.array(pieces.ids(chunk), np.int32).tobytes())


def tokenized(text: Column, tokenizer: str) -> Column:
    """Struct of ``ids`` (binary, 16 bits each if the vocabulary allows, else 32, with the
    separator at the end) and ``place`` on the curve, for each whole text."""
    def per_task():
        memo = _chunk_ids(tokenizer)
        kind = id_type(tokenizer)

        def work(texts: pa.Array) -> pa.Array:
            chunks = pc.ascii_split_whitespace(texts)
            ended = pa.array([SEPARATOR], pa.int32()).to_numpy()
            coded = chunks.flatten().dictionary_encode()
            found = [memo[chunk] for chunk in coded.dictionary.to_pylist()] + [ended.tobytes()]
            sizes = pc.list_value_length(chunks).to_numpy()
            codes = np.insert(coded.indices.to_numpy(), np.cumsum(sizes), len(found) - 1)
            ids, stops = take_lists(np.frombuffer(b"".join(found), np.int32),
                                    np.cumsum([0, *map(len, found)]) // 4, codes)
            ends = stops[np.cumsum([0, *(sizes + 1)])]
            raw = ids.astype(kind).tobytes()
            width = np.dtype(kind).itemsize
            lists = pa.Array.from_buffers(pa.large_binary(), len(texts), [
                None, pa.py_buffer((ends * width).tobytes()), pa.py_buffer(raw)])
            return pa.StructArray.from_arrays([lists.cast(pa.binary()), pa.array(places(ids, ends))],
                                              ["ids", "place"])

        return work

    return each_text(per_task, "struct<ids:binary,place:long>", 2 * BATCH_BYTES)(text)


@lru_cache(1)
def id_type(tokenizer: str) -> str:
    return "<u2" if word_pieces(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def fill(documents: Iterable[tuple], length: int) -> Iterator[tuple]:
    """Pieces (document, start, ids, document's ids, sequence, offset) of documents
    (document, ids) that fill sequences of ``length`` in order."""
    held, used, sequence = [], 0, 0
    for document, ids in documents:
        start = 0
        while start < len(ids):
            piece = ids[start:start + length - used]
            held.append((document, start, piece, len(ids), sequence, used))
            start, used = start + len(piece), used + len(piece)
            if used == length:
                yield from held
                held, used, sequence = [], 0, sequence + 1
    while held:  # the rest: the largest power of two first
        room = 1 << used.bit_length() - 1
        used -= room
        rest = []
        filled = 0
        for document, start, ids, whole, _, _ in held:
            now = ids[:room - filled]
            if len(now):
                yield document, start, now, whole, sequence, filled
                filled += len(now)
            if len(now) < len(ids):
                rest.append((document, start + len(now), ids[len(now):], whole, 0, 0))
        held, sequence = rest, sequence + 1


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of documents (doc_id, text) in sequences of ``length``.

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset in the sequence, and ids (binary, 32 bits
    each, little-endian).
    """
    rows = docs.select("doc_id", tokenized(F.col("text"), tokenizer).alias("t"))
    rows = stored(rows.select("doc_id", F.monotonically_increasing_id().alias("row"), "t.*"),
                  "packing-tokens")
    along = rows.repartitionByRange("place", "row").sortWithinPartitions("place", "row")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, first = id_type(tokenizer), TaskContext.get().partitionId() << 33
        documents = ((doc_id.as_py(), np.frombuffer(ids.as_buffer(), kind))
                     for batch in batches for doc_id, ids in zip(batch["doc_id"], batch["ids"]))
        found, size = [], 0
        for doc_id, start, ids, whole, sequence, offset in fill(documents, length):
            found.append({"doc_id": doc_id, "start": start, "length": len(ids),
                          "doc_tokens": whole, "sequence_id": first + sequence,
                          "offset": offset, "ids": ids.astype("<u4").tobytes()})
            size += len(ids)
            if size > 1 << 20:
                yield pa.RecordBatch.from_pylist(found, out)
                found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, out)

    columns = T.StructType([docs.schema["doc_id"], *(
        T.StructField(name, T.LongType())
        for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
        T.StructField("ids", T.BinaryType())])
    out = to_arrow_schema(columns)
    return along.select("doc_id", "ids").mapInArrow(pieces, columns)


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids in place of them."""
    packed = pack(corpus_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
