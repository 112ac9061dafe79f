"""What the corpus operators share: tables, held-out rows, memos and text batches."""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.session import job_dir, make_importable_on_workers

#: Text that a task works on at a time; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20
#: Texts that a task works on at a time, at most.
BATCH_TEXTS = 2048


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``source_dir``, with this package importable in the tasks."""
    make_importable_on_workers(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared work folder and read
    back: computed once, however often it is used, and re-read if an executor is lost."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_hash(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memo(dict):
    """Results of ``make`` by key, emptied when it holds ``room`` of them."""

    def __init__(self, make: Callable, room: int = 400_000):
        super().__init__()
        self.make, self.room = make, room

    def __missing__(self, key):
        if len(self) >= self.room:
            self.clear()
        value = self[key] = self.make(key)
        return value


def text_batches(texts: pa.Array, room: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` with about ``room`` bytes each, nulls as empty texts."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + BATCH_TEXTS,
                                  int(np.searchsorted(ends, before + room, "right"))))
        yield texts.slice(start, stop - start)
        start = stop


def each_text(per_batch: Callable[[], Callable[[pa.Array], pa.Array]], kind: str,
              room: int = BATCH_BYTES) -> Callable[[Column], Column]:
    """A column function over texts, run on Arrow batches of bounded size.

    ``per_batch`` is called once per task and returns the function that turns a
    batch of non-null texts into as many results of Spark type ``kind``.
    """
    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = per_batch()
        for texts in batches:
            yield from map(work, text_batches(texts, room))

    return run.asNondeterministic()  # so that no filter evaluates it a second time


def take_lists(values: np.ndarray, ends: np.ndarray, codes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``codes`` in a row, and where each begins and the last one stops.

    List ``i`` is ``values[ends[i]:ends[i + 1]]``.
    """
    sizes = np.diff(ends)[codes]
    stops = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(ends[codes] - stops[:-1], sizes) + np.arange(stops[-1])], stops


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts (text, label) of at most ``rows`` labelled documents, in every run the same.

    The ids are drawn by their hash, so only as many small rows as asked for are
    sent to where the documents are. A document with several labels has the largest.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], object]):
    """What ``fit`` makes of a bounded ``sample``. It runs in a task, so that only its result
    comes to the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(pa.Table.from_batches(rows)))]})

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit(sample.limit(0).toArrow())
