"""Tokens: the libraries' own results, on texts made up to be awkward."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retainly.llm import byte_bpe, packing, token_counts, word_pieces
from retainly.llm.common import tokenizer_file
from retainly.session import make_importable_on_workers

# Made-up texts: empty, white space of all kinds, marks, scripts, special strings, long runs.
TEXTS = [None, "", " ", "a", "Don't   stop\n\nme ", "É È ß x", "漢字 かな 😀👩‍👩‍👧", "x\x00y \x1d z",
         "<|endoftext|> a<|startoftext|>b", "a" * 9000, "12 345 6,7.8!! ***", "İstanbul é Σας",
         "word " * 6000, "same text", "same text", "\r\n\t tabs\tand  spaces  "]


@pytest.fixture(scope="module")
def docs(spark):
    make_importable_on_workers(spark)
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def words():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def test_counts_equal_the_library(docs, words):
    got = docs.select("doc_id", token_counts.count_tokens(
        F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {
        i: len(words.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}


def test_ids_of_every_latin_letter_equal_the_library(words):
    pieces = word_pieces.WordPieces(tokenizer_file("word_bpe_49k.json"))
    for letter in map(chr, range(0xA1, 0x250)):
        for chunk in (letter, f"{letter}liyev", f"A{letter}B", f"brewer{letter}", f"1{letter}'s!"):
            assert pieces.ids(chunk) == words.encode(chunk, add_special_tokens=False).ids, chunk


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def test_encoding_and_round_trip(docs, library):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", byte_bpe.encode(F.col("text"), path).alias("ids"))
    for row in coded.select("*", byte_bpe.decode(F.col("ids"), path).alias("back")).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert row.back == text


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab  eéth'sing\n\t1!-漢", max_size=60))
def test_transducer_equals_merging(codec, library, text):
    import pyarrow as pa
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]


def test_packing_holds_every_id_once(docs, words):
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), length=64).toPandas()
    for i, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == i].sort_values("start")
        want = np.array([*words.encode(text or "", add_special_tokens=False).ids,
                         packing.SEPARATOR], "<u4").tobytes()
        assert b"".join(own.ids) == want and set(own.doc_tokens) == {len(want) // 4}
        assert list(own.start) == [0, *own.length.cumsum()[:-1]]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        total = sequence.length.sum()
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert total <= 64 and total & (total - 1) == 0


def test_empty_table(spark, docs):
    none = docs.where("false")
    path = tokenizer_file("word_bpe_49k.json")
    assert packing.pack(none, path).count() == 0
    assert none.select(token_counts.count_tokens(F.col("text"), path)).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = packing.hilbert_place(cells, bits=3)
    assert sorted(order) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(order)], axis=0)).sum(1) == 1).all()


def test_digests_are_those_of_the_ids(spark, sf_small, library):
    rows = byte_bpe.encode_corpus(spark, sf_small).limit(20).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in rows:
        ids = " ".join(map(str, library.encode_ordinary(texts[row.doc_id] or "")))
        assert row.ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
