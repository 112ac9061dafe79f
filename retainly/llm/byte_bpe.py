"""Byte-level BPE encoding and decoding with a lazily determinised transducer.

Encoding. A rank file fixes which byte strings are tokens and in which order
neighbouring pieces merge. Two tokens *may follow each other* if none of the
merges inside them leaves time for a merge across their border. A token
sequence is the encoding of its text if and only if all its neighbours may
follow each other, and every prefix of a text has exactly one encoding. So the
merges compile into a transducer over bytes. Its runs are the token starts that
a longer token could still cover, each with the token before it; the set of
live runs is a deterministic state, built when a text first needs it and kept.
No token is longer than the longest one in the file, so this bounds how far
ahead a token's end can be decided. Every step names the token that ends the
prefix read so far, and the chain of these names is the encoding.

The split pattern is applied first and every match is encoded by itself. Texts
are cut at single spaces between words, where the pattern always has a border,
and a batch of texts has each of its distinct chunks encoded once.

Decoding. Token bytes go through an incremental UTF-8 decoder in blocks, so a
character that spans tokens or blocks comes out whole.

A null or empty text has no ids; a null or empty list of ids decodes to an
empty text. Bytes that are not UTF-8 decode to the replacement character.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.common import (
    BATCH_BYTES, Memo, corpus_table, each_text, take_lists, tokenizer_file,
)

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: A single space between words always starts a match of the split pattern. In texts
#: with other white space beside a space, or with the mark itself, borders are searched.
BORDER = re.compile(r"(?<=\S)(?= \S)")
MARK = "\x00"
SPACES = r"[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SEARCHED = rf"\x00|{SPACES} | {SPACES}|^ | $"
#: States that a worker keeps before it builds them anew.
MAX_STATES = 180_000
#: Ids that are decoded at a time.
DECODE_BLOCK = 65_536


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank (the token's id) of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Bytes in, token ids out; states appear as texts need them.

    ``table`` holds the next state by state and by column of a byte (a column for each
    byte met so far), -1 where no text has been yet. A state names the token that ends
    where it is reached.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.never = max(ranks.values()) + 1
        self.longer = defaultdict(list)  # tokens by each of their beginnings
        for token in ranks:
            for i in range(1, len(token)):
                self.longer[token[:i]].append(token)
        self.halves = Memo(self._halves)
        self.borders = (Memo(lambda t: self._border(t, 0)), Memo(lambda t: self._border(t, 1)))
        self.follows = Memo(self._may_follow, room=150_000)
        self.open = Memo(lambda run: len(longer := self.longer[run[0]]) > 8 or any(
            self.halves[token] and self.follows[run[1], token] for token in longer), room=150_000)
        self._forget()

    def _forget(self) -> None:
        start = ((b"", b""),)
        self.numbers, self.runs = {start: 0}, [start]
        self.table = np.full((1024, 32), -1, np.int32)
        self.ends = np.zeros((1024, 2), np.int32)  # id and length of the token that ends here
        self.columns = np.full(256, -1, np.int32)

    def _halves(self, token: bytes) -> tuple[bytes, ...]:
        """The two pieces of the merge that makes ``token``; none for a single byte and
        for a token that its own bytes never merge to."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, self.never) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == self.never:
                return ()
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if len(parts) == 2 else ()

    def _border(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """Pieces that lie at one end of ``token`` while it is merged, each with the rank
        of the merge that takes it up."""
        found = [(token, self.never)]
        while halves := self.halves[token]:
            found.append((halves[side], self.ranks[token]))
            token = halves[side]
        return found

    def _may_follow(self, pair: tuple[bytes, bytes]) -> bool:
        """No merge across the border comes before those inside the two tokens; of equal
        ranks the left one is merged first."""
        left, right = pair
        return not left or all(
            (across := self.ranks.get(a + b, self.never)) == self.never
            or across >= a_until or across > b_until
            for a, a_until in self.borders[1][left] for b, b_until in self.borders[0][right])

    def _next(self, state: int, byte: int) -> int:
        live, ended = [], b""
        for read, before in self.runs[state]:
            read += bytes((byte,))
            if (not ended and read in self.ranks and (len(read) == 1 or self.halves[read])
                    and self.follows[before, read]):
                ended = read
            if read in self.longer and self.open[read, before]:
                live.append((read, before))
        runs = (*live, (b"", ended))
        number = self.numbers.setdefault(runs, len(self.runs))
        if number == len(self.runs):
            self.runs.append(runs)
            if number == len(self.table):
                more = max(1024, number // 4)
                self.table = np.pad(self.table, ((0, more), (0, 0)), constant_values=-1)
                self.ends = np.pad(self.ends, ((0, more), (0, 0)))
            self.ends[number] = self.ranks[ended], len(ended)
        return number

    def _columns(self, data: np.ndarray) -> np.ndarray:
        new = np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.columns < 0))
        used = self.columns.max() + 1
        self.columns[new] = np.arange(used, used + len(new))
        if (more := used + len(new) - self.table.shape[1]) > 0:
            self.table = np.pad(self.table, ((0, 0), (0, more + 8)), constant_values=-1)
        return self.columns[data]

    def encode(self, matches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all matches in a row, and the number of ids of each (non-empty) match.

        All matches advance together, byte by byte. Then the token ends are marked from
        each match's end backwards.
        """
        if len(self.runs) > MAX_STATES:
            self._forget()
        data = np.frombuffer(b"".join(matches), np.uint8)
        lengths = np.fromiter(map(len, matches), np.int64, len(matches))
        stops = np.cumsum(lengths)
        starts = stops - lengths
        columns, reached = self._columns(data), np.zeros(len(data), np.int32)
        order = np.argsort(-lengths, kind="stable")
        reading = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        states = np.zeros(len(matches), np.int32)
        for i, n in enumerate(reading):
            at = starts[order[:n]] + i
            states = states[:n]
            after = self.table[states, columns[at]]
            if len(new := np.flatnonzero(after < 0)):
                steps, inverse = np.unique(states[new].astype(np.int64) << 8 | data[at[new]],
                                           return_inverse=True)
                found = np.array([self._next(s >> 8, s & 255) for s in steps.tolist()], np.int32)
                self.table[steps >> 8, self.columns[steps & 255]] = found
                after[new] = found[inverse]
            reached[at] = states = after
        marked, at = np.zeros(len(data), bool), stops
        open_ = at > starts
        while open_.any():
            at, starts = at[open_], starts[open_]
            marked[at - 1] = True
            at = at - self.ends[reached[at - 1], 1]
            open_ = at > starts
        counts = np.add.reduceat(marked, stops - lengths, dtype=np.int64) if len(data) else lengths
        return self.ends[reached[marked], 0], counts


def chunked(texts: pa.Array) -> pa.Array:
    """Each text cut into stretches that end where a match of the split pattern ends."""
    searched = pc.match_substring_regex(texts, SEARCHED)
    if pc.any(searched).as_py():
        return pa.array([BORDER.split(t) if s else t.replace(" ", MARK + " ").split(MARK)
                         for t, s in zip(texts.to_pylist(), searched.to_pylist())],
                        pa.list_(pa.string()))
    return pc.split_pattern(pc.replace_substring(texts, " ", MARK + " "), MARK)


class Codec:
    """Ids of whole texts, and texts of ids, for one rank file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.bytes_of = dict(zip(self.ranks.values(), self.ranks))
        self.matches = regex.compile(SPLIT_PATTERN).findall

    @cached_property
    def transducer(self) -> Transducer:
        """Built by the first encoding; a task that only decodes has no use for it."""
        return Transducer(self.ranks)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; every distinct chunk is encoded once."""
        chunks = chunked(texts)
        coded = chunks.flatten().dictionary_encode()
        found = [self.matches(c) for c in coded.dictionary.to_pylist()]
        ids, counts = self.transducer.encode([m.encode() for ms in found for m in ms])
        firsts = np.cumsum([0, *map(len, found)])
        ends = np.concatenate([[0], np.cumsum(counts)])[firsts]
        ids, stops = take_lists(ids, ends, coded.indices.to_numpy())
        per_text = np.cumsum([0, *pc.list_value_length(chunks).to_numpy()])
        return pa.ListArray.from_arrays(pa.array(stops[per_text], pa.int32()), pa.array(ids))

    def decode(self, ids: list[int]) -> Iterator[str]:
        """Pieces of text; together they are the text of ``ids``."""
        text = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), DECODE_BLOCK):
            yield text.decode(b"".join(map(
                self.bytes_of.__getitem__, ids[start:start + DECODE_BLOCK])))
        yield text.decode(b"", True)

    def texts(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        flat = lists.flatten().to_numpy()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
        return pa.array(["".join(self.decode(flat[a:b].tolist()))
                         for a, b in zip(ends, ends[1:])], pa.string())


@lru_cache(1)
def _codec(path: str) -> Codec:
    return Codec(path)


def encode(text: Column, ranks: str) -> Column:
    """Token ids (array of int) of each whole text by the rank file at ``ranks``."""
    return each_text(lambda: _codec(ranks).encode, "array<int>", 2 * BATCH_BYTES)(text)


def decode(ids: Column, ranks: str) -> Column:
    """The text of each list of token ids by the rank file at ``ranks``."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_codec(ranks).texts, batches)

    return texts(ids)


def round_trip(text: Column, ranks: str) -> Column:
    """Struct of the ``ids`` of each whole text and the ``text`` that they decode to, made
    in one pass by the same worker."""
    def per_task():
        codec = _codec(ranks)

        def work(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays([ids, codec.texts(ids)], ["ids", "text"])

        return work

    return each_text(per_task, "struct<ids:array<int>,text:string>", 2 * BATCH_BYTES)(text)


def encode_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded text).
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", round_trip(F.col("text"), ranks).alias("r")).select("doc_id", "r.*")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
