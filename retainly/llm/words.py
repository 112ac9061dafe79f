"""Words of a batch of texts, numbered by their distinct values."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """Every word of a batch in the order of the texts: the number of its text, and its own
    number among the ``distinct`` words."""

    distinct: pa.Array
    doc: np.ndarray
    codes: np.ndarray

    def follows(self) -> np.ndarray:
        """Whether each word but the first comes after another one of its text."""
        return self.doc[1:] == self.doc[:-1]


def byte_table(separators: str, lower: bool) -> bytes:
    """Translation of UTF-8 bytes that turns the ASCII characters matched by the pattern
    ``separators`` into spaces and, if ``lower``, A-Z into a-z."""
    table = bytes(32 if b < 128 and re.fullmatch(separators, chr(b)) else b for b in range(256))
    return table.lower() if lower else table


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """The words between ASCII white space of non-null ``texts``, whose bytes are first
    translated by ``table``."""
    if table is not None:
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = data[ends[0]:ends[-1]].to_pybytes().translate(table) if data else b""
        texts = pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(np.ascontiguousarray(ends - ends[0])), pa.py_buffer(data))
    bags = pc.ascii_split_whitespace(texts)
    coded = bags.flatten().dictionary_encode()
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(bags).to_numpy())
    codes = coded.indices.to_numpy().astype(np.int64)
    # White space at either end of a text leaves an empty word there.
    real = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)[codes] > 0
    return Words(coded.dictionary, doc[real], codes[real])


def numbered(*parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers, from 0, for the distinct combinations of non-negative whole numbers: one for
    each place, and the place where each combination comes first."""
    codes = np.zeros(len(parts[0]), np.int64)
    for part in parts:
        # Numbering anew after each part keeps the products small.
        codes, _ = pd.factorize(codes * (int(part.max(initial=0)) + 1) + part)
    first = np.zeros(int(codes.max(initial=-1)) + 1, np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, first
