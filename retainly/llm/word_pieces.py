"""Ids of the lower-casing word-piece vocabulary, chunk by chunk.

A chunk is a stretch of text without ASCII white space. The tokenizer drops
white space and never joins what it separates, so a text's ids are those of
its chunks in a row, and each distinct chunk needs encoding once.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: Printable ASCII and Latin letters: nothing that normalisation changes but case. The letters
#: after ƀ stay out, as the lower case of some lies beyond what PLAIN_WORDS takes for a letter.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-įı-ƀ]+")
#: The tokenizer's own split pattern, for lower-cased plain chunks.
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^a-z0-9ß-öø-ɏ]+")
#: The pattern as tokenizer files state it, which PLAIN_WORDS stands for.
STATED = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordPieces:
    """Encoder of single chunks; plain ones skip normalisation, all others and those with
    special strings go through the library whole."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as stated:
            config = json.load(stated)
        self.special = [t["content"] for t in config["added_tokens"]]
        self.known = STATED in json.dumps(config["pre_tokenizer"]).replace("\\\\", "\\")
        self.model = self.tokenizer.model
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printed]
        self.shown = {b: chr(256 + i) for i, b in enumerate(rest)}  # bytes as the model has them

    def ids(self, chunk: str) -> list[int]:
        if (self.known and PLAIN.fullmatch(chunk)
                and not any(special in chunk for special in self.special)):
            words = PLAIN_WORDS.findall(chunk.lower())
            if not chunk.isascii():
                words = [w.encode().decode("latin-1").translate(self.shown) for w in words]
            return [piece.id for w in words for piece in self.model.tokenize(w)]
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids


@lru_cache(1)
def word_pieces(path: str) -> WordPieces:
    return WordPieces(path)
