"""Token ids of whole texts, with a cache of encoded words."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Cached words per Python worker, about 150 bytes each.
CACHED_WORDS = 1_200_000
#: The byte-level pre-tokenizer's split pattern.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Byte-level vocabularies write a printable byte as itself and the others, in order, as characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
OTHERS = [b for b in range(256) if b not in PRINTABLE]
BYTE_NAMES = [chr(256 + OTHERS.index(b) if b in OTHERS else b) for b in range(256)]
ODD_SPACES = re.compile(r" \s")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer (``tokenizers`` JSON), word by word.

    Byte-level pre-tokenizers never join a character and the single space
    after it, so a text can be cut before such spaces and each distinct piece
    encoded once. Where white space stands on both sides, pieces stay whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Ids of pieces and their parts; those that begin with a space stand without it in ``spaced``.
        self.spaced: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        known, key = (self.spaced, part[1:]) if part[0] == " " else (self.parts, part)
        ids = known.get(key)
        if ids is None:
            name = "".join(map(BYTE_NAMES.__getitem__, part.encode()))
            ids = known[key] = _packed([t.id for t in self.model.tokenize(name)])
        return ids

    def _piece(self, piece: str, added: bool) -> bytes:
        if added and any(a in piece for a in self.added):
            return _packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return b"".join(map(self._part, PARTS.findall(piece)))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        pieces = text.split(" ")
        if ODD_SPACES.search(text) or text[-1] == " ":
            pieces = self._whole_spaces(pieces)
        known = self.spaced
        if len(known) + len(self.parts) > CACHED_WORDS:
            known.clear()
            self.parts.clear()
        added = any(a in text for a in self.added)
        first = self._piece(pieces[0], added)
        del pieces[0]
        for p in set(pieces).difference(known):
            # A word of letters alone is one part.
            known[p] = self._part(" " + p) if p.isalpha() and not added else self._piece(" " + p, added)
        return first + b"".join(map(known.__getitem__, pieces))

    @staticmethod
    def _whole_spaces(pieces: list[str]) -> list[str]:
        """Join pieces that meet at white space on both sides."""
        out: list[list[str]] = [[pieces[0]]]
        before = pieces[0][-1:]
        for p in pieces[1:]:
            if (not p or p[0].isspace()) and (not before or before.isspace()):
                out[-1].append(p)
            else:
                out.append([p])
            before = p[-1:] or " "
        return [" ".join(x) for x in out]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its encoded words from task to task."""
    return WordEncoder(tokenizer_json)


def tokenizer_json(path: str) -> str:
    """The tokenizer's definition, read where the job is started; a few MB that tasks get with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()
