"""Byte-level BPE encoding and decoding of texts of any length, by tree reduction.

A long text is cut in halves until the parts are short, and the parts' tokens are joined up the
tree. A join encodes a window around the seam again and keeps the tokens outside it. Two facts prove
that those are final:

- Between texts, the split pattern always starts a new piece at white space after another
  character. A window that ends at such places leaves the pieces outside unchanged.
- Inside one piece, tokens are the BPE encoding exactly if every neighbouring pair is the encoding
  of its own bytes. The window grows until the pairs at both of its ends are.

Decoding joins the bytes of the halves in the same way.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from tabulon.llm.text import chunks

#: Split pattern of the rank files: contractions, words, numbers, marks, white space.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LEAF_CHARS = 8192
LEAF_BYTES = 256
LEAF_IDS = 8192


class TreeEncoder:
    """Encodes and decodes by the ranks of a ``.tiktoken`` file, without special tokens."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        table = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.plain = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table,
                                       special_tokens={})
        self.pieces = regex.compile(pattern)
        self.sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LEAF_CHARS:
            return np.array(self.plain.encode_ordinary(text), np.uint32)
        middle = len(text) // 2
        if cut_before(text, middle) == 0 and cut_after(text, middle) == len(text):
            return self.encode_pieces(text)
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def encode_pieces(self, text: str) -> np.ndarray:
        return np.concatenate([self.encode_piece(m.encode()) for m in self.pieces.findall(text)])

    def join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of a text from those of its parts before and after ``middle``."""
        start, end = cut_before(text, middle), cut_after(text, middle)
        if start == end:
            return np.concatenate([left, right])
        window = text[start:end]
        if len(window) <= LEAF_CHARS:
            inner = np.array(self.plain.encode_ordinary(window), np.uint32)
        else:
            inner = self.encode_pieces(window)
        kept_left = self.without(left[::-1], len(text[start:middle].encode()))[::-1]
        return np.concatenate([kept_left, inner,
                               self.without(right, len(text[middle:end].encode()))])

    def without(self, ids: np.ndarray, size: int) -> np.ndarray:
        """Ids after dropping the first ones that hold ``size`` bytes."""
        if not size:
            return ids
        reach = 64
        while (total := np.cumsum(self.sizes[ids[:reach]]))[-1] < size:
            reach *= 4
        return ids[int(np.searchsorted(total, size)) + 1:]

    def encode_piece(self, data: bytes) -> np.ndarray:
        """Tokens of one piece of the split pattern."""
        if len(data) <= LEAF_BYTES:
            return self.merged(data)
        middle = len(data) // 2
        left, right = self.encode_piece(data[:middle]), self.encode_piece(data[middle:])
        width = 4
        while True:
            inner = self.merged(self.decode(np.concatenate([left[-width:], right[:width]])))
            if ((len(left) <= width or self.stable(left[-width - 1], inner[0]))
                    and (len(right) <= width or self.stable(inner[-1], right[width]))):
                return np.concatenate([left[:-width], inner, right[width:]])
            width *= 2

    def merged(self, data: bytes) -> np.ndarray:
        return np.array(self.plain._encode_single_piece(data), np.uint32)

    def stable(self, first: int, second: int) -> bool:
        pair = self.merged(self.decode(np.array([first, second])))
        return len(pair) == 2 and pair[0] == first and pair[1] == second

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_IDS:
            return self.plain.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _starts_piece(text: str, at: int) -> bool:
    return text[at] in " \n" and not text[at - 1].isspace()


def cut_before(text: str, at: int) -> int:
    """The last place up to ``at`` where a piece surely starts; 0 if there is none."""
    while at > 0 and not _starts_piece(text, at):
        at = max(text.rfind(" ", 0, at), text.rfind("\n", 0, at), 0)
    return at


def cut_after(text: str, at: int) -> int:
    """The first place from ``at`` on where a piece surely starts; the end if there is none."""
    while at < len(text) and not _starts_piece(text, at):
        found = [p for mark in " \n" if (p := text.find(mark, at + 1)) >= 0]
        at = min(found, default=len(text))
    return at


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> TreeEncoder:
    """One encoder per Python process and rank file."""
    return TreeEncoder(ranks)


def tokenize(docs: DataFrame, ranks_path: str, decode: bool = True) -> DataFrame:
    """(doc_id, ids, decoded) for every row of (doc_id, text).

    ``ids`` is the whole text's encoding and ``decoded`` the bytes that the ids stand for, or NULL
    without ``decode``. A NULL text counts as empty and has no ids. The rank file is read once,
    where this is called.
    """
    ranks = Path(ranks_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = encoder(ranks)
        for batch in batches:
            at = 0
            for chunk in chunks(batch.column("text").to_pylist()):
                found = [tree.encode(text) for text in chunk]
                ends = np.cumsum([0] + [len(ids) for ids in found]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(chunk)), ids,
                     pa.array([tree.decode(i) if decode else None for i in found], pa.binary())],
                    names=["doc_id", "ids", "decoded"])
                at += len(chunk)

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "ids array<int>, decoded binary")
