"""Hashed words of many texts at once, as numpy arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Texts handled together; bounds the memory of a task beyond one text.
CHUNK_CHARS = 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
SPACE, WORD, MARK = 0, 1, 2


def _byte_kinds() -> np.ndarray:
    """White space and NUL separate; ASCII letters, digits and all non-ASCII bytes form words;
    other ASCII bytes form runs of marks."""
    kinds = np.full(256, MARK, np.uint8)
    kinds[[0, 9, 10, 11, 12, 13, 32]] = SPACE
    kinds[128:] = WORD
    kinds[[b for b in range(128) if chr(b).isalnum()]] = WORD
    return kinds


KINDS = _byte_kinds()
SPACED = np.where(KINDS == SPACE, SPACE, WORD).astype(np.uint8)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses."""
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    base = int(_ODD)
    return powers(base), powers(pow(base, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


def chunks(texts: Sequence[str | None], most: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most`` characters; NULL becomes empty."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def hashed_words(texts: list[str], kinds: np.ndarray = KINDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin (one entry more
    than texts). A word is a longest run of bytes of one kind other than SPACE."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\0" + b"\0".join(encoded) + b"\0", np.uint8)
    kind = kinds[data]
    edge = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts = edge[kind[edge] != SPACE]
    ends = edge[kind[edge - 1] != SPACE]
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_starts = np.cumsum([1] + [len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(starts, text_starts)


def sums_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, 0 where it has none."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]
