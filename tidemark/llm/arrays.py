"""Texts of an Arrow batch as arrays of code points, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Code points that are worked on at once; a longer text makes a group of its own.
GROUP_CHARS = 250_000


def each_text(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column one by one, so that a batch is never held a second time as a list."""
    return (text.as_py() for text in column)


def text_groups(texts: Iterable[str | None], limit: int = GROUP_CHARS, least: int = 0) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch's texts into runs of about ``limit`` characters: (first index, texts).

    A text counts as ``least`` characters at least, which bounds the number of texts in a run.
    """
    first, size, group = 0, 0, []
    for at, text in enumerate(texts):
        text = text or ""
        if group and size + max(len(text), least) > limit:
            yield first, group
            first, size, group = at, 0, []
        group.append(text)
        size += max(len(text), least)
    if group:
        yield first, group


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array, a 0 after each, and where each text starts (with the end)."""
    joined = "\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in texts], out=starts[1:])
    return np.frombuffer(joined, "<u4"), starts


@cache
def lower_table() -> np.ndarray:
    """For each code point its lower case if that is one code point, and a space for white space."""
    every = (chr(code) for code in range(0x110000))
    table = np.fromiter((ord(low) if len(low := c.lower()) == 1 else ord(c) for c in every), np.uint32, 0x110000)
    table[[code for code in range(0x3001) if chr(code).isspace()]] = 32
    return table


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def word_hashes(codes: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every run of code points that are not ``blank``.

    ``blank`` must be true at the last place. Hashes are polynomials of the code points modulo
    2 ** 64, read off one running sum over all of them.
    """
    edges = np.diff(np.concatenate([[True], blank]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    terms = (codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    words = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(codes))[starts]
    return starts, mixed(words)
