"""Hashes of many pieces of text at once.

The bytes of several texts are laid out in one array. A polynomial hash, summed
up along the array, then gives the hash of any piece from two sums, so words,
word beginnings and lines cost a few array operations for all texts together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: An odd number and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64, endpoint=True)
#: Texts are laid out together up to this many characters.
TOGETHER = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the base and of its inverse, computed up to the longest layout so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * TOGETHER)
            power = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            self.up, self.down = power(BASE), power(INVERSE)


POWERS = Powers()


class Layout:
    """The bytes of several texts, each followed by a line feed; replaced, if given, holds a byte for each byte."""

    def __init__(self, texts: list[str], replaced: np.ndarray | None = None):
        encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
        self.data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        self.data = self.data if replaced is None else replaced[self.data]
        #: Where each text begins, and after the last one.
        self.begins = np.concatenate([[0], np.cumsum([len(x) + 1 for x in encoded], dtype=np.int64)]).astype(np.int64)
        POWERS.grow(len(self.data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[self.data] * POWERS.up[: len(self.data)])])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * POWERS.down[starts])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes for which inside[byte] holds; it must not hold for a line feed."""
        edges = np.flatnonzero(np.diff(inside[self.data].view(np.int8), prepend=0))
        return edges[::2], edges[1::2]

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The number of the text in which each position lies."""
        return np.searchsorted(self.begins, at, side="right") - 1


def laid_out(texts: Iterable[str | None], replaced: np.ndarray | None = None) -> Iterator[tuple[list[str], Layout]]:
    """Consecutive texts in layouts of bounded size; a longer text has a layout of its own. Null counts as empty."""
    waiting: list[str] = []
    chars = 0
    for text in texts:
        if waiting and chars + len(text or "") > TOGETHER:
            yield waiting, Layout(waiting, replaced)
            waiting, chars = [], 0
        waiting.append(text or "")
        chars += len(text or "")
    if waiting:
        yield waiting, Layout(waiting, replaced)
