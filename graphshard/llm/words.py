"""Words of many texts at once: their places and hashes as NumPy arrays over the UTF-8 bytes.

Word borders are ASCII characters in every definition used here, so bytes can be told apart
without decoding.  Hashes are 64-bit polynomials, from which the hash of any run of
consecutive words follows in constant time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BORDER = 0x20
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _table(border, lower: bool) -> bytes:
    out = bytearray(range(256))
    if lower:
        out[0x41:0x5B] = range(0x61, 0x7B)
    for code in border:
        out[code] = _BORDER
    return bytes(out)


#: Words between spaces, tabs and line ends, unchanged.
SPACED = _table([0x20, *range(0x09, 0x0E)], lower=False)
#: Lower-cased runs of ASCII letters, digits and all other non-ASCII characters.
LETTERS_AND_DIGITS = _table([c for c in range(0x80) if not chr(c).isalnum()], lower=True)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 20)
        _powers = np.full(size, _BASE, np.uint64)
        _inverses = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each start and end."""
    n = len(values)
    _grow(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


class Words:
    """The words of an Arrow array of texts; a missing text has none.

    ``first[d]:first[d + 1]`` are the words of text ``d``; ``starts`` and ``ends`` are byte
    places in ``data``, which holds the texts one after another with borders as spaces.
    """

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        cuts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = data.slice(cuts[0], cuts[-1] - cuts[0]).to_pybytes() if data else b""
        self.cuts = cuts - cuts[0]
        self.bytes = raw.translate(table)
        self.data = np.frombuffer(self.bytes, np.uint8)
        inside = np.zeros(len(self.data) + 2, bool)
        np.not_equal(self.data, _BORDER, out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]
        # A word also ends where its text does.
        inner = self.cuts[inside[self.cuts] & inside[self.cuts + 1]]
        begins[inner] = stops[inner] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, self.cuts)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return run_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """The words at which ``size`` consecutive words of one text begin."""
        last = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(size, size + len(self.starts)) <= last)

    def joined(self, start: int, end: int) -> bytes:
        """Words ``start`` to ``end`` with one space between them."""
        return b" ".join([self.bytes[a:b] for a, b in zip(self.starts[start:end].tolist(), self.ends[start:end].tolist())])


def covered(n: int, starts: np.ndarray, sizes) -> np.ndarray:
    """Which of ``n`` words lie in a run that begins at one of ``starts``."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + sizes, -1)
    return np.cumsum(depth)[:n] > 0


def sums_by_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of set flags in each text."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[first[1:]] - total[first[:-1]]
