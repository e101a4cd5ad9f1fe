"""Words and windows of text batches as 64-bit codes, computed over whole batches in numpy.

Texts stay UTF-8 bytes. Every separator the operators use is an ASCII byte, so a 256-entry table
tells word bytes from separators, and bytes of multi-byte characters always belong to words.
Codes are sums of random symbol codes times powers of an odd base, modulo 2**64. Equal sequences
have equal codes; two different ones agree with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SYMBOLS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes handled at once; keeps the 8-byte temporaries of a task within a few dozen MB.
SEGMENT = 1 << 20

_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base to the powers 0..n-1, and their inverses."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SEGMENT + 1)
        for name, base in (("up", BASE), ("down", UNBASE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word, so that codes can be compared as random numbers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Sums:
    """Codes of any stretch of one sequence of symbol codes."""

    def __init__(self, symbols: np.ndarray):
        up, self.down = powers(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:-1], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, length: int) -> np.ndarray:
        """The code of every run of `length` symbols, by its start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def word_table(separators: str, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """(is a word byte, symbol code) for each byte; `separators` are ASCII characters."""
    is_word = np.ones(256, bool)
    is_word[list(separators.encode("ascii"))] = False
    codes = SYMBOLS.copy()
    if lower:
        codes[65:91] = codes[97:123]
        is_word[65:91] = is_word[97:123]
    return is_word, codes


#: Space and the ASCII control characters from tab to carriage return.
WHITE = " \t\n\v\f\r"


@dataclass
class Texts:
    """Some rows of a batch: their bytes end to end, and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts: byte ranges, codes, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def texts(column: pa.Array, most: int = SEGMENT) -> Iterator[Texts]:
    """The rows of a string or binary column in order, about `most` bytes at a time; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, places, data = column.buffers()
    places = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(places, places[row] + most, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[places[row] : places[end]], places[row : end + 1] - places[row])
        row = end


def words(part: Texts, table: tuple[np.ndarray, np.ndarray]) -> Words:
    """The words of some texts, none reaching over the end of its text."""
    is_word, symbols = table
    inside = is_word[part.data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(part.offsets), np.int64))
    n = len(inside)
    before = np.concatenate([[False], inside[:-1]])
    before[part.offsets[part.offsets < n]] = False
    after = np.concatenate([inside[1:], [False]])
    after[part.offsets[part.offsets > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    codes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + SEGMENT)))
        low, high = starts[at], ends[stop - 1]
        codes[at:stop] = Sums(symbols[part.data[low:high]]).between(starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    return Words(starts, ends, codes, np.searchsorted(starts, part.offsets))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours, by the first one's index."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:]) if len(x) > step else x[:0]
        done += step
    return x


def owners(offsets: np.ndarray) -> np.ndarray:
    """For every item between offsets[0] and offsets[-1], the index of the text that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
