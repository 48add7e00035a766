"""Many texts at once as one byte array: words, polynomial hashes and coverage.

White space is the bytes 0x20 and 0x09-0x0D, so words can be found in UTF-8
without decoding it. Spans of up to some hundred values get hashes that are
polynomials modulo 2**64; longer strings with a regular pattern may share one,
so whole words, lines and texts are told apart by ``string_hashes``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts joined, and where each text starts (one more entry than texts).

    A null counts as an empty text.
    """
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_string())
    array = array.cast(pa.large_string()).fill_null("")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int):
    """Parts of a batch whose texts hold about ``most`` bytes together, or one longer text."""
    _, offsets = text_bytes(batch[column])
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def words(data: np.ndarray, offsets: np.ndarray, parting: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word (one more entry than texts).

    ``parting`` tells for each byte value whether it lies between words.
    """
    if not len(data):
        zero = np.zeros(0, np.int64)
        return zero, zero, np.zeros(len(offsets), np.int64)
    letter = ~parting[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.empty_like(letter), np.empty_like(letter)
    before[0], before[1:] = True, ~letter[:-1]
    after[-1], after[:-1] = True, ~letter[1:]
    starts = np.flatnonzero(letter & (before | cut[:-1]))
    ends = np.flatnonzero(letter & (after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits spread evenly, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


class SpanHash:
    """Hashes of any spans of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.inverse = powers(pow(BASE, -1, 2**64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` neighbours, by first member."""
        if len(self.sums) <= size:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])


def combined(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each run of neighbours; the runs follow on one another and hold ``sizes`` values.

    Every value is mixed with its place before they are added, so no pattern
    of values makes two runs alike.
    """
    ends = np.cumsum(sizes)
    place = np.arange(len(values)) - np.repeat(ends - sizes, sizes)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed(values ^ mixed(place.astype(np.uint64) + np.uint64(1))), out=sums[1:])
    return mixed(sums[ends] - sums[ends - sizes] + mixed(sizes.astype(np.uint64) + np.uint64(1)))


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span, read eight at a time."""
    sizes = (ends - starts + 7) >> 3
    last = np.cumsum(sizes)
    at = np.repeat(starts - 8 * (last - sizes), sizes) + 8 * np.arange(int(last[-1]) if len(last) else 0)
    left = np.minimum(np.repeat(ends, sizes) - at, 8)
    eight = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    whole = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    return combined(eight[at] & whole[left], sizes) + mixed((ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHash(BYTE_VALUES[data])(starts, ends)


def whole_windows(firsts: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` neighbours that lie within one text."""
    n = int(firsts[-1])
    room = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(n)
    return np.flatnonzero(room >= size)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
