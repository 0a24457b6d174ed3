"""Word and string hashes of many texts at once, in numpy.

The texts of an Arrow batch lie end to end in one UTF-8 buffer, so words,
hashes and windows of all of them are found with a few array operations.
Two equal byte strings have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SALT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IDENTITY = np.arange(256)
LOWER = np.where((_IDENTITY >= 65) & (_IDENTITY <= 90), _IDENTITY + 32, _IDENTITY).astype(np.uint8)
NOT_SPACE = ~((_IDENTITY == 32) | ((_IDENTITY >= 9) & (_IDENTITY <= 13)))
#: Digits, letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([bytes([b]).isalnum() or b >= 128 for b in range(256)])

_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, name: str, size: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < size:
        steps = np.full(size, base, np.uint64)
        steps[:1] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class TextBlock:
    """Some whole texts, end to end: text i is data[starts[i]:starts[i + 1]]."""

    def __init__(self, texts: pa.Array, *, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        self.data = LOWER[data] if lower else data
        self.starts = offsets - offsets[0]
        self._sums: np.ndarray | None = None

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each byte string data[begin:end]."""
        size = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_SALT[self.data] * _power(_BASE, "up", size), out=self._sums[1:])
        return mix((self._sums[end] - self._sums[begin]) * _power(_INVERSE, "down", size + 1)[begin])

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text number of each maximal run of word bytes; none crosses texts."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = is_word[self.data]
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = self.starts[(self.starts > 0) & (self.starts < len(self.data))]
        first[edges] |= inside[edges + 1]
        last[edges - 1] |= inside[edges]
        begin = np.flatnonzero(first)
        return begin, np.flatnonzero(last) + 1, np.searchsorted(self.starts, begin, "right") - 1


def blocks(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about most_bytes of text; a longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    sizes = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def shorter(texts: pa.Array, ends: np.ndarray, most_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """The texts as they are or, if it is one long text, its parts, each up to a byte of ends where there is one."""
    if len(texts) != 1 or (pc.binary_length(texts)[0].as_py() or 0) <= most_bytes:
        yield texts
        return
    data = TextBlock(texts).data
    at = 0
    while at < len(data):
        stop = min(at + most_bytes, len(data))
        while stop < len(data) and not ends[data[stop - 1]]:
            last = np.flatnonzero(ends[data[max(at, stop - most_bytes) : stop]])
            stop = max(at, stop - most_bytes) + last[-1] + 1 if len(last) else min(stop + most_bytes, len(data))
        yield pa.array([data[at:stop].tobytes()]).cast(pa.string())
        at = stop
