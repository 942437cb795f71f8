"""Arrow batches of texts: bounded slices, byte views and word hashes.

Python code in this package runs inside Spark tasks on Arrow batches. A batch may hold many long
texts, so everything that needs several bytes of scratch memory per input byte works on slices of
bounded size (one text longer than the bound is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES, least: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds at most ``limit`` bytes (or one row).

    Every row counts as ``least`` bytes at least, for work that needs memory for each row, however short its text.
    """
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    sizes = np.cumsum(np.maximum(sizes, least), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = int(sizes[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts; null is empty."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) \
        else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offs[0]:offs[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offs - offs[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_table(base: int, size: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def word_spans(raw: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and text number of every maximal run of bytes that are not separators."""
    word = np.zeros(len(raw) + 2, dtype=bool)
    word[1:-1] = ~separators[raw]
    starts, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    starts[inner] = word[1:-1][inner]
    ends[inner - 1] = word[1:-1][inner - 1]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(offsets, at, side="right") - 1


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, read_as: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each span of bytes, each read as ``read_as`` says: by default, A-Z as a-z.

    Spans are hashed as polynomials over the ring of 64-bit integers, from one running sum over all
    bytes. Two different words share a hash with a chance of about 2**-64.
    """
    values = _BYTE_VALUES[read_as[raw]] * _power_table(_MULTIPLIER, len(raw) + 1)[:len(raw)]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    h = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(raw) + 1)[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column from all values in a row and the length of each list."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
