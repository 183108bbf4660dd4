"""Shared helpers of the text operators: Arrow batches as flat byte arrays, and joins with measured sides."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shufflelens.session import cut_lineage

# Largest side, in bytes, that ``attach`` broadcasts after measuring it.
BROADCAST_BYTES = 64 << 20

# Bytes that separate words: space and the control characters tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True


# Blocks of this many bytes go back to the system as soon as they are freed, where the C library can do so.
LARGE_BLOCK = 2 << 20


def _c_function(name: str, *arguments: int) -> None:
    function = getattr(ctypes.CDLL(None), name, None)
    if function:
        function(*arguments)


def release_memory() -> None:
    """Give memory that finished batches left free back to the system: Python workers live on from stage to stage."""
    pa.default_memory_pool().release_unused()
    _c_function("malloc_trim", 0)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds about ``max_bytes`` per slice; a longer text is a slice of its own."""
    # -3 names the size from which memory is mapped block by block (M_MMAP_THRESHOLD).
    _c_function("mallopt", -3, LARGE_BLOCK)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a string or binary column as one byte array, and where each value begins (null: empty)."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    if data is None or not len(column) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunk_codes(data: np.ndarray, bounds: np.ndarray, stops: bytes = b"") -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts before each run of white space and number the distinct pieces.

    A piece is white space (maybe none) and the word after it (empty at the
    end of a text), so the pieces of a text join to the text. A byte of
    ``stops`` right after an ASCII letter begins a piece too. Returns the code
    of each piece, the first piece of each text (one more entry at the end),
    and the distinct pieces as a binary array. Work that depends only on a
    piece is then done once per distinct piece of a batch.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64), pa.array([], pa.binary())
    space = SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    if stops:
        cut[1:-1] |= np.isin(data[1:], list(stops)) & LETTER[data[:-1]]
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = pieces.dictionary_encode()
    return np.asarray(coded.indices).astype(np.int64), np.searchsorted(cuts, bounds), coded.dictionary


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of each range, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def attach(df: DataFrame, side: DataFrame, on: Column | str | list[str], side_bytes: Column,
           how: str = "left") -> DataFrame:
    """Join ``side``, written once to the shared folder and measured, to ``df``.

    ``side_bytes`` gives the size of one of its rows. Up to BROADCAST_BYTES the
    side is broadcast, so the texts of ``df`` stay where they are; beyond it
    Spark joins by a shuffle.
    """
    side = cut_lineage(side)
    size = side.agg(F.sum(side_bytes)).first()[0] or 0
    return df.join(F.broadcast(side) if size <= BROADCAST_BYTES else side, on, how)
