"""Arrow and numpy helpers that operators use inside tasks.

Spark hands a task record batches; these helpers cut them into slices of bounded
text size and split whole columns into words or code points at once, so that the
cost per document stays small and memory does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice has at most ``max_bytes`` of text, or one row.

    In a column of lists, every element counts as one byte.
    """
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            limit = ends[start] - sizes[start] + max_bytes
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def filled(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """A text column with null read as empty text."""
    return pc.fill_null(batch.column(column), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the offsets of its elements in them."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Words between ASCII white space: their codes, the distinct words, offsets per text."""
    lists = pc.ascii_split_whitespace(texts)
    flat, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    coded = flat.filter(real).dictionary_encode()
    return (coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist(),
            before[offsets - offsets[0]])


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts and the offsets of the texts in them."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return points, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each segment between neighbouring offsets; empty ones give 0."""
    lengths = np.diff(offsets)
    out = np.zeros((len(lengths), *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    full = lengths > 0
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=out.dtype)
    return out


def spread(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``pool[start:start + size]`` in the order of ``use``, and the offsets of the runs in them."""
    lengths = sizes[use]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pool[np.repeat(starts[use] - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets


def cut_at(data: np.ndarray, cuts: np.ndarray) -> pa.DictionaryArray:
    """The pieces of UTF-8 bytes between neighbouring cuts, each distinct one held once."""
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)),
                                            pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
