"""Pack documents into training sequences of power-of-two length, without padding.

A document's tokens are cut into pieces as the binary digits of their number say: as many
full sequences as fit, then one piece for each remaining power of two, longest first.
Every piece is a sequence of its own, so none crosses documents and none is padded.
Equal lengths form a bucket, from which a training run draws its batches.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import cut_at, filled, spread, text_bytes, text_slices

SEQUENCE = 1024
END = 0

# The byte-level BPE vocabulary's first split, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def _visible(byte: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Whether a byte surely belongs to a visible character: ASCII, or a Latin letter with an accent.

    With the byte before it, it is taken as the last byte of its character, else as the first.
    """
    return ((byte > 0x20) & (byte < 0x7F)) | ((byte == 0xC3) if before is None else (before == 0xC3))


def _word_cuts(data: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Offsets at which the text may be cut without changing its tokens.

    The tokenizer's first step always starts a new token at a single space between two
    visible characters, so what lies between such spaces can be encoded by itself.
    """
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    spaces = np.flatnonzero(data == 0x20)
    spaces = spaces[_visible(padded[spaces + 1], padded[spaces]) & _visible(padded[spaces + 3])]
    cut = np.zeros(len(data) + 1, bool)
    cut[spaces] = cut[documents] = True
    return np.flatnonzero(cut)


class WordTokenizer:
    """Byte-level BPE from a file of ranks, which encodes each distinct word of a batch once.

    The name of a special token in a text gives that token.
    """

    def __init__(self, ranks_path: str) -> None:
        from tiktoken import Encoding

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words: all ids, and each word's first id and number of ids.

        Words that may follow each other without changing their tokens are encoded as one
        text, whose ids are told apart by their bytes. The others, such as a document's
        first word, go one by one.
        """
        data, offsets = text_bytes(words)
        first, last = offsets[:-1], offsets[1:] - 1
        chained = (last > first) & (data[first] == 0x20) & _visible(data[np.minimum(first + 1, last)]) & \
            _visible(data[last], data[last - 1])
        for name in SPECIAL:
            chained &= ~pc.match_substring(words, name).to_numpy(zero_copy_only=False)
        text, ends = text_bytes(words.filter(pa.array(chained)))
        ids = np.array(self.encoding.encode_ordinary(text.tobytes().decode()), np.uint32)
        bounds = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, side="right")
        single = [self.encoding.encode(w, allowed_special="all") for w in words.filter(pa.array(~chained)).to_pylist()]
        sizes = np.empty(len(words), np.int64)
        sizes[chained], sizes[~chained] = np.diff(bounds), [len(w) for w in single]
        order = np.concatenate([np.flatnonzero(chained), np.flatnonzero(~chained)])
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate([ids, np.array([i for w in single for i in w], np.uint32)]), starts, sizes

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the offsets of the texts in them."""
        data, documents = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cuts = _word_cuts(data, documents)
        words = cut_at(data, cuts)
        ids, ends = spread(*self._distinct(words.dictionary), words.indices.to_numpy())
        return ids, ends[np.searchsorted(cuts, documents)]


def piece_lengths(tokens: int, sequence: int = SEQUENCE) -> list[int]:
    """Lengths of a document's pieces: full sequences, then the powers of two that make up the rest."""
    rest = tokens % sequence
    return [sequence] * (tokens // sequence) + [1 << b for b in reversed(range(sequence.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, ranks_path: str, sequence: int = SEQUENCE, end: int = END) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``.

    ``sequence`` must be a power of two. Each document's ids are followed by ``end``; a null
    or empty text is that id alone. Rows with equal ids are packed each for itself, and
    other columns are ignored. ``ranks_path`` must be readable on every executor.
    """
    if sequence < 1 or sequence & (sequence - 1):
        raise ValueError("the sequence length must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(ranks_path)
        for part in text_slices(batches):
            ids, offsets = tokenizer.ids(filled(part))
            ids = np.insert(ids, offsets[1:], end)  # behind each document
            offsets = offsets + np.arange(len(offsets))
            pieces = [piece_lengths(int(n), sequence) for n in np.diff(offsets)]
            document = np.repeat(np.arange(part.num_rows), [len(p) for p in pieces])
            lengths = np.array([n for p in pieces for n in p], np.int64)
            ends = np.cumsum(lengths)
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(pa.array(document)),
                "start": pa.array(ends - lengths - offsets[document]),
                "length": pa.array(lengths),
                "ids": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                pa.array(ids.view(np.int32))),
                "ids_crc32": pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)], pa.int64()),
                "doc_tokens": pa.array(np.diff(offsets)[document]),
            })

    narrow = docs.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    pieces = narrow.mapInArrow(pack, f"doc_id {kind}, start bigint, length bigint, ids array<int>, "
                                     "ids_crc32 bigint, doc_tokens bigint")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences to one folder per length, so that a batch is read from equal lengths."""
    pieces.write.mode("errorifexists").partitionBy("length").parquet(path)


def packing_report(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids; every piece starts its sequence."""
    return pack_documents(docs, ranks_path).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
