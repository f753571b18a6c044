"""SentencePiece encoding with the model's own merges, also of documents too long for one worker.

No piece has a space after another character or a line break, so nothing is merged across
the start of a word. Words are therefore encoded by themselves, each distinct one of a batch
once. A giant document is cut into chunks where two characters meet that stand side by side
in no piece; there no merge can cross either, and the chunks' ids are those of the whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import cut_at, filled, spread, text_bytes, text_slices

CHUNK = 1 << 16
#: So many words are given to the model at once.
GROUP = 256
#: Bytes of text that are encoded, and ids that are decoded at once; their lists take many times that.
ENCODED, DECODED = 2 << 20, 1 << 19


def _word_cuts(data: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Offsets in UTF-8 bytes of each document's words, with the spaces before them, and line breaks."""
    space, line = data == 0x20, data == 0x0A
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = line | space
    cut[1:-1] &= ~(space[1:] & space[:-1])
    cut[1:] |= line
    cut[documents] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """The model of a file, with the text of its pieces."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_path, num_threads=1)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        of_byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        normal = {i: model.id_to_piece(i).replace("▁", " ") for i in ids if i not in special and not model.is_byte(i)}
        if any(" " in p.lstrip(" ") or "\n" in p for p in normal.values()):
            raise ValueError("the model has pieces across words")
        self.line = of_byte[0x0A]
        self.text = {i: p.encode() for i, p in normal.items()}
        self.text.update({i: bytes([b]) for b, i in of_byte.items()})
        self.neighbours = {p[n:n + 2] for p in normal.values() for n in range(len(p) - 1)}

    def chunks(self, text: str, size: int) -> Iterator[str]:
        """The text in parts that are encoded by themselves, one for every ``size`` characters.

        Each part begins at the first place from there on that no piece can cross, so parts may be empty.
        """
        start = 0
        for wanted in range(size, len(text) + size, size):
            end = max(start, min(wanted, len(text)))
            while end < len(text) and text[end - 1:end + 1] in self.neighbours:
                end += 1
            yield text[start:end]
            start = end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the offsets of the texts in them."""
        data, documents = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        cuts = _word_cuts(data, documents)
        coded = cut_at(data, cuts)
        words = ["" if w == "\n" else w for w in coded.dictionary.to_pylist()]
        groups = ["\n" + "\n".join(words[n:n + GROUP]) for n in range(0, len(words), GROUP)]
        # The model puts a space in front of each group, whose id is left out.
        pool = np.concatenate([np.array(ids[1:], np.int32) for ids in self.model.encode(groups)])
        breaks = np.flatnonzero(pool == self.line)
        starts, sizes = breaks + 1, np.diff(breaks, append=len(pool)) - 1
        alone = sizes == 0  # a line break stands for itself
        starts[alone], sizes[alone] = breaks[alone], 1
        found, ends = spread(pool, starts, sizes, coded.indices.to_numpy())
        return found, ends[np.searchsorted(cuts, documents)]


def encode_pieces(docs: DataFrame, model_path: str, chunk: int = CHUNK) -> DataFrame:
    """Ids of every document's pieces: one row per ``chunk`` characters, ``doc_id``, ``chunk``, ``ids``.

    The ids of a document's chunks in order are the model's encoding of its whole text, with
    the space that it adds in front. A chunk that lies within a longer run that cannot be cut
    has no ids. A null or empty text gives one row without ids. Rows with equal ids are
    encoded each for itself; other columns are ignored.
    """
    text = F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("▁"), F.lit(" "))  # the model's sign for a space
    marked = docs.select("doc_id", F.when(text == "", text).otherwise(F.concat(F.lit(" "), text)).alias("text"))
    length = F.char_length("text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for part in text_slices(batches):
            encoder = encoder or PieceEncoder(model_path)
            for row, whole in enumerate(part.column("text").to_pylist()):
                texts = list(encoder.chunks(whole, chunk))
                owner = part.column("doc_id").take(pa.array([row] * len(texts), pa.int64()))
                yield pa.record_batch([owner, pa.array(range(len(texts)), pa.int32()), pa.array(texts, pa.string())],
                                      ["doc_id", "chunk", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        for part in text_slices(batches, max_bytes=ENCODED):
            ids, ends = encoder.encode(filled(part))
            yield pa.record_batch([part.column("doc_id"), part.column("chunk"),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "chunk", "ids"])

    short = marked.where(length <= chunk).select("doc_id", F.lit(0).alias("chunk"), "text")
    giant = marked.where(length > chunk).mapInArrow(cut, f"doc_id {kind}, chunk int, text string").repartition("doc_id", "chunk")
    return short.unionByName(giant).mapInArrow(encode, f"doc_id {kind}, chunk int, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Every row of :func:`encode_pieces` with the ``text`` that its ids stand for, their number and their checksum."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceEncoder(model_path).text
        for part in text_slices(batches, "ids", DECODED):
            ids = part.column("ids")
            flat, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            words, texts, sums = [pieces[i] for i in flat.tolist()], [], []
            for first, last, chunk in zip(ends.tolist(), ends[1:].tolist(), part.column("chunk").to_pylist()):
                text = b"".join(words[first:last]).decode(errors="replace")
                texts.append(text[1:] if chunk == 0 else text)  # without the space that was put in front
                sums.append(zlib.crc32(flat[first:last]))
            yield pa.record_batch([part.column("doc_id"), part.column("chunk"), pa.array(np.diff(ends), pa.int64()),
                                   pa.array(sums, pa.int64()), pa.array(texts, pa.string()), ids],
                                  ["doc_id", "chunk", "n_pieces", "ids_crc32", "text", "ids"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {kind}, chunk int, n_pieces bigint, ids_crc32 bigint, text string, ids array<int>")


def piece_report(docs: DataFrame, model_path: str) -> DataFrame:
    """Every document's pieces by chunk: their ids and the text they decode to, with their number and both checksums.

    The chunks of a document in order give all its ids, and all its text.
    """
    decoded = decode_pieces(encode_pieces(docs, model_path), model_path)
    return decoded.select("doc_id", "chunk", "n_pieces", "ids_crc32", F.crc32("text").alias("decoded_crc32"), "ids", "text")
