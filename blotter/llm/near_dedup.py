"""Near-duplicate documents: min-max hashing finds candidates, full shingle sets confirm them.

A document is the set of its word shingles. Under each random permutation both the
smallest and the largest hash are kept, so every evaluation gives two values of the
signature. Five values make a band, and sets that share a band are candidates.

A band can be shared by very many copies, so candidates are not paired with each other:
each is compared with one pivot of its band, and the links form components. Where sets that
share a band are still in different components, they are compared in blocks: a task gets the
texts of two blocks, multiplies their shingle matrices and returns one link for each two
components. So no link between candidates is lost, no table of pairs within a group is ever
made, and texts that only hang together through others do not meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import filled, split_words, text_slices
from blotter.operators.components import connected_components
from blotter.sources.sinks import fresh_path, write_table

#: Two bands per ``BAND`` permutations. At a similarity of 0.8 a pair is missed once in 300,000.
BAND = 5
BANDS = 32
PERCENT = 80
#: Shingles of a block, where every text counts as ``EACH`` more, and shingles that are compared at once.
BLOCK = 1_000_000
EACH = 1000
TILE = 4096
#: Components with more than one row in ``FREQUENT`` get their id by broadcast; there are fewer than ``FREQUENT``.
FREQUENT = 1000
#: One task's share of the comparisons with a pivot.
CHUNK = 2000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 1 << 31, BAND * BANDS // 2, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BAND * BANDS // 2, np.uint32)


def _mixed(value: np.ndarray) -> np.ndarray:
    value = value * _MIX
    return value ^ (value >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``words`` words, and their offsets.

    Letters A-Z count as lower case. A text with fewer words is one shingle, one without a word none.
    """
    codes, distinct, offsets = split_words(pc.ascii_lower(texts))
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))[codes]
    hashed = np.concatenate([hashed, np.zeros(words - 1, np.uint64)])
    shingles = np.zeros(len(codes), np.uint64)
    for n in range(words):
        shingles = _mixed(shingles + hashed[n:n + len(codes)])
    sets = []
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if last - first >= words:
            sets.append(np.unique(shingles[first:last - words + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashed[first:last].tobytes())] if last > first else [], np.uint64))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def band_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Keys of the bands of each non-empty set: bands of smallest and of largest hashes in turn."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    keys = np.empty((len(starts), BANDS), np.uint64)
    short = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for band in range(0, BANDS, 2):
        low = np.full(len(starts), band + 1, np.uint64)
        high = np.full(len(starts), band + 2, np.uint64)
        for n in range(band // 2 * BAND, (band // 2 + 1) * BAND):
            hashed = short * _FACTORS[n] + _SHIFTS[n]
            low = _mixed(low + np.minimum.reduceat(hashed, starts))
            high = _mixed(high + np.maximum.reduceat(hashed, starts))
        keys[:, band], keys[:, band + 1] = low, high
    return keys.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, an id of the shingle set, and the set's bands."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingles, offsets = shingle_sets(filled(part), words)
            sizes = np.diff(offsets)
            keys = band_keys(shingles, offsets) if len(shingles) else np.zeros((0, BANDS), np.int64)
            sets = np.array([xxhash.xxh3_64_intdigest(shingles[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])],
                            np.uint64).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes), "set": pa.array(sets),
                                   "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))})

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(sign, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, "
                                   "n_shingles bigint, set bigint, bands array<bigint>")


def _texts_of(docs: DataFrame, signed: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """One text for each of the ``sets``, found by the id of a document that has it."""
    owners = signed.groupBy("set").agg(F.min("doc_id").alias("owner")).join(sets, "set", "left_semi")
    texts = docs.select("doc_id", "text").join(owners, F.col("doc_id").eqNullSafe(F.col("owner")), "left_semi")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingles, offsets = shingle_sets(filled(part), words)
            sets = [xxhash.xxh3_64_intdigest(shingles[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch([pa.array(np.array(sets, np.uint64).view(np.int64)), part.column("text")], ["set", "text"])

    found = texts.mapInArrow(identify, "set bigint, text string")
    return found.join(sets, "set", "left_semi").dropDuplicates(["set"])  # repeated ids may bring other texts


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int = PERCENT) -> DataFrame:
    """The distinct ``pairs`` (pivot, other) whose full shingle sets are similar enough.

    The others of a pivot are dealt out in chunks, each of which gets the pivot's text first.
    """
    sizes = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    dealt = pairs.join(sizes, "pivot").withColumn("chunk", F.pmod(F.xxhash64("other"), F.col("chunks")))
    others = dealt.join(texts, F.col("other") == F.col("set")).select("pivot", "chunk", "other", "text")
    pivots = (dealt.select("pivot", "chunk").distinct().join(texts, F.col("pivot") == F.col("set"))
              .select("pivot", "chunk", F.lit(None).cast("long").alias("other"), "text"))
    rows = (pivots.unionByName(others).repartition("pivot", "chunk")
            .sortWithinPartitions("pivot", "chunk", F.col("other").asc_nulls_first()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = np.zeros(0, np.uint64)
        for part in text_slices(batches):
            shingles, offsets = shingle_sets(filled(part), words)
            heads = np.flatnonzero(part.column("other").is_null().to_numpy(zero_copy_only=False))
            similar = np.zeros(part.num_rows, bool)
            for first, last in zip([0, *heads + 1], [*heads, part.num_rows]):
                if first and len(heads):
                    pivot = shingles[offsets[first - 1]:offsets[first]]
                if last > first and len(pivot):
                    own = shingles[offsets[first]:offsets[last]]
                    place = np.minimum(np.searchsorted(pivot, own), len(pivot) - 1)
                    both = np.add.reduceat(pivot[place] == own, offsets[first:last] - offsets[first], dtype=np.int64)
                    either = np.diff(offsets[first:last + 1]) + len(pivot) - both
                    similar[first:last] = 100 * both >= percent * either
            yield pa.record_batch([part.column("pivot"), part.column("other")], ["a", "b"]).filter(pa.array(similar))

    return rows.mapInArrow(compare, "a bigint, b bigint")


def _shared_shingles(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``one`` has in common with each of ``other``.

    Sets are rows of 0/1 matrices over the shingles that occur on both sides; these are
    multiplied for ``TILE`` shingles at a time, so memory does not follow the longest text.
    """
    columns = np.intersect1d(np.concatenate(one), np.concatenate(other))
    both = np.zeros((len(one), len(other)))

    def cells(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
        found = np.flatnonzero(columns[place] == values)
        found = found[np.argsort(place[found], kind="stable")]
        return rows[found], place[found]

    if len(columns):
        sides = [cells(one), cells(other)]
        for start in range(0, len(columns), TILE):
            tiles = []
            for (rows, place), height in zip(sides, both.shape):
                a, b = np.searchsorted(place, [start, start + TILE])
                tiles.append(np.zeros((height, min(TILE, len(columns) - start)), np.float32))
                tiles[-1][rows[a:b], place[a:b] - start] = 1
            both += tiles[0] @ tiles[1].T
    return both


def _between_components(candidates: DataFrame, stars: DataFrame, groups: DataFrame, texts: DataFrame,
                        words: int, percent: int) -> DataFrame:
    """Links between different components among the ``candidates`` (set, n_shingles, bands) that share a band.

    What hangs together by shared bands is one pool if it fits into a block, so that each text
    is sent once. Otherwise every band is a pool of its own, and the work grows with the
    number of texts. Large components of a pool fill blocks of their own, which are not
    compared with each other; the small ones share blocks.
    """
    spark = stars.sparkSession
    weight = F.sum(F.col("n_shingles") + EACH)
    clusters = connected_components(stars.select(F.col("pivot").alias("a"), F.col("other").alias("b")))
    placed = (candidates.join(clusters.select(F.col("node").alias("set"), F.col("component").alias("cluster")), "set")
              .join(groups.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("component", F.coalesce("component", "set")))
    placed = write_table(placed, fresh_path(spark, "placed"))
    clusters = (placed.groupBy("cluster").agg(weight.alias("weight"), (F.min("component") != F.max("component")).alias("open"))
                .where("open").select("cluster", (F.col("weight") <= BLOCK).alias("whole")))
    pooled = placed.join(clusters, "cluster").select(
        "set", "n_shingles", "component", F.explode(F.when(F.col("whole"), F.array("cluster")).otherwise(F.col("bands"))).alias("pool"))

    sizes = pooled.groupBy("pool", "component").agg(weight.alias("weight"), F.bit_xor(F.xxhash64("set")).alias("sets"))
    small = F.sum(F.when(F.col("weight") < BLOCK, F.col("weight")))
    pools = (sizes.groupBy("pool").agg(F.count(F.lit(1)).alias("components"), small.alias("small"), F.bit_xor("sets").alias("sets"))
             .where("components > 1").dropDuplicates(["sets"]).select("pool", "small"))  # bands of equal sets are compared once
    large = F.col("weight") >= BLOCK
    owner = F.when(large, F.col("component"))
    parts = F.ceil(F.when(large, F.col("weight")).otherwise(F.col("small")) / BLOCK)
    dealt = sizes.drop("sets").join(pools, "pool").select("pool", "component", owner.alias("owner"), parts.alias("parts"))
    members = write_table(pooled.join(dealt, ["pool", "component"]).select(
        "set", "component", "pool", "owner",
        F.xxhash64("pool", "owner", F.pmod(F.xxhash64("set"), F.col("parts"))).alias("block")), fresh_path(spark, "blocks"))

    blocks = members.select("pool", "owner", "block").distinct()
    one, other = blocks.alias("one"), blocks.alias("other")
    tasks = (one.join(other, F.col("one.pool") == F.col("other.pool"))
             .where((F.col("one.block") <= F.col("other.block"))
                    & ~F.coalesce(F.col("one.owner") == F.col("other.owner"), F.lit(False)))
             .select(F.col("one.block").alias("first"), F.col("other.block").alias("second")))
    sent = tasks.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    rows = sent.join(members, "block").join(texts, "set").select("first", "second", "block", "set", "component", "text")

    def compare(table: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(table.column("text").combine_chunks(), words)
        block, sets, component = (table.column(c).to_numpy() for c in ("block", "set", "component"))
        sides = [np.flatnonzero(block == table.column(c)[0].as_py()) for c in ("first", "second")]
        both = _shared_shingles(*([shingles[offsets[i]:offsets[i + 1]] for i in side] for side in sides))
        size = np.diff(offsets)
        either = size[sides[0]][:, None] + size[sides[1]] - both
        a, b = (side[n] for side, n in zip(sides, np.nonzero(100 * both >= percent * either)))
        a, b = a[component[a] != component[b]], b[component[a] != component[b]]
        _, first = np.unique(np.stack([component[a], component[b]]), axis=1, return_index=True)
        return pa.table({"a": sets[a[first]], "b": sets[b[first]]})

    return rows.groupBy("first", "second").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among all linked documents.

    Documents are linked when their sets of shingles share at least ``percent`` % of their
    union. Equal sets are one node of the graph, whatever the number of copies. A null,
    empty or blank text has no shingle and is linked with nothing, so it gets its own id.
    Null ids do not name a component. Rows with equal ids and different texts count each
    with its own text. Different sets share a node id with a probability of n^2 / 2^65.
    """
    spark = docs.sparkSession
    signed = write_table(signatures(docs, words), fresh_path(spark, "signatures"))
    nodes = signed.where("n_shingles > 0").dropDuplicates(["set"]).select("set", "n_shingles", "bands")
    entries = nodes.select("set", "n_shingles", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("set").alias("pivot"), F.max("set").alias("last")).where("pivot != last")
    stars = (entries.join(shared, "band").where("set != pivot")
             .select("pivot", F.col("set").alias("other")).distinct())
    stars = write_table(stars, fresh_path(spark, "candidates"))
    wanted = stars.select(F.col("pivot").alias("set")).unionByName(stars.select(F.col("other").alias("set"))).distinct()
    candidates = nodes.join(wanted, "set", "left_semi")
    texts = write_table(_texts_of(docs, signed, wanted, words), fresh_path(spark, "candidate_texts"))
    links = write_table(confirmed(stars, texts, words, percent), fresh_path(spark, "links"))

    more = _between_components(candidates, stars, connected_components(links), texts, words, percent)
    groups = connected_components(links.unionByName(more))

    rows = write_table(signed.join(groups, (F.col("set") == F.col("node")) & (F.col("n_shingles") > 0), "left")
                       .select("doc_id", "n_shingles", F.coalesce("component", "set").alias("component")), fresh_path(spark, "placed_documents"))
    worded = rows.where("n_shingles > 0")
    lowest = write_table(worded.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("size")),
                         fresh_path(spark, "components"))
    frequent = lowest.where(F.col("size") > rows.count() / FREQUENT)
    common = worded.join(F.broadcast(frequent), "component")
    rare = worded.join(F.broadcast(frequent), "component", "left_anti").join(lowest, "component")
    named = common.unionByName(rare).select("doc_id", "n_shingles", "component_id")
    return named.unionByName(rows.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of each linked group the one with the smallest id stays.

    Columns stay as they are. Rows without an id stay, and an id with several texts stays
    if one of them does.
    """
    found = near_duplicates(docs, words, percent).where(F.col("doc_id").isNotNull())
    fate = found.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"))
    return docs.join(fate.where("not stays"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Component of every document by shingles of two words, and whether the document names it."""
    return near_duplicates(docs, words=2).select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
