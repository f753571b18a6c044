"""Merkle manifest of a table: one root digest that vouches for every row, with a proof for each.

Rows are leaves, ordered by id within their group; two neighbouring nodes at a time become
the digest of both until one is left. The groups' roots are joined in the same way.

The manifest is kept as records that are addressed by content: a digest leads to the
children below it, ``SEGMENT`` levels at once. A request for a row descends from the root,
picks one child per level by the binary digits of the row's rank, and collects the child not
picked; the collected segments in reverse order are the row's proof. Requests that share the
upper part of their way are answered together there, so each record is read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.sinks import fresh_path, write_table

#: Levels of a record: it lists up to 2^SEGMENT children.
SEGMENT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Forest(NamedTuple):
    """Trees side by side: records (``digest``, ``levels``) from the leaves upward, and each ``tree``'s root."""

    records: list[DataFrame]
    roots: DataFrame


def digest_of(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def _bit(number: Column, place: Column) -> Column:
    return F.call_function("shiftright", number, place.cast("int")).bitwiseAND(F.lit(1))


def _depth(size: Column) -> Column:
    """Levels above ``size`` leaves."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def ranked(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``rank`` from 0 within their ``tree``, and the tree's ``size``.

    All rows are sorted by range over the tasks; each task's share of a tree is counted, and
    starts behind those before it. So a tree of any size spreads over many tasks.
    """
    placed = (rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
              .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    placed = write_table(placed, fresh_path(rows.sparkSession, "sorted_leaves"))
    runs = placed.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(tree)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(tree, "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(whole).alias("size"))
    return (placed.join(starts, [tree, "part"]).withColumn("rank", F.col("at") + F.col("shift"))
            .drop("part", "at", "shift"))


def _levels(children: Column, height: Column) -> Column:
    """The children, and above them every level up to ``height``."""
    def add(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.concat(levels, F.array(F.transform(pairs, lambda i: digest_of(
            F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(""))))))

    return F.aggregate(F.array_repeat(F.lit(0), height.cast("int")), F.array(children), add)


def grow(leaves: DataFrame) -> Forest:
    """The trees above ``leaves`` (``tree``, ``rank``, ``size``, ``digest``).

    A task holds at most 2^SEGMENT nodes at a time, and the number of rounds is that of the
    tallest tree's segments. Equal records are kept once.
    """
    nodes, records = leaves.select("tree", "rank", "size", "digest"), []
    while True:
        height = F.least(F.lit(SEGMENT), _depth(F.col("size")))
        grouped = nodes.groupBy("tree", F.shiftright("rank", SEGMENT).alias("rank")).agg(
            F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
        built = write_table(grouped.select(
            "tree", "rank", F.ceil(F.col("size") / F.lit(1 << SEGMENT)).alias("size"),
            _levels(F.transform("nodes", lambda n: n["digest"]), height).alias("levels")).withColumn(
                "digest", F.element_at("levels", -1)[0]), fresh_path(leaves.sparkSession, "manifest_records"))
        records.append(built.select("digest", "levels").dropDuplicates(["digest"]))
        nodes = built.select("tree", "rank", "size", "digest")
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            return Forest(records, nodes.select("tree", "digest"))


def prove(forest: Forest, roots: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` leaves (``tree``, ``rank`` and any other columns) with their digest and their ``path``.

    ``path`` lists the siblings from the leaf up, null where a node has none. ``roots`` are
    those of the forest to start from; their other columns are passed on.
    """
    passed = [c for c in roots.columns if c not in ("tree", "digest")]
    found = roots.withColumns({"place": F.lit(0).cast("long"), "segments": F.array().cast("array<array<string>>")})
    for step in reversed(range(len(forest.records))):
        place = F.shiftright("rank", SEGMENT * step)
        asked = wanted.withColumn("place", place) if step == 0 else wanted.select("tree", place.alias("place")).distinct()
        asked = asked.withColumns({"above": F.shiftright("place", SEGMENT),
                                   "digit": F.col("place").bitwiseAND(F.lit((1 << SEGMENT) - 1)).cast("int")})
        opened = (found.join(forest.records[step], "digest").drop("digest").withColumnRenamed("place", "above"))
        heights = F.slice("levels", F.lit(1), F.size("levels") - 1)
        others = F.transform(heights, lambda level, i: F.get(
            level, F.call_function("shiftright", F.col("digit"), i).bitwiseXOR(F.lit(1))))
        found = asked.join(opened, ["tree", "above"]).select(
            *[c for c in asked.columns if c not in ("above", "digit")], *passed,
            F.get(F.col("levels")[0], F.col("digit")).alias("digest"),
            F.concat("segments", F.array(others)).alias("segments"))
    return found.withColumn("path", F.flatten(F.reverse("segments"))).drop("segments", "place")


def fold(leaf: Column, path: Column, rank: Column) -> Column:
    """The root that follows from a leaf, its siblings and its rank."""
    steps = F.transform(path, lambda other, i: F.struct(other.alias("other"), (_bit(rank, i) == 1).alias("behind")))
    return F.aggregate(steps, leaf, lambda node, s: F.when(
        s["behind"], digest_of(s["other"], node)).otherwise(digest_of(node, F.coalesce(s["other"], F.lit("")))))


def manifest(leaves: DataFrame) -> DataFrame:
    """Proofs for ``leaves`` (``lang``, ``doc_id``, ``leaf`` and any other columns) in one tree per language.

    Adds ``rank``, ``path`` and ``subroot`` of the row's language, and ``top_rank``, ``top_path`` and
    ``root`` of the tree above the languages (null first, then by bytes). Rows with equal ids are
    ordered by their digest. An empty table has no root and gives no rows.
    """
    keyed = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))).withColumnRenamed("leaf", "digest")
    rows = write_table(ranked(keyed, "tree", ["doc_id", "digest"]), fresh_path(leaves.sparkSession, "ranked_leaves"))
    trees = grow(rows)
    languages = write_table(ranked(trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"),
                                   "tree", ["language"]), fresh_path(leaves.sparkSession, "ranked_trees"))
    top = grow(languages)
    subroots = prove(top, top.roots.withColumn("root", F.col("digest")), languages.select("tree", "rank", "language"))
    subroots = subroots.select(F.col("language").alias("tree"), "digest", F.col("digest").alias("subroot"),
                               F.col("rank").alias("top_rank"), F.col("path").alias("top_path"), "root")
    return prove(trees, subroots, rows.drop("size", "digest")).withColumnRenamed("digest", "leaf").drop("tree")


def manifest_report(docs: DataFrame) -> DataFrame:
    """Every document's leaf and proof, and whether the proof still holds for the row as it is found later.

    The later state is played through here: in about one row of seven, ``n_chars`` is one higher
    than when the manifest was made, which the check has to find. Null values are part of a
    leaf, repeated rows are leaves of their own, and other columns are ignored.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    later = [F.try_add(F.col(c), F.lit(1)) if c == "n_chars" else F.col(c) for c in FIELDS]
    leaf = row_digest([F.col(c) for c in FIELDS])
    leaves = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), leaf.alias("leaf"),
                         F.when(changed, row_digest(later)).alias("later"))
    proofs = manifest(write_table(leaves, fresh_path(docs.sparkSession, "leaves")))
    siblings = F.concat("path", "top_path")
    folded = fold(fold(F.coalesce("later", "leaf"), F.col("path"), F.col("rank")), F.col("top_path"), F.col("top_rank"))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
