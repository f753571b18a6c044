"""Exact duplicates: very frequent texts are settled by broadcast, the others by a shuffle.

Texts are compared by the SHA-256 of their form with every run of white space as one
space. A frequent-items summary (Misra-Gries) over the digests names the few that may
be very common. Their groups are counted exactly, which combines before the shuffle,
and the row that stays in each is broadcast, so that their many copies never meet in
one task. All other digests have small groups and are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.sinks import fresh_path, write_table

#: At most so many digests are treated as frequent; this bounds what is broadcast.
FREQUENT = 1000
TRACKED = 16384

# A run of white space other than a single space, so that ordinary gaps are left alone.
_UNEVEN_SPACE = r"(?:\x20[\x20\x09-\x0D]|[\x09-\x0D])[\x20\x09-\x0D]*"


def text_digest(text: str = "text") -> Column:
    """SHA-256 (lowercase hex) of the text with runs of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _UNEVEN_SPACE, " "), 256)


def _id_order(*more: str) -> Column:
    """Smallest id first, null ids last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *more)


def frequent_groups(rows: DataFrame) -> DataFrame:
    """Exact size and first row of the groups of ``rows`` (doc_id, row, digest) whose digest is frequent.

    The summary cannot miss a digest with more than about 1 in ``FREQUENT`` of the rows.
    """
    key = F.xxhash64("digest")
    top = rows.agg(F.call_function("approx_top_k", key, F.lit(FREQUENT), F.lit(TRACKED)).alias("top"))
    keys = top.select(F.explode("top.item").alias("key"))
    return (rows.withColumn("key", key).join(F.broadcast(keys), "key", "left_semi")
            .groupBy("digest").agg(F.count(F.lit(1)).alias("size"), F.min(_id_order("row")).alias("first")))


def _digests(docs: DataFrame) -> DataFrame:
    """Id, digest and a row number of every document, written once."""
    rows = docs.select("doc_id", text_digest().alias("digest"), F.monotonically_increasing_id().alias("row"))
    return write_table(rows, fresh_path(docs.sparkSession, "text_digests"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every document the id that stays of its group of equal texts, and the group's size.

    ``kept`` marks the row with the smallest ``doc_id``; a null id stays only if the group
    has no other, and of rows that repeat the id one stays. Null and empty texts, and
    texts of white space only, compare by their normalised form like all others.
    """
    rows = _digests(docs)
    frequent = write_table(frequent_groups(rows), fresh_path(docs.sparkSession, "frequent_digests"))
    common = rows.join(F.broadcast(frequent), "digest")
    group = Window.partitionBy("digest")
    rare = (rows.join(F.broadcast(frequent), "digest", "left_anti")
            .withColumns({"size": F.count(F.lit(1)).over(group), "first": F.min(_id_order("row")).over(group)}))
    return common.unionByName(rare).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("first.row") == F.col("row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts the row with the smallest ``doc_id`` stays.

    Copies of frequent texts are removed where they are read. Columns stay as they are.
    """
    frequent = write_table(frequent_groups(_digests(docs)), fresh_path(docs.sparkSession, "frequent_digests"))
    winners = frequent.select("digest", F.col("first.doc_id").alias("keep_id"), F.lit(True).alias("frequent"))
    rows = docs.select(F.struct("*").alias("document"), "doc_id", text_digest().alias("digest"))
    left = (rows.join(F.broadcast(winners), "digest", "left")
            .where(F.col("frequent").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last()))
    return left.withColumn("place", first).where("place = 1").select("document.*")
