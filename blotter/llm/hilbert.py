"""Shards that follow a Hilbert curve through several columns, for pruning files by any of them.

Each column is cut into equally filled intervals, which places every row in a cell of a
grid. The Hilbert curve visits neighbouring cells one after the other, so consecutive
rows have close values in all columns. Cutting the sequence into runs gives shards, and
files within them, whose minimum and maximum are narrow in every column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

BITS = 4
#: A cell is split into so many parts by row id, so that a crowded cell spreads over tasks.
PARTS = 64


def _values(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Columns as numbers of the same order; of text six bytes count, after those with which all values begin."""
    texts = [c for c in columns if not isinstance(df.schema[c].dataType, NumericType)]
    ends = df.agg(F.count("*"), *[f(F.col(c).cast("string")) for c in texts for f in (F.min, F.max)]).first()[1:]
    shared = {c: len(commonprefix([(end or "").encode() for end in ends[2 * n:2 * n + 2]])) for n, c in enumerate(texts)}

    def value(column: str) -> Column:
        if column not in shared:
            return F.col(column).cast("double")
        digits = F.hex(F.encode(F.col(column).cast("string"), "UTF-8"))
        return F.conv(F.rpad(F.substring(digits, 2 * shared[column] + 1, 12), 12, "0"), 16, 10).cast("double")

    return [value(c) for c in columns]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _xor(first: Column, *others: Column) -> Column:
    for other in others:
        first = first.bitwiseXOR(other)
    return first


def curve_index(cell: Column, dims: int, bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell, given as its coordinates side by side, ``bits`` bits each.

    From the top bit down, the coordinates' bits name one of the sub-cubes. The state
    (entry corner, direction) turns it into the curve's own frame, and the inverse Gray
    code gives its place there.
    """
    full = (1 << dims) - 1

    def rotated_left(x: Column, by: Column) -> Column:
        return F.expr("0L") + (F.call_function("shiftleft", x, by).bitwiseOR(
            F.call_function("shiftright", x, F.lit(dims) - by))).bitwiseAND(F.lit(full))

    def shifted(x: Column, by: int) -> Column:
        return F.shiftright(x, by)

    def level(state: Column, i: Column) -> Column:
        corner = F.lit(0).cast("long")
        for d in range(dims):
            bit = F.call_function("shiftright", cell, i + F.lit(d * bits)).bitwiseAND(F.lit(1))
            corner = corner.bitwiseOR(F.shiftleft(bit.cast("long"), d))
        turn = F.pmod(state["direction"] + 1, F.lit(dims)).cast("int")

        def place(w: Column) -> Column:
            before = F.floor((F.greatest(w, F.lit(1)) - 1) / 2) * 2
            entry = F.when(w == 0, F.lit(0).cast("long")).otherwise(_xor(before, shifted(before, 1)))
            odd = F.when(w % 2 == 0, F.greatest(w - 1, F.lit(0))).otherwise(w)  # its trailing ones give the axis
            ones = F.bit_count(_xor(odd, odd + 1)) - 1
            axis = F.when(w == 0, F.lit(0)).otherwise(F.pmod(ones, F.lit(dims)))
            return F.struct(_xor(state["entry"], rotated_left(entry, turn)).cast("long").alias("entry"),
                            F.pmod(state["direction"] + axis + 1, F.lit(dims)).cast("int").alias("direction"),
                            (F.shiftleft(state["index"], dims) + w).cast("long").alias("index"))

        gray = rotated_left(_xor(corner, state["entry"]), F.pmod(F.lit(dims) - turn, F.lit(dims)).cast("int"))
        return _let(gray, lambda g: _let(_xor(g, *[shifted(g, s) for s in range(1, dims)]), place))

    start = F.struct(F.lit(0).cast("long").alias("entry"), F.lit(0).alias("direction"),
                     F.lit(0).cast("long").alias("index"))
    levels = F.array(*[F.lit(i) for i in reversed(range(bits))])
    return F.aggregate(levels, start, level, lambda s: s["index"])


def grid_cell(docs: DataFrame, dims: Sequence[str], bits: int = BITS) -> Column:
    """Cell of each row: per column its interval among 2^bits of about equal row counts; null is in the first."""
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    values = _values(docs, dims)
    cuts = docs.agg(*[F.percentile_approx(v, steps).alias(str(n)) for n, v in enumerate(values)]).first()
    cell = F.lit(0).cast("long")
    for n, value in enumerate(values):
        if bounds := sorted(set(cuts[n] or ())):
            below = _let(value, lambda v: F.size(F.filter(F.lit(bounds), lambda cut: cut < v)))
            cell = cell + F.shiftleft(F.coalesce(F.greatest(below, F.lit(0)), F.lit(0)).cast("long"), n * bits)
    return cell


def curve_shards(docs: DataFrame, dims: Sequence[str], shards: int, keep: dict[str, Column],
                 bits: int = BITS) -> DataFrame:
    """Every row's shard and its slot there, in curve order, with the columns of ``keep``.

    Shards have equal row counts, or one row more. Within a part of a cell, rows are
    ordered by ``doc_id`` (null first); equal ids get neighbouring slots in any order.
    An empty table gives no rows. Rows are numbered without a total order in one task:
    the parts of the cells are counted (at most ``PARTS * 2^(bits * dims)`` counts), and
    each part is numbered from the sum of those before it.
    """
    part = (grid_cell(docs, dims, bits) * PARTS + F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).alias("part")
    counts = docs.select(part).groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("curve", curve_index(F.floor(F.col("part") / PARTS), len(dims), bits))
    cells = counts.groupBy("curve").agg(F.sum("rows").alias("cell_rows"))
    before = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("curve", F.coalesce(F.sum("cell_rows").over(before), F.lit(0)).alias("cell_start"),
                         F.sum("cell_rows").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(cells, "curve").select(
        "part", "curve", "total",
        (F.col("cell_start") + F.coalesce(F.sum("rows").over(within), F.lit(0))).alias("start"))
    rows = docs.select("doc_id", part, *[c.alias(name) for name, c in keep.items()])
    number = F.row_number().over(Window.partitionBy("part").orderBy("doc_id")) - 1
    placed = rows.withColumn("number", number).join(starts, "part").withColumn("at", F.col("start") + F.col("number"))
    shard = F.expr(f"(at * {shards}) div total")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", *keep, "shard",
        (F.col("at") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot"), "curve")


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document along language, source and length, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = curve_shards(docs, ("lang", "source", "n_chars"), shards,
                          {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)})
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), F.col("curve").alias("curve_index"))
