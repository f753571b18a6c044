"""Numbered bar sequences: validation, block statistics and previous-block features.

A trade is a series of bars numbered from 1; bars 1-10 form block 0, bars
11-20 block 1, and so on. A block has statistics only when its closing bar
(number ``size * (block + 1)``) is valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import block_index, truncate_int

STAT_NAMES = ("last", "mean", "min", "max")


def _no_nulls(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def rejected_bars(bars: DataFrame, series: str = "trade_id", seq: str = "bar_num") -> DataFrame:
    """Input rows failing validation, each with a reason.

    ``null_field`` (a NULL in any column), ``bad_bar_num`` (number below 1) or
    ``conflict`` (the number holds rows that differ; all its rows are rejected).
    """
    others = [c for c in bars.columns if c not in (series, seq)]
    complete = _no_nulls(bars.columns)
    early = (F.when(~complete, F.lit("null_field"))
             .when(F.col(seq) < 1, F.lit("bad_bar_num")))
    flagged = bars.withColumn("reason", early)
    candidates = flagged.where(F.col("reason").isNull()).drop("reason")
    rows = F.struct(*[F.col(c) for c in others])
    conflicting = (candidates.groupBy(series, seq)
                   .agg(F.min(rows).alias("_lo"), F.max(rows).alias("_hi"))
                   .where(F.col("_lo") != F.col("_hi")).select(series, seq))
    conflicts = candidates.join(conflicting, [series, seq], "left_semi").withColumn("reason", F.lit("conflict"))
    return flagged.where(F.col("reason").isNotNull()).unionByName(conflicts)


def rows_with_own_block(bars: DataFrame, value: str = "profit", series: str = "trade_id",
                        seq: str = "bar_num", block: str = "block") -> DataFrame:
    """Every bar with the last (largest number), mean, min and max value of its own block.

    The window is partitioned by (series, block), so each window group holds
    at most one block of validated bars.
    """
    w = Window.partitionBy(series, block)
    return bars.select(
        series, seq, block, value,
        F.max_by(F.col(value), F.col(seq)).over(w).alias("b_last"),
        F.avg(value).over(w).alias("b_mean"),
        F.min(value).over(w).alias("b_min"),
        F.max(value).over(w).alias("b_max"),
    )


def _row_digest(bars: DataFrame) -> Column:
    """A number that rows share only if they are copies."""
    return F.xxhash64(*[F.col(c) for c in bars.columns])


def _kept_rows(name: str, row: Column, digest: Column, place: Column, size: int) -> list[Column]:
    """Aggregates that keep one row for each place in a block, and whether another row differs from it.

    Their size does not depend on how many rows a place gets, and copies collapse before the shuffle.
    """
    kept = []
    for i in range(size):
        here = place == i
        kept += [F.min(F.when(here, F.struct(digest.alias("digest"), row.alias("row")))).alias(f"{name}{i}"),
                 F.max(F.when(here, digest)).alias(f"{name}{i}_last")]
    return kept


def _single_rows(name: str, size: int) -> Column:
    """The rows of :func:`_kept_rows` whose place had no other row, by place."""
    rows = F.array(*[F.when(F.col(f"{name}{i}.digest") == F.col(f"{name}{i}_last"), F.col(f"{name}{i}.row")) for i in range(size)])
    return F.filter(rows, lambda r: r.isNotNull())


def _block_stats(rows: Column, closing_no: Column, value: str, seq: str) -> dict[str, Column]:
    """Last, mean, min and max value of a block's valid rows; NULL unless the closing bar is among them."""
    values = F.transform(rows, lambda r: r[value])  # in order of the bars, so that rounding is the same everywhere
    closing = F.filter(rows, lambda r: r[seq] == closing_no)
    closed = F.size(closing) == 1
    return {"last": F.when(closed, F.get(closing, F.lit(0))[value]),
            "mean": F.when(closed, F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / F.size(values)),
            "min": F.when(closed, F.array_min(values)), "max": F.when(closed, F.array_max(values))}


def validated_blocks(bars: DataFrame, value: str = "profit", series: str = "trade_id",
                     seq: str = "bar_num", block: str = "block", size: int = 10) -> DataFrame:
    """One row per (series, block) with its valid bars and statistics, from one shuffle.

    Of the complete rows numbered from 1, each place in a block keeps one. A bar number
    holding one distinct row is valid; a number with differing rows is dropped whole. Also
    works on a stream, where a block comes again when one of its bars does. Output columns:
    series, block, ``bars`` (array of the valid rows), ``n_bars``, ``closed`` (the closing
    bar is valid) and p_last, p_mean, p_min, p_max (NULL unless closed).
    """
    complete = bars.where(_no_nulls(bars.columns) & (F.col(seq) >= 1))
    row = F.struct(*[F.col(c) for c in bars.columns if c != series])
    grouped = complete.groupBy(F.col(series), block_index(seq, size).alias(block)).agg(
        *_kept_rows("_bar", row, _row_digest(bars), (F.col(seq) - 1) % size, size))
    found = grouped.select(series, block, _single_rows("_bar", size).alias("bars"))
    stats = _block_stats(F.col("bars"), (F.col(block) + 1) * size, value, seq)
    return found.select(series, block, "bars", F.size("bars").alias("n_bars"), stats["last"].isNotNull().alias("closed"),
                        *[stats[name].alias(f"p_{name}") for name in STAT_NAMES])


def bars_of_blocks(blocks: DataFrame, series: str = "trade_id", block: str = "block") -> DataFrame:
    """The valid bars of :func:`validated_blocks`, one row each."""
    return blocks.select(series, block, F.explode("bars").alias("_b")).select(series, "_b.*", block)


def blocks_with_previous(bars: DataFrame, value: str = "profit", series: str = "trade_id", seq: str = "bar_num",
                         block: str = "block", size: int = 10) -> DataFrame:
    """One row per (series, block) with its valid ``bars`` and the previous block's statistics, from one shuffle.

    Every complete bar numbered from 1 is sent to its own block as a full row and to the next
    block as a narrow copy. Both are validated there as in :func:`validated_blocks`, so no join
    is needed. Blocks that only follow one with bars have an empty array. Also works on a stream.
    """
    complete = bars.where(_no_nulls(bars.columns) & (F.col(seq) >= 1))
    full = F.struct(*[F.col(c) for c in bars.columns if c != series])
    empty_row = F.lit(None).cast(complete.select(full.alias("r")).schema["r"].dataType)
    narrow = F.struct(seq, value)
    copies = F.array(F.struct(F.lit(0).alias("later"), full.alias("row")), F.struct(F.lit(1).alias("later"), empty_row.alias("row")))
    sent = complete.select(series, _row_digest(bars).alias("_digest"), seq, value, F.explode(copies).alias("_to"))
    place, digest = (F.col(seq) - 1) % size, F.col("_digest")
    own, before = F.when(F.col("_to.later") == 0, place), F.when(F.col("_to.later") == 1, place)
    grouped = sent.groupBy(F.col(series), (block_index(seq, size) + F.col("_to.later")).alias(block)).agg(
        *_kept_rows("_bar", F.col("_to.row"), digest, own, size), *_kept_rows("_prev", narrow, digest, before, size))
    found = grouped.select(series, block, _single_rows("_bar", size).alias("bars"), _single_rows("_prev", size).alias("_before"))
    stats = _block_stats(F.col("_before"), F.col(block) * size, value, seq)
    return found.select(series, block, "bars", *[stats[name].alias(f"prev_{name}") for name in STAT_NAMES])


def blocks_with_previous_stats(bars: DataFrame, keep: Sequence[str], value: str = "profit",
                               series: str = "trade_id", seq: str = "bar_num", block: str = "block",
                               size: int = 10, derived: dict[str, Column] | None = None) -> DataFrame:
    """Valid bars after the first block with the previous block's statistics.

    ``derived`` adds columns computed from each bar before ``keep`` is taken.
    """
    stats = [f"prev_{name}" for name in STAT_NAMES]
    blocks = blocks_with_previous(bars, value, series, seq, block, size).where(F.col(block) > 0)
    unpacked = blocks.select(series, block, F.explode("bars").alias("_b"), *stats).select(series, block, "_b.*", *stats)
    return unpacked.withColumns(derived or {}).select(*keep, *stats)


def truncate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Truncate the given columns toward zero to int, in one projection."""
    return df.withColumns({c: truncate_int(c) for c in columns})
