"""Counting, averaging and ranking operators over event tables.

Every operator here is a grouped aggregate (partial aggregation runs before
the shuffle, so hot keys are pre-combined per map task) or a ranking over an
already aggregated, key-bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Row count per combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_of_counts(df: DataFrame, cycle: str | Column, bucket: str | Column,
                   bucket_name: str, name: str = "avg_count") -> DataFrame:
    """Count rows per (cycle, bucket), then average those counts per bucket.

    Only (cycle, bucket) cells that have rows take part: an empty cell is
    absent, not zero. Rows whose bucket is NULL form a NULL bucket.
    """
    cells = (df.select(_as(cycle, "_cycle"), _as(bucket, bucket_name))
             .groupBy("_cycle", bucket_name).agg(F.count(F.lit(1)).alias("_n")))
    return cells.groupBy(bucket_name).agg(F.avg("_n").alias(name))


def mean_of_counts_multi(df: DataFrame, cycle: str | Column,
                         buckets: dict[str, Column], name: str = "avg_count") -> DataFrame:
    """As :func:`mean_of_counts` for a composite bucket of several columns."""
    names = list(buckets)
    cells = (df.select(_as(cycle, "_cycle"), *[_as(buckets[b], b) for b in names])
             .groupBy("_cycle", *names).agg(F.count(F.lit(1)).alias("_n")))
    return cells.groupBy(*names).agg(F.avg("_n").alias(name))


def zero_filled_mean(df: DataFrame, cycle: str, bucket: str, buckets: Sequence[int],
                     name: str = "avg_count", total: str = "total") -> DataFrame:
    """Mean count per bucket over every cycle from the first to the last, empty cells as 0.

    The span of cycles is ``max - min + 1`` of the rows' cycle values. One
    aggregate yields both the per-bucket totals and their cycle range; the
    span over all buckets is a window over that bucket-sized table, so no
    grid of cycles is materialised.
    """
    per_bucket = df.groupBy(bucket).agg(F.count(F.lit(1)).alias(total),
                                        F.min(cycle).alias("_lo"), F.max(cycle).alias("_hi"))
    spine = per_bucket.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(b) for b in buckets])).alias(bucket))
    everything = Window.partitionBy()
    filled = (spine.join(per_bucket, bucket, "left")
              .withColumn("_years", F.max("_hi").over(everything) - F.min("_lo").over(everything) + 1))
    return filled.select(
        F.col(bucket).cast("int").alias(bucket),
        (F.coalesce(F.col(total), F.lit(0)) / F.col("_years")).alias(name),
        F.coalesce(F.col(total), F.lit(0)).cast("long").alias(total),
    )


def top_k(df: DataFrame, key: str, measure: str, k: int = 10,
          tie_order: Column | None = None, rank: str = "rank") -> DataFrame:
    """The k rows with the largest ``measure``; ties go to the smaller key.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps only its k best rows, so nothing wide reaches one task.
    The rank is numbered on the k surviving rows only.
    """
    tie = tie_order if tie_order is not None else F.col(key)
    best = df.orderBy(F.desc(measure), tie).limit(k)
    w = Window.orderBy(F.desc(measure), tie)
    return best.select(F.row_number().over(w).alias(rank), *df.columns)


def top_k_per_group(df: DataFrame, group: str | Sequence[str], measure: str, k: int = 10,
                    tie_order: Sequence[Column] | None = None, rank: str = "rank") -> DataFrame:
    """Per group, the k rows with the largest ``measure``, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a group limit before the
    shuffle, so each map task forwards at most k rows per group.
    """
    groups = [group] if isinstance(group, str) else list(group)
    ties = list(tie_order) if tie_order is not None else []
    w = Window.partitionBy(*groups).orderBy(F.desc(measure), *ties)
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= k)


def period_count_vectors(df: DataFrame, key: str, period: str | Column,
                         periods: Sequence[int], name: str = "counts") -> DataFrame:
    """Per key (non-NULL), an array with its row count in each period, zeros included.

    Keys are taken from all rows, so a key without rows in the chosen periods
    gets an all-zero vector. Written as one conditional aggregate, which needs
    neither a key-by-period grid nor a join.
    """
    p = F.col(period) if isinstance(period, str) else period
    cells = [F.count(F.when(p == F.lit(v), F.lit(1))) for v in periods]
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.array(*cells).alias(name)))


def dense_counts(vectors: DataFrame, key: str, periods: Sequence[int],
                 period_name: str = "year", counts: str = "counts", name: str = "n") -> DataFrame:
    """Long form of :func:`period_count_vectors`: one row per (key, period)."""
    pairs = F.arrays_zip(F.array(*[F.lit(v) for v in periods]).alias(period_name),
                         F.col(counts).alias(name))
    return (vectors.select(key, F.inline(pairs))
            .select(key, F.col(period_name).cast("int").alias(period_name),
                    F.col(name).cast("long").alias(name)))


def _as(c: str | Column, name: str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).alias(name)
