"""Single-pass approximate summaries with small, mergeable state.

All of them are Spark's built-in sketch aggregates, which run a partial
aggregate per task and merge sketches after the shuffle, so the state per
group is fixed by the sketch size, not by the data:

* heavy hitters: ``approx_top_k`` (a frequent-items sketch);
* distinct counts: ``hll_sketch_agg`` (HyperLogLog; exact while small);
* quantiles: ``percentile_approx`` (a Greenwald-Khanna summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import iso_week, iso_year
from blotter.plans.incidents import incident_events
from blotter.plans.trading import validated_bars
from blotter.sources import tables

# Items tracked by the frequent-items sketch; its count error stays below
# about 3.5 / ITEMS_TRACKED of the rows, well inside 0.001 of them.
ITEMS_TRACKED = 10000
HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def heavy_hitters(values: DataFrame, column: str, k: int = 10, tracked: int = ITEMS_TRACKED) -> DataFrame:
    """Up to k most frequent values of ``column`` with their estimated counts."""
    top = values.agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias(column),
                                                F.col("count").cast("double").alias("est_n"))


def approx_top_block_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate ten most frequent block prefixes over every delivered row, in one pass."""
    rows = tables.crime_reports(spark, base_dir).where(F.col("block").isNotNull())
    return heavy_hitters(rows.select(F.substring("block", 1, 5).alias("prefix")), "prefix")


def approx_distinct_blocks_per_beat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct block addresses per beat (HyperLogLog per beat)."""
    rows = tables.crime_reports(spark, base_dir).where(F.col("beat").isNotNull())
    sketch = F.hll_sketch_agg(F.col("block"), HLL_LG_K)
    return rows.groupBy("beat").agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_blocks"))


def approx_weekly_count_median_by_beat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each beat's weekly incident counts."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat"])
    timed = events.where(F.col("beat").isNotNull() & F.col("occurred").isNotNull())
    weekly = timed.groupBy("beat", iso_year("occurred").alias("iso_year"),
                           iso_week("occurred").alias("week")).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9], QUANTILE_ACCURACY)
    return (weekly.groupBy("beat").agg(F.count(F.lit(1)).alias("weeks"), q.alias("_q"))
            .select("beat", "weeks", F.col("_q")[0].cast("long").alias("q50"),
                    F.col("_q")[1].cast("long").alias("q90")))


def approx_profit_quantiles_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar month of valid bars, the exact count and approximate profit deciles and median."""
    bars = validated_bars(tables.trade_bars(spark, base_dir))
    dated = bars.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    q = F.percentile_approx("profit", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (dated.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("year", "month", "n", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q90")))
