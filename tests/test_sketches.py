"""Approximate summaries checked against exact answers within their stated error."""

from __future__ import annotations

import math
import os

import pytest

from blotter.plans import sketches
from tests.conftest import data_root
from tests.oracle import duckdb_result


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def test_heavy_hitters_within_bound(spark, base):
    got = {r["prefix"]: r["est_n"] for r in sketches.approx_top_block_prefixes(spark, base).collect()}
    exact = duckdb_result("SELECT substr(block, 1, 5) AS p, count(*) AS n FROM crime_reports "
                          "WHERE block IS NOT NULL GROUP BY p ORDER BY n DESC", base)
    total = exact["n"].sum()
    true = dict(zip(exact["p"], exact["n"]))
    kth = exact["n"].iloc[9]
    assert 0 < len(got) <= 10
    for p, est in got.items():
        assert abs(est - true[p]) <= 0.001 * total
        assert true[p] >= kth - 0.002 * total
    for p, n in true.items():
        if n > kth + 0.002 * total:
            assert p in got


def test_distinct_blocks_within_bound(spark, base):
    got = {r["beat"]: r["est_blocks"] for r in sketches.approx_distinct_blocks_per_beat(spark, base).collect()}
    exact = duckdb_result("SELECT beat, count(DISTINCT block) AS d FROM crime_reports "
                          "WHERE beat IS NOT NULL GROUP BY beat", base)
    assert set(got) == set(exact["beat"])
    within5 = 0
    for beat, d in zip(exact["beat"], exact["d"]):
        est = got[beat]
        if d <= 20:
            assert est == d
        if d > 100:
            assert abs(est - d) <= 0.10 * d
        within5 += abs(est - d) <= 0.05 * d
    assert within5 >= 0.95 * len(exact)


def _rank_ok(values, q, p):
    values = sorted(values)
    n = len(values)
    lo = sum(v < q for v in values)
    hi = sum(v <= q for v in values)
    target = p * n
    slack = 0.01 * n + 1
    return q in values and (lo - slack <= target <= hi + slack)


def test_weekly_count_quantiles(spark, sf001):
    from blotter.plans.incidents import incident_events
    from blotter.sources import tables
    from pyspark.sql import functions as F

    got = {r["beat"]: r for r in sketches.approx_weekly_count_median_by_beat(spark, sf001).collect()}
    ev = incident_events(tables.crime_reports(spark, sf001), ["beat"]).where(
        F.col("beat").isNotNull() & F.col("occurred").isNotNull())
    weekly = ev.groupBy("beat", F.extract(F.lit("YEAROFWEEK"), "occurred").alias("y"),
                        F.weekofyear("occurred").alias("w")).count()
    per_beat = {}
    for r in weekly.collect():
        per_beat.setdefault(r["beat"], []).append(r["count"])
    assert set(got) == set(per_beat)
    for beat, counts in per_beat.items():
        row = got[beat]
        assert row["weeks"] == len(counts)
        assert _rank_ok(counts, row["q50"], 0.5)
        assert _rank_ok(counts, row["q90"], 0.9)


def test_profit_quantiles(spark, odd_dir):
    from blotter.plans.trading import validated_bars
    from blotter.sources import tables

    got = {(r["year"], r["month"]): r for r in sketches.approx_profit_quantiles_by_month(spark, odd_dir).collect()}
    bars = validated_bars(tables.trade_bars(spark, odd_dir)).where("year IS NOT NULL AND month IS NOT NULL")
    per_month = {}
    for r in bars.select("year", "month", "profit").collect():
        per_month.setdefault((r["year"], r["month"]), []).append(r["profit"])
    assert set(got) == set(per_month)
    for key, values in per_month.items():
        row = got[key]
        assert row["n"] == len(values)
        for p, name in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            assert not math.isnan(row[name])
            assert _rank_ok(values, row[name], p)
