"""Small hand-built inputs with known answers, including malformed rows.

All rows here are made up for the tests; the malformed times, flags and
conflicting bars are deliberately corrupted input.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import columns as C
from blotter.operators import modeling, panel, stats
from blotter.plans import forecast, trading
from blotter.sources import csv, tables


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_csv_lines_with_repeated_header_and_quotes(spark, tmp_path):
    path = tmp_path / "records.csv"
    path.write_text('a,b\n1,"x, y"\na,b\n2,"say ""hi"", ok"\n3,\n')
    rows = csv.positional_records(spark, str(path), {0: ("a", "int"), 1: ("b", "string")}).orderBy("a").collect()
    assert [(r["a"], r["b"]) for r in rows] == [(1, "x, y"), (2, 'say "hi", ok'), (3, None)]
    lines = csv.text_scan(spark, str(path))
    split = csv.split_records(lines, {0: ("a", "int"), 1: ("b", "string")}, 2).orderBy("a").collect()
    assert [(r["a"], r["b"]) for r in split] == [(1, "x, y"), (2, 'say "hi", ok'), (3, None)]


def test_time_parsing_and_week_keys(spark, ansi):
    df = spark.createDataFrame([("03/04/2019 12:05:00 AM",), ("bad",), ("13/45/2012 10:00:00 PM",),
                                ("",), (None,)], "s string")
    got = [r[0] for r in df.select(C.parse_wallclock("s")).collect()]
    assert got == [dt.datetime(2019, 3, 4, 0, 5), None, None, None, None]
    days = spark.createDataFrame([(dt.date(2018, 12, 31),), (dt.date(2016, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    rows = days.select(F.year("d"), C.iso_year("d"), C.iso_week("d"), F.dayofweek("d")).collect()
    assert [tuple(r) for r in rows] == [(2018, 2019, 1, 2), (2016, 2015, 53, 6), (2024, 2024, 1, 1)]


def test_wallclock_kept_in_daylight_saving_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("03/10/2019 02:30:00 AM",), ("bad",)], "s string")
        rows = df.select(C.parse_wallclock("s").alias("t")).select("t", F.hour("t")).collect()
        assert tuple(rows[0]) == (dt.datetime(2019, 3, 10, 2, 30), 2)
        assert tuple(rows[1]) == (None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lenient_number_truncation(spark, ansi):
    df = spark.createDataFrame([("12.7",), ("-12.7",), ("abc",), ("1e3",), ("-0.4",), (None,)], "s string")
    assert [r[0] for r in df.select(C.truncate_int("s")).collect()] == [12, -12, None, 1000, 0, None]


def test_lenient_flags(spark, ansi):
    df = spark.createDataFrame([(" TRUE ",), ("Y",), ("n",), ("0",), ("maybe",), (None,)], "s string")
    assert [r[0] for r in df.select(C.lenient_flag("s")).collect()] == [True, True, False, False, None, None]


def test_profile_averages_only_cells_with_events(spark):
    rows = [(2019, 1)] * 4 + [(2020, 1)] * 2 + [(2019, 2)] * 3
    df = spark.createDataFrame(rows, "year int, month int")
    got = {r["month"]: r["avg_count"] for r in panel.mean_of_counts(df, "year", F.col("month"), "month").collect()}
    assert got == {1: 3.0, 2: 3.0}


def test_correlation_drops_constant_vectors(spark):
    vectors = spark.createDataFrame([("A", [0, 0, 0]), ("B", [1, 2, 4]), ("C", [2, 4, 9])], "k string, counts array<bigint>")
    corr = stats.pair_correlations(vectors, "k", tiles=3)
    ranked = stats.ranked_pairs(corr).collect()
    assert len(ranked) == 1 and (ranked[0]["key_a"], ranked[0]["key_b"]) == ("B", "C")
    assert abs(ranked[0]["r"] - 0.998625) < 1e-6
    full = {(r["key_a"], r["key_b"]): r["r"] for r in corr.collect()}
    assert len(full) == 9 and full[("A", "B")] is None and full[("B", "B")] == pytest.approx(1.0)


def test_correlation_matches_spark_ml(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.stat import Correlation

    data = {"a": [3, 1, 4, 1, 5], "b": [9, 2, 6, 5, 3], "c": [5, 8, 9, 7, 9]}
    vectors = spark.createDataFrame([(k, v) for k, v in data.items()], "k string, counts array<bigint>")
    ours = {(r["key_a"], r["key_b"]): r["r"] for r in stats.pair_correlations(vectors, "k").collect()}
    rows = [(Vectors.dense([data[k][i] for k in "abc"]),) for i in range(5)]
    matrix = Correlation.corr(spark.createDataFrame(rows, ["v"]), "v").collect()[0][0].toArray()
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            assert ours[(a, b)] == pytest.approx(matrix[i][j], abs=1e-12)


def test_chi_square_uniform_and_homogeneity(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([10, 20, 30, 20, 40, 60])], "year int, n bigint")
    r = stats.chi_square_uniform(counts).first()
    assert r["statistic"] == pytest.approx(53.333333, abs=1e-6) and r["dof"] == 5
    assert r["p_value"] == pytest.approx(2.872917e-10, rel=1e-5)
    table = spark.createDataFrame([(0, k, n) for k, n in enumerate([10, 20, 30])]
                                  + [(1, k, n) for k, n in enumerate([20, 40, 60])], "row int, col int, n bigint")
    h = stats.chi_square_homogeneity(table, "row", "col").first()
    assert h["statistic"] == pytest.approx(0.0, abs=1e-12) and h["dof"] == 2 and h["p_value"] == pytest.approx(1.0)


def test_recorded_period_counts(spark):
    first = [469392, 453728, 448131, 437036, 427086, 392751, 370379]
    second = [351852, 336102, 307247, 275475, 264370, 269343, 268564]
    counts = spark.createDataFrame([(2004 + i, n) for i, n in enumerate(first + second)], "year int, n bigint")
    r = stats.chi_square_uniform(counts).first()
    assert r["statistic"] == pytest.approx(210774.945555, abs=1e-5) and r["dof"] == 13 and r["p_value"] == 0.0
    table = spark.createDataFrame([(0, k, n) for k, n in enumerate(first)] + [(1, k, n) for k, n in enumerate(second)],
                                  "row int, col int, n bigint")
    h = stats.chi_square_homogeneity(table, "row", "col").first()
    assert h["statistic"] == pytest.approx(6054.336254, abs=1e-5) and h["dof"] == 6 and h["p_value"] == 0.0


def test_chi2_tail_against_known_values():
    assert stats.chi2_upper_tail(3.84145882, 1) == pytest.approx(0.05, rel=1e-6)
    assert stats.chi2_upper_tail(18.307038, 10) == pytest.approx(0.05, rel=1e-6)
    assert stats.chi2_upper_tail(0.0, 4) == 1.0


def test_lags_step_over_rows_and_drop_incomplete(spark):
    rows = [(0, "0111", 2019, w, w, None if w == 10 else 5) for w in range(1, 13) if w != 6]
    df = spark.createDataFrame(rows, "violent int, beat string, year int, week int, n bigint, exo_n bigint")
    got = forecast.complete_feature_rows(forecast.lag_features(df)).collect()
    assert len(got) == 1
    r = got[0]
    assert r["week"] == 11 and [r[f"lag{i}"] for i in range(1, 9)] == [10, 9, 8, 7, 5, 4, 3, 2] and r["next_n"] == 12


def _bars(spark, profits: dict[int, float], trade: int = 1):
    cols = [T.StructField(f.name, f.dataType) for f in tables.TRADE_BARS_SCHEMA.fields]
    rows = []
    for num, p in sorted(profits.items()):
        rows.append(tuple([trade, num, f"2014-07-{1 + num % 28:02d} 10:00:00", float(p)] + [0.0] * 28))
    return spark.createDataFrame(rows, T.StructType(cols))


def test_previous_block_features_follow_numeric_bar_order(spark):
    profits = {i + 1: v for i, v in enumerate([9, 10, -5, -20, 1, 2, 3, 4, 5, 6.5])}
    profits.update({n: float(n) for n in range(11, 32) if n != 20})
    rows = {r["bar_num"]: r for r in trading.model_rows(_bars(spark, profits)).collect()}
    assert set(rows) == set(range(11, 32)) - {20}
    for n in range(11, 20):
        assert (rows[n]["prev_last"], rows[n]["prev_mean"], rows[n]["prev_min"], rows[n]["prev_max"]) == (6, 1, -20, 10)
    for n in range(21, 31):
        assert rows[n]["prev_last"] is None and rows[n]["prev_mean"] is None
    assert (rows[31]["prev_last"], rows[31]["prev_mean"], rows[31]["prev_min"], rows[31]["prev_max"]) == (30, 25, 21, 30)


def test_changing_a_block_leaves_its_own_features_alone(spark):
    base = {n: float(n) for n in range(1, 31)}
    changed = dict(base)
    changed.update({n: -3.0 * n for n in range(11, 21)})
    a = {r["bar_num"]: r for r in trading.model_rows(_bars(spark, base)).collect()}
    b = {r["bar_num"]: r for r in trading.model_rows(_bars(spark, changed)).collect()}
    for n in range(11, 21):
        assert [a[n][f"prev_{s}"] for s in ("last", "mean", "min", "max")] == \
               [b[n][f"prev_{s}"] for s in ("last", "mean", "min", "max")]


def test_conflicting_and_copied_bars(spark):
    bars = _bars(spark, {n: float(n) for n in range(1, 11)})
    copy = bars.where("bar_num = 3")
    conflict = bars.where("bar_num = 5").withColumn("profit", F.lit(99.0))
    stray = bars.where("bar_num = 1").withColumn("bar_num", F.lit(0))
    dirty = bars.unionByName(copy).unionByName(conflict).unionByName(stray)
    from blotter.operators.bars import bars_of_blocks, rejected_bars, validated_blocks

    valid = bars_of_blocks(validated_blocks(dirty))
    assert sorted(r["bar_num"] for r in valid.collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 10]
    rejected = rejected_bars(dirty).collect()
    assert sorted((r["bar_num"], r["reason"]) for r in rejected) == [(0, "bad_bar_num"), (5, "conflict"), (5, "conflict")]
    assert len(rejected) + valid.count() + 1 == dirty.count()


def test_error_metrics(spark):
    df = spark.createDataFrame([(10, 8.0), (-4, -5.0), (0, 3.0)], "actual int, prediction double")
    m = modeling.mape(df, "actual").first()
    assert m["mape"] == pytest.approx(0.225) and m["n_scored"] == 2
    assert modeling.mse(df, "actual").first()["mse"] == pytest.approx(4.666667, abs=1e-6)


def test_fold_summary_of_recorded_backtest(spark):
    values = [0.9750909250057289, 0.9846612290154159, 1.0375420068053312, 0.9955778480124622,
              0.9126767899611419, 1.0933623240869301, 0.9207545734699569, 0.8507700374780873,
              0.87910962336064, 0.9491358568428547, 0.9045355553775817, 0.7929050559017237,
              0.6419880001118556, 0.9887827332950133, 0.9892291542298944, None]
    folds = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "fold int, mape double")
    s = modeling.metric_summary(folds).first()
    assert abs(s["avg_mape"] - 0.9277414475303077) <= 1e-12
    assert s["min_mape"] == 0.6419880001118556 and s["max_mape"] == 1.0933623240869301 and s["n_folds"] == 15


def test_walk_forward_fold_table(spark):
    folds = modeling.walk_forward_folds(spark, modeling.fold_calendar(2008, 2016)).collect()
    assert len(folds) == 16
    assert tuple(folds[0]) == (2008, "1-6", 2008, 7) and tuple(folds[-1]) == (2015, "7-12", 2016, 1)
    for f in folds:
        train_end = (f["train_year"], 6 if f["train_months"] == "1-6" else 12)
        assert (f["test_year"], f["test_month"]) > train_end


def test_fold_lengths_are_parameters(spark):
    first, second = modeling.fold_calendar(2008, 2010, train_months=12, test_months=3)
    assert first[:4] == (2008, "1-12", 2009, 1) and second[:4] == (2009, "1-12", 2010, 1)
    rows = spark.createDataFrame([(y, m) for y in (2008, 2009) for m in range(1, 13)], "year int, month int")
    roles = {(r["year"], r["month"], r["role"]) for r in modeling.assign_folds(rows, spark, [first]).collect()}
    assert roles == {(2008, m, "train") for m in range(1, 13)} | {(2009, m, "test") for m in (1, 2, 3)}


def test_label_lies_the_horizon_ahead(spark):
    df = spark.createDataFrame([(0, "0111", 2019, w, w * w) for w in range(1, 7)],
                               "violent int, beat string, year int, week int, n int")
    rows = forecast.lag_features(df, lags=1, label="ahead", horizon=3).orderBy("week").collect()
    assert [r["ahead"] for r in rows] == [16, 25, 36, None, None, None]


def test_hashed_split_is_stable_and_complete(spark):
    df = spark.range(4000).select((F.col("id") % 2).cast("int").alias("violent"),
                                  F.format_string("%04d", F.col("id") % 300).alias("beat"),
                                  (2001 + F.col("id") % 20).cast("int").alias("year"),
                                  (1 + F.col("id") % 53).cast("int").alias("week")).distinct()
    keys = list(forecast.PANEL_KEYS)
    a = modeling.hashed_split(df.repartition(3), keys).collect()
    b = modeling.hashed_split(df.repartition(7), keys).collect()
    assert sorted(a) == sorted(b) and len(a) == df.count()
    share = sum(r["role"] == "train" for r in a) / len(a)
    assert abs(share - 0.75) <= 3 / math.sqrt(len(a))


def test_chi2_expression_matches_python_tail(spark):
    cases = [(0.5, 1), (3.84145882, 1), (18.307038, 10), (53.333333, 5), (2.39, 6), (212.09, 13),
             (1e-3, 3), (40.0, 40), (120.5, 99), (0.0, 4), (7.0, 2)]
    df = spark.createDataFrame(cases, "s double, d int")
    got = [r[0] for r in df.select(stats.chi2_p_value(F.col("s"), F.col("d"))).collect()]
    for (s, d), p in zip(cases, got):
        want = stats.chi2_upper_tail(s, d)
        assert p == pytest.approx(want, rel=1e-9, abs=1e-300), (s, d, p, want)


def test_p_value_of_a_very_large_test(spark):
    from blotter.operators.stats import chi2_p_value

    row = spark.range(1).select(chi2_p_value(F.lit(1e6), F.lit(1_000_000)).alias("p")).first()
    assert row["p"] == pytest.approx(0.5, abs=1e-3)


def test_previous_mean_is_summed_in_bar_order(spark):
    from blotter.operators.bars import blocks_with_previous_stats

    profits = [0.1, 0.2, 0.3, 1e9, -1e9, 0.7, 0.11, 0.13, 0.17, 0.19, 1.0]
    expected = 0.0
    for p in profits[:10]:
        expected += p
    bars = spark.createDataFrame([(1, i, p) for i, p in enumerate(profits, 1)], "trade_id long, bar_num int, profit double")
    for order in ("bar_num", F.desc("bar_num"), "profit"):
        rows = blocks_with_previous_stats(bars.orderBy(order), ["trade_id", "bar_num"]).collect()
        assert [r["prev_mean"] for r in rows] == [expected / 10]
