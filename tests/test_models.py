"""Laws of the learned queries: splits, baselines, fold bookkeeping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.functions.columns import abs_pct_error
from blotter.plans import forecast, trading


@pytest.fixture(scope="module")
def features(spark, sf001):
    return forecast.feature_rows(spark, sf001).cache()


def test_weekly_forecast_beats_training_mean(spark):
    # the mean baseline is only beaten reliably with enough rows per segment, so this runs at sf0.1
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), "sf0.1")
    features = forecast.feature_rows(spark, base).cache()
    result = {r["segment"]: r for r in forecast.weekly_forecast_mse(spark, base).collect()}
    assert set(result) == {"all", "violent"}
    for name, cond in forecast.forecast_segments().items():
        rows = features.where(cond)
        r = result[name]
        assert r["n_train"] + r["n_test"] == rows.count()
        if rows.count() >= 1000:
            assert abs(r["n_test"] / rows.count() - 0.25) <= 0.03
        split = forecast.split_rows(rows)
        mean = split.where("role = 'train'").agg(F.avg("next_n")).first()[0]
        baseline = split.where("role = 'test'").agg(F.avg((F.col("next_n") - mean) ** 2)).first()[0]
        assert r["mse"] < baseline


def test_count_predictions_stay_in_training_range(spark, sf001, features):
    preds = forecast.weekly_count_predictions(spark, sf001).cache()
    split = forecast.split_rows(features)
    test_keys = split.where("role = 'test'").select(*forecast.PANEL_KEYS)
    assert preds.select(*forecast.PANEL_KEYS).subtract(test_keys).count() == 0
    assert preds.count() == test_keys.count()
    lo, hi = split.where("role = 'train'").agg(F.min("next_n"), F.max("next_n")).first()
    assert preds.where((F.col("prediction") < lo - 1e-9) | (F.col("prediction") > hi + 1e-9)).count() == 0


def test_forecast_vs_naive_naive_part_is_exact(spark, sf001, features):
    got = {r["segment"]: r for r in forecast.forecast_vs_naive(spark, sf001).collect()}
    for name, cond in forecast.forecast_segments().items():
        test = forecast.split_rows(features.where(cond)).where("role = 'test'")
        naive = test.agg(F.avg(((F.col("next_n") - F.col("n")).cast("double")) ** 2)).first()[0]
        assert got[name]["naive_mse"] == pytest.approx(naive)
        assert got[name]["model_mse"] >= 0


@pytest.fixture(scope="module")
def backtest(spark, sf001):
    folds, preds = trading.backtest(spark, trading.tables.trade_bars(spark, sf001))
    return folds.cache(), preds.cache()


def test_backtest_fold_rules(spark, sf001, backtest):
    folds, preds = backtest
    counts = {(r["train_year"], r["train_months"]): r for r in trading.fold_row_counts(spark, sf001).collect()}
    rows = folds.collect()
    assert len(rows) == 16
    scored = {(r["train_year"], r["train_months"]): r["n"] for r in
              preds.where(F.col("actual") != 0).groupBy("train_year", "train_months").agg(F.count("*").alias("n")).collect()}
    for r in rows:
        key = (r["train_year"], r["train_months"])
        empty = counts[key]["n_train"] == 0 or scored.get(key, 0) == 0
        assert (r["mape"] is None) == empty
        if r["mape"] is not None:
            assert r["mape"] >= 0


def test_fold_predictions_reproduce_fold_mape(spark, sf001, backtest):
    folds, preds = backtest
    means = {(r[0], r[1]): r[2] for r in preds.groupBy("train_year", "train_months")
             .agg(F.avg(abs_pct_error("actual", "prediction"))).collect()}
    for r in folds.collect():
        key = (r["train_year"], r["train_months"])
        if r["mape"] is not None:
            assert means[key] == pytest.approx(r["mape"])


def test_expanding_window_counts_are_exact(spark, sf001):
    out = trading.expanding_window_backtest(spark, sf001).collect()
    assert len(out) == 84
    rows = trading.complete_rows(trading.model_rows(trading.tables.trade_bars(spark, sf001)))
    month = F.col("year") * 12 + F.col("month")
    per = {r[0]: r[1] for r in rows.groupBy(month).count().collect() if r[0] is not None}
    for r in out:
        m = r["test_year"] * 12 + r["test_month"]
        assert r["n_test"] == per.get(m, 0)
        assert r["n_train"] == sum(v for k, v in per.items() if k < m)
        assert (r["mape"] is None) or r["mape"] >= 0


def test_fold_importances_sum_to_one(spark, sf001):
    out = trading.backtest_feature_importance(spark, sf001).collect()
    folds = {}
    for r in out:
        folds.setdefault((r["train_year"], r["train_months"]), []).append(r)
    counts = {(r["train_year"], r["train_months"]): r["n_train"] for r in trading.fold_row_counts(spark, sf001).collect()}
    assert set(folds) == {k for k, n in counts.items() if n > 0}
    for rows in folds.values():
        assert len(rows) == len(trading.MODEL_FEATURES)
        assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-6) or sum(r["importance"] for r in rows) == 0
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))


def test_recursive_forecast_starts_after_each_series_last_week(spark, sf001):
    from blotter.functions.columns import iso_week, iso_year
    from blotter.sources import tables

    out = forecast.recursive_multi_week_forecast(spark, sf001).cache()
    dense = forecast.dense_weekly_panel(tables.crime_reports(spark, sf001))
    last = dense.groupBy(*forecast.SERIES_KEYS).agg(F.date_add(F.max("monday"), 7).alias("monday"))
    first = last.select(*forecast.SERIES_KEYS, iso_year("monday").alias("year"), iso_week("monday").alias("week"))
    starts = out.where("step = 1").select(*first.columns)
    assert sorted(map(tuple, starts.collect())) == sorted(map(tuple, first.collect()))
    assert out.count() == first.count() * forecast.HORIZON


def test_forecast_inputs_move_on_by_one_week(spark):
    import datetime

    lags = list(range(10, 10 + forecast.LAGS))
    week, columns = datetime.date(2020, 12, 21), ["violent", "beat", "monday", "n", "exo_n", *forecast.LAG_COLUMNS]
    panel = spark.createDataFrame([(1, "0111", week - datetime.timedelta(7), 99, 99, *lags), (1, "0111", week, 5, 3, *lags)], columns)
    first = forecast.last_inputs(panel)
    assert tuple(first.select(*columns[2:]).first()) == (week, 5.0, 3.0, *map(float, lags))
    weekly = spark.createDataFrame([(2020, 53, 7)], "year int, week int, n bigint")
    second = forecast.next_inputs(first.withColumn("prediction", F.lit(6.5)), weekly)
    assert tuple(second.select(*columns[2:]).first()) == (week + datetime.timedelta(7), 6.5, 7.0, 5.0, *map(float, lags[:-1]))
    third = forecast.next_inputs(second.withColumn("prediction", F.lit(1.0)), weekly)
    assert third.select("exo_n", "lag1").first() == (0.0, 6.5)


def test_feature_importance_is_a_distribution(spark, sf001):
    rows = forecast.forest_feature_importance(spark, sf001).collect()
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-6)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert {r["input"] for r in rows} >= set(forecast.NUMERIC)
