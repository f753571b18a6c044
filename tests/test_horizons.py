"""Forecasts of the coming week and by horizon, and the profit model's spread and aging."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter.plans import forecast, trading
from blotter.sources import csv, tables
from tests.conftest import data_root
from tests.oracle import duckdb_result, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coming_week_starts_from_the_last_complete_one(spark, folder):
    base = os.path.join(data_root(), folder)
    found = forecast.next_week_forecast(tables.crime_reports(spark, base), tables.service_requests(spark, base)).toPandas()
    want = duckdb_result(forecast.NEXT_WEEK_INPUTS_SQL, base)
    assert rows_of(found, want.columns) == rows_of(want, want.columns)
    counts = duckdb_result(forecast.WEEKLY_DENSE_PANEL_SQL, base)["n"]
    assert found["prediction"].between(counts.min(), counts.max()).all() and found["prediction"].nunique() > 1


def test_horizons_split_by_the_week_they_foretell(spark, sf0001):
    """Row counts and the error of the current count, recomputed with pandas from the weekly panel."""
    found = {r["horizon"]: r for r in forecast.horizon_errors(
        tables.crime_reports(spark, sf0001), tables.service_requests(spark, sf0001), horizons=(1, 8)).collect()}
    weeks = duckdb_result(forecast.WEEKLY_DENSE_PANEL_SQL, sf0001)
    weeks["monday"] = [dt.date.fromisocalendar(int(y), int(w), 1) for y, w in zip(weeks.iso_year, weeks.week)]
    asked = {(r["year"], r["week"]) for r in forecast.weekly_requests(tables.service_requests(spark, sf0001), "iso").collect()}
    weeks = weeks.sort_values("monday")
    series = weeks.groupby(["violent", "beat"])
    for horizon in (1, 8):
        rows = weeks.assign(label=series["n"].shift(-horizon), earliest=series["n"].shift(8), foretold=series["monday"].shift(-horizon))
        rows = rows[[k in asked for k in zip(rows.iso_year, rows.week)]].dropna(subset=["label", "earliest"])
        test = rows[rows.monday >= dt.date(2016, 1, 4)]
        train = rows[rows.foretold < dt.date(2016, 1, 4)]
        assert (found[horizon]["n_train"], found[horizon]["n_test"]) == (len(train), len(test))
        assert found[horizon]["naive_mse"] == pytest.approx(((test.label - test.n) ** 2).mean())
        assert 0 < found[horizon]["mse"] < found[horizon]["naive_mse"]


def test_imported_times_keep_fractions(spark, tmp_path):
    """The export is made up: 12-hour times with and without fractions, and text with a line break."""
    names = tables.CRIME_REPORTS_SCHEMA.names
    table = tables.crime_reports(spark, os.path.join(data_root(), "sf0.001")).limit(1).select(
        *[F.lit(None).cast("string").alias(n) if n not in ("report_id", "updated_on", "block") else F.lit("").alias(n) for n in names])
    times = ["03/04/2019 12:05:00.250001 AM", "03/04/2019 12:05:00.5 PM", "03/04/2019 12:05:00 PM"]
    lines = table.withColumn("t", F.explode(F.array(*map(F.lit, times)))).withColumns(
        {"report_id": F.lit("7"), "updated_on": F.col("t"), "block": F.lit(' a "b",\nc ')}).drop("t")
    export = str(tmp_path / "export")
    (lines.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(export))
    rows = csv.import_table(spark, export, "crime_reports", str(tmp_path / "tables")).collect()
    assert sorted(r["updated_on"] for r in rows) == [
        dt.datetime(2019, 3, 4, 0, 5, 0, 250001), dt.datetime(2019, 3, 4, 12, 5), dt.datetime(2019, 3, 4, 12, 5, 0, 500000)]
    assert {r["block"] for r in rows} == {' a "b",\nc '}
    bad = str(tmp_path / "bad")
    lines.withColumn("updated_on", F.lit("2019-03-04")).write.option("header", True).option("escape", '"').csv(bad)
    with pytest.raises(PySparkException, match="updated_on"):
        csv.import_table(spark, bad, "crime_reports", str(tmp_path / "more"))


def test_spread_of_the_trees(spark, sf001):
    found = trading.fold_prediction_intervals(spark, sf001).toPandas()
    slack = 1e-6
    assert (found.tree_min <= found.prediction + slack).all() and (found.prediction <= found.tree_max + slack).all()
    assert (found.tree_sd <= (found.tree_max - found.tree_min) / 2 + slack).all() and (found.tree_sd > 0).any()
    labels = trading.previous_block_features_query(spark, sf001).select("profit").toPandas().profit
    assert found.tree_min.min() >= labels.min() and found.tree_max.max() <= labels.max()


def test_aging_counts_equal_those_of_the_folds(spark, sf001):
    cuts = (2012 * 12, 2012 * 12 + 6, 2030 * 12)
    found = trading.aging_errors(spark, tables.trade_bars(spark, sf001), cuts, train_months=(6, 12), test_months=2).toPandas()
    assert len(found) == 12 and found[found.test_year == 2030].mape.isna().all()
    folds = trading.fold_row_counts(spark, sf001).toPandas()
    both = found[(found.train_months == 6) & (found.age == 1)].merge(folds, on=["test_year", "test_month"])
    assert len(both) == 2 and (both.n_train_x == both.n_train_y).all() and (both.n_test_x == both.n_test_y).all()
    fitted = (found.n_train > 0) & (found.n_test > 0)
    assert fitted.any() and (found.mape.notna() == fitted).all() and found[fitted].mape.gt(0).all()
