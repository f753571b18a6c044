"""Values and row order of queries that no single SQL statement covers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import forecast, incidents, trading
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_tests(spark, folder):
    base = os.path.join(data_root(), folder)
    result = incidents.period_chi_square(spark, base)
    assert_same_rows(result.drop("p_value"), incidents.PERIOD_CHI_SQUARE_SQL, base)
    assert_same_rows(incidents.period_homogeneity_test(spark, base).select("statistic", "dof"),
                     incidents.PERIOD_HOMOGENEITY_TEST_SQL, base)


def test_rows_come_in_the_order_of_their_calendar_column(spark, sf001):
    for query in (incidents.monthly_incident_profile, incidents.arrest_hour_profile,
                  incidents.arrest_weekday_profile, incidents.arrest_month_profile):
        keys = [r[0] for r in query(spark, sf001).collect()]
        assert len(keys) > 6 and keys == sorted(keys, key=lambda k: (k is not None, k)), query.__name__
    years = [r["year"] for r in incidents.period_chi_square(spark, sf001).collect()]
    assert years == list(range(2004, 2018))


def test_yearly_beat_vectors_follow_the_beats(spark, sf001):
    cells = duckdb_result(incidents.BEAT_YEAR_DENSE_COUNTS_SQL, sf001).sort_values("beat")
    want = {int(year): part["n"].tolist() for year, part in cells.groupby("year")}
    assert {r["year"]: r["counts"] for r in incidents.yearly_beat_count_vectors(spark, sf001).collect()} == want


def test_report_bundle_lists_what_it_wrote(spark, sf0001):
    reports = {r["report"]: r for r in incidents.descriptive_report_bundle(spark, sf0001).collect()}
    pairs = incidents.beat_pair_correlation(spark, sf0001).count()
    assert reports["beat_pair_correlation"]["result_rows"] == pairs
    assert reports["period_chi_square"]["result_rows"] == incidents.period_chi_square(spark, sf0001).count()
    assert reports["top_block_prefixes"]["result_rows"] == incidents.top_block_prefixes(spark, sf0001).count()
    assert spark.read.text(reports["beat_pair_correlation"]["path"]).count() >= pairs


def test_feature_vectors_end_with_the_numbers_of_their_row(spark, sf0001):
    rows = forecast.feature_rows(spark, sf0001)
    both = forecast.weekly_feature_vectors(spark, sf0001).join(rows, list(forecast.PANEL_KEYS))
    tail = F.slice("features", -len(forecast.NUMERIC), len(forecast.NUMERIC))
    assert both.count() == rows.count() > 0
    assert both.where(tail != F.array(*[F.col(c).cast("double") for c in forecast.NUMERIC])).count() == 0


def test_district_errors_come_from_a_fit_of_the_district_alone(spark, sf001):
    result = {r["segment"]: r for r in forecast.forecast_mse_by_district(spark, sf001).collect()}
    rows = forecast.feature_rows(spark, sf001)
    sizes = {r[0]: r[1] for r in rows.groupBy(F.substring("beat", 1, 2)).count().collect()}
    assert {k: r["n_train"] + r["n_test"] for k, r in result.items()} == sizes
    name = max(sizes, key=sizes.get)
    scored, _, _ = forecast.fit_segment(rows.where(F.substring("beat", 1, 2) == name))
    error = scored.agg(F.avg((F.col("actual") - F.col("prediction")) ** 2)).first()[0]
    assert abs(error - result[name]["mse"]) < 1e-9


def test_backtest_summary_and_search_agree_with_the_folds(spark, sf0001):
    mapes = [r["mape"] for r in trading.walk_forward_backtest(spark, sf0001).collect() if r["mape"] is not None]
    summary = trading.backtest_summary(spark, sf0001).first()
    assert summary["n_folds"] == len(mapes) > 0
    assert abs(summary["avg_mape"] - sum(mapes) / len(mapes)) < 1e-9
    assert (summary["min_mape"], summary["max_mape"]) == pytest.approx((min(mapes), max(mapes)))
    points = trading.forest_parameter_search(spark, sf0001, grid=((5, 2), (20, 5))).orderBy("rank").collect()
    assert [p["rank"] for p in points] == [1, 2] and points[0]["avg_mape"] <= points[1]["avg_mape"]
    default = next(p for p in points if p["num_trees"] == 20)
    assert default["avg_mape"] == pytest.approx(summary["avg_mape"])


def test_a_fold_reads_the_folders_of_its_months(spark, sf0001):
    rows = trading.rows_by_month(trading.model_rows(trading.tables.trade_bars(spark, sf0001)))
    fold = rows.where(trading.in_months(trading.FOLDS[8].train))
    plan = fold._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    longer, _ = trading.backtest(spark, trading.tables.trade_bars(spark, sf0001), train_months=12, test_months=2,
                                 numTrees=2, maxDepth=2)
    assert [r["train_months"] for r in longer.collect()] == ["1-12"] * 8
