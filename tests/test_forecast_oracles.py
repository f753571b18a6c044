"""Weekly forecasting inputs compared with their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from blotter.plans import forecast as fc
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (fc.weekly_service_request_counts, fc.WEEKLY_SERVICE_REQUEST_COUNTS_SQL),
    (fc.weekly_class_beat_counts, fc.WEEKLY_CLASS_BEAT_COUNTS_SQL),
    (fc.weekly_beat_features, fc.WEEKLY_BEAT_FEATURES_SQL),
    (fc.weekly_beat_features_iso, fc.WEEKLY_BEAT_FEATURES_ISO_SQL),
    (fc.weekly_dense_panel, fc.WEEKLY_DENSE_PANEL_SQL),
    (fc.calendar_lag_features, fc.CALENDAR_LAG_FEATURES_SQL),
    (fc.beat_frequency_index, fc.BEAT_FREQUENCY_INDEX_SQL),
    (fc.hashed_train_test_split, fc.HASHED_TRAIN_TEST_SPLIT_SQL),
    (fc.naive_forecast_mse, fc.NAIVE_FORECAST_MSE_SQL),
    (fc.requests_incidents_weekly_correlation, fc.REQUESTS_INCIDENTS_WEEKLY_CORRELATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), sql, base)


@pytest.mark.parametrize("query,sql", [
    (fc.weekly_dense_panel, fc.WEEKLY_DENSE_PANEL_SQL),
    (fc.calendar_lag_features, fc.CALENDAR_LAG_FEATURES_SQL),
    (fc.request_incident_lagged_correlation, fc.REQUEST_INCIDENT_LAGGED_CORRELATION_SQL),
], ids=["dense_panel", "calendar_lags", "lagged_correlation"])
def test_results_do_not_depend_on_the_session_zone(spark, query, sql):
    base = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert_same_rows(query(spark, base), sql, base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
