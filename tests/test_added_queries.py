"""Analyses of incidents, places and trades compared with DuckDB."""

from __future__ import annotations

import os

import pytest

from blotter.plans import forecast as fc
from blotter.plans import incidents as inc
from blotter.plans import places, trading
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (inc.arrest_rate_by_beat_year, inc.ARREST_RATE_BY_BEAT_YEAR_SQL),
    (inc.beat_incident_density, inc.BEAT_INCIDENT_DENSITY_SQL),
    (inc.yearly_figures_as_published, inc.YEARLY_FIGURES_AS_PUBLISHED_SQL),
    (inc.late_report_nowcast, inc.LATE_REPORT_NOWCAST_SQL),
    (places.hot_block_concentration, places.HOT_BLOCK_CONCENTRATION_SQL),
    (trading.exit_rule_backtest, trading.EXIT_RULE_BACKTEST_SQL),
    (trading.portfolio_drawdown, trading.PORTFOLIO_DRAWDOWN_SQL),
    (trading.signal_rank_correlation, trading.SIGNAL_RANK_CORRELATION_SQL),
    (places.missing_beat_repair, places.MISSING_BEAT_REPAIR_SQL),
    (places.burglary_series, places.BURGLARY_SERIES_SQL),
    (places.incidents_near_vacant_buildings, places.INCIDENTS_NEAR_VACANT_BUILDINGS_SQL),
    (fc.request_incident_lagged_correlation, fc.REQUEST_INCIDENT_LAGGED_CORRELATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), sql, base)
