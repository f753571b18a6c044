"""Incident analyses compared with their DuckDB statements, on clean and dirty tables."""

from __future__ import annotations

import os

import pytest

from blotter.plans import incidents as inc
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (inc.incident_calendar_parts, inc.INCIDENT_CALENDAR_PARTS_SQL),
    (inc.monthly_incident_profile, inc.MONTHLY_INCIDENT_PROFILE_SQL),
    (inc.arrest_hour_profile, inc.ARREST_HOUR_PROFILE_SQL),
    (inc.arrest_weekday_profile, inc.ARREST_WEEKDAY_PROFILE_SQL),
    (inc.arrest_month_profile, inc.ARREST_MONTH_PROFILE_SQL),
    (inc.arrest_hour_weekday_profile, inc.ARREST_HOUR_WEEKDAY_PROFILE_SQL),
    (inc.monthly_profile_by_type, inc.MONTHLY_PROFILE_BY_TYPE_SQL),
    (inc.monthly_profile_zero_filled, inc.MONTHLY_PROFILE_ZERO_FILLED_SQL),
    (inc.yearly_incident_counts, inc.YEARLY_INCIDENT_COUNTS_SQL),
    (inc.incident_counts_by_type_year, inc.INCIDENT_COUNTS_BY_TYPE_YEAR_SQL),
    (inc.top_block_prefixes, inc.TOP_BLOCK_PREFIXES_SQL),
    (inc.top_block_prefixes_by_year, inc.TOP_BLOCK_PREFIXES_BY_YEAR_SQL),
    (inc.beat_pair_correlation, inc.BEAT_PAIR_CORRELATION_SQL),
    (inc.beat_correlation_matrix, inc.BEAT_CORRELATION_MATRIX_SQL),
    (inc.district_pair_correlation, inc.DISTRICT_PAIR_CORRELATION_SQL),
    (inc.beat_year_dense_counts, inc.BEAT_YEAR_DENSE_COUNTS_SQL),
    (inc.distinct_beats, inc.DISTINCT_BEATS_SQL),
    (inc.top_beats_by_violent_count, inc.TOP_BEATS_BY_VIOLENT_COUNT_SQL),
    (inc.unknown_beat_incidents, inc.UNKNOWN_BEAT_INCIDENTS_SQL),
    (inc.inactive_beat_years, inc.INACTIVE_BEAT_YEARS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), sql, base)
