"""Trading-bar jobs compared with their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from blotter.plans import trading as tr
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (tr.trade_bar_ingest, tr.TRADE_BAR_INGEST_SQL),
    (tr.bar_signal_truncation, tr.BAR_SIGNAL_TRUNCATION_SQL),
    (tr.bar_block_stats, tr.BAR_BLOCK_STATS_SQL),
    (tr.bar_rows_with_block_stats, tr.BAR_ROWS_WITH_BLOCK_STATS_SQL),
    (tr.incomplete_bar_blocks, tr.INCOMPLETE_BAR_BLOCKS_SQL),
    (tr.previous_block_features_query, tr.PREVIOUS_BLOCK_FEATURES_SQL),
    (tr.previous_block_features_untruncated, tr.PREVIOUS_BLOCK_FEATURES_UNTRUNCATED_SQL),
    (tr.walk_forward_fold_assignment, tr.WALK_FORWARD_FOLD_ASSIGNMENT_SQL),
    (tr.fold_row_counts, tr.FOLD_ROW_COUNTS_SQL),
    (tr.naive_block_mape, tr.NAIVE_BLOCK_MAPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), sql, base)


def test_quarantine_accounts_for_every_row(spark, odd_dir):
    from blotter.operators.bars import rejected_bars
    from blotter.sources import tables

    bars = tables.trade_bars(spark, odd_dir)
    rejected = rejected_bars(bars)
    valid = tr.validated_bars(bars)
    kept = bars.exceptAll(rejected.drop("reason"))
    assert rejected.count() + kept.count() == bars.count()
    assert kept.distinct().count() == valid.count()
    assert set(r["reason"] for r in rejected.select("reason").distinct().collect()) <= {
        "null_field", "bad_bar_num", "conflict"}
