"""Streaming jobs: the final state equals the batch result, across restarts and batch sizes."""

from __future__ import annotations

import os

import pytest

from blotter.sources import tables
from blotter.streaming import jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (jobs.streaming_weekly_beat_counts, jobs.STREAMING_WEEKLY_BEAT_COUNTS_SQL),
    (jobs.streaming_arrest_hour_counts, jobs.STREAMING_ARREST_HOUR_COUNTS_SQL),
    (jobs.streaming_top_block_prefixes, jobs.STREAMING_TOP_BLOCK_PREFIXES_SQL),
    (jobs.streaming_report_upsert, jobs.STREAMING_REPORT_UPSERT_SQL),
    (jobs.streaming_service_request_weekly_counts, jobs.STREAMING_SERVICE_REQUEST_WEEKLY_COUNTS_SQL),
    (jobs.streaming_bar_block_close, jobs.STREAMING_BAR_BLOCK_CLOSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), sql, base)


def _deliveries(spark, base, name, n_files, folder):
    """Split a table into numbered delivery files in stored order."""
    from pyspark.sql import functions as F

    df = tables.read_table(spark, base, name)
    numbered = df.withColumn("_pos", F.monotonically_increasing_id())
    ordered = numbered.orderBy("_pos")
    parts = []
    total = df.count()
    step = -(-total // n_files)
    rows = ordered.collect()
    for i in range(n_files):
        chunk = rows[i * step:(i + 1) * step]
        part = spark.createDataFrame(chunk, numbered.schema).drop("_pos")
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def test_restart_resumes_without_double_counting(spark, sf0001, tmp_path):
    """Half of the deliveries, a stop, then the rest: same counts as one pass."""
    import shutil

    src = tmp_path / "src"
    staged = tmp_path / "staged"
    src.mkdir()
    parts = _deliveries(spark, sf0001, "crime_reports", 6, str(staged))
    root = str(tmp_path / "job")

    def deliver(paths):
        for p in paths:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(p, f), src / f"{os.path.basename(p)}-{f}")

    deliver(parts[:3])
    jobs.weekly_beat_counts_job(spark, str(src), root, max_files=1)
    deliver(parts[3:])
    again = jobs.weekly_beat_counts_job(spark, str(src), root, max_files=1)
    assert_same_rows(again, jobs.STREAMING_WEEKLY_BEAT_COUNTS_SQL, sf0001)
    # a rerun with nothing new changes nothing
    third = jobs.weekly_beat_counts_job(spark, str(src), root, max_files=1)
    assert sorted(third.collect()) == sorted(again.collect())


def test_scoring_follows_late_and_conflicting_bars(spark, sf0001, tmp_path):
    """One file at a time with a stop between equals one pass, and all rows equal those computed at once."""
    import shutil

    from pyspark.sql import functions as F

    from blotter.plans import trading

    bars = tables.trade_bars(spark, sf0001)
    model = jobs.fit_scoring_model(bars, str(tmp_path / "model"), before=2013)
    want = trading.score_profit(trading.PipelineModel.load(model), trading.complete_rows(trading.model_rows(bars)).where("year >= 2013"))
    src = tmp_path / "src"
    src.mkdir()
    shuffled = str(tmp_path / "shuffled")
    bars.repartition(5, F.rand(3)).write.parquet(shuffled)  # bars of a block arrive in any order
    files = sorted(f for f in os.listdir(shuffled) if f.endswith(".parquet"))
    assert len(files) == 5
    for stop in (2, 5):
        for name in files[:stop]:
            if not (src / name).exists():
                shutil.copy(os.path.join(shuffled, name), src / name)
        found = jobs.profit_scoring_job(spark, str(src), model, str(tmp_path / "job"), max_files=1, since=2013)
    rows = sorted(tuple(r) for r in found.select("trade_id", "bar_num", "actual", "prediction").collect())
    assert rows == sorted(tuple(r) for r in want.collect()) and len(rows) > 20


def test_scoring_without_a_model(spark, sf0001, tmp_path):
    assert jobs.fit_scoring_model(tables.trade_bars(spark, sf0001), str(tmp_path / "none"), before=1990) is None
    found = jobs.profit_scoring_job(spark, tables.table_path(sf0001, "trade_bars"), None, str(tmp_path / "job"))
    assert found.count() > 0 and found.where("prediction IS NOT NULL").count() == 0


RESTARTABLE = [
    ("crime_reports", jobs.weekly_beat_counts_job, jobs.STREAMING_WEEKLY_BEAT_COUNTS_SQL, None),
    ("crime_reports", jobs.arrest_hour_counts_job, jobs.STREAMING_ARREST_HOUR_COUNTS_SQL, None),
    ("crime_reports", jobs.report_upsert_job, jobs.STREAMING_REPORT_UPSERT_SQL, None),
    ("service_requests", jobs.request_week_counts_job, jobs.STREAMING_SERVICE_REQUEST_WEEKLY_COUNTS_SQL, None),
    ("trade_bars", jobs.block_close_job, jobs.STREAMING_BAR_BLOCK_CLOSE_SQL, None),
    ("crime_reports", jobs.prefix_counts_job, None, "prefix"),
]


@pytest.mark.parametrize("table,job,sql,kind", RESTARTABLE, ids=[r[1].__name__ for r in RESTARTABLE])
def test_every_job_resumes_after_a_stop(spark, odd_dir, tmp_path, table, job, sql, kind):
    """Two deliveries, a stop, three more: the final state equals the batch result on the dirty table."""
    import shutil

    from tests.oracle import duckdb_result

    src = tmp_path / "src"
    src.mkdir()
    parts = _deliveries(spark, odd_dir, table, 5, str(tmp_path / "staged"))
    root = str(tmp_path / "job")

    def deliver(paths):
        for p in paths:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(p, f), src / f"{os.path.basename(p)}-{f}")

    deliver(parts[:2])
    job(spark, str(src), root, max_files=1)
    deliver(parts[2:])
    final = job(spark, str(src), root, max_files=2)
    if sql is not None:
        assert_same_rows(final, sql, odd_dir)
    else:
        got = {r["prefix"]: r["n"] for r in final.collect()}
        want = duckdb_result(
            "WITH " + jobs._CURRENT + " SELECT substr(block, 1, 5) AS prefix, count(*) AS n FROM events "
            "WHERE block IS NOT NULL AND yr IN (2018, 2019, 2020) GROUP BY ALL", odd_dir)
        assert got == dict(zip(want["prefix"], want["n"]))
