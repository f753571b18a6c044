"""Ingest, current-state and audit jobs compared with their DuckDB statements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import ingest
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (ingest.incident_ingest, ingest.INCIDENT_INGEST_SQL),
    (ingest.incident_quarantine, ingest.INCIDENT_QUARANTINE_SQL),
    (ingest.incident_current_snapshot, ingest.INCIDENT_CURRENT_SNAPSHOT_SQL),
    (ingest.incremental_report_merge, ingest.INCREMENTAL_REPORT_MERGE_SQL),
    (ingest.report_version_audit, ingest.REPORT_VERSION_AUDIT_SQL),
    (ingest.service_request_ingest, ingest.SERVICE_REQUEST_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), sql, base)


def test_ingest_and_quarantine_partition_the_versions(spark, odd_dir):
    from blotter.sources import tables

    versions = ingest.report_versions(tables.crime_reports(spark, odd_dir))
    good = ingest.incident_ingest(spark, odd_dir).select("report_id", "updated_on")
    bad = ingest.incident_quarantine(spark, odd_dir).select("report_id", "updated_on")
    assert good.count() + bad.count() == versions.count()
    assert good.join(bad, ["report_id", "updated_on"]).count() == 0


def test_merge_resumes_and_replays_without_change(spark, sf0001, tmp_path):
    from blotter.operators.keyed import KeyedTable, delivery_slices
    from pyspark.sql import functions as F
    from blotter.sources import tables

    reports = tables.crime_reports(spark, sf0001)
    root = str(tmp_path / "merge")
    slices = delivery_slices(reports, F.year("updated_on"))
    first = KeyedTable(spark, root, reports.schema, "report_id", "updated_on")
    first.apply(slices[:3])
    # a new process picks up the same folder and resumes after the third delivery
    again = KeyedTable(spark, root, reports.schema, "report_id", "updated_on")
    assert again.applied() == [d for d, _ in slices[:3]]
    final = again.apply(slices)
    assert again.applied() == [d for d, _ in slices]
    before = sorted(final.collect())
    replayed = again.merge(slices[0][1], "replay")
    assert sorted(replayed.collect()) == before


def test_merge_survives_a_stop_between_data_and_log(spark, tmp_path, monkeypatch):
    from blotter.operators.keyed import KeyedTable

    def rows(*values):
        return spark.createDataFrame(list(values), "id int, at int, state string")

    root = str(tmp_path / "stopped")
    table = KeyedTable(spark, root, rows((1, 1, "a")).schema, "id", "at")
    table.merge(rows((1, 1, "a"), (2, 1, "b"), (3, 1, "c")), "first")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the log row")

    with monkeypatch.context() as patched:
        patched.setattr(table, "_record", stop)
        with pytest.raises(RuntimeError):
            table.merge(table.current(), "second")
    again = KeyedTable(spark, root, table.schema, "id", "at")
    assert again.applied() == ["first"]
    # an equal ordering value does not replace the stored row, a later one does
    final = again.merge(rows((1, 1, "other"), (2, 2, "later")), "second")
    assert sorted(map(tuple, final.collect())) == [(1, 1, "a"), (2, 2, "later"), (3, 1, "c")]
    final = again.merge(rows((4, 1, "new"), (5, 1, "new")), "third")  # outnumbers the first table, so it is rewritten
    assert again._live()[0]["whole"] and len(again._live()) == 1 and final.count() == 5
    assert again.applied() == ["first", "second", "third"]


def test_new_keys_do_not_rewrite_the_table(spark, tmp_path):
    from blotter.operators.keyed import KeyedTable

    deliveries = [(str(n), spark.range(100 * n, 100 * n + 105).select("id", F.lit(n).alias("at"))) for n in range(6)]
    table = KeyedTable(spark, str(tmp_path / "new_keys"), deliveries[0][1].schema, "id", "at")
    assert table.apply(deliveries).count() == 605
    assert [r["rows"] for r in table._log_rows()] == [105] * 6
    assert table.merge(deliveries[0][1], "replay").where("at = 0").count() == 100
    for n in range(6, 9):  # the same keys again and again do
        table.merge(spark.range(600).select("id", F.lit(n).alias("at")), str(n))
    assert sum(r["rows"] for r in table._live()) < 2 * 605 and table.current().where("at = 8").count() == 600
