"""CSV and text sinks read back exactly; literal tables; declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.sources import csv, sinks, tables


def test_csv_round_trip_keeps_quotes_commas_and_nulls(spark, tmp_path, odd_dir):
    current = (tables.crime_reports(spark, odd_dir)
               .select("report_id", "block", "location_description", "primary_type", "ward", "latitude")
               .limit(500))
    path = str(tmp_path / "out")
    sinks.csv_sink(current, path)
    back = csv.csv_scan(spark, path, schema=current.schema)
    norm = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in current.dtypes]
    assert sorted(back.collect()) == sorted(current.select(*norm).collect())
    untyped = csv.csv_scan(spark, path)
    assert all(t == "string" for _, t in untyped.dtypes)


def test_text_sink_keeps_order_and_header(spark, tmp_path):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    path = str(tmp_path / "report")
    sinks.text_sink(df, path, F.concat_ws("=", F.col("k").cast("string"), "v"), [F.col("k")], header="head")
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    lines = "".join(open(os.path.join(path, f)).read() for f in sorted(files)).splitlines()
    assert lines == ["head", "1=a", "2=b", "3=c"]


def test_literal_table_and_declared_schemas(spark, sf0001):
    years = tables.literal_table(spark, [2016, 2017], "year")
    assert [r["year"] for r in years.collect()] == [2016, 2017]
    for name, schema in tables.SCHEMAS.items():
        assert tables.read_table(spark, sf0001, name).schema == schema


def test_write_table_never_replaces_existing_output(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    path = str(tmp_path / "t")
    df = spark.range(3)
    sinks.write_table(df, path)
    with pytest.raises(AnalysisException):
        sinks.write_table(df, path)
    assert sinks.fresh_path(spark, "x") != sinks.fresh_path(spark, "x")
