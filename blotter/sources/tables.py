"""Declared schemas of the input tables and readers that use them.

Tables are read with a declared schema, never an inferred one, so a
malformed file fails fast instead of silently changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.functions.columns import SIGNAL_COLUMNS

CRIME_REPORTS_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("occurred_at", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.StringType()),
    T.StructField("domestic", T.StringType()),
    T.StructField("beat", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.IntegerType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("x_coordinate", T.DoubleType()),
    T.StructField("y_coordinate", T.DoubleType()),
    T.StructField("year", T.StringType()),
    T.StructField("updated_on", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

SERVICE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_number", T.StringType()),
    T.StructField("request_type", T.StringType()),
    T.StructField("received_date", T.StringType()),
    T.StructField("street_number", T.IntegerType()),
    T.StructField("street_direction", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("building_state", T.StringType()),
    T.StructField("vacant_due_to_fire", T.BooleanType()),
    T.StructField("people_using", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.IntegerType()),
    T.StructField("police_district", T.IntegerType()),
    T.StructField("comments", T.StringType()),
])

TRADE_BARS_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("bar_num", T.IntegerType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("profit", T.DoubleType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in SIGNAL_COLUMNS]
)

BEATS_SCHEMA = T.StructType([
    T.StructField("beat", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("sector", T.IntegerType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("opened_year", T.IntegerType()),
    T.StructField("retired_year", T.IntegerType()),
])

SCHEMAS = {
    "crime_reports": CRIME_REPORTS_SCHEMA,
    "service_requests": SERVICE_REQUESTS_SCHEMA,
    "trade_bars": TRADE_BARS_SCHEMA,
    "beats": BEATS_SCHEMA,
}

#: Columns that identify and order the rows of a table, without which a row is worthless.
REQUIRED = {
    "crime_reports": ("report_id", "updated_on"),
    "service_requests": (),
    "trade_bars": ("trade_id", "bar_num"),
    "beats": ("beat",),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def crime_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crime_reports")


def service_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "service_requests")


def trade_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_bars")


def beats(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "beats")


def literal_table(spark: SparkSession, values, name: str, dtype: str = "int") -> DataFrame:
    """A one-column table of the given values (periods, years, labels) for joins and grids."""
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")
