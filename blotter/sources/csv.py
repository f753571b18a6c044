"""Comma-separated text sources.

``csv_scan`` reads files with a header through Spark's CSV reader.
``text_scan`` and ``split_records`` handle raw line files whose header line
repeats (files concatenated from several exports): the lines equal to the
header are dropped and each remaining line is parsed with the CSV rules,
commas inside quotes kept, doubled quotes unescaped, empty fields NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.sinks import write_table
from blotter.sources.tables import REQUIRED, SCHEMAS, table_path

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "false"}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options: str) -> DataFrame:
    """Read CSV files with a header line.

    With no schema every column is text, as exported; a declared schema
    types the columns at read time. Quotes inside fields are escaped by
    doubling them.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, **options})
    if schema is None:
        return reader.option("inferSchema", "false").csv(path)
    return reader.schema(schema).csv(path)


def import_table(spark: SparkSession, csv_path: str, name: str, tables_dir: str, **options: str) -> DataFrame:
    """Turn a CSV export into table ``name`` of ``tables_dir``, from which the analyses read.

    Columns are taken in the order of the table's declared schema, whatever the header
    calls them. Publication times have the export's 12-hour form, with or without fractions
    of a second. Text may hold line breaks, so each file is read by one task. Empty text is
    NULL; a missing or unreadable value in a column of ``REQUIRED`` fails the import. The table
    must not exist.
    """
    form = {"timestampNTZFormat": "MM/dd/yyyy hh:mm:ss[.SSSSSS] a", "multiLine": "true", **options}
    rows = csv_scan(spark, csv_path, SCHEMAS[name], **form)
    filled = {c: F.coalesce(F.col(c), F.raise_error(F.lit(f"{name}: no readable {c} in a row of {csv_path}"))
                            .cast(rows.schema[c].dataType)) for c in REQUIRED[name]}
    return write_table(rows.withColumns(filled), table_path(tables_dir, name))


def text_scan(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """Read raw lines and drop every line equal to the header.

    ``header`` defaults to the first line of the input, found with a
    one-row read.
    """
    lines = spark.read.text(path)
    if header is None:
        first = lines.limit(1).collect()
        if not first:
            return lines
        header = first[0][0]
    return lines.where(F.col("value") != F.lit(header))


def split_records(lines: DataFrame, picks: Mapping[int, tuple[str, str]], n_fields: int,
                  column: str = "value") -> DataFrame:
    """Parse CSV lines and keep fields by position.

    ``picks`` maps a 0-based field position to (name, Spark SQL type).
    Every field is first read as text; empty fields become NULL and picked
    fields are cast leniently, so bad text gives NULL.
    """
    names = [f"_f{i}" for i in range(n_fields)]
    schema = ", ".join(f"{n} STRING" for n in names)
    parsed = lines.select(F.from_csv(F.col(column), schema, {"escape": '"'}).alias("_r"))
    out = []
    for pos, (name, dtype) in picks.items():
        field = F.col(f"_r.{names[pos]}")
        field = F.when(field != F.lit(""), field)
        out.append((field if dtype == "string" else field.try_cast(dtype)).alias(name))
    return parsed.select(*out)


def positional_records(spark: SparkSession, path: str, picks: Mapping[int, tuple[str, str]],
                       header: list[str] | None = None) -> DataFrame:
    """Parse CSV files whose header line may repeat, keeping fields by position.

    Records are read with the CSV rules (commas and line breaks inside
    quotes kept, doubled quotes unescaped); every record equal, field by
    field, to the header is dropped, wherever it occurs. ``header`` defaults
    to the first record of the input. Empty fields are NULL, and picked
    fields are cast leniently (bad text gives NULL).
    """
    raw = (spark.read.option("header", "false").option("multiLine", "true")
           .option("escape", '"').option("inferSchema", "false").csv(path))
    names = raw.columns
    if header is None:
        first = raw.limit(1).collect()
        if not first:
            return raw.select(*[F.lit(None).cast(t).alias(n) for n, t in picks.values()])
        header = [first[0][c] for c in names]
    is_header = F.lit(True)
    for c, h in zip(names, header):
        is_header = is_header & F.col(c).eqNullSafe(F.lit(h))
    records = raw.where(~is_header)
    out = []
    for pos, (name, dtype) in picks.items():
        field = F.col(names[pos])
        field = F.when(field != F.lit(""), field)
        out.append((field if dtype == "string" else field.try_cast(dtype)).alias(name))
    return records.select(*out)
