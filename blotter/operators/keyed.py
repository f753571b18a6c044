"""A keyed table kept current by merging deliveries (upserts).

The table is an append-only set of folders, named by a log::

    <root>/data/<unique>/...   the newest row per key of one delivery, or a whole table
    <root>/log/...             one row per committed folder

A merge writes only the delivery's own rows, then appends a log row, which
commits them. A stop between the two leaves a folder that no log row names, and
a restart writes the delivery again to another one. Reading takes the latest row
per key over the folders since the last whole table. When the rows merged since
then outnumber it, and at least a fifth of all these rows are out of date, the current
rows are written as the next whole table. A table that mostly gets new keys is thus not
written again and again. Merging a delivery again changes nothing, because a row replaces the stored one only
when its ordering value is strictly later.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.versions import latest_per_key

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("delivery", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("whole", T.BooleanType()),
    T.StructField("rows", T.LongType()),
    T.StructField("keys", T.BinaryType()),  # a sketch that counts the distinct keys of several folders
])


class KeyedTable:
    """Versioned table keyed by ``key``, ordered by ``order`` for conflicts."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 key: str | Sequence[str], order: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = [key] if isinstance(key, str) else list(key)
        self.order = order
        self._rows: list[Row] | None = None

    # ------------------------------------------------------------------ log
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException:  # nothing committed yet: the log folder does not exist
            return None

    def _log_rows(self) -> list[Row]:
        """Committed folders by version; read once, then kept up to date by this writer."""
        if self._rows is None:
            log = self._log()
            self._rows = [] if log is None else log.orderBy("version").collect()
        return self._rows

    def applied(self) -> list[str]:
        """Deliveries merged so far, in the order they were applied."""
        return [r["delivery"] for r in self._log_rows() if r["delivery"] is not None]

    def version(self) -> int:
        return max((r["version"] for r in self._log_rows()), default=0)

    # ------------------------------------------------------------------ data
    def _live(self) -> list[Row]:
        """The last whole table and what was merged since."""
        rows = self._log_rows()
        return rows[max((i for i, r in enumerate(rows) if r["whole"]), default=0):]

    def current(self) -> DataFrame:
        """The table as of the last committed version (empty before the first)."""
        live, cols = self._live(), self.schema.names
        if not live:
            return self.spark.createDataFrame([], self.schema)
        parts = [self.spark.read.schema(self.schema).parquet(r["path"]) for r in live]
        if len(parts) == 1:
            return parts[0]
        # of rows with equal ordering values the one merged first stays
        ranked = [p.withColumn("_recency", F.struct(F.col(self.order), F.lit(-r["version"]).alias("age")))
                  for p, r in zip(parts, live)]
        return latest_per_key(reduce(DataFrame.unionByName, ranked), self.key, "_recency").select(*cols)

    def _write(self, table: DataFrame, delivery_id: str | None, whole: bool) -> None:
        path, written = f"{self.root}/data/{uuid.uuid4().hex}", Observation()
        (table.select(*self.schema.names)
         .observe(written, F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(F.xxhash64(*self.key)).alias("keys"))
         .write.mode("errorifexists").parquet(path))
        row = Row(version=self.version() + 1, delivery=delivery_id, path=path, whole=whole, **written.get)
        self._record(row)
        self._log_rows().append(row)

    def _record(self, row: Row) -> None:
        """Append the log row, which commits its folder."""
        values = [F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in _LOG_SCHEMA.fields]
        self.spark.range(0, 1, 1, 1).select(values).write.mode("append").parquet(f"{self.root}/log")

    def _outdated(self) -> bool:
        """Whether the rows merged since the last whole table outnumber it, and a fifth of all rows has later ones."""
        whole, *merged = self._live()
        rows = sum(r["rows"] for r in merged)
        if rows <= whole["rows"]:
            return False
        live = self._log().where(F.col("version") >= whole["version"])
        keys = live.agg(F.hll_sketch_estimate(F.hll_union_agg("keys"))).first()[0]
        return 5 * (keys or 0) <= 4 * (rows + whole["rows"])

    def commit(self, table: DataFrame, delivery_id: str) -> DataFrame:
        """Replace the table by ``table`` as the next version; returns the new current table."""
        self._write(table, delivery_id, whole=True)
        return self.current()

    def merge(self, delivery: DataFrame, delivery_id: str) -> DataFrame:
        """Upsert one delivery and commit it as the next version.

        A delivery row replaces the stored row of its key only when its
        ordering value is strictly later; within the delivery the newest row
        per key competes (copies pre-combined before the shuffle).
        """
        incoming = latest_per_key(delivery.select(*self.schema.names), self.key, self.order)
        self._write(incoming, delivery_id, whole=not self._log_rows())
        if self._outdated():
            self._write(self.current(), None, whole=True)
        return self.current()

    def apply(self, deliveries: Iterable[tuple[str, DataFrame]], resume: bool = True) -> DataFrame:
        """Merge deliveries in order; with ``resume``, skip those already in the log."""
        done = set(self.applied()) if resume else set()
        for delivery_id, rows in deliveries:
            if delivery_id in done:
                continue
            self.merge(rows, delivery_id)
        return self.current()


def upsert_latest(spark: SparkSession, rows: DataFrame, root: str,
                  key: str | Sequence[str], order: str, delivery_id: str = "all") -> DataFrame:
    """Upsert ``rows`` into a new keyed table at ``root`` and return the result."""
    table = KeyedTable(spark, root, rows.schema, key, order)
    return table.apply([(delivery_id, rows)])


def delivery_slices(df: DataFrame, by: F.Column) -> list[tuple[str, DataFrame]]:
    """Cut a table into deliveries by the values of ``by``, in ascending order.

    Only the distinct delivery labels (a handful of values) reach the driver.
    """
    labels = [r[0] for r in df.select(by.alias("_d")).distinct().orderBy("_d").collect()]
    return [(str(label), df.where(by == F.lit(label))) for label in labels if label is not None]
