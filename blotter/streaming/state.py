"""How the streaming jobs keep their results.

Every job ends in a keyed table into which each micro-batch merges its rows: the current
version of each report, or the newest figures of each week or block. So what a batch
writes follows its own size. Counts over current reports are added up when they are
read, and a revision moves a report from one count to another by replacing its row.

What has to be remembered per block of bars is a streaming aggregation, kept in Spark's
own state store. A micro-batch replayed after a stop finds its id already merged and
changes nothing; Spark's checkpoint holds the source offsets and the aggregation's state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.keyed import KeyedTable


class UpsertSink:
    """foreachBatch sink merging rows into a keyed table; the later ``order`` value wins."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str | Sequence[str],
                 order: str):
        self.table = KeyedTable(spark, root, schema, key, order)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in self.table.applied():
            return
        self.table.merge(batch, str(batch_id))

    def result(self) -> DataFrame:
        return self.table.current()


class NewestSink(UpsertSink):
    """foreachBatch sink keeping, per key, the row that the latest micro-batch gave for it.

    ``schema`` may have a boolean column ``present``: rows where it is false take their key out
    of the result. ``prepare`` turns a micro-batch into such rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str],
                 prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch):
        super().__init__(spark, root, T.StructType([*schema.fields, T.StructField("_batch", T.LongType())]), key, "_batch")
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(self.prepare(batch).withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    def result(self) -> DataFrame:
        rows = self.table.current().drop("_batch")
        return rows.where("present").drop("present") if "present" in rows.columns else rows


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append") -> None:
    """Process everything the source holds now, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None
                  ) -> DataFrame:
    """Parquet files at ``path`` (a folder of deliveries or one file) as a stream.

    The last character is wrapped as a one-character glob, which matches the
    same path and lets a single file be used as a source.
    """
    pattern = path.rstrip("/")
    pattern = pattern[:-1] + "[" + pattern[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)
