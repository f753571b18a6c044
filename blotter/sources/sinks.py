"""Where results are written, and how.

Jobs write only below the session's shared checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names storage every executor
can reach. Each run writes to a fresh sub-folder, so a run never replaces
files it did not create, and a job that stops half-way leaves only
uncommitted output behind (Spark's file committer publishes a folder only
when the whole job succeeds).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). A session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for output ``name`` below :func:`work_dir`."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that later steps do not start over."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it.

    Reading back cuts the lineage: later steps start from the written files
    rather than recomputing the plan, and survive lost executors. A partitioned table has
    its rows brought together by partition first, in files of the session's advisory size,
    so that not every task writes a file for every partition.
    """
    laid_out = df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df
    writer = laid_out.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result as CSV with a header line; quotes are escaped by doubling.

    Spark's CSV writer trims white space around values by default; it is
    kept here, so text reads back exactly as it was.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def text_sink(df: DataFrame, path: str, line: Column, order_by: Sequence[Column | str],
              header: str | None = None) -> None:
    """Write one formatted line per row, with the part files and their lines in ``order_by`` order.

    Rows are sorted by range over all tasks, so a long report becomes several part files.
    """
    body = df.select(F.lit(1).alias("_h"), *df.columns, line.alias("value"))
    if header is not None:
        head = df.sparkSession.range(1).select(
            F.lit(0).alias("_h"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields],
            F.lit(header).alias("value"))
        body = head.unionByName(body)
    (body.orderBy(F.col("_h"), *order_by).select("value")
     .write.mode("errorifexists").text(path))
