"""Model inputs, forest fits, splits, folds and error metrics.

Fits use Spark ML, so a single fold's training set may exceed one machine.
Several independent fits (folds, segments, grid points) are submitted from
a small thread pool: Spark schedules their jobs side by side, the same way
``CrossValidator(parallelism=...)`` does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.columns import abs_pct_error

T_in = TypeVar("T_in")
T_out = TypeVar("T_out")

FOREST_DEFAULTS = {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "impurity": "variance"}


def run_concurrently(fn: Callable[[T_in], T_out], items: Iterable[T_in], parallelism: int = 4) -> list[T_out]:
    """Apply ``fn`` to every item, several at a time; results keep the input order."""
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fn, items))


# --------------------------------------------------------------------------- splits

def hash_fraction(keys: Sequence[str | Column], seed: int) -> Column:
    """A number in [0, 1) from the md5 of the seed and keys; independent of partitioning."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                  for k in keys]
    h = F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8), 16, 10).cast("bigint")
    return h / F.lit(float(2 ** 32))


def hashed_split(df: DataFrame, keys: Sequence[str], train: float = 0.75, seed: int = 10,
                 role: str = "role") -> DataFrame:
    """Label each row 'train' or 'test' from its key alone, so reruns agree."""
    return df.withColumn(role, F.when(hash_fraction(keys, seed) < train, F.lit("train"))
                         .otherwise(F.lit("test")))


# --------------------------------------------------------------------------- models

def forest(label: str, features: str = "features", seed: int = 10, **params) -> RandomForestRegressor:
    """Random forest regressor with Spark's defaults (20 trees, depth 5, 32 bins) and a fixed seed."""
    settings = {**FOREST_DEFAULTS, **params}
    return RandomForestRegressor(labelCol=label, featuresCol=features, seed=seed, **settings)


def encoded_pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str | None,
                     seed: int = 10, invalid: str = "error", **forest_params) -> Pipeline:
    """Index and one-hot the categorical columns, assemble with the numeric ones, then a forest.

    Indexers are fitted on the rows given to ``fit`` only; a value unseen
    there gets its own slot (``handleInvalid='keep'``). Categories are
    indexed by falling frequency, ties in text order.
    """
    stages = []
    vec_cols = []
    if categorical:
        idx = [f"_{c}_idx" for c in categorical]
        vec = [f"_{c}_vec" for c in categorical]
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx,
                                    handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"))
        vec_cols = vec
    stages.append(VectorAssembler(inputCols=[*vec_cols, *numeric], outputCol="features",
                                  handleInvalid=invalid))
    if label is not None:
        stages.append(forest(label, seed=seed, **forest_params))
    return Pipeline(stages=stages)


def stable_order(df: DataFrame, keys: Sequence[str], rows: int | None = None, rows_each: int = 100_000) -> DataFrame:
    """Lay rows out by key so a seeded fit sees the same partitions on every run and every cluster.

    The number of partitions follows from the number of rows alone, which are counted unless given.
    """
    n = (df.count() if rows is None else rows) // rows_each + 1
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


# --------------------------------------------------------------------------- metrics

def mse(scored: DataFrame, label: str, prediction: str = "prediction",
        by: Sequence[str] = ()) -> DataFrame:
    """Mean squared error of ``prediction`` against ``label`` (per ``by`` groups)."""
    err = (F.col(label).cast("double") - F.col(prediction)) ** 2
    return scored.groupBy(*by).agg(F.avg(err).alias("mse"), F.count(F.lit(1)).alias("rows"))


def mape(scored: DataFrame, label: str, prediction: str = "prediction",
         by: Sequence[str] = ()) -> DataFrame:
    """Mean absolute percentage error as a fraction; rows with a zero actual are skipped."""
    err = abs_pct_error(label, prediction)
    return scored.groupBy(*by).agg(F.avg(err).alias("mape"), F.count(err).alias("n_scored"))


def metric_summary(folds: DataFrame, metric: str = "mape") -> DataFrame:
    """Unweighted mean, min and max of a per-fold metric, NULL folds skipped."""
    m = F.col(metric)
    return folds.agg(F.avg(m).alias(f"avg_{metric}"), F.min(m).alias(f"min_{metric}"),
                     F.max(m).alias(f"max_{metric}"), F.count(m).alias("n_folds"))


# --------------------------------------------------------------------------- folds

FOLD_SCHEMA = T.StructType([
    T.StructField("train_year", T.IntegerType()),
    T.StructField("train_months", T.StringType()),
    T.StructField("test_year", T.IntegerType()),
    T.StructField("test_month", T.IntegerType()),
])


class Fold(NamedTuple):
    """Training and test months of a fold; months are counted from year 0."""

    train_year: int
    train_months: str
    test_year: int
    test_month: int
    train: range
    test: range


def fold_calendar(start: int, end: int, train_months: int = 6, test_months: int = 1) -> list[Fold]:
    """Folds that train on ``train_months`` months and test the ``test_months`` after them.

    Training blocks follow one another from January of ``start`` and begin before ``end``.
    With the defaults each year has two: (y, '1-6') tests July of y, and (y, '7-12')
    tests January of y + 1. ``test_year`` and ``test_month`` name the first test month.
    """
    folds = []
    for first in range(start * 12, end * 12, train_months):
        after = first + train_months
        label = f"{first % 12 + 1}-{(after - 1) % 12 + 1}"
        folds.append(Fold(first // 12, label, after // 12, after % 12 + 1,
                          range(first, after), range(after, after + test_months)))
    return folds


def in_months(months: range) -> Column:
    """Whether a row's ``year`` and ``month`` lie in a range of months counted from year 0."""
    return (F.col("year") * 12 + F.col("month") - 1).between(months.start, months.stop - 1)


def walk_forward_folds(spark: SparkSession, folds: Sequence[Fold]) -> DataFrame:
    """The keys of the folds as a table: training block and first test month."""
    return spark.createDataFrame([f[:4] for f in folds], FOLD_SCHEMA)


def assign_folds(rows: DataFrame, spark: SparkSession, folds: Sequence[Fold]) -> DataFrame:
    """Attach (train_year, train_months, role) to each row in a fold's months.

    The table of fold months is generated from the parameters and small whatever the
    data size, so it is broadcast.
    """
    months = [(f.train_year, f.train_months, role, m // 12, m % 12 + 1)
              for f in folds for role, span in (("train", f.train), ("test", f.test)) for m in span]
    table = spark.createDataFrame(months, "train_year int, train_months string, role string, year int, month int")
    return rows.join(F.broadcast(table), ["year", "month"])
