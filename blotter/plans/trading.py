"""Trading-bar jobs: validation, block statistics, model rows and walk-forward backtests.

The profit model predicts a bar's running profit from its 28 signals and
the statistics (last, mean, min, max profit) of the previous block of ten
bars of the same trade. Backtests fit one random forest per fold with Spark
ML; the model rows are built once, checkpointed, and shared by all folds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.columns import SIGNAL_COLUMNS, abs_pct_error, truncate_int
from blotter.functions.columns import digits_int, parse_wallclock
from blotter.operators.bars import (
    STAT_NAMES,
    bars_of_blocks,
    blocks_with_previous_stats,
    rejected_bars,
    rows_with_own_block,
    truncate_columns,
    validated_blocks,
)
from blotter.operators.modeling import (
    Fold,
    assign_folds,
    encoded_pipeline,
    fold_calendar,
    in_months,
    metric_summary,
    run_concurrently,
    stable_order,
    walk_forward_folds,
)
from blotter.sources import tables
from blotter.sources.sinks import checkpointed, csv_sink, fresh_path, write_table

PREV_COLUMNS = tuple(f"prev_{s}" for s in STAT_NAMES)
MODEL_FEATURES = (*SIGNAL_COLUMNS, *PREV_COLUMNS)
FOLD_START, FOLD_END = 2008, 2016
FOLDS = fold_calendar(FOLD_START, FOLD_END)
FOLD_KEYS = ("train_year", "train_months")

# DuckDB statement of the validated bars, shared by the oracle statements below.
VALID_BARS_SQL = f"""
complete AS (
    SELECT * FROM trade_bars WHERE COLUMNS(*) IS NOT NULL AND bar_num >= 1
),
distinct_rows AS (SELECT DISTINCT * FROM complete),
single AS (SELECT trade_id, bar_num FROM distinct_rows GROUP BY trade_id, bar_num HAVING count(*) = 1),
valid AS (
    SELECT * FROM distinct_rows d
    WHERE EXISTS (SELECT 1 FROM single s WHERE s.trade_id = d.trade_id AND s.bar_num = d.bar_num)
),
bars AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(time_stamp, 1, 4), '\\d+')
                THEN CAST(substr(time_stamp, 1, 4) AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(substr(time_stamp, 6, 2), '\\d+')
                THEN CAST(substr(time_stamp, 6, 2) AS INTEGER) END AS month,
           CAST((bar_num - 1) // 10 AS INTEGER) AS block
    FROM valid
),
stats AS (
    SELECT trade_id, block, CAST(count(*) AS INTEGER) AS n_bars,
           max(CASE WHEN bar_num = 10 * (block + 1) THEN profit END) AS p_last,
           avg(profit) AS p_mean, min(profit) AS p_min, max(profit) AS p_max
    FROM bars GROUP BY trade_id, block
    HAVING max(CASE WHEN bar_num = 10 * (block + 1) THEN 1 ELSE 0 END) = 1
)"""

_SIGNALS_SQL = ", ".join(SIGNAL_COLUMNS)
_TRUNC_SIGNALS_SQL = ", ".join(f"CAST(trunc({c}) AS INTEGER) AS {c}" for c in SIGNAL_COLUMNS)


def calendar_keys() -> dict:
    """Year and month of a bar: digits 1-4 and 6-7 of its time text (NULL when not digits)."""
    return {"year": digits_int("time_stamp", 1, 4), "month": digits_int("time_stamp", 6, 2)}


def validated_bars(bars: DataFrame) -> DataFrame:
    """Valid bars with year, month and block numbers."""
    return bars_of_blocks(validated_blocks(bars)).withColumns(calendar_keys())


# --------------------------------------------------------------------------- ingest

BAR_COLUMNS = ("trade_id", "bar_num", "year", "month", "block", "profit", *SIGNAL_COLUMNS)


def trade_bar_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, typed bars with calendar keys and blocks; rejected rows are written aside."""
    bars = tables.trade_bars(spark, base_dir)
    write_table(rejected_bars(bars), fresh_path(spark, "trade_bar_quarantine"))
    return write_table(validated_bars(bars).select(*BAR_COLUMNS), fresh_path(spark, "trade_bars_valid"))


TRADE_BAR_INGEST_SQL = f"""
WITH {VALID_BARS_SQL}
SELECT trade_id, bar_num, year, month, block, profit, {_SIGNALS_SQL} FROM bars
"""


def bar_signal_truncation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every input bar with profit and signals truncated toward zero to int."""
    bars = tables.trade_bars(spark, base_dir)
    return bars.select("trade_id", "bar_num", *[truncate_int(c).alias(c) for c in ("profit", *SIGNAL_COLUMNS)])


BAR_SIGNAL_TRUNCATION_SQL = f"""
SELECT trade_id, bar_num, CAST(trunc(profit) AS INTEGER) AS profit, {_TRUNC_SIGNALS_SQL} FROM trade_bars
"""

# --------------------------------------------------------------------------- blocks


def bar_block_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trade and block of ten with a valid closing bar: closing, mean, min and max profit."""
    blocks = validated_blocks(tables.trade_bars(spark, base_dir)).where(F.col("closed"))
    return blocks.select("trade_id", "block", "n_bars", "p_last", "p_mean", "p_min", "p_max")


BAR_BLOCK_STATS_SQL = f"""
WITH {VALID_BARS_SQL}
SELECT trade_id, block, n_bars, p_last, p_mean, p_min, p_max FROM stats
"""


def bar_rows_with_block_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid bar with its own block's last, mean, min and max profit."""
    return rows_with_own_block(validated_bars(tables.trade_bars(spark, base_dir)))


BAR_ROWS_WITH_BLOCK_STATS_SQL = f"""
WITH {VALID_BARS_SQL}
SELECT trade_id, bar_num, block, profit,
       arg_max(profit, bar_num) OVER w AS b_last, avg(profit) OVER w AS b_mean,
       min(profit) OVER w AS b_min, max(profit) OVER w AS b_max
FROM bars WINDOW w AS (PARTITION BY trade_id, block)
"""


def incomplete_bar_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks with valid bars but no valid closing bar (they leave the next block without features)."""
    blocks = validated_blocks(tables.trade_bars(spark, base_dir))
    return (blocks.where(~F.col("closed") & (F.col("n_bars") > 0))
            .select("trade_id", "block", "n_bars", F.array_max(F.transform("bars", lambda b: b["bar_num"]))
                    .alias("max_bar")))


INCOMPLETE_BAR_BLOCKS_SQL = f"""
WITH {VALID_BARS_SQL}
SELECT trade_id, block, CAST(count(*) AS INTEGER) AS n_bars, CAST(max(bar_num) AS INTEGER) AS max_bar
FROM bars GROUP BY trade_id, block
HAVING max(CASE WHEN bar_num = 10 * (block + 1) THEN 1 ELSE 0 END) = 0
"""

# --------------------------------------------------------------------------- model rows


def model_rows(bars: DataFrame, truncate: bool = True) -> DataFrame:
    """Bars after the tenth with the previous block's statistics (truncated to int by default)."""
    keep = ("trade_id", "bar_num", "year", "month", "profit", *SIGNAL_COLUMNS)
    rows = blocks_with_previous_stats(bars, keep, derived=calendar_keys())
    if truncate:
        rows = truncate_columns(rows, ("profit", *SIGNAL_COLUMNS, *PREV_COLUMNS))
    return rows


def previous_block_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model rows with truncated signals, profit and previous-block statistics, checkpointed."""
    return checkpointed(model_rows(tables.trade_bars(spark, base_dir)))


PREVIOUS_BLOCK_FEATURES_SQL = f"""
WITH {VALID_BARS_SQL}
SELECT b.trade_id, b.bar_num, b.year, b.month, CAST(trunc(b.profit) AS INTEGER) AS profit,
       {", ".join(f"CAST(trunc(b.{c}) AS INTEGER) AS {c}" for c in SIGNAL_COLUMNS)},
       CAST(trunc(s.p_last) AS INTEGER) AS prev_last, CAST(trunc(s.p_mean) AS INTEGER) AS prev_mean,
       CAST(trunc(s.p_min) AS INTEGER) AS prev_min, CAST(trunc(s.p_max) AS INTEGER) AS prev_max
FROM bars b LEFT JOIN stats s ON s.trade_id = b.trade_id AND s.block + 1 = b.block
WHERE b.bar_num > 10
"""


def previous_block_features_untruncated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The previous-block model rows with exact (untruncated) numbers."""
    return model_rows(tables.trade_bars(spark, base_dir), truncate=False)


PREVIOUS_BLOCK_FEATURES_UNTRUNCATED_SQL = f"""
WITH {VALID_BARS_SQL}
SELECT b.trade_id, b.bar_num, b.year, b.month, b.profit,
       {", ".join(f"b.{c}" for c in SIGNAL_COLUMNS)},
       s.p_last AS prev_last, s.p_mean AS prev_mean, s.p_min AS prev_min, s.p_max AS prev_max
FROM bars b LEFT JOIN stats s ON s.trade_id = b.trade_id AND s.block + 1 = b.block
WHERE b.bar_num > 10
"""

_MODEL_ROWS_SQL = f"""
model AS (
    SELECT b.trade_id, b.bar_num, b.year, b.month, CAST(trunc(b.profit) AS INTEGER) AS profit,
           CAST(trunc(s.p_last) AS INTEGER) AS prev_last, CAST(trunc(s.p_mean) AS INTEGER) AS prev_mean,
           CAST(trunc(s.p_min) AS INTEGER) AS prev_min, CAST(trunc(s.p_max) AS INTEGER) AS prev_max
    FROM bars b LEFT JOIN stats s ON s.trade_id = b.trade_id AND s.block + 1 = b.block
    WHERE b.bar_num > 10
),
folds AS (
    SELECT CAST(y AS INTEGER) AS train_year, t.train_months, CAST(y + t.dy AS INTEGER) AS test_year,
           CAST(t.test_month AS INTEGER) AS test_month, t.lo, t.hi
    FROM range(2008, 2016) r(y),
         (VALUES ('1-6', 0, 7, 1, 6), ('7-12', 1, 1, 7, 12)) t(train_months, dy, test_month, lo, hi)
)"""

# --------------------------------------------------------------------------- folds


def walk_forward_fold_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model row with the walk-forward folds (2008-2015) it trains or tests."""
    rows = model_rows(tables.trade_bars(spark, base_dir)).select("trade_id", "bar_num", "year", "month")
    assigned = assign_folds(rows, spark, FOLDS)
    return assigned.select("trade_id", "bar_num", "train_year", "train_months", "role")


WALK_FORWARD_FOLD_ASSIGNMENT_SQL = f"""
WITH {VALID_BARS_SQL}, {_MODEL_ROWS_SQL}
SELECT m.trade_id, m.bar_num, f.train_year, f.train_months, 'train' AS role
FROM model m JOIN folds f ON m.year = f.train_year AND m.month BETWEEN f.lo AND f.hi
UNION ALL
SELECT m.trade_id, m.bar_num, f.train_year, f.train_months, 'test' AS role
FROM model m JOIN folds f ON m.year = f.test_year AND m.month = f.test_month
"""


def complete_rows(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def fold_counts(rows: DataFrame, spark: SparkSession, calendar: Sequence[Fold] = FOLDS) -> DataFrame:
    """Training and test row counts of every fold (complete rows), zeros included."""
    assigned = assign_folds(complete_rows(rows).select("year", "month"), spark, calendar)
    counts = assigned.groupBy(*FOLD_KEYS).agg(
        F.count(F.when(F.col("role") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("role") == "test", 1)).alias("n_test"))
    folds = walk_forward_folds(spark, calendar)
    return (folds.join(counts, list(FOLD_KEYS), "left")
            .select(*folds.columns,
                    F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
                    F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test")))


def fold_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test row counts of each of the 16 walk-forward folds."""
    return fold_counts(model_rows(tables.trade_bars(spark, base_dir)), spark)


FOLD_ROW_COUNTS_SQL = f"""
WITH {VALID_BARS_SQL}, {_MODEL_ROWS_SQL},
full_rows AS (SELECT * FROM model WHERE prev_last IS NOT NULL AND prev_mean IS NOT NULL
             AND prev_min IS NOT NULL AND prev_max IS NOT NULL)
SELECT f.train_year, f.train_months, f.test_year, f.test_month,
       (SELECT count(*) FROM full_rows c WHERE c.year = f.train_year AND c.month BETWEEN f.lo AND f.hi)
           AS n_train,
       (SELECT count(*) FROM full_rows c WHERE c.year = f.test_year AND c.month = f.test_month) AS n_test
FROM folds f
"""


def naive_block_mape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold, the MAPE of predicting each test bar's profit by the previous block's mean."""
    rows = complete_rows(model_rows(tables.trade_bars(spark, base_dir)))
    tests = assign_folds(rows, spark, FOLDS).where(F.col("role") == "test")
    err = abs_pct_error("profit", "prev_mean")
    scored = tests.groupBy(*FOLD_KEYS).agg(F.count(err).alias("n_scored"), F.avg(err).alias("mape"))
    folds = walk_forward_folds(spark, FOLDS)
    return (folds.join(scored, list(FOLD_KEYS), "left")
            .select(*folds.columns, F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "mape"))


NAIVE_BLOCK_MAPE_SQL = f"""
WITH {VALID_BARS_SQL}, {_MODEL_ROWS_SQL},
full_rows AS (SELECT * FROM model WHERE prev_last IS NOT NULL AND prev_mean IS NOT NULL
             AND prev_min IS NOT NULL AND prev_max IS NOT NULL),
scored AS (
    SELECT f.train_year, f.train_months,
           count(*) FILTER (WHERE c.profit <> 0) AS n_scored,
           avg(abs((c.profit - c.prev_mean) / c.profit)) FILTER (WHERE c.profit <> 0) AS mape
    FROM folds f JOIN full_rows c ON c.year = f.test_year AND c.month = f.test_month
    GROUP BY ALL
)
SELECT f.train_year, f.train_months, f.test_year, f.test_month,
       coalesce(s.n_scored, 0) AS n_scored, s.mape
FROM folds f LEFT JOIN scored s USING (train_year, train_months)
"""

# --------------------------------------------------------------------------- backtests


def fit_profit_model(train: DataFrame, rows: int | None = None, **forest_params) -> PipelineModel:
    """The profit forest fitted on complete model rows, whose number may be given."""
    pipeline = encoded_pipeline([], list(MODEL_FEATURES), "profit", invalid="skip", **forest_params)
    return pipeline.fit(stable_order(train.withColumn("profit", F.col("profit").cast("double")), ["trade_id", "bar_num"], rows))


def score_profit(model: PipelineModel, rows: DataFrame, *more: str) -> DataFrame:
    """Key, actual profit and prediction of each row, with the columns named in ``more``."""
    return model.transform(rows.withColumn("actual", F.col("profit"))).select(
        "trade_id", "bar_num", "actual", "prediction", *more)


def score_trees(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """As :func:`score_profit`, with the spread of the single trees' predictions.

    Each tree of the fitted forest is a model of its own; ``tree_sd`` is their population
    standard deviation.
    """
    forest, scored = model.stages[-1], model.transform(rows.withColumn("actual", F.col("profit")))
    names = [f"_tree{i}" for i in range(forest.getNumTrees)]
    for name, tree in zip(names, forest.trees):
        scored = tree.setFeaturesCol("features").setPredictionCol(name).transform(scored)
    trees = F.array(*names)
    mean = F.aggregate(trees, F.lit(0.0), lambda total, p: total + p) / len(names)
    spread = F.aggregate(F.transform(trees, lambda p: F.pow(p - F.col("_mean"), F.lit(2))), F.lit(0.0), lambda total, d: total + d)
    return scored.withColumn("_mean", mean).select(
        "trade_id", "bar_num", "actual", "prediction", F.sqrt(spread / len(names)).alias("tree_sd"),
        F.array_min(trees).alias("tree_min"), F.array_max(trees).alias("tree_max"))


class Fit(NamedTuple):
    """One model of a backtest: filters of its rows, how many train, and the columns that name it."""

    train: Column
    test: Column
    n_train: int
    tags: dict[str, int | str]


def fold_predictions(spark: SparkSession, rows: DataFrame, fits: Sequence[Fit], parallelism: int = 4,
                     score: Callable[[PipelineModel, DataFrame], DataFrame] = score_profit, **forest_params) -> DataFrame | None:
    """Fit one forest per fold and return all test-row predictions, tagged with the fold.

    Each fold's predictions are written out, so the union of all folds reads files instead of
    re-running the fits. Without folds there is nothing to return.
    """
    def one(fit: Fit) -> DataFrame:
        scored = score(fit_profit_model(rows.where(fit.train), fit.n_train, **forest_params), rows.where(fit.test))
        tagged = scored.select(*[F.lit(v).alias(k) for k, v in fit.tags.items()], "*")
        return write_table(tagged, fresh_path(spark, "fold_predictions"))

    parts = run_concurrently(one, fits, parallelism)
    return reduce(DataFrame.unionByName, parts) if parts else None


def filled_folds(counts: DataFrame, calendar: Sequence[Fold]) -> list[Fit]:
    """The folds that have both training and test rows."""
    filled = {(r["train_year"], r["train_months"]): r["n_train"] for r in counts.where("n_train > 0 AND n_test > 0").collect()}
    return [Fit(in_months(f.train), in_months(f.test), filled[f.train_year, f.train_months],
                {"train_year": f.train_year, "train_months": f.train_months})
            for f in calendar if (f.train_year, f.train_months) in filled]


def walk_forward_predictions(spark: SparkSession, rows: DataFrame, calendar: Sequence[Fold] = FOLDS,
                             parallelism: int = 4, **settings) -> tuple[DataFrame, DataFrame | None]:
    """Fold counts and per-fold test predictions of the walk-forward backtest."""
    complete = complete_rows(rows)
    counts = checkpointed(fold_counts(complete, spark, calendar))
    return counts, fold_predictions(spark, complete, filled_folds(counts, calendar), parallelism, **settings)


def fold_mape(counts: DataFrame, preds: DataFrame | None) -> DataFrame:
    """All folds with the MAPE of their predictions (NULL when not fitted or nothing scored)."""
    folds = counts.select("train_year", "train_months", "test_year", "test_month")
    if preds is None:
        return folds.withColumn("mape", F.lit(None).cast("double"))
    scores = preds.groupBy(*FOLD_KEYS).agg(F.avg(abs_pct_error("actual", "prediction")).alias("mape"))
    return folds.join(scores, list(FOLD_KEYS), "left")


def rows_by_month(rows: DataFrame) -> DataFrame:
    """``rows`` written in a folder for each month, so that a fold reads its own months only."""
    return write_table(rows, fresh_path(rows.sparkSession, "model_rows"), partition_by=["year", "month"])


def backtest(spark: SparkSession, bars: DataFrame, train_months: int = 6, test_months: int = 1,
             parallelism: int = 4, **settings) -> tuple[DataFrame, DataFrame | None]:
    """Walk-forward backtest: per-fold MAPE and the test predictions."""
    calendar = fold_calendar(FOLD_START, FOLD_END, train_months, test_months)
    counts, preds = walk_forward_predictions(spark, rows_by_month(model_rows(bars)), calendar,
                                             parallelism, **settings)
    return fold_mape(counts, preds).orderBy("train_year", "train_months"), preds


def walk_forward_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-fold MAPE of the walk-forward profit forest; writes the fold table and summary as CSV."""
    folds, _ = backtest(spark, tables.trade_bars(spark, base_dir))
    folds = checkpointed(folds)
    csv_sink(folds, fresh_path(spark, "backtest_folds_csv"))
    csv_sink(metric_summary(folds), fresh_path(spark, "backtest_summary_csv"))
    return folds


def backtest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, minimum and maximum fold MAPE of the walk-forward backtest."""
    folds, _ = backtest(spark, tables.trade_bars(spark, base_dir))
    return metric_summary(folds)


def backtest_fold_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold and test bar, the actual profit and the fold model's prediction."""
    folds, preds = backtest(spark, tables.trade_bars(spark, base_dir))
    if preds is None:
        return spark.createDataFrame([], "train_year int, train_months string, trade_id bigint, "
                                         "bar_num int, actual int, prediction double")
    return preds.select("train_year", "train_months", "trade_id", "bar_num",
                        F.col("actual").cast("int"), "prediction")


def fold_prediction_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold and test bar, the prediction and how far the forest's trees disagree on it."""
    _, preds = backtest(spark, tables.trade_bars(spark, base_dir), score=score_trees)
    if preds is None:
        return spark.createDataFrame([], "train_year int, train_months string, trade_id bigint, bar_num int, actual int, "
                                         "prediction double, tree_sd double, tree_min double, tree_max double")
    return preds


AGING_CUTS = range(2010 * 12, 2015 * 12 + 7, 6)
AGING_TRAIN_MONTHS = (6, 12, 24)


def aging_errors(spark: SparkSession, bars: DataFrame, cuts: Sequence[int] = AGING_CUTS,
                 train_months: Sequence[int] = AGING_TRAIN_MONTHS, test_months: int = 6, parallelism: int = 4) -> DataFrame:
    """Error of the profit model by length of its training and by months since the fit.

    At each cut (a month counted from year 0) one forest is fitted for each of ``train_months``
    on the months before it, and tested on each of the ``test_months`` from the cut on. All
    combinations have a row, with a NULL error where nothing trains or can be scored.
    """
    rows = rows_by_month(complete_rows(model_rows(bars)))
    month = F.col("year") * 12 + F.col("month") - 1
    counts = dict(rows.where(month.isNotNull()).groupBy(month.alias("at")).agg(F.count(F.lit(1))).collect())
    fits, table = [], []
    for length in train_months:
        for cut in cuts:
            n_train = sum(counts.get(m, 0) for m in range(cut - length, cut))
            tested = range(cut, cut + test_months)
            table += [(length, m // 12, m % 12 + 1, m - cut + 1, n_train, counts.get(m, 0)) for m in tested]
            if n_train and any(m in counts for m in tested):
                fits.append(Fit(in_months(range(cut - length, cut)), in_months(tested), n_train, {"train_months": length}))
    keys = ["train_months", "test_year", "test_month"]
    all_months = spark.createDataFrame(table, "train_months int, test_year int, test_month int, age int, n_train bigint, n_test bigint")

    def score(model: PipelineModel, test: DataFrame) -> DataFrame:
        return score_profit(model, test, "year", "month")

    preds = fold_predictions(spark, rows, fits, parallelism, score)
    if preds is None:
        return all_months.withColumn("mape", F.lit(None).cast("double"))
    errors = preds.groupBy("train_months", F.col("year").alias("test_year"), F.col("month").alias("test_month")).agg(
        F.avg(abs_pct_error("actual", "prediction")).alias("mape"))
    return all_months.join(errors, keys, "left").select(*all_months.columns, "mape")


def profit_model_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much history the profit model needs, and how fast it goes stale."""
    return aging_errors(spark, tables.trade_bars(spark, base_dir))


EXPANDING_START, EXPANDING_END = (2009, 1), (2015, 12)


def expanding_window_backtest(spark: SparkSession, base_dir: str, parallelism: int = 4) -> DataFrame:
    """Train on all months before each test month (2009-01 .. 2015-12), test that month."""
    rows = rows_by_month(complete_rows(model_rows(tables.trade_bars(spark, base_dir))))
    month_no = F.col("year") * 12 + F.col("month")
    months = [(y, m) for y in range(EXPANDING_START[0], EXPANDING_END[0] + 1) for m in range(1, 13)
              if (y, m) >= EXPANDING_START and (y, m) <= EXPANDING_END]
    table = spark.createDataFrame(months, "test_year int, test_month int")
    per_month = rows.groupBy(month_no.alias("_m")).agg(F.count(F.lit(1)).alias("_n"))
    cumulative = _expanding_counts(spark, per_month, table)
    fits = [Fit(month_no < r["test_year"] * 12 + r["test_month"], month_no == r["test_year"] * 12 + r["test_month"], r["n_train"],
                {"test_year": r["test_year"], "test_month": r["test_month"]})
            for r in cumulative.where("n_train > 0 AND n_test > 0").collect()]
    preds = fold_predictions(spark, rows, fits, parallelism)
    if preds is None:
        return cumulative.withColumn("mape", F.lit(None).cast("double"))
    scores = preds.groupBy("test_year", "test_month").agg(
        F.avg(abs_pct_error("actual", "prediction")).alias("mape"))
    return cumulative.join(scores, ["test_year", "test_month"], "left").orderBy("test_year", "test_month")


def _expanding_counts(spark: SparkSession, per_month: DataFrame, table: DataFrame) -> DataFrame:
    """n_train (rows in earlier months) and n_test (rows in the month) per test month.

    ``per_month`` has one row per calendar month with rows, so the running
    sum is a window over a calendar-sized table.
    """
    months = per_month.where(F.col("_m").isNotNull())
    tests = table.select("test_year", "test_month", (F.col("test_year") * 12 + F.col("test_month")).alias("_m"))
    spine = tests.select("_m").unionByName(months.select("_m")).distinct()
    filled = spine.join(months, "_m", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    w = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    running = filled.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return tests.join(running, "_m").select(
        "test_year", "test_month",
        F.col("_before").cast("long").alias("n_train"), F.col("_n").cast("long").alias("n_test"))


SEARCH_GRID = ((10, 3), (10, 5), (20, 3), (20, 5))


def forest_parameter_search(spark: SparkSession, base_dir: str,
                            grid: Sequence[tuple[int, int]] = SEARCH_GRID, parallelism: int = 4) -> DataFrame:
    """Walk-forward mean MAPE for each (trees, depth) pair of a small grid; rank 1 is chosen.

    Every (grid point, fold) fit is independent, so all of them go through
    one pool; each fold's predictions are written once and scored per point.
    """
    rows = rows_by_month(complete_rows(model_rows(tables.trade_bars(spark, base_dir))))
    fits = filled_folds(fold_counts(rows, spark), FOLDS)

    def one(task):
        (trees, depth), fit = task
        model = fit_profit_model(rows.where(fit.train), fit.n_train, numTrees=trees, maxDepth=depth)
        error = score_profit(model, rows.where(fit.test)).agg(F.avg(abs_pct_error("actual", "prediction"))).first()[0]
        return trees, depth, *fit.tags.values(), error

    results = run_concurrently(one, [(point, fit) for point in grid for fit in fits], parallelism)
    per_fold = spark.createDataFrame(
        results, "num_trees int, max_depth int, train_year int, train_months string, mape double")
    points = spark.createDataFrame(list(grid), "num_trees int, max_depth int")
    summary = (points.join(per_fold, ["num_trees", "max_depth"], "left")
               .groupBy("num_trees", "max_depth")
               .agg(F.avg("mape").alias("avg_mape"), F.min("mape").alias("min_mape"),
                    F.max("mape").alias("max_mape"), F.count("mape").alias("n_folds")))
    w = Window.orderBy(F.col("avg_mape").asc_nulls_last(), "num_trees", "max_depth")
    return summary.withColumn("rank", F.row_number().over(w).cast("int"))


def fold_importances(spark: SparkSession, rows: DataFrame, parallelism: int = 4,
                     calendar: Sequence[Fold] = FOLDS) -> DataFrame:
    """Per walk-forward fold, the fitted forest's importance of each of the 32 inputs.

    Each fold's forest is fitted as in the backtest; its importance vector
    (one value per input, 32 in all) is the only thing returned to the driver.
    """
    complete = complete_rows(rows)
    counts = fold_counts(complete, spark, calendar).where("n_train > 0")
    trained = {(r["train_year"], r["train_months"]): r["n_train"] for r in counts.collect()}
    fitted = [f for f in calendar if (f.train_year, f.train_months) in trained]

    def one(fold):
        model = fit_profit_model(complete.where(in_months(fold.train)), trained[fold.train_year, fold.train_months])
        weights = model.stages[-1].featureImportances.toArray().tolist()
        return [(fold.train_year, fold.train_months, name, float(w)) for name, w in zip(MODEL_FEATURES, weights)]

    rows_out = [r for part in run_concurrently(one, fitted, parallelism) for r in part]
    table = spark.createDataFrame(rows_out, "train_year int, train_months string, feature string, importance double")
    w = Window.partitionBy("train_year", "train_months").orderBy(F.desc("importance"), "feature")
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


def backtest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which signals and block statistics each walk-forward fold's forest relies on."""
    return fold_importances(spark, rows_by_month(model_rows(tables.trade_bars(spark, base_dir))))

# --------------------------------------------------------------------------- rules for closing a trade

EXIT_LIMITS = (20, 50, 100, 200)


def exit_rules(bars: DataFrame, limits: Sequence[int] = EXIT_LIMITS) -> DataFrame:
    """What trades had earned, per year, under every pair of a stop-loss and a profit target (NULL: none).

    A trade closes at its first bar at or beyond a limit, else at its last. One pass keeps, per
    trade, the first bar beyond each limit; every rule then picks from these few.
    """
    bar = F.struct("bar_num", "profit")
    firsts = [F.min(F.when(F.col("profit") <= -limit, bar)).alias(f"stop{limit}") for limit in limits]
    firsts += [F.min(F.when(F.col("profit") >= limit, bar)).alias(f"target{limit}") for limit in limits]
    trades = bars.groupBy("trade_id").agg(F.min("year").alias("year"), F.max(bar).alias("last"), *firsts)

    def choices(name: str) -> Column:
        limit_and_bar = [F.struct(F.lit(limit).alias("limit"), F.col(f"{name}{limit}").alias("at")) for limit in limits]
        none = F.struct(F.lit(None).cast("int").alias("limit"), F.lit(None).cast(trades.schema["last"].dataType).alias("at"))
        return F.explode(F.array(*limit_and_bar, none)).alias(name)

    rules = trades.select("year", "last", choices("stop"), *[f"target{limit}" for limit in limits])
    rules = rules.select("year", "last", "stop", choices("target"))
    stopped = F.coalesce(F.col("stop.at.bar_num") < F.col("target.at.bar_num"), F.col("stop.at").isNotNull())
    reached = ~stopped & F.col("target.at").isNotNull()
    closed = F.when(stopped, F.col("stop.at")).when(reached, F.col("target.at")).otherwise(F.col("last"))
    return rules.select("year", F.col("stop.limit").alias("stop"), F.col("target.limit").alias("target"), stopped.alias("stopped"),
                        reached.alias("reached"), closed.alias("closed")).groupBy("year", "stop", "target").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count_if("stopped").alias("n_stopped"), F.count_if("reached").alias("n_target"),
        F.round(F.sum("closed.profit"), 2).alias("total"), F.min("closed.profit").alias("worst"),
        F.avg("closed.bar_num").alias("mean_bar"))


def exit_rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, what each of 25 pairs of stop-loss and profit target would have earned."""
    return exit_rules(validated_bars(tables.trade_bars(spark, base_dir)))


EXIT_RULE_BACKTEST_SQL = f"""
WITH {VALID_BARS_SQL},
limits AS (SELECT * FROM (VALUES (20), (50), (100), (200), (NULL)) t(v)),
rules AS (SELECT s.v AS stop, t.v AS target FROM limits s CROSS JOIN limits t),
trades AS (SELECT trade_id, min(year) AS year, max(bar_num) AS last_bar FROM bars GROUP BY trade_id),
closed AS (
    SELECT r.stop, r.target, t.year, b.*, coalesce(b.profit <= -r.stop, false) AS stopped, coalesce(b.profit >= r.target, false) AS reached
    FROM rules r CROSS JOIN trades t JOIN (SELECT trade_id, bar_num, profit FROM bars) b ON b.trade_id = t.trade_id
    WHERE b.bar_num = t.last_bar OR coalesce(b.profit <= -r.stop, false) OR coalesce(b.profit >= r.target, false)
    QUALIFY row_number() OVER (PARTITION BY r.stop, r.target, b.trade_id ORDER BY b.bar_num) = 1
)
SELECT year, stop, target, count(*) AS n_trades, count(*) FILTER (WHERE stopped) AS n_stopped,
       count(*) FILTER (WHERE reached) AS n_target, round(sum(profit), 2) AS total, min(profit) AS worst, avg(bar_num) AS mean_bar
FROM closed GROUP BY year, stop, target
"""

# --------------------------------------------------------------------------- drawdown


def drawdown(bars: DataFrame) -> DataFrame:
    """The profit of all trades together at the end of each day, and how far it lies below its peak.

    A day changes the total by what its trades' latest profits moved since their previous day
    with bars. So only the last bar per trade and day is compared, and the days are summed up.
    """
    time = parse_wallclock("time_stamp", "yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    timed = bars.select("trade_id", "bar_num", "profit", time.alias("time")).where("time IS NOT NULL")
    ends = timed.groupBy("trade_id", F.to_date("time").alias("day")).agg(F.max_by("profit", F.struct("time", "bar_num")).alias("profit"))
    before = F.lag("profit", 1, 0.0).over(Window.partitionBy("trade_id").orderBy("day"))
    days = ends.select("day", (F.col("profit") - before).alias("moved")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("moved").alias("moved"))
    until = Window.orderBy("day")  # one row per calendar day
    totals = days.select("day", "n_trades", F.round(F.sum("moved").over(until), 2).alias("total"))
    peaks = totals.withColumn("peak", F.greatest(F.max("total").over(until), F.lit(0.0)))
    return peaks.withColumn("drawdown", F.round(F.col("peak") - F.col("total"), 2))


def portfolio_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """The desk's total profit day by day, and its distance from the earlier peak."""
    return drawdown(validated_bars(tables.trade_bars(spark, base_dir)))


PORTFOLIO_DRAWDOWN_SQL = f"""
WITH {VALID_BARS_SQL},
timed AS (
    SELECT trade_id, bar_num, profit, try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S') AS t FROM bars
    WHERE regexp_full_match(time_stamp, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
),
days AS (SELECT CAST(t AS DATE) AS day, count(DISTINCT trade_id) AS n_trades FROM timed WHERE t IS NOT NULL GROUP BY ALL),
standings AS (
    SELECT d.day, b.trade_id, arg_max(b.profit, (b.t, b.bar_num)) AS profit
    FROM days d JOIN timed b ON CAST(b.t AS DATE) <= d.day GROUP BY d.day, b.trade_id
),
totals AS (SELECT day, n_trades, round(sum(profit), 2) AS total FROM days JOIN standings USING (day) GROUP BY day, n_trades)
SELECT day, n_trades, total, greatest(max(total) OVER (ORDER BY day), 0.0) AS peak,
       round(greatest(max(total) OVER (ORDER BY day), 0.0) - total, 2) AS drawdown
FROM totals
"""

# --------------------------------------------------------------------------- which signals foretell


def _mean_ranks(counts: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """For counted values (``n`` each), the rank that all rows of a value share, less the mean rank of their group."""
    whole = Window.partitionBy(*group)
    before = F.coalesce(F.sum("n").over(whole.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.withColumn("rank", before + (F.col("n") + 1) / 2 - (F.sum("n").over(whole) + 1) / 2)


def signal_ranks(bars: DataFrame, signals: Sequence[str] = SIGNAL_COLUMNS) -> DataFrame:
    """Per month and signal, the rank correlation of the signal with the profit's change to the next bar.

    Rows are never ranked one by one: equal values share a rank, so values are counted first, and
    the sums behind the coefficient follow from these counts and the change ranks added up per value.
    """
    month = ["year", "month"]
    trade = Window.partitionBy("trade_id").orderBy("bar_num")
    follows = F.lead("bar_num").over(trade) == F.col("bar_num") + 1
    change = F.when(follows, F.round(F.lead("profit").over(trade) - F.col("profit"), 2) + 0.0).alias("change")
    rows = checkpointed(bars.select(*month, *signals, change).where("change IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL"))
    changes = checkpointed(_mean_ranks(rows.groupBy(*month, "change").agg(F.count(F.lit(1)).alias("n")), month, "change"))
    spread = changes.groupBy(*month).agg(F.sum(F.col("n") * F.col("rank") * F.col("rank")).alias("change_squares"))
    values = rows.join(changes.select(*month, "change", "rank"), [*month, "change"]).select(
        *month, F.col("rank").alias("change_rank"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), (F.col(s) + 0.0).alias("value")) for s in signals])).alias("s"))
    counted = values.groupBy(*month, "s.signal", "s.value").agg(F.count(F.lit(1)).alias("n"), F.sum("change_rank").alias("change_ranks"))
    sums = _mean_ranks(counted, [*month, "signal"], "value").groupBy(*month, "signal").agg(
        F.sum("n").alias("n"), F.sum(F.col("rank") * F.col("change_ranks")).alias("products"),
        F.sum(F.col("n") * F.col("rank") * F.col("rank")).alias("squares"))
    r = F.try_divide(F.col("products"), F.sqrt(F.col("squares")) * F.sqrt(F.col("change_squares")))
    return sums.join(spread, month).select(*month, "signal", "n", F.round(r, 6).alias("r"))


def signal_rank_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each signal foretells a trade's next profit change, month by month."""
    return signal_ranks(validated_bars(tables.trade_bars(spark, base_dir)))


SIGNAL_RANK_CORRELATION_SQL = f"""
WITH {VALID_BARS_SQL},
changed AS (
    SELECT a.*, round(b.profit - a.profit, 2) + 0.0 AS change
    FROM bars a JOIN bars b ON b.trade_id = a.trade_id AND b.bar_num = a.bar_num + 1 WHERE a.year IS NOT NULL AND a.month IS NOT NULL
),
long AS (UNPIVOT (SELECT year, month, change, {_SIGNALS_SQL} FROM changed) ON {_SIGNALS_SQL} INTO NAME signal VALUE value),
ranked AS (
    SELECT year, month, signal,
           rank() OVER (PARTITION BY year, month, signal ORDER BY value + 0.0)
           + (count(*) OVER (PARTITION BY year, month, signal, value + 0.0) - 1) / 2 AS x,
           rank() OVER (PARTITION BY year, month, signal ORDER BY change)
           + (count(*) OVER (PARTITION BY year, month, signal, change) - 1) / 2 AS y
    FROM long
)
SELECT year, month, signal, count(*) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS r
FROM ranked GROUP BY ALL
"""
