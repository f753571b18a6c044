"""Weekly incident forecasting per violence class and beat.

The panel counts current reports per (violent, beat, year, week); the
vacant-building requests of the same week are the outside series. Lags
and the next count come from one window per (violent, beat) series; a
series holds one row per week, so window groups stay calendar-sized even
for the busiest beat. The forest uses one-hot beat, year and week plus ten
numeric columns.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.columns import category_flag, iso_week, iso_year
from blotter.operators.modeling import (
    encoded_pipeline,
    hashed_split,
    mse,
    run_concurrently,
    stable_order,
)
from blotter.operators.stats import pearson
from blotter.plans.incidents import CURRENT_REPORTS_SQL, incident_events
from blotter.plans.ingest import valid_requests
from blotter.sources import tables
from blotter.sources.csv import import_table
from blotter.sources.sinks import checkpointed, fresh_path, text_sink, write_table

LAGS = 8
PANEL_KEYS = ("violent", "beat", "year", "week")
SERIES_KEYS = ("violent", "beat")
LAG_COLUMNS = tuple(f"lag{i}" for i in range(1, LAGS + 1))
CATEGORICAL = ("beat", "year", "week")
NUMERIC = ("exo_n", "n", *LAG_COLUMNS)
LABEL = "next_n"
SPLIT_SEED = 10
TRAIN_FRACTION = 0.75


def forecast_segments() -> dict[str, Column]:
    """The two evaluated segments: every row, and the violent class."""
    return {"all": F.lit(True), "violent": F.col("violent") == 1}


# --------------------------------------------------------------------------- series

def weekly_requests(requests: DataFrame, year: str = "calendar") -> DataFrame:
    """Count of valid requests per (year, ISO week); year is calendar or ISO week-based."""
    valid = valid_requests(requests)
    y = F.col("year") if year == "calendar" else iso_year("received")
    return valid.groupBy(y.alias("year"), F.col("week")).agg(F.count(F.lit(1)).alias("n"))


def weekly_service_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly number of valid vacant-building requests by calendar year and ISO week."""
    return weekly_requests(tables.service_requests(spark, base_dir))


_REQUESTS_SQL = """
req AS (
    SELECT CASE WHEN regexp_full_match(received_date, '\\d{2}/\\d{2}/\\d{4}')
                THEN CAST(try_strptime(received_date, '%m/%d/%Y') AS DATE) END AS received
    FROM service_requests WHERE request_number IS NOT NULL
),
req_weeks AS (
    SELECT CAST(year(received) AS INTEGER) AS year, CAST(week(received) AS INTEGER) AS week,
           CAST(isoyear(received) AS INTEGER) AS iso_year, count(*) AS n
    FROM req WHERE received IS NOT NULL GROUP BY ALL
)"""

WEEKLY_SERVICE_REQUEST_COUNTS_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT year, week, sum(n) AS n FROM req_weeks GROUP BY year, week
"""


def weekly_panel(reports: DataFrame, requests: DataFrame, year: str = "calendar") -> DataFrame:
    """Sparse weekly counts per (violent, beat, year, week) with the week's request count.

    ``year='calendar'`` keys incidents by their recorded year and requests by
    their calendar year; ``'iso'`` keys both by the ISO week-based year.
    The request table has one row per week, a calendar-bounded size.
    """
    events = incident_events(reports, ["beat", "primary_type"])
    timed = events.where(F.col("beat").isNotNull() & F.col("occurred").isNotNull())
    y = F.col("year") if year == "calendar" else iso_year("occurred")
    counts = timed.groupBy(
        category_flag("primary_type").alias("violent"), F.col("beat"),
        y.alias("year"), iso_week("occurred").alias("week"),
    ).agg(F.count(F.lit(1)).alias("n"))
    exo = weekly_requests(requests, year).withColumnRenamed("n", "exo_n")
    return counts.join(exo, ["year", "week"], "left").select(*PANEL_KEYS, "n", "exo_n")


def weekly_class_beat_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse weekly incident panel per class and beat, with the week's request count."""
    return weekly_panel(tables.crime_reports(spark, base_dir), tables.service_requests(spark, base_dir))


_PANEL_SQL = """
panel AS (
    SELECT violent, beat, {year} AS year, CAST(week(occurred) AS INTEGER) AS week, count(*) AS n
    FROM events WHERE beat IS NOT NULL AND occurred IS NOT NULL GROUP BY ALL
),
exo AS (SELECT {req_year} AS year, week, sum(n) AS exo_n FROM req_weeks GROUP BY ALL),
joined AS (
    SELECT p.violent, p.beat, p.year, p.week, p.n, e.exo_n
    FROM panel p LEFT JOIN exo e ON e.year = p.year AND e.week = p.week
)"""

WEEKLY_CLASS_BEAT_COUNTS_SQL = f"""
WITH {CURRENT_REPORTS_SQL}, {_REQUESTS_SQL},
{_PANEL_SQL.format(year="yr", req_year="year")}
SELECT * FROM joined
"""


def lag_features(panel: DataFrame, value: str = "n", keys: Sequence[str] = SERIES_KEYS,
                 order: Sequence[str] = ("year", "week"), lags: int = LAGS,
                 label: str = LABEL, horizon: int = 1) -> DataFrame:
    """Previous ``lags`` values and the one ``horizon`` rows ahead per series, stepping over rows.

    All lags share one window specification, so Spark plans a single
    exchange, sort and window for them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    cols = {f"lag{i}": F.lag(value, i).over(w) for i in range(1, lags + 1)}
    cols[label] = F.lead(value, horizon).over(w)
    return panel.withColumns(cols)


def complete_feature_rows(rows: DataFrame, columns: Sequence[str] = ("exo_n", *LAG_COLUMNS, LABEL)) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def weekly_features(reports: DataFrame, requests: DataFrame, year: str = "calendar",
                    horizon: int = 1) -> DataFrame:
    """Forecast rows: weekly count, request count, eight lags and the count ``horizon`` rows on; complete rows only.

    Incomplete rows are dropped after the window, so they still feed the
    lags of later rows.
    """
    panel = weekly_panel(reports, requests, year)
    rows = lag_features(panel, horizon=horizon)
    return complete_feature_rows(rows).select(*PANEL_KEYS, "n", "exo_n", *LAG_COLUMNS, LABEL)


def feature_rows(spark: SparkSession, base_dir: str, year: str = "calendar") -> DataFrame:
    return weekly_features(tables.crime_reports(spark, base_dir), tables.service_requests(spark, base_dir), year)


def weekly_beat_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows for next-week forecasting, written once for the model and its segments."""
    rows = feature_rows(spark, base_dir)
    return write_table(rows, fresh_path(spark, "weekly_beat_features"))


_FEATURES_SQL = """
lagged AS (
    SELECT *, {lags},
           lead(n) OVER (PARTITION BY violent, beat ORDER BY year, week) AS next_n
    FROM joined
),
features AS (
    SELECT violent, beat, year, week, n, exo_n, {lag_names}, next_n FROM lagged
    WHERE exo_n IS NOT NULL AND next_n IS NOT NULL AND {lag_checks}
)""".format(
    lags=", ".join(f"lag(n, {i}) OVER (PARTITION BY violent, beat ORDER BY year, week) AS lag{i}"
                   for i in range(1, LAGS + 1)),
    lag_names=", ".join(LAG_COLUMNS),
    lag_checks=" AND ".join(f"{c} IS NOT NULL" for c in LAG_COLUMNS),
)

WEEKLY_FEATURES_SQL = f"""
{CURRENT_REPORTS_SQL}, {_REQUESTS_SQL},
{_PANEL_SQL.format(year="yr", req_year="year")},
{_FEATURES_SQL}"""

WEEKLY_BEAT_FEATURES_SQL = f"""
WITH {WEEKLY_FEATURES_SQL}
SELECT * FROM features
"""


def weekly_beat_features_iso(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecasting rows keyed by ISO week-based year, so year-end weeks stay whole."""
    return feature_rows(spark, base_dir, year="iso")


WEEKLY_BEAT_FEATURES_ISO_SQL = f"""
WITH {CURRENT_REPORTS_SQL}, {_REQUESTS_SQL},
{_PANEL_SQL.format(year="CAST(isoyear(occurred) AS INTEGER)", req_year="iso_year")},
{_FEATURES_SQL}
SELECT * FROM features
"""

# --------------------------------------------------------------------------- dense panel


def week_start(c: Column) -> Column:
    """Monday of the ISO week of a date or timestamp."""
    return F.to_date(F.date_trunc("week", c))


def timed_events(reports: DataFrame) -> DataFrame:
    """Current reports that belong to a series: with a beat and a readable time."""
    events = incident_events(reports, ["beat", "primary_type"])
    return events.where(F.col("beat").isNotNull() & F.col("occurred").isNotNull())


def dense_weekly_panel(reports: DataFrame) -> DataFrame:
    """Every ISO week from each (violent, beat) series' first to last week, zero-filled."""
    return dense_weeks(timed_events(reports))


def dense_weeks(timed: DataFrame) -> DataFrame:
    """The weeks of each series in ``timed`` events, from its first to its last, with their counts.

    They are generated from the first and last Monday (calendar-bounded), then the sparse
    counts are joined on.
    """
    counts = timed.groupBy(category_flag("primary_type").alias("violent"), "beat",
                           week_start(F.col("occurred")).alias("monday")).agg(F.count(F.lit(1)).alias("n"))
    spans = counts.groupBy(*SERIES_KEYS).agg(F.min("monday").alias("_lo"), F.max("monday").alias("_hi"))
    weeks = spans.select(*SERIES_KEYS, F.explode(
        F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("monday"))
    dense = weeks.join(counts, [*SERIES_KEYS, "monday"], "left")
    return dense.select(*SERIES_KEYS, iso_year("monday").alias("iso_year"), iso_week("monday").alias("week"),
                        "monday", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def weekly_dense_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled weekly counts per class and beat between each series' first and last week."""
    return dense_weekly_panel(tables.crime_reports(spark, base_dir)).drop("monday")


_DENSE_SQL = """
wk AS (
    SELECT violent, beat, CAST(date_trunc('week', occurred) AS DATE) AS monday, count(*) AS n
    FROM events WHERE beat IS NOT NULL AND occurred IS NOT NULL GROUP BY ALL
),
spans AS (SELECT violent, beat, min(monday) AS lo, max(monday) AS hi FROM wk GROUP BY ALL),
grid AS (
    SELECT violent, beat, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS monday
    FROM spans
),
dense AS (
    SELECT g.violent, g.beat, CAST(isoyear(g.monday) AS INTEGER) AS iso_year,
           CAST(week(g.monday) AS INTEGER) AS week, g.monday, CAST(coalesce(wk.n, 0) AS BIGINT) AS n
    FROM grid g LEFT JOIN wk ON wk.violent = g.violent AND wk.beat = g.beat AND wk.monday = g.monday
)"""

WEEKLY_DENSE_PANEL_SQL = f"""
WITH {CURRENT_REPORTS_SQL}, {_DENSE_SQL}
SELECT violent, beat, iso_year, week, n FROM dense
"""


def calendar_panel(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Every calendar week of each series with its lags, next count and request count (empty weeks are 0).

    The first weeks of a series have NULL lags, and its last week has no next count.
    """
    return with_requests(lag_features(dense_weekly_panel(reports), order=("monday",)), requests)


def with_requests(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Weekly rows with the request count of their ISO week, 0 for weeks without requests."""
    exo = weekly_requests(requests, "iso").withColumnRenamed("year", "iso_year").withColumnRenamed("n", "exo_n")
    return rows.join(exo, ["iso_year", "week"], "left").withColumn("exo_n", F.coalesce("exo_n", F.lit(0)).cast("long"))


def calendar_lags(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Forecast rows whose lags and label step over calendar weeks (empty weeks are 0)."""
    return complete_feature_rows(calendar_panel(reports, requests), (*LAG_COLUMNS, LABEL)).select(
        *SERIES_KEYS, "iso_year", "week", "n", "exo_n", *LAG_COLUMNS, LABEL)


def calendar_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly forecasting rows with lags over calendar weeks, empty weeks counted as zero."""
    return calendar_lags(tables.crime_reports(spark, base_dir), tables.service_requests(spark, base_dir))


CALENDAR_LAG_FEATURES_SQL = f"""
WITH {CURRENT_REPORTS_SQL}, {_REQUESTS_SQL}, {_DENSE_SQL},
lagged AS (
    SELECT *, {", ".join(f"lag(n, {i}) OVER (PARTITION BY violent, beat ORDER BY monday) AS lag{i}"
                         for i in range(1, LAGS + 1))},
           lead(n) OVER (PARTITION BY violent, beat ORDER BY monday) AS next_n
    FROM dense
),
exo AS (SELECT iso_year, week, sum(n) AS exo_n FROM req_weeks GROUP BY ALL)
SELECT l.violent, l.beat, l.iso_year, l.week, l.n, CAST(coalesce(e.exo_n, 0) AS BIGINT) AS exo_n,
       {", ".join(f"l.{c}" for c in LAG_COLUMNS)}, l.next_n
FROM lagged l LEFT JOIN exo e ON e.iso_year = l.iso_year AND e.week = l.week
WHERE l.lag8 IS NOT NULL AND l.next_n IS NOT NULL
"""

# --------------------------------------------------------------------------- encoding


def frequency_index(rows: DataFrame, features: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Per categorical feature, its values by falling row count (ties in text order), 0-based."""
    parts = None
    for name in features:
        counts = rows.groupBy(F.lit(name).alias("feature"),
                              F.col(name).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts = counts if parts is None else parts.unionByName(counts)
    w = Window.partitionBy("feature").orderBy(F.desc("n"), F.col("value"))
    return parts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def beat_frequency_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category index of beats, years and weeks by falling frequency among the forecast rows."""
    return frequency_index(feature_rows(spark, base_dir))


BEAT_FREQUENCY_INDEX_SQL = f"""
WITH {WEEKLY_FEATURES_SQL},
vals AS (
    SELECT 'beat' AS feature, beat AS value FROM features
    UNION ALL SELECT 'year', CAST(year AS VARCHAR) FROM features
    UNION ALL SELECT 'week', CAST(week AS VARCHAR) FROM features
),
counts AS (SELECT feature, value, count(*) AS n FROM vals GROUP BY ALL)
SELECT feature, value, n,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
FROM counts
"""


def with_text_categories(rows: DataFrame) -> DataFrame:
    """Categorical inputs as text columns, the form the indexers take."""
    return rows.withColumns({f"{c}_cat": F.col(c).cast("string") for c in CATEGORICAL})


def feature_vectors(rows: DataFrame) -> DataFrame:
    """Encoded model input per row: one-hot beat, year, week and the ten numeric columns."""
    cats = [f"{c}_cat" for c in CATEGORICAL]
    encoder = encoded_pipeline(cats, list(NUMERIC), None).fit(with_text_categories(rows))
    encoded = encoder.transform(with_text_categories(rows))
    return encoded.select(*PANEL_KEYS, vector_to_array("features").alias("features"))


def weekly_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per forecast row, the assembled feature vector (as an array of doubles)."""
    return feature_vectors(feature_rows(spark, base_dir))


def split_rows(rows: DataFrame, seed: int = SPLIT_SEED, train: float = TRAIN_FRACTION) -> DataFrame:
    return hashed_split(rows, PANEL_KEYS, train, seed)


def hashed_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 75/25 split of the forecast rows, from the row key and seed alone."""
    return split_rows(feature_rows(spark, base_dir)).select(*PANEL_KEYS, "role")


HASHED_TRAIN_TEST_SPLIT_SQL = f"""
WITH {WEEKLY_FEATURES_SQL}
SELECT violent, beat, year, week,
       CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '10', violent, beat, year, week)), 1, 8)) AS BIGINT)
                 < 0.75 * 4294967296 THEN 'train' ELSE 'test' END AS role
FROM features
"""

# --------------------------------------------------------------------------- models


def naive_mse(rows: DataFrame, segments: dict[str, Column] | None = None) -> DataFrame:
    """MSE of predicting next week by this week's count, per segment."""
    parts = None
    for name, cond in (segments or forecast_segments()).items():
        err = (F.col(LABEL) - F.col("n")).cast("double") ** 2
        seg = rows.where(cond).agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mse")) \
            .select(F.lit(name).alias("segment"), "rows", "mse")
        parts = seg if parts is None else parts.unionByName(seg)
    return parts


def naive_forecast_mse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive next-week forecast MSE for all rows and the violent class."""
    return naive_mse(feature_rows(spark, base_dir))


NAIVE_FORECAST_MSE_SQL = f"""
WITH {WEEKLY_FEATURES_SQL}
SELECT 'all' AS segment, count(*) AS rows, avg((next_n - n) * (next_n - n)) AS mse FROM features
UNION ALL
SELECT 'violent', count(*), avg((next_n - n) * (next_n - n)) FROM features WHERE violent = 1
"""


def fit_segment(rows: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame | None, int, int]:
    """Split a segment's rows, fit the encoders and forest on its training rows, score the test rows.

    Returns (scored test rows or None, n_train, n_test). The split is cached
    while the counts, the fit and the scoring read it, and released once the
    scored rows are written out (the returned frame reads those files).
    """
    spark = rows.sparkSession
    split = split_rows(rows, seed).cache()
    try:
        counts = {r["role"]: r["count"] for r in split.groupBy("role").count().collect()}
        n_train, n_test = counts.get("train", 0), counts.get("test", 0)
        if n_train == 0 or n_test == 0:
            return None, n_train, n_test
        cats = [f"{c}_cat" for c in CATEGORICAL]
        pipeline = encoded_pipeline(cats, list(NUMERIC), LABEL, seed=seed)
        train = with_text_categories(split.where(F.col("role") == "train"))
        train = stable_order(train.withColumn(LABEL, F.col(LABEL).cast("double")), list(PANEL_KEYS))
        model = pipeline.fit(train)
        test = with_text_categories(split.where(F.col("role") == "test"))
        scored = model.transform(test).select(*PANEL_KEYS, "n", F.col(LABEL).alias("actual"), "prediction")
        return write_table(scored, fresh_path(spark, "segment_scores")), n_train, n_test
    finally:
        split.unpersist()


def segment_scores(spark: SparkSession, rows: DataFrame, segments: dict[str, Column],
                   parallelism: int = 4) -> list[tuple[str, DataFrame | None, int, int]]:
    """Fit and score every segment of stored ``rows`` separately (several at a time)."""
    def one(item):
        name, cond = item
        scored, n_train, n_test = fit_segment(rows.where(cond))
        return name, scored, n_train, n_test

    return run_concurrently(one, list(segments.items()), parallelism)


def _segment_table(spark: SparkSession, results, with_naive: bool = False) -> DataFrame:
    out = []
    for name, scored, n_train, n_test in results:
        if scored is None:
            out.append((name, n_train, n_test, None, None))
            continue
        err = (F.col("actual") - F.col("prediction")) ** 2
        naive = (F.col("actual") - F.col("n")).cast("double") ** 2
        m = scored.agg(F.avg(err).alias("m"), F.avg(naive).alias("z")).collect()[0]
        out.append((name, n_train, n_test, m["m"], m["z"]))
    return spark.createDataFrame(out, "segment string, n_train bigint, n_test bigint, mse double, "
                                      "naive_mse double")


def weekly_forecast_mse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest test MSE for all rows and for the violent class; writes the two lines as a report."""
    results = segment_scores(spark, checkpointed(feature_rows(spark, base_dir)), forecast_segments())
    table = _segment_table(spark, results).select("segment", "n_train", "n_test", "mse")
    line = F.format_string("%s: mean squared error of the next-week forecast %s", F.col("segment"), F.col("mse").cast("string"))
    text_sink(table, fresh_path(spark, "weekly_forecast_mse_report"), line, [F.col("segment")])
    return table


def forecast_vs_naive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest and naive (this week's count) test MSE per segment on the same test rows."""
    results = segment_scores(spark, checkpointed(feature_rows(spark, base_dir)), forecast_segments())
    return _segment_table(spark, results).select(
        "segment", "n_test", F.col("mse").alias("model_mse"), "naive_mse")


def weekly_count_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test row of the pooled forecast, the actual next-week count and the prediction."""
    scored, _, _ = fit_segment(checkpointed(feature_rows(spark, base_dir)))
    if scored is None:
        return spark.createDataFrame([], "violent int, beat string, year int, week int, actual bigint, "
                                         "prediction double")
    return scored.select(*PANEL_KEYS, "actual", "prediction")


def forecast_mse_by_district(spark: SparkSession, base_dir: str, parallelism: int = 4) -> DataFrame:
    """Forest test MSE per district (first two beat digits), each district fitted on its own."""
    rows = write_table(feature_rows(spark, base_dir).withColumn("segment", F.substring("beat", 1, 2)),
                       fresh_path(spark, "district_rows"), partition_by=["segment"])
    names = [r[0] for r in rows.select("segment").distinct().orderBy("segment").collect()]
    segments = {n: F.col("segment") == n for n in names}
    results = segment_scores(spark, rows, segments, parallelism)
    return _segment_table(spark, results).select("segment", "n_train", "n_test", "mse")


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative importance of each forest input (one-hot slots named by their category)."""
    rows = split_rows(feature_rows(spark, base_dir))
    train = with_text_categories(rows.where(F.col("role") == "train"))
    cats = [f"{c}_cat" for c in CATEGORICAL]
    pipeline = encoded_pipeline(cats, list(NUMERIC), LABEL)
    model = pipeline.fit(stable_order(train.withColumn(LABEL, F.col(LABEL).cast("double")), list(PANEL_KEYS)))
    indexer, forest = model.stages[0], model.stages[-1]
    names = []
    for col, labels in zip(CATEGORICAL, indexer.labelsArray):
        names += [(col, v) for v in labels] + [(col, "(unseen)")]
    names += [(c, c) for c in NUMERIC]
    weights = forest.featureImportances.toArray().tolist()
    table = spark.createDataFrame([(g, v, float(w)) for (g, v), w in zip(names, weights)],
                                  "input string, value string, importance double")
    w = Window.orderBy(F.desc("importance"), "input", "value")
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


HORIZON = 4


def last_inputs(panel: DataFrame) -> DataFrame:
    """Model inputs of each series' last observed week; weeks before its first count as 0."""
    row = F.struct("monday", "n", "exo_n", *LAG_COLUMNS)
    last = panel.groupBy(*SERIES_KEYS).agg(F.max_by(row, "monday").alias("_last")).select(*SERIES_KEYS, "_last.*")
    return last.withColumns({c: F.coalesce(c, F.lit(0)).cast("double") for c in ("n", "exo_n", *LAG_COLUMNS)})


def next_inputs(scored: DataFrame, weekly: DataFrame) -> DataFrame:
    """Inputs of the week after the scored one: its prediction becomes the count, the counts move back one lag.

    ``weekly`` has the request count per (year, week); an unknown one is 0, as in training.
    """
    moved = {f"lag{i}": F.col(f"lag{i - 1}") for i in range(LAGS, 1, -1)} | {"lag1": F.col("n")}
    rows = scored.withColumns(moved | {"n": F.col("prediction"), "monday": F.date_add("monday", 7)})
    rows = rows.withColumns({"year": iso_year("monday"), "week": iso_week("monday")}).drop("exo_n")
    return (rows.join(weekly.select("year", "week", F.col("n").cast("double").alias("exo_n")), ["year", "week"], "left")
            .fillna(0.0, ["exo_n"]).select(*SERIES_KEYS, "monday", "n", "exo_n", *LAG_COLUMNS))


def recursive_forecast(spark: SparkSession, panel: DataFrame, requests: DataFrame,
                       horizon: int = HORIZON) -> DataFrame:
    """Forecast each series ``horizon`` weeks past its last observed week, feeding predictions back as lags.

    The forest is fitted on the calendar-week rows of the hashed training split. Every step
    scores the inputs of one week and labels the result with the week after it.
    """
    keyed = panel.withColumnRenamed("iso_year", "year")
    split = split_rows(complete_feature_rows(keyed, (*LAG_COLUMNS, LABEL)))
    train = with_text_categories(split.where(F.col("role") == "train"))
    model = encoded_pipeline([f"{c}_cat" for c in CATEGORICAL], list(NUMERIC), LABEL).fit(
        stable_order(train.withColumn(LABEL, F.col(LABEL).cast("double")), list(PANEL_KEYS)))
    weekly = weekly_requests(requests, "iso")
    current, outputs = last_inputs(panel), []
    for step in range(1, horizon + 1):
        keyed = current.withColumns({"year": iso_year("monday"), "week": iso_week("monday")})
        scored = model.transform(with_text_categories(keyed)).select(*current.columns, "prediction")
        scored = write_table(scored, fresh_path(spark, "recursive_forecast_step"))
        target = F.date_add("monday", 7)
        outputs.append(scored.select(*SERIES_KEYS, F.lit(step).alias("step"), iso_year(target).alias("year"),
                                     iso_week(target).alias("week"), "prediction"))
        current = next_inputs(scored, weekly)
    return reduce(DataFrame.unionByName, outputs)


def recursive_multi_week_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each class and beat forecast four weeks ahead of its last week, predictions fed back as lags."""
    requests = tables.service_requests(spark, base_dir)
    panel = checkpointed(calendar_panel(tables.crime_reports(spark, base_dir), requests))
    return recursive_forecast(spark, panel, requests)


# --------------------------------------------------------------------------- by horizon

HORIZONS = (1, 2, 4, 8)
#: Monday of ISO week 1 of 2016, from which on rows are tested.
TEST_FROM = datetime.date(2016, 1, 4)


def calendar_forest(train: DataFrame, rows: int, label: str = LABEL) -> PipelineModel:
    """The forecasting forest fitted on calendar rows (``year`` and ``week`` of the ISO week)."""
    train = with_text_categories(train).withColumn(label, F.col(label).cast("double"))
    return encoded_pipeline([f"{c}_cat" for c in CATEGORICAL], list(NUMERIC), label).fit(
        stable_order(train, list(PANEL_KEYS), rows, rows_each=20_000))


def horizon_errors(reports: DataFrame, requests: DataFrame, horizons: Sequence[int] = HORIZONS,
                   test_from: datetime.date = TEST_FROM, parallelism: int = 4) -> DataFrame:
    """Test error of forecasts ``horizons`` weeks ahead, each by its own forest, and of the current count as forecast.

    The split is by time: a row trains if the week it foretells lies before ``test_from``, and tests
    if its own week does not, so no fit has seen a tested week. Only weeks with requests count.
    """
    spark = reports.sparkSession
    series = Window.partitionBy(*SERIES_KEYS).orderBy("monday")
    rows = lag_features(dense_weekly_panel(reports), order=("monday",)).drop(LABEL)
    rows = with_requests(rows.withColumns({f"in_{h}": F.lead("n", h).over(series) for h in horizons}), requests)
    rows = checkpointed(rows.where((F.col("exo_n") > 0) & F.col(LAG_COLUMNS[-1]).isNotNull()).withColumnRenamed("iso_year", "year"))

    def one(horizon: int) -> tuple:
        label = f"in_{horizon}"
        known = rows.where(F.col(label).isNotNull())
        train = known.where(F.date_add("monday", 7 * horizon) < F.lit(test_from))
        test = known.where(F.col("monday") >= F.lit(test_from))
        naive = F.avg((F.col(label) - F.col("n")).cast("double") ** 2)
        n_train, (n_test, naive_mse) = train.count(), test.agg(F.count(F.lit(1)), naive).first()
        error = None
        if n_train and n_test:
            scored = calendar_forest(train, n_train, label).transform(with_text_categories(test))
            error = mse(scored, label).first()["mse"]
        return horizon, n_train, n_test, error, naive_mse

    return spark.createDataFrame(run_concurrently(one, horizons, parallelism),
                                 "horizon int, n_train bigint, n_test bigint, mse double, naive_mse double")


def forecast_error_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the incident forecast on the years from 2016 for counts one, two, four and eight weeks ahead."""
    return horizon_errors(tables.crime_reports(spark, base_dir), tables.service_requests(spark, base_dir))


# --------------------------------------------------------------------------- the coming week

def week_inputs(weeks: DataFrame, monday: datetime.date) -> DataFrame:
    """Counts of the week of ``monday`` and the eight before it for every series that began by then.

    A week without reports counts 0, also after a series' last one.
    """
    counts = {name: F.coalesce(F.sum(F.when(F.col("monday") == F.lit(monday - datetime.timedelta(weeks=back)), F.col("n"))), F.lit(0))
              for back, name in enumerate(("n", *LAG_COLUMNS))}
    return (weeks.groupBy(*SERIES_KEYS).agg(F.min("monday").alias("first"), *[c.alias(name) for name, c in counts.items()])
            .where(F.col("first") <= F.lit(monday - datetime.timedelta(weeks=LAGS))).drop("first"))


def next_week_forecast(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Expected incidents per class and beat in the week after the last complete one.

    The last complete week is the last whose Sunday is not after the latest incident. The forest
    trains on all earlier weeks. ``iso_year`` and ``week`` name the coming week; the other
    columns are the inputs of the last complete one. Without training rows the prediction is NULL.
    """
    spark = reports.sparkSession
    events = write_table(timed_events(reports), fresh_path(spark, "timed_events"))
    weeks = checkpointed(dense_weeks(events))
    latest = events.agg(F.max(F.to_date("occurred"))).first()[0]
    if latest is None:
        return spark.createDataFrame([], NEXT_WEEK_SCHEMA)
    monday = latest - datetime.timedelta(days=(latest.weekday() + 1) % 7 + 6)
    keyed = with_requests(week_inputs(weeks, monday).withColumns(
        {"iso_year": F.lit(monday.isocalendar().year), "week": F.lit(monday.isocalendar().week)}), requests)
    keyed = keyed.withColumnRenamed("iso_year", "year")
    rows = with_requests(lag_features(weeks, order=("monday",)), requests).where(F.col("monday") < F.lit(monday))
    train = checkpointed(complete_feature_rows(rows, (*LAG_COLUMNS, LABEL)).withColumnRenamed("iso_year", "year"))
    n_train = train.count()
    scored = (calendar_forest(train, n_train).transform(with_text_categories(keyed)) if n_train
              else keyed.withColumn("prediction", F.lit(None).cast("double")))
    coming = (monday + datetime.timedelta(weeks=1)).isocalendar()
    return scored.select(*SERIES_KEYS, F.lit(coming.year).alias("iso_year"), F.lit(coming.week).alias("week"), "n", "exo_n",
                         *LAG_COLUMNS, "prediction")


NEXT_WEEK_SCHEMA = ("violent int, beat string, iso_year int, week int, n bigint, exo_n bigint, "
                    + ", ".join(f"{c} bigint" for c in LAG_COLUMNS) + ", prediction double")


def next_week_forecast_from_exports(spark: SparkSession, reports_csv: str, requests_csv: str) -> DataFrame:
    """The coming week's expected incidents, from the two CSV exports alone."""
    imported = fresh_path(spark, "imported_tables")
    return next_week_forecast(import_table(spark, reports_csv, "crime_reports", imported),
                              import_table(spark, requests_csv, "service_requests", imported))


# Everything of the coming week's rows but the prediction.
NEXT_WEEK_INPUTS_SQL = f"""
WITH {CURRENT_REPORTS_SQL}, {_REQUESTS_SQL}, {_DENSE_SQL},
last_week AS (
    SELECT CAST(date_trunc('week', max(CAST(occurred AS DATE)) + 1) AS DATE) - 7 AS monday
    FROM events WHERE beat IS NOT NULL AND occurred IS NOT NULL
)
SELECT s.violent, s.beat, CAST(isoyear(w.monday + 7) AS INTEGER) AS iso_year, CAST(week(w.monday + 7) AS INTEGER) AS week,
       {", ".join(f"CAST(coalesce(sum(k.n) FILTER (WHERE k.monday = w.monday - {7 * i}), 0) AS BIGINT) AS {c}"
                  for i, c in enumerate(("n", *LAG_COLUMNS)))},
       (SELECT count(*) FROM req WHERE date_trunc('week', received) = w.monday) AS exo_n
FROM spans s CROSS JOIN last_week w LEFT JOIN wk k ON k.violent = s.violent AND k.beat = s.beat
WHERE s.lo <= w.monday - 56 GROUP BY ALL
"""

# --------------------------------------------------------------------------- outside series


def requests_incidents_correlation(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Per violence class, Pearson r of weekly incident and request counts over shared weeks."""
    events = incident_events(reports, ["primary_type"]).where(F.col("occurred").isNotNull())
    inc = events.groupBy(category_flag("primary_type").alias("violent"), F.col("year"),
                         iso_week("occurred").alias("week")).agg(F.count(F.lit(1)).alias("n"))
    req = weekly_requests(requests).withColumnRenamed("n", "exo_n")
    both = inc.join(req, ["year", "week"])
    return both.groupBy("violent").agg(
        F.count(F.lit(1)).alias("weeks"),
        pearson(F.col("n").cast("double"), F.col("exo_n").cast("double")).alias("r"))


def requests_incidents_weekly_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of weekly request and incident counts, per violence class."""
    return requests_incidents_correlation(tables.crime_reports(spark, base_dir),
                                          tables.service_requests(spark, base_dir))


REQUESTS_INCIDENTS_WEEKLY_CORRELATION_SQL = f"""
WITH {CURRENT_REPORTS_SQL}, {_REQUESTS_SQL},
inc AS (SELECT violent, yr AS year, CAST(week(occurred) AS INTEGER) AS week, count(*) AS n
        FROM events WHERE occurred IS NOT NULL GROUP BY ALL),
req_cal AS (SELECT year, week, sum(n) AS exo_n FROM req_weeks GROUP BY ALL),
both_weeks AS (SELECT i.violent, i.n, r.exo_n FROM inc i JOIN req_cal r USING (year, week))
SELECT violent, count(*) AS weeks,
       CASE WHEN stddev_samp(n) > 0 AND stddev_samp(exo_n) > 0
            THEN covar_samp(n, exo_n) / (stddev_samp(n) * stddev_samp(exo_n)) END AS r
FROM both_weeks GROUP BY violent
"""


MAX_LEAD_WEEKS = 8


def lagged_request_correlation(reports: DataFrame, requests: DataFrame, max_lead: int = MAX_LEAD_WEEKS) -> DataFrame:
    """Per violence class and lead k, r between a week's requests and incidents k weeks later.

    Weeks are ISO weeks identified by their Monday. Each request week is
    paired with the incident week 7k days later by an equi-join on the
    shifted Monday (both tables hold one row per week, so they stay
    calendar-sized); only weeks present on both sides count.
    """
    events = incident_events(reports, ["primary_type"]).where(F.col("occurred").isNotNull())
    inc = events.groupBy(category_flag("primary_type").alias("violent"),
                         week_start(F.col("occurred")).alias("monday")).agg(F.count(F.lit(1)).alias("n"))
    req = (valid_requests(requests).groupBy(week_start(F.col("received")).alias("_req_monday"))
           .agg(F.count(F.lit(1)).alias("exo_n")))
    leads = req.select("_req_monday", "exo_n", F.explode(F.sequence(F.lit(0), F.lit(max_lead))).alias("lead_weeks"))
    shifted = leads.withColumn("monday", F.date_add("_req_monday", F.col("lead_weeks") * 7))
    both = shifted.join(inc, "monday")
    return both.groupBy("violent", "lead_weeks").agg(
        F.count(F.lit(1)).alias("weeks"),
        pearson(F.col("exo_n").cast("double"), F.col("n").cast("double")).alias("r"))


def request_incident_lagged_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of weekly requests with incidents 0 to 8 weeks later, per violence class."""
    return lagged_request_correlation(tables.crime_reports(spark, base_dir),
                                      tables.service_requests(spark, base_dir))


REQUEST_INCIDENT_LAGGED_CORRELATION_SQL = f"""
WITH {CURRENT_REPORTS_SQL}, {_REQUESTS_SQL},
inc AS (SELECT violent, CAST(date_trunc('week', occurred) AS DATE) AS monday, count(*) AS n
        FROM events WHERE occurred IS NOT NULL GROUP BY ALL),
rq AS (SELECT CAST(date_trunc('week', received) AS DATE) AS monday, count(*) AS exo_n
       FROM req WHERE received IS NOT NULL GROUP BY ALL),
shifted AS (SELECT CAST(rq.monday + INTERVAL (7 * k) DAY AS DATE) AS monday, CAST(k AS INTEGER) AS lead_weeks, exo_n
            FROM rq, range(0, 9) t(k)),
both_weeks AS (SELECT i.violent, s.lead_weeks, i.n, s.exo_n FROM shifted s JOIN inc i USING (monday))
SELECT violent, lead_weeks, count(*) AS weeks,
       CASE WHEN stddev_samp(n) > 0 AND stddev_samp(exo_n) > 0
            THEN covar_samp(exo_n, n) / (stddev_samp(exo_n) * stddev_samp(n)) END AS r
FROM both_weeks GROUP BY ALL
"""
