"""Streaming jobs over the delivery streams.

Each job reads Parquet deliveries as a stream (``source`` may be a folder
that receives files, or one file), keeps its state in Spark's checkpoint
under ``root`` and writes its result into a keyed table under ``root``.
Running a job again on the same ``root`` resumes after the last committed
micro-batch; the result then equals the batch computation on everything
delivered so far, whatever the micro-batch boundaries.

The ``(spark, base_dir)`` functions run a job over a table folder's own
file, to completion, in a fresh work folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.columns import iso_week, iso_year, lenient_flag, parse_date, parse_wallclock
from blotter.operators.bars import blocks_with_previous, truncate_columns, validated_blocks
from blotter.operators.panel import count_by, top_k
from blotter.plans.trading import MODEL_FEATURES, PREV_COLUMNS, calendar_keys, complete_rows, fit_profit_model, model_rows
from blotter.sources import tables
from blotter.sources.sinks import checkpointed, fresh_path
from blotter.streaming.state import NewestSink, UpsertSink, run_available, stream_source


def _incident_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return stream_source(spark, source, tables.CRIME_REPORTS_SCHEMA, max_files)


def _counts_job(spark: SparkSession, stream: DataFrame, key: dict[str, Column], counted: Column, root: str) -> DataFrame:
    """Count current reports per ``key`` where ``counted`` holds; each batch merges its reports' narrow rows."""
    rows = stream.select("report_id", "updated_on", *[c.alias(n) for n, c in key.items()],
                         F.coalesce(counted, F.lit(False)).alias("counted"))
    sink = UpsertSink(spark, f"{root}/table", rows.schema, "report_id", "updated_on")
    run_available(rows, sink, f"{root}/checkpoint")
    return count_by(sink.result().where("counted"), list(key))


# --------------------------------------------------------------------------- weekly beat counts

def weekly_beat_counts_job(spark: SparkSession, source: str, root: str, max_files: int | None = None
                           ) -> DataFrame:
    """Weekly incident counts per beat (ISO weeks) over current report versions."""
    s = _incident_stream(spark, source, max_files)
    t = parse_wallclock("occurred_at")
    return _counts_job(spark, s, {"beat": F.col("beat"), "iso_year": iso_year(t), "week": iso_week(t)},
                       F.col("beat").isNotNull() & t.isNotNull(), root)


def streaming_weekly_beat_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly counts per beat maintained from the delivery stream, revisions replacing versions."""
    return weekly_beat_counts_job(spark, tables.table_path(base_dir, "crime_reports"),
                                  fresh_path(spark, "stream_weekly_beat_counts"))


# --------------------------------------------------------------------------- arrest hours

def arrest_hour_counts_job(spark: SparkSession, source: str, root: str, max_files: int | None = None
                           ) -> DataFrame:
    """Arrests per (recorded year, wall-clock hour) over current report versions."""
    s = _incident_stream(spark, source, max_files)
    t = parse_wallclock("occurred_at")
    year = F.col("year").try_cast("int")
    return _counts_job(spark, s, {"year": year, "hour": F.hour(t)},
                       lenient_flag("arrest") & t.isNotNull() & year.isNotNull(), root)


def streaming_arrest_hour_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running arrests per year and hour from the delivery stream."""
    return arrest_hour_counts_job(spark, tables.table_path(base_dir, "crime_reports"),
                                  fresh_path(spark, "stream_arrest_hour_counts"))


# --------------------------------------------------------------------------- top prefixes

RECENT_YEARS = (2018, 2019, 2020)


def prefix_counts_job(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                      years=RECENT_YEARS) -> DataFrame:
    """Counts per five-character block prefix over current reports of ``years``."""
    s = _incident_stream(spark, source, max_files)
    return _counts_job(spark, s, {"prefix": F.substring("block", 1, 5)},
                       F.col("block").isNotNull() & F.col("year").try_cast("int").isin(*years), root)


def streaming_top_block_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest block prefixes of 2018-2020, kept from the delivery stream."""
    counts = prefix_counts_job(spark, tables.table_path(base_dir, "crime_reports"),
                               fresh_path(spark, "stream_top_block_prefixes"))
    return top_k(counts, "prefix", "n", 10).select(F.col("rank").cast("int"), "prefix", "n")


# --------------------------------------------------------------------------- report upsert

UPSERT_COLUMNS = ("report_id", "updated_on", "occurred_at", "primary_type", "arrest", "beat", "year")


def report_upsert_job(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                      columns=UPSERT_COLUMNS) -> DataFrame:
    """Current-state table keyed by report_id, upserted from every micro-batch."""
    s = _incident_stream(spark, source, max_files).select(*columns)
    schema = T.StructType([tables.CRIME_REPORTS_SCHEMA[c] for c in columns])
    sink = UpsertSink(spark, f"{root}/table", schema, "report_id", "updated_on")
    run_available(s, sink, f"{root}/checkpoint")
    return sink.result()


def streaming_report_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current report table kept up to date from the delivery stream."""
    return report_upsert_job(spark, tables.table_path(base_dir, "crime_reports"),
                             fresh_path(spark, "stream_report_upsert"))


# --------------------------------------------------------------------------- service requests

def request_week_counts_job(spark: SparkSession, source: str, root: str, max_files: int | None = None
                            ) -> DataFrame:
    """Weekly valid-request counts: a streaming aggregate in update mode, upserted by week.

    Late requests update their week's running total; nothing is dropped as
    late because the aggregate keeps no watermark (its state is one row per
    week, a calendar-bounded size).
    """
    s = stream_source(spark, source, tables.SERVICE_REQUESTS_SCHEMA, max_files)
    d = parse_date("received_date")
    valid = s.where(F.col("request_number").isNotNull() & d.isNotNull())
    counts = valid.groupBy(F.year(d).alias("year"), iso_week(d).alias("week")).agg(F.count(F.lit(1)).alias("n"))
    sink = NewestSink(spark, f"{root}/table", counts.schema, ["year", "week"])
    run_available(counts, sink, f"{root}/checkpoint", "update")
    return sink.result()


def streaming_service_request_weekly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly vacant-building request counts from the request stream, late entries included."""
    return request_week_counts_job(spark, tables.table_path(base_dir, "service_requests"),
                                   fresh_path(spark, "stream_request_weeks"))


# --------------------------------------------------------------------------- bar blocks

def block_close_job(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Block statistics emitted when a block's closing bar arrives, updated by late bars.

    A block comes out of the aggregation whenever one of its bars comes in. It is taken out
    of the result when it no longer has a valid closing bar.
    """
    bars = stream_source(spark, source, tables.TRADE_BARS_SCHEMA, max_files)
    blocks = validated_blocks(bars).select("trade_id", "block", F.col("closed").alias("present"),
                                           "p_last", "p_mean", "p_min", "p_max")
    sink = NewestSink(spark, f"{root}/table", blocks.schema, ["trade_id", "block"])
    run_available(blocks, sink, f"{root}/checkpoint", "update")
    return sink.result()


def streaming_bar_block_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade block's profit statistics from the bar stream, once its closing bar is in."""
    return block_close_job(spark, tables.table_path(base_dir, "trade_bars"),
                           fresh_path(spark, "stream_bar_blocks"))


# --------------------------------------------------------------------------- profit scoring

SCORED_FROM = 2015


def fit_scoring_model(bars: DataFrame, path: str, before: int = SCORED_FROM) -> str | None:
    """Fit the profit model on all complete model rows of the years before ``before`` and save it at ``path``.

    Returns the path, or None when there is nothing to train on.
    """
    train = checkpointed(complete_rows(model_rows(bars)).where(F.col("year") < before))
    rows = train.count()
    if rows == 0:
        return None
    fit_profit_model(train, rows).write().save(path)
    return path


def score_blocks(blocks: DataFrame, model: PipelineModel | None, since: int) -> DataFrame:
    """Predictions for the bars of each block, with a row for every bar number it can hold.

    Rows that are missing, incomplete or of earlier years are not ``present``; they take back what
    an earlier state of the block may have given.
    """
    numbers = F.sequence(F.col("block") * 10 + 1, F.col("block") * 10 + 10)
    own = F.transform(numbers, lambda no: F.struct(no.alias("number"), F.get(F.filter("bars", lambda b: b["bar_num"] == no), F.lit(0)).alias("bar")))
    rows = blocks.where("block > 0").select("trade_id", F.explode(own).alias("_b"), *PREV_COLUMNS).select(
        "trade_id", "_b.number", "_b.bar.*", *PREV_COLUMNS)
    rows = truncate_columns(rows.withColumns(calendar_keys()), ("profit", *MODEL_FEATURES))
    present = F.coalesce(F.col("year") >= since, F.lit(False))
    for name in MODEL_FEATURES:
        present = present & F.col(name).isNotNull()
    rows = rows.withColumn("present", present)
    if model is None:
        scored = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = model.transform(rows.fillna(0, list(MODEL_FEATURES)))
    return scored.select("trade_id", F.col("number").alias("bar_num"), "present", "year", "month",
                         F.col("profit").alias("actual"), "prediction")


SCORED_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()), T.StructField("bar_num", T.IntegerType()),
    T.StructField("present", T.BooleanType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("actual", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
])


def profit_scoring_job(spark: SparkSession, source: str, model_path: str | None, root: str,
                       max_files: int | None = None, since: int = SCORED_FROM) -> DataFrame:
    """Score the bars of a stream from year ``since`` on with a saved profit model.

    A bar is scored from its signals and the previous block's statistics. When a bar comes in
    late, its own and the next block come out of the aggregation again, so their rows are
    scored anew, or removed if they are no longer valid. The aggregation keeps a bounded row per
    block and drops none as late. Without a model the predictions are NULL.
    """
    model = PipelineModel.load(model_path) if model_path else None
    blocks = blocks_with_previous(stream_source(spark, source, tables.TRADE_BARS_SCHEMA, max_files))
    sink = NewestSink(spark, f"{root}/table", SCORED_SCHEMA, ["trade_id", "bar_num"], lambda batch: score_blocks(batch, model, since))
    run_available(blocks, sink, f"{root}/checkpoint", "update")
    return sink.result()


def streaming_profit_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars from 2015 on scored as they arrive, by a model fitted and saved on the years before."""
    root = fresh_path(spark, "stream_profit_scoring")
    model = fit_scoring_model(tables.trade_bars(spark, base_dir), f"{root}/model")
    return profit_scoring_job(spark, tables.table_path(base_dir, "trade_bars"), model, root)


# --------------------------------------------------------------------------- batch statements of the results

def _batch_sql():
    from blotter.plans.forecast import WEEKLY_SERVICE_REQUEST_COUNTS_SQL
    from blotter.plans.incidents import CURRENT_REPORTS_SQL, TOP_BLOCK_PREFIXES_SQL
    from blotter.plans.trading import VALID_BARS_SQL

    return CURRENT_REPORTS_SQL, TOP_BLOCK_PREFIXES_SQL, WEEKLY_SERVICE_REQUEST_COUNTS_SQL, VALID_BARS_SQL


_CURRENT, _TOP, _REQ_WEEKS, _VALID_BARS = _batch_sql()

STREAMING_WEEKLY_BEAT_COUNTS_SQL = f"""
WITH {_CURRENT}
SELECT beat, CAST(isoyear(occurred) AS INTEGER) AS iso_year, CAST(week(occurred) AS INTEGER) AS week,
       count(*) AS n
FROM events WHERE beat IS NOT NULL AND occurred IS NOT NULL GROUP BY ALL
"""

STREAMING_ARREST_HOUR_COUNTS_SQL = f"""
WITH {_CURRENT}
SELECT yr AS year, CAST(hour(occurred) AS INTEGER) AS hour, count(*) AS n
FROM events WHERE is_arrest AND occurred IS NOT NULL AND yr IS NOT NULL GROUP BY ALL
"""

STREAMING_REPORT_UPSERT_SQL = """
SELECT report_id, updated_on, occurred_at, primary_type, arrest, beat, year FROM crime_reports
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_on DESC) = 1
"""

STREAMING_SERVICE_REQUEST_WEEKLY_COUNTS_SQL = _REQ_WEEKS

STREAMING_BAR_BLOCK_CLOSE_SQL = f"""
WITH {_VALID_BARS}
SELECT trade_id, block, p_last, p_mean, p_min, p_max FROM stats
"""

STREAMING_TOP_BLOCK_PREFIXES_SQL = _TOP
