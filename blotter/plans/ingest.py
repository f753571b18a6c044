"""Landing raw deliveries as typed, validated tables, and keeping a current state.

* :func:`incident_ingest` / :func:`incident_quarantine` split the report
  versions into typed rows with a readable occurrence time and rejected rows
  with a reason.
* :func:`incident_current_snapshot` and :func:`incremental_report_merge`
  maintain the current state of every report as a keyed table.
* :func:`report_version_audit` summarises repeated deliveries.
* :func:`service_request_ingest` types the vacant-building requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import int_of_text, iso_week, lenient_flag, parse_date, parse_wallclock
from blotter.operators.keyed import KeyedTable, upsert_latest
from blotter.sources import tables
from blotter.sources.csv import positional_records
from blotter.sources.sinks import fresh_path, write_table

INCIDENT_VERSION_COLUMNS = (
    "report_id", "updated_on", "case_number", "occurred", "year", "block", "iucr", "primary_type",
    "description", "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "latitude", "longitude",
)

REPORT_COLUMNS = tuple(f.name for f in tables.CRIME_REPORTS_SCHEMA.fields)


def report_versions(reports: DataFrame) -> DataFrame:
    """One row per (report_id, updated_on); exact copies collapse.

    Copies agree in every column, so deduplicating on the version key is
    enough, and the grouped form pre-combines copies before the shuffle.
    """
    return reports.dropDuplicates(["report_id", "updated_on"])


def typed_versions(versions: DataFrame) -> DataFrame:
    """Typed view of report versions; ``occurred`` is NULL when the time is unusable."""
    return versions.select(
        "report_id", "updated_on", "case_number",
        parse_wallclock("occurred_at").alias("occurred"),
        int_of_text("year").alias("year"),
        "block", "iucr", "primary_type", "description", "location_description",
        lenient_flag("arrest").alias("arrest"),
        lenient_flag("domestic").alias("domestic"),
        "beat", "district", "ward", "community_area", "fbi_code",
        "x_coordinate", "y_coordinate", "latitude", "longitude",
    )


def quarantined_versions(versions: DataFrame) -> DataFrame:
    """Versions without a usable occurrence time, with reason missing_time or bad_time."""
    raw = F.col("occurred_at")
    reason = (F.when(raw.isNull(), F.lit("missing_time"))
              .when(parse_wallclock(raw).isNull(), F.lit("bad_time")))
    return (versions.select("report_id", "updated_on", "occurred_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def ingest_incidents(reports: DataFrame, versions_path: str, quarantine_path: str
                     ) -> tuple[DataFrame, DataFrame]:
    """Write the typed versions (partitioned by year) and the quarantine; return both.

    Each run writes new folders, so a rerun after a stop produces the same
    tables from the same input; a half-written folder is never committed.
    """
    readable = parse_wallclock("occurred_at").isNotNull()
    # Copies of a version agree in every column, so splitting rows by time readability
    # before collapsing copies gives the same versions, and each side shuffles only its rows.
    typed = typed_versions(report_versions(reports.where(readable)))
    good = write_table(typed, versions_path, partition_by=["year"])
    bad = write_table(quarantined_versions(report_versions(reports.where(~readable | F.col("occurred_at").isNull()))),
                      quarantine_path)
    return good.select(*INCIDENT_VERSION_COLUMNS), bad


def incident_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed incident report versions with a readable occurrence time, written by year."""
    reports = tables.crime_reports(spark, base_dir)
    good, _ = ingest_incidents(reports, fresh_path(spark, "incident_versions"),
                               fresh_path(spark, "incident_quarantine"))
    return good


INCIDENT_INGEST_SQL = """
WITH versions AS (
    SELECT * FROM crime_reports
    QUALIFY row_number() OVER (PARTITION BY report_id, updated_on ORDER BY report_id) = 1
),
typed AS (
    SELECT report_id, updated_on, case_number,
           CASE WHEN regexp_full_match(occurred_at, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} [AP]M')
                THEN try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p') END AS occurred,
           TRY_CAST(year AS INTEGER) AS year, block, iucr, primary_type, description,
           location_description,
           CASE WHEN lower(trim(arrest)) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim(arrest)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS arrest,
           CASE WHEN lower(trim(domestic)) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim(domestic)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS domestic,
           beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate,
           latitude, longitude
    FROM versions
)
SELECT * FROM typed WHERE occurred IS NOT NULL
"""


def incident_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report versions rejected at ingest for a missing or unreadable occurrence time."""
    reports = tables.crime_reports(spark, base_dir)
    unusable = F.col("occurred_at").isNull() | parse_wallclock("occurred_at").isNull()
    return quarantined_versions(report_versions(reports.where(unusable)))


INCIDENT_QUARANTINE_SQL = """
WITH versions AS (
    SELECT * FROM crime_reports
    QUALIFY row_number() OVER (PARTITION BY report_id, updated_on ORDER BY report_id) = 1
)
SELECT report_id, updated_on, occurred_at,
       CASE WHEN occurred_at IS NULL THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM versions
WHERE occurred_at IS NULL
   OR NOT regexp_full_match(occurred_at, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} [AP]M')
   OR try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p') IS NULL
"""

CURRENT_SNAPSHOT_SQL = """
SELECT * FROM crime_reports
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_on DESC) = 1
"""


def incident_current_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest delivered version of every report, upserted into a table keyed by report_id."""
    reports = tables.crime_reports(spark, base_dir)
    return upsert_latest(spark, reports, fresh_path(spark, "incident_current"), "report_id", "updated_on")


INCIDENT_CURRENT_SNAPSHOT_SQL = CURRENT_SNAPSHOT_SQL

REPLAYED_DELIVERIES = ("2010", "2015")


def yearly_deliveries(reports: DataFrame, ts: str = "updated_on") -> list[tuple[str, DataFrame]]:
    """Cut the reports into deliveries by calendar year of ``ts``, oldest first.

    Each delivery is a half-open time range, which the Parquet reader can
    check against row-group statistics, so a delivery reads little more than
    its own rows when the table is stored in delivery order.
    """
    years = [r[0] for r in reports.select(F.year(ts).alias("_y")).distinct().orderBy("_y").collect()
             if r[0] is not None]
    out = []
    for y in years:
        lo = F.make_timestamp_ntz(F.lit(y), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        hi = F.make_timestamp_ntz(F.lit(y + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        out.append((str(y), reports.where((F.col(ts) >= lo) & (F.col(ts) < hi))))
    return out


def merge_incident_deliveries(spark: SparkSession, reports: DataFrame, root: str,
                              replay: tuple[str, ...] = REPLAYED_DELIVERIES) -> DataFrame:
    """Merge the reports delivery by delivery (calendar year of ``updated_on``).

    Deliveries already in the table's log are skipped, so a restarted run
    resumes after the last committed one. The ``replay`` deliveries are then
    merged once more, as after a stop, and leave the table unchanged.
    """
    table = KeyedTable(spark, root, reports.schema, "report_id", "updated_on")
    slices = yearly_deliveries(reports)
    table.apply(slices, resume=True)
    by_id = dict(slices)
    for delivery in replay:
        if delivery in by_id:
            table.merge(by_id[delivery], f"{delivery}-replay")
    return table.current()


def incremental_report_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current report table built by yearly delivery merges, with two replayed deliveries."""
    reports = tables.crime_reports(spark, base_dir)
    return merge_incident_deliveries(spark, reports, fresh_path(spark, "incident_merge"))


INCREMENTAL_REPORT_MERGE_SQL = CURRENT_SNAPSHOT_SQL


def version_audit(reports: DataFrame) -> DataFrame:
    """Per report delivered more than once: rows, versions, copies and what changed."""
    agg = reports.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("updated_on").alias("n_versions"),
        F.min("updated_on").alias("first_update"),
        F.max("updated_on").alias("last_update"),
        F.min_by(F.struct("arrest", "primary_type"), "updated_on").alias("_first"),
        F.max_by(F.struct("arrest", "primary_type"), "updated_on").alias("_last"),
    )
    return agg.where(F.col("n_rows") > 1).select(
        "report_id", "n_rows", "n_versions",
        (F.col("n_rows") - F.col("n_versions")).alias("n_copies"),
        "first_update", "last_update",
        (~F.col("_last.arrest").eqNullSafe(F.col("_first.arrest"))).alias("arrest_changed"),
        (~F.col("_last.primary_type").eqNullSafe(F.col("_first.primary_type"))).alias("type_changed"),
    )


def report_version_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of reports with more than one delivered row."""
    return version_audit(tables.crime_reports(spark, base_dir))


REPORT_VERSION_AUDIT_SQL = """
WITH g AS (
    SELECT report_id, count(*) AS n_rows, count(DISTINCT updated_on) AS n_versions,
           min(updated_on) AS first_update, max(updated_on) AS last_update,
           arg_min_null(arrest, updated_on) AS a0, arg_max_null(arrest, updated_on) AS a1,
           arg_min_null(primary_type, updated_on) AS t0, arg_max_null(primary_type, updated_on) AS t1
    FROM crime_reports GROUP BY report_id
)
SELECT report_id, n_rows, n_versions, n_rows - n_versions AS n_copies, first_update, last_update,
       a1 IS DISTINCT FROM a0 AS arrest_changed, t1 IS DISTINCT FROM t0 AS type_changed
FROM g WHERE n_rows > 1
"""

# --------------------------------------------------------------------------- service requests


def typed_requests(requests: DataFrame) -> DataFrame:
    """Requests with the parsed received date, its calendar year and ISO week."""
    d = parse_date("received_date")
    return requests.select(
        "request_number", "request_type", d.alias("received"),
        F.year(d).alias("year"), iso_week(d).alias("week"),
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with a number and a readable received date; repeats stay."""
    return typed_requests(requests).where(F.col("request_number").isNotNull()
                                          & F.col("received").isNotNull())


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests set aside: no request number, or an unreadable received date."""
    reason = (F.when(F.col("request_number").isNull(), F.lit("missing_number"))
              .when(parse_date("received_date").isNull(), F.lit("bad_date")))
    return requests.withColumn("reason", reason).where(F.col("reason").isNotNull())


def service_request_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed vacant-building requests; rejected rows are written to a quarantine table."""
    requests = tables.service_requests(spark, base_dir)
    write_table(rejected_requests(requests), fresh_path(spark, "service_request_quarantine"))
    return write_table(valid_requests(requests), fresh_path(spark, "service_requests_typed"))


SERVICE_REQUEST_INGEST_SQL = """
WITH t AS (
    SELECT request_number, request_type,
           CASE WHEN regexp_full_match(received_date, '\\d{2}/\\d{2}/\\d{4}')
                THEN CAST(try_strptime(received_date, '%m/%d/%Y') AS DATE) END AS received
    FROM service_requests
)
SELECT request_number, request_type, received,
       CAST(year(received) AS INTEGER) AS year, CAST(week(received) AS INTEGER) AS week
FROM t WHERE request_number IS NOT NULL AND received IS NOT NULL
"""


# --------------------------------------------------------------------------- raw exports

INCIDENT_FIELD_PICKS = {
    0: ("report_id", "bigint"),
    3: ("block", "string"),
    7: ("location_description", "string"),
    10: ("beat", "string"),
    17: ("year", "string"),
}


def parse_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Incident records from raw CSV exports (header repeated per file), fields picked by position.

    Positions follow the export's column order: 0 report id, 3 block,
    7 location description, 10 beat, 17 year.
    """
    return positional_records(spark, path, INCIDENT_FIELD_PICKS)
