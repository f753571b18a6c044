"""Descriptive analyses of the incident log.

Every analysis starts from the *current* reports (the latest delivered
version of each report, see :func:`blotter.operators.versions.current_reports`)
and reads only the columns it needs, so the version step shuffles narrow rows.

Each ``(spark, base_dir)`` function reads the tables in ``base_dir`` and
returns a DataFrame; the DataFrame-level building blocks are public too, for
callers that already hold the tables. The ``*_SQL`` constants state the same
results in DuckDB SQL over tables registered under their own names; the test
suite compares the two.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.columns import (
    category_flag,
    int_of_text,
    iso_week,
    iso_year,
    lenient_flag,
    normalized_category,
    parse_wallclock,
    text_prefix,
)
from blotter.operators.panel import (
    count_by,
    dense_counts,
    mean_of_counts,
    mean_of_counts_multi,
    period_count_vectors,
    top_k,
    top_k_per_group,
    zero_filled_mean,
)
from blotter.operators.stats import (
    chi_square_homogeneity,
    chi_square_uniform,
    pair_correlations,
    ranked_pairs,
)
from blotter.operators.versions import current_reports, latest_per_key
from blotter.sources import tables
from blotter.sources.sinks import checkpointed, fresh_path, text_sink

# Shared DuckDB fragments: the current version of every report and its parsed fields.
CURRENT_REPORTS_SQL = """
current AS (
    SELECT * FROM crime_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_on DESC) = 1
),
events AS (
    SELECT *,
           TRY_CAST(year AS INTEGER) AS yr,
           CASE WHEN regexp_full_match(occurred_at, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} [AP]M')
                THEN try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p') END AS occurred,
           coalesce(lower(trim(arrest)) IN ('true', 't', 'yes', 'y', '1'), false) AS is_arrest,
           CASE WHEN primary_type IN ('HOMICIDE', 'ROBBERY', 'CRIMINAL SEXUAL ASSAULT', 'ASSAULT')
                THEN 1 ELSE 0 END AS violent
    FROM current
)"""


def beat_order(c: Column) -> Column:
    """Beats and districts compare by their integer value."""
    return c.try_cast("long")


def incident_events(reports: DataFrame, columns: Sequence[str] = (), with_time: bool = True) -> DataFrame:
    """Current reports with the integer year and, by default, the parsed occurrence time.

    Output: report_id, the requested raw ``columns``, ``occurred``
    (wall-clock ``timestamp_ntz`` or NULL; only ``with_time``) and ``year``
    (int). Leaving the time out keeps its text out of the version shuffle.
    """
    extra = [c for c in columns if c not in ("report_id", "occurred_at", "year", "updated_on")]
    carried = (["occurred_at"] if with_time else []) + ["year", *extra]
    cur = current_reports(reports, carried)
    time = [parse_wallclock("occurred_at").alias("occurred")] if with_time else []
    return cur.select("report_id", *extra, *time, int_of_text("year").alias("year"))


def arrests(events: DataFrame) -> DataFrame:
    """Events whose arrest text reads as true."""
    return events.where(lenient_flag("arrest"))


# --------------------------------------------------------------------------- calendar parts

def calendar_parts(events: DataFrame) -> DataFrame:
    t = F.col("occurred")
    return events.select(
        "report_id", "occurred", "year",
        F.month(t).alias("month"),
        F.dayofweek(t).alias("day_of_week"),
        F.hour(t).alias("hour"),
        iso_week(t).alias("iso_week"),
        iso_year(t).alias("iso_year"),
    )


def incident_calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current report, the parsed occurrence time and its calendar parts."""
    return calendar_parts(incident_events(tables.crime_reports(spark, base_dir)))


INCIDENT_CALENDAR_PARTS_SQL = f"""
WITH {CURRENT_REPORTS_SQL}
SELECT report_id, occurred, yr AS year,
       CAST(month(occurred) AS INTEGER) AS month,
       CAST(dayofweek(occurred) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(occurred) AS INTEGER) AS hour,
       CAST(week(occurred) AS INTEGER) AS iso_week,
       CAST(isoyear(occurred) AS INTEGER) AS iso_year
FROM events
"""

# --------------------------------------------------------------------------- profiles


def monthly_profile(events: DataFrame) -> DataFrame:
    """Mean count per calendar month over the years with events in that month."""
    return mean_of_counts(events, "year", F.month("occurred"), "month")


def monthly_incident_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean number of incidents per calendar month, over years with incidents that month."""
    events = incident_events(tables.crime_reports(spark, base_dir))
    return monthly_profile(events).orderBy("month")


MONTHLY_INCIDENT_PROFILE_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
cells AS (SELECT yr, CAST(month(occurred) AS INTEGER) AS month, count(*) AS n FROM events GROUP BY ALL)
SELECT month, avg(n) AS avg_count FROM cells GROUP BY month ORDER BY month
"""


def arrest_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean yearly number of arrests for each wall-clock hour of the day."""
    events = arrests(incident_events(tables.crime_reports(spark, base_dir), ["arrest"]))
    return mean_of_counts(events, "year", F.hour("occurred"), "hour").orderBy("hour")


ARREST_HOUR_PROFILE_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
cells AS (SELECT yr, CAST(hour(occurred) AS INTEGER) AS hour, count(*) AS n
          FROM events WHERE is_arrest GROUP BY ALL)
SELECT hour, avg(n) AS avg_count FROM cells GROUP BY hour ORDER BY hour
"""


def arrest_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean yearly number of arrests for each day of the week (1 Sunday .. 7 Saturday)."""
    events = arrests(incident_events(tables.crime_reports(spark, base_dir), ["arrest"]))
    return mean_of_counts(events, "year", F.dayofweek("occurred"), "weekday").orderBy("weekday")


ARREST_WEEKDAY_PROFILE_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
cells AS (SELECT yr, CAST(dayofweek(occurred) + 1 AS INTEGER) AS weekday, count(*) AS n
          FROM events WHERE is_arrest GROUP BY ALL)
SELECT weekday, avg(n) AS avg_count FROM cells GROUP BY weekday ORDER BY weekday
"""


def arrest_month_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean yearly number of arrests for each calendar month."""
    events = arrests(incident_events(tables.crime_reports(spark, base_dir), ["arrest"]))
    return monthly_profile(events).orderBy("month")


ARREST_MONTH_PROFILE_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
cells AS (SELECT yr, CAST(month(occurred) AS INTEGER) AS month, count(*) AS n
          FROM events WHERE is_arrest GROUP BY ALL)
SELECT month, avg(n) AS avg_count FROM cells GROUP BY month ORDER BY month
"""


def arrest_hour_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean yearly arrests per (day of week, hour of day) cell, arrests with a time only."""
    events = arrests(incident_events(tables.crime_reports(spark, base_dir), ["arrest"]))
    timed = events.where(F.col("occurred").isNotNull())
    buckets = {"weekday": F.dayofweek("occurred"), "hour": F.hour("occurred")}
    return mean_of_counts_multi(timed, "year", buckets).orderBy("weekday", "hour")


ARREST_HOUR_WEEKDAY_PROFILE_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
cells AS (SELECT yr, CAST(dayofweek(occurred) + 1 AS INTEGER) AS weekday,
                 CAST(hour(occurred) AS INTEGER) AS hour, count(*) AS n
          FROM events WHERE is_arrest AND occurred IS NOT NULL GROUP BY ALL)
SELECT weekday, hour, avg(n) AS avg_count FROM cells GROUP BY weekday, hour
"""


def monthly_profile_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly profile per offense category (trimmed, upper-cased primary type)."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["primary_type"])
    timed = events.where(F.col("occurred").isNotNull())
    buckets = {"category": normalized_category("primary_type"), "month": F.month("occurred")}
    return mean_of_counts_multi(timed, "year", buckets).orderBy("category", "month")


MONTHLY_PROFILE_BY_TYPE_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
cells AS (SELECT upper(trim(primary_type)) AS category, yr, CAST(month(occurred) AS INTEGER) AS month,
                 count(*) AS n
          FROM events WHERE occurred IS NOT NULL GROUP BY ALL)
SELECT category, month, avg(n) AS avg_count FROM cells GROUP BY category, month
"""


def monthly_profile_zero_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean incidents per month over the whole span of years, empty months as zero."""
    events = incident_events(tables.crime_reports(spark, base_dir))
    timed = (events.where(F.col("occurred").isNotNull() & F.col("year").isNotNull())
             .select("year", F.month("occurred").alias("month")))
    return zero_filled_mean(timed, "year", "month", range(1, 13)).orderBy("month")


MONTHLY_PROFILE_ZERO_FILLED_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
timed AS (SELECT yr, CAST(month(occurred) AS INTEGER) AS month FROM events
          WHERE occurred IS NOT NULL AND yr IS NOT NULL),
span AS (SELECT max(yr) - min(yr) + 1 AS years FROM timed),
months AS (SELECT CAST(m AS INTEGER) AS month FROM range(1, 13) t(m)),
totals AS (SELECT month, count(*) AS total FROM timed GROUP BY month)
SELECT months.month, coalesce(total, 0) / span.years AS avg_count,
       CAST(coalesce(total, 0) AS BIGINT) AS total
FROM months LEFT JOIN totals USING (month), span
"""

# --------------------------------------------------------------------------- counts


def yearly_incident_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of current reports per recorded year."""
    events = incident_events(tables.crime_reports(spark, base_dir), with_time=False)
    return count_by(events, ["year"]).orderBy("year")


YEARLY_INCIDENT_COUNTS_SQL = f"""
WITH {CURRENT_REPORTS_SQL}
SELECT yr AS year, count(*) AS n FROM events GROUP BY yr
"""


def incident_counts_by_type_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of current reports per offense category and recorded year."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["primary_type"], with_time=False)
    return count_by(events, [normalized_category("primary_type").alias("category"), "year"])


INCIDENT_COUNTS_BY_TYPE_YEAR_SQL = f"""
WITH {CURRENT_REPORTS_SQL}
SELECT upper(trim(primary_type)) AS category, yr AS year, count(*) AS n FROM events GROUP BY ALL
"""

# --------------------------------------------------------------------------- figures as published


def figures_as_published(reports: DataFrame) -> DataFrame:
    """Reports and arrests per recorded year, as known at the end of each publication year.

    A report's last version of each publication year replaces the one before it, so every
    version adds to the figures of its own year and takes off what it replaces. These changes
    are counted per publication and recorded year, and summed up over that small table; no past
    state is rebuilt.
    """
    known = reports.select("report_id", "updated_on", F.year("updated_on").alias("as_of_year"), int_of_text("year").alias("year"),
                           F.coalesce(lenient_flag("arrest"), F.lit(False)).cast("int").alias("arrests"))
    last = latest_per_key(known, ["report_id", "as_of_year"], "updated_on", ["year", "arrests"])
    state = F.struct("as_of_year", "year", "arrests")
    versions = F.sort_array(F.collect_list(state))  # at most one per calendar year
    replaced = F.transform("versions", lambda v, i: F.struct(
        v["as_of_year"].alias("as_of_year"), F.get("versions", i - 1).alias("old"), v.alias("new")))
    steps = last.groupBy("report_id").agg(versions.alias("versions")).select(F.explode(replaced).alias("step"))
    changes = steps.select("step.as_of_year", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("step.new").alias("v")),
        F.struct(F.lit(-1).alias("sign"), F.col("step.old").alias("v")))).alias("c")).where("c.v IS NOT NULL")
    sums = changes.groupBy("as_of_year", F.col("c.v.year").alias("year")).agg(
        F.sum("c.sign").alias("n"), F.sum(F.col("c.sign") * F.col("c.v.arrests")).alias("arrests"))
    return running_sums(checkpointed(sums))


def running_sums(changes: DataFrame) -> DataFrame:
    """Changes per publication and recorded year added up, for all publication years with any version.

    A sum holds from its own publication year until the next change of that recorded year.
    """
    recorded = Window.partitionBy("year").orderBy("as_of_year")
    sums = changes.select(
        "year", F.col("as_of_year").alias("since"), F.sum("n").over(recorded).alias("n"), F.sum("arrests").over(recorded).alias("arrests"),
        F.coalesce(F.lead("as_of_year").over(recorded) - 1, F.max("as_of_year").over(Window.partitionBy())).alias("until"))
    held = sums.where("n > 0").select(F.explode(F.sequence("since", "until")).alias("as_of_year"), "year", "n", "arrests")
    return held.join(changes.select("as_of_year").distinct(), "as_of_year", "left_semi")


def yearly_figures_as_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents and arrests per recorded year as they stood at the end of each publication year."""
    return figures_as_published(tables.crime_reports(spark, base_dir))


YEARLY_FIGURES_AS_PUBLISHED_SQL = """
WITH published AS (SELECT DISTINCT CAST(year(updated_on) AS INTEGER) AS as_of_year FROM crime_reports),
state AS (
    SELECT p.as_of_year, r.* FROM published p JOIN crime_reports r ON year(r.updated_on) <= p.as_of_year
    QUALIFY row_number() OVER (PARTITION BY p.as_of_year, r.report_id ORDER BY r.updated_on DESC) = 1
)
SELECT as_of_year, TRY_CAST(year AS INTEGER) AS year, count(*) AS n,
       count(*) FILTER (WHERE lower(trim(arrest)) IN ('true', 't', 'yes', 'y', '1')) AS arrests
FROM state GROUP BY ALL
"""

# --------------------------------------------------------------------------- reports still to come

NOWCAST_CUT = datetime.date(2019, 1, 1)


def nowcast(reports: DataFrame, cut: datetime.date = NOWCAST_CUT) -> DataFrame:
    """Expected final count of each month's reports, from those published before ``cut`` (a month's first day).

    Reports come with a delay of some months. For each delay, the growth of the count from that
    delay to the next is taken from all months old enough to show it, and a month's count is
    raised by every growth it has yet to see. Only counts per month and delay are worked on.
    """
    first = reports.groupBy("report_id").agg(F.min("updated_on").alias("published"), F.min_by("occurred_at", "updated_on").alias("occurred_at"))

    def months(of: Column) -> Column:
        return F.year(of) * 12 + F.month(of) - 1

    occurred = parse_wallclock("occurred_at")
    rows = first.select(months(occurred).alias("month"), (months(F.col("published")) - months(occurred)).alias("delay"),
                        (F.col("published") < F.lit(cut)).alias("known")).where("delay >= 0")
    cells = checkpointed(rows.groupBy("month", "delay", "known").agg(F.count(F.lit(1)).alias("n")))
    age = F.lit(cut.year * 12 + cut.month - 2) - F.col("month")
    seen = cells.where("known").withColumn("age", age)

    def counted(since: Column, name: str) -> DataFrame:
        at = F.explode(F.sequence(since, F.col("age") - 1)).alias("at")
        return seen.where(since < F.col("age")).select("n", at).groupBy("at").agg(F.sum("n").alias(name))

    steps = seen.select(F.explode(F.sequence(F.lit(0), F.col("age"))).alias("at")).distinct()
    growth = steps.join(counted(F.col("delay"), "here"), "at", "left").join(
        counted(F.greatest(F.col("delay") - 1, F.lit(0)), "next"), "at", "left")
    still = Window.orderBy(F.desc("at"))  # one row per delay in months
    growth = growth.select("at", F.product(F.coalesce(F.col("next") / F.col("here"), F.lit(1.0))).over(still).alias("growth"))
    known = F.sum(F.when(F.col("known"), F.col("n")))
    totals = cells.groupBy("month").agg(known.alias("n_known"), F.sum("n").alias("n_final")).where("n_known > 0")
    return totals.join(growth, age == F.col("at")).select(
        F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"), "n_known",
        (F.col("n_known") * F.col("growth")).alias("estimate"), "n_final")


def late_report_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly counts as known at the end of 2018, what they were expected to become, and what they became."""
    return nowcast(tables.crime_reports(spark, base_dir))


LATE_REPORT_NOWCAST_SQL = """
WITH firsts AS (
    SELECT updated_on, CASE WHEN regexp_full_match(occurred_at, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} [AP]M')
                            THEN try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p') END AS t
    FROM crime_reports QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_on) = 1
),
delays AS (
    SELECT year(t) * 12 + month(t) - 1 AS m, year(updated_on) * 12 + month(updated_on) - year(t) * 12 - month(t) AS delay,
           updated_on < DATE '2019-01-01' AS known
    FROM firsts WHERE t IS NOT NULL
),
kept AS (SELECT * FROM delays WHERE delay >= 0),
months AS (
    SELECT m, 2018 * 12 + 11 - m AS age, count(*) FILTER (WHERE known) AS n_known, count(*) AS n_final
    FROM kept GROUP BY m HAVING count(*) FILTER (WHERE known) > 0
),
c AS (
    SELECT o.m, o.age, d.d, (SELECT count(*) FROM kept k WHERE k.known AND k.m = o.m AND k.delay <= d.d) AS n
    FROM months o CROSS JOIN range(0, 260) d(d)
),
f AS (
    SELECT a.d, CASE WHEN sum(a.n) = 0 THEN 1 ELSE sum(b.n) / sum(a.n) END AS f
    FROM c a JOIN c b ON b.m = a.m AND b.d = a.d + 1 WHERE a.age >= a.d + 1 GROUP BY a.d
)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, n_known,
       n_known * coalesce((SELECT product(f) FROM f WHERE f.d >= o.age), 1) AS estimate, n_final
FROM months o
"""

# --------------------------------------------------------------------------- top locations

TOP_PREFIX_YEARS = (2018, 2019, 2020)


def block_prefix_counts(events: DataFrame, prefix: int | None = 5,
                        by: Sequence[str] = ()) -> DataFrame:
    """Count events per block prefix (first ``prefix`` characters as stored)."""
    located = events.where(F.col("block").isNotNull())
    return count_by(located, [*by, text_prefix("block", prefix).alias("prefix")])


def top_locations(events: DataFrame, years: Sequence[int] = TOP_PREFIX_YEARS,
                  prefix: int | None = 5, k: int = 10) -> DataFrame:
    """The k busiest block prefixes over ``years``; ties go to the smaller prefix."""
    chosen = events.where(F.col("year").isin(*years))
    counts = block_prefix_counts(chosen, prefix)
    return top_k(counts, "prefix", "n", k).select("rank", "prefix", "n")


def top_block_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten busiest five-character block prefixes in 2018-2020, also written as a text report."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["block"], with_time=False)
    top = checkpointed(top_locations(events))
    write_top_locations_report(top, fresh_path(spark, "top_block_prefixes_report"))
    return top


def write_top_locations_report(top: DataFrame, path: str) -> None:
    """One line per prefix, in rank order: ``('0000X', 22428)``."""
    line = F.format_string("('%s', %d)", F.col("prefix"), F.col("n"))
    text_sink(top, path, line, [F.col("rank")],
              header="Busiest block prefixes with their number of reports")


TOP_BLOCK_PREFIXES_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
counts AS (SELECT substr(block, 1, 5) AS prefix, count(*) AS n FROM events
           WHERE yr IN (2018, 2019, 2020) AND block IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, prefix) AS INTEGER) AS rank, prefix, n
FROM counts ORDER BY n DESC, prefix LIMIT 10
"""


def top_block_prefixes_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every recorded year, its ten busiest block prefixes."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["block"], with_time=False)
    counts = block_prefix_counts(events, 5, by=["year"])
    ranked = top_k_per_group(counts, "year", "n", 10, tie_order=[F.col("prefix")])
    return ranked.select("year", F.col("rank").cast("int"), "prefix", "n")


TOP_BLOCK_PREFIXES_BY_YEAR_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
counts AS (SELECT yr AS year, substr(block, 1, 5) AS prefix, count(*) AS n FROM events
           WHERE block IS NOT NULL GROUP BY ALL)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, prefix) AS INTEGER) AS rank,
       prefix, n
FROM counts QUALIFY rank <= 10
"""

# --------------------------------------------------------------------------- correlation

CORRELATION_YEARS = (2016, 2017, 2018, 2019, 2020)


def area_year_vectors(events: DataFrame, area: str = "beat",
                      years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    """Per area (every non-NULL area of any year), its counts in each of ``years``."""
    return period_count_vectors(events, area, "year", years)


def area_correlation_matrix(vectors: DataFrame, area: str = "beat") -> DataFrame:
    """Ordered pairs of areas with the Pearson coefficient of their yearly counts."""
    return pair_correlations(vectors, area, left=f"{area}_a", right=f"{area}_b")


def area_correlation(events: DataFrame, area: str = "beat",
                     years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    """Unordered area pairs (a < b by integer value) with a defined coefficient, ranked."""
    corr = area_correlation_matrix(area_year_vectors(events, area, years), area)
    a, b = f"{area}_a", f"{area}_b"
    pairs = ranked_pairs(corr, a, b, order_key=beat_order)
    return pairs.orderBy(F.desc("r"), beat_order(F.col(a)), F.col(a), beat_order(F.col(b)), F.col(b))


def beat_pair_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beat pairs ranked by the correlation of their 2016-2020 yearly counts; writes a report."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat"], with_time=False)
    pairs = area_correlation(events, "beat")
    out = pairs.select(F.concat_ws("-", "beat_a", "beat_b").alias("pair"), "beat_a", "beat_b", "r")
    out = checkpointed(out.orderBy(F.desc("r"), beat_order(F.col("beat_a")), "beat_a",
                                   beat_order(F.col("beat_b")), "beat_b"))
    write_pairs_report(out, fresh_path(spark, "beat_pair_correlation_report"))
    return out


def write_pairs_report(pairs: DataFrame, path: str) -> None:
    """One line per pair, strongest positive correlation first: ``('0111-0112', 0.93)``."""
    line = F.format_string("('%s', %s)", F.col("pair"), F.col("r").cast("string"))
    text_sink(pairs, path, line,
              [F.desc("r"), beat_order(F.col("beat_a")), F.col("beat_a"),
               beat_order(F.col("beat_b")), F.col("beat_b")],
              header="Pairs of beats with the correlation of their yearly reports")


_PAIR_SQL = """
vec AS (
    SELECT {area} AS k, yr, count(*) AS n FROM events WHERE {area} IS NOT NULL GROUP BY ALL
),
keys AS (SELECT DISTINCT k FROM vec),
grid AS (
    SELECT keys.k, y.yr, coalesce(vec.n, 0) AS n
    FROM keys, (SELECT unnest([2016, 2017, 2018, 2019, 2020]) AS yr) y
    LEFT JOIN vec ON vec.k = keys.k AND vec.yr = y.yr
),
centred AS (
    SELECT k, yr, n - avg(n) OVER (PARTITION BY k) AS c FROM grid
),
ss AS (SELECT k, sum(c * c) AS ss FROM centred GROUP BY k),
pairs AS (
    SELECT a.k AS k_a, b.k AS k_b,
           CASE WHEN sa.ss > 0 AND sb.ss > 0 THEN sum(a.c * b.c) / sqrt(sa.ss * sb.ss) END AS r
    FROM centred a JOIN centred b ON a.yr = b.yr
    JOIN ss sa ON sa.k = a.k JOIN ss sb ON sb.k = b.k
    GROUP BY a.k, b.k, sa.ss, sb.ss
)"""

BEAT_PAIR_CORRELATION_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
{_PAIR_SQL.format(area="beat")}
SELECT k_a || '-' || k_b AS pair, k_a AS beat_a, k_b AS beat_b, r FROM pairs
WHERE TRY_CAST(k_a AS BIGINT) < TRY_CAST(k_b AS BIGINT) AND r IS NOT NULL
ORDER BY r DESC, TRY_CAST(k_a AS BIGINT), TRY_CAST(k_b AS BIGINT)
"""


def beat_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full long-form correlation matrix of 2016-2020 yearly counts between all beats."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat"], with_time=False)
    return area_correlation_matrix(area_year_vectors(events, "beat"), "beat")


BEAT_CORRELATION_MATRIX_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
{_PAIR_SQL.format(area="beat")}
SELECT k_a AS beat_a, k_b AS beat_b, r FROM pairs
"""


def district_pair_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """District pairs ranked by the correlation of their 2016-2020 yearly counts."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["district"], with_time=False)
    return area_correlation(events, "district")


DISTRICT_PAIR_CORRELATION_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
{_PAIR_SQL.format(area="district")}
SELECT k_a AS district_a, k_b AS district_b, r FROM pairs
WHERE TRY_CAST(k_a AS BIGINT) < TRY_CAST(k_b AS BIGINT) AND r IS NOT NULL
"""


def beat_year_dense_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every beat by every year 2016-2020 with its count, zeros included."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat"], with_time=False)
    return dense_counts(area_year_vectors(events, "beat"), "beat", CORRELATION_YEARS)


BEAT_YEAR_DENSE_COUNTS_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
{_PAIR_SQL.format(area="beat")}
SELECT k AS beat, CAST(yr AS INTEGER) AS year, CAST(n AS BIGINT) AS n FROM grid
"""


def yearly_beat_count_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, an array with every beat's count in ascending beat order.

    The array holds one element per beat, so its width is the size of the
    beat set (a few hundred police beats), not the size of the log.
    """
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat"], with_time=False)
    long = dense_counts(area_year_vectors(events, "beat"), "beat", CORRELATION_YEARS)
    cells = F.struct(beat_order(F.col("beat")).alias("o"), F.col("beat").alias("b"), F.col("n").alias("n"))
    per_year = long.groupBy("year").agg(F.array_sort(F.collect_list(cells)).alias("_cells"))
    return per_year.select("year", F.transform("_cells", lambda c: c["n"]).alias("counts"))


def distinct_beats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The beats seen in current reports, numbered in integer order, flagged if in the reference."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat"], with_time=False)
    seen = events.where(F.col("beat").isNotNull()).select("beat").distinct()
    known = tables.beats(spark, base_dir).select(F.col("beat"), F.lit(True).alias("_known"))
    flagged = seen.join(known, "beat", "left")
    order = Window.orderBy(beat_order(F.col("beat")), F.col("beat"))
    return flagged.select(
        "beat",
        F.row_number().over(order).cast("int").alias("position"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_reference"),
    )


DISTINCT_BEATS_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
seen AS (SELECT DISTINCT beat FROM events WHERE beat IS NOT NULL)
SELECT beat,
       CAST(row_number() OVER (ORDER BY TRY_CAST(beat AS BIGINT), beat) AS INTEGER) AS position,
       beat IN (SELECT beat FROM beats) AS in_reference
FROM seen
"""

# --------------------------------------------------------------------------- period tests

FIRST_PERIOD = (2004, 2010)
SECOND_PERIOD = (2011, 2017)


def period_counts(events: DataFrame, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """Count per year inside any of the inclusive year ``periods``, labelled 'lo-hi'."""
    label = None
    inside = None
    for lo, hi in periods:
        cond = F.col("year").between(lo, hi)
        label = (F.when(cond, F.lit(f"{lo}-{hi}")) if label is None
                 else label.when(cond, F.lit(f"{lo}-{hi}")))
        inside = cond if inside is None else inside | cond
    chosen = events.where(inside)
    return count_by(chosen, [label.alias("period"), "year"])


def period_comparison(events: DataFrame,
                      periods: Sequence[tuple[int, int]] = (FIRST_PERIOD, SECOND_PERIOD)) -> DataFrame:
    """Yearly counts of the periods and a chi-square test of all counts against uniform."""
    counts = period_counts(events, periods)
    return chi_square_uniform(counts).select("period", "year", "n", "statistic", "dof", "p_value")


def period_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per year for 2004-2010 and 2011-2017 with a uniform chi-square test; writes a report."""
    events = incident_events(tables.crime_reports(spark, base_dir), with_time=False)
    result = checkpointed(period_comparison(events).orderBy("year"))
    write_period_report(result, fresh_path(spark, "period_chi_square_report"))
    return result


def write_period_report(result: DataFrame, path: str) -> None:
    """The counts of each period in year order, then the p-value, one value per line."""
    counts = result.select(F.col("period"), F.col("year"), F.col("n").cast("string").alias("line"))
    spark = result.sparkSession
    headers = spark.createDataFrame(
        [(f"{lo}-{hi}", 0, f"Reports per year, {lo}-{hi}")
         for lo, hi in (FIRST_PERIOD, SECOND_PERIOD)], "period string, year int, line string")
    p_head = result.limit(1).select(F.lit("~").alias("period"), F.lit(0).alias("year"),
                                    F.lit("Chi-square test of equal yearly counts, p-value").alias("line"))
    p_line = result.limit(1).select(F.lit("~").alias("period"), F.lit(1).alias("year"),
                                    F.col("p_value").cast("string").alias("line"))
    lines = headers.unionByName(counts).unionByName(p_head).unionByName(p_line)
    text_sink(lines, path, F.col("line"), [F.col("period"), F.col("year")])


PERIOD_CHI_SQUARE_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
counts AS (
    SELECT CASE WHEN yr BETWEEN 2004 AND 2010 THEN '2004-2010' ELSE '2011-2017' END AS period,
           yr AS year, count(*) AS n
    FROM events WHERE yr BETWEEN 2004 AND 2017 GROUP BY ALL
),
m AS (SELECT avg(n) AS m, count(*) AS k FROM counts),
s AS (SELECT sum((n - m) * (n - m) / m) AS statistic FROM counts, m)
SELECT period, year, n, statistic, CAST(k - 1 AS INTEGER) AS dof FROM counts, m, s
"""


def period_homogeneity(events: DataFrame, first: tuple[int, int] = FIRST_PERIOD,
                       second: tuple[int, int] = SECOND_PERIOD) -> DataFrame:
    """Chi-square homogeneity of two equally long periods, years aligned by offset."""
    width = first[1] - first[0] + 1
    counts = count_by(events.where(F.col("year").between(first[0], first[1])
                                   | F.col("year").between(second[0], second[1])), ["year"])
    spine = events.sparkSession.range(2 * width).select(
        (F.col("id") / width).cast("int").alias("row"),
        (F.col("id") % width).cast("int").alias("offset"))
    spine = spine.withColumn("year", F.when(F.col("row") == 0, F.lit(first[0]))
                             .otherwise(F.lit(second[0])) + F.col("offset"))
    cells = (spine.join(counts, "year", "left")
             .select("row", "offset", F.coalesce(F.col("n"), F.lit(0)).alias("n")))
    return chi_square_homogeneity(cells, "row", "offset")


def period_homogeneity_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the 2004-2010 yearly pattern differs from 2011-2017 (2 x 7 chi-square)."""
    return period_homogeneity(incident_events(tables.crime_reports(spark, base_dir), with_time=False))


PERIOD_HOMOGENEITY_TEST_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
counts AS (SELECT yr, count(*) AS n FROM events GROUP BY yr),
cells AS (
    SELECT r.r AS rw, o.o AS off, coalesce(counts.n, 0) AS n
    FROM (SELECT unnest([0, 1]) AS r) r, (SELECT unnest(range(7)) AS o) o
    LEFT JOIN counts ON counts.yr = CASE WHEN r.r = 0 THEN 2004 ELSE 2011 END + o.o
),
tot AS (
    SELECT rw, off, n,
           sum(n) OVER (PARTITION BY rw) AS rt, sum(n) OVER (PARTITION BY off) AS ct,
           sum(n) OVER () AS gt
    FROM cells
),
e AS (SELECT *, CASE WHEN gt > 0 THEN rt * ct / gt END AS ex FROM tot)
SELECT coalesce(sum(CASE WHEN ex > 0 THEN (n - ex) * (n - ex) / ex END), 0.0) AS statistic,
       CAST((count(DISTINCT rw) - 1) * (count(DISTINCT CASE WHEN ct > 0 THEN off END) - 1) AS INTEGER) AS dof
FROM e
"""

# --------------------------------------------------------------------------- violent beats


def top_beats_by_violent_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recorded year, the ten beats with the most violent incidents."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat", "primary_type"], with_time=False)
    violent = events.where((category_flag("primary_type") == 1) & F.col("beat").isNotNull())
    counts = count_by(violent, ["year", "beat"])
    ranked = top_k_per_group(counts, "year", "n", 10,
                             tie_order=[beat_order(F.col("beat")), F.col("beat")])
    return ranked.select("year", F.col("rank").cast("int"), "beat", "n")


TOP_BEATS_BY_VIOLENT_COUNT_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
counts AS (SELECT yr AS year, beat, count(*) AS n FROM events
           WHERE violent = 1 AND beat IS NOT NULL GROUP BY ALL)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, TRY_CAST(beat AS BIGINT), beat)
       AS INTEGER) AS rank, beat, n
FROM counts QUALIFY rank <= 10
"""

# --------------------------------------------------------------------------- beat reference checks


def unknown_beat_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports per year whose beat is NULL or missing from the beat reference."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat"], with_time=False)
    known = tables.beats(spark, base_dir).select("beat")
    unknown = events.join(known, "beat", "left_anti")
    return count_by(unknown, ["year", "beat"])


UNKNOWN_BEAT_INCIDENTS_SQL = f"""
WITH {CURRENT_REPORTS_SQL}
SELECT yr AS year, beat, count(*) AS n FROM events
WHERE beat IS NULL OR beat NOT IN (SELECT beat FROM beats)
GROUP BY ALL
"""

SERVICE_YEARS = (2001, 2020)


def inactive_beat_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beat-years in service without incidents, and incidents recorded outside service years."""
    lo, hi = SERVICE_YEARS
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat"], with_time=False)
    counts = count_by(events.where(F.col("year").between(lo, hi) & F.col("beat").isNotNull()),
                      ["beat", "year"])
    ref = tables.beats(spark, base_dir).select(
        "beat", "opened_year", "retired_year",
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year"))
    grid = ref.join(counts, ["beat", "year"], "left")
    y = F.col("year")
    in_service = ((F.col("opened_year").isNull() | (F.col("opened_year") <= y))
                  & (F.col("retired_year").isNull() | (F.col("retired_year") > y)))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    out = grid.select("beat", y.cast("int").alias("year"), in_service.alias("in_service"), n.alias("n"))
    return out.where((F.col("in_service") & (F.col("n") == 0)) | (~F.col("in_service") & (F.col("n") > 0)))


INACTIVE_BEAT_YEARS_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
counts AS (SELECT beat, yr, count(*) AS n FROM events
           WHERE yr BETWEEN 2001 AND 2020 AND beat IS NOT NULL GROUP BY ALL),
grid AS (SELECT b.beat, b.opened_year, b.retired_year, CAST(y.y AS INTEGER) AS year
         FROM beats b, (SELECT unnest(range(2001, 2021)) AS y) y),
flagged AS (
    SELECT grid.beat, grid.year,
           (opened_year IS NULL OR opened_year <= grid.year)
           AND (retired_year IS NULL OR retired_year > grid.year) AS in_service,
           CAST(coalesce(counts.n, 0) AS BIGINT) AS n
    FROM grid LEFT JOIN counts ON counts.beat = grid.beat AND counts.yr = grid.year
)
SELECT * FROM flagged WHERE (in_service AND n = 0) OR (NOT in_service AND n > 0)
"""

# --------------------------------------------------------------------------- report bundle


def descriptive_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top prefixes, ranked beat pairs and the period test, with their three text reports.

    Each analysis runs once; its report is written to a fresh folder. The
    result lists the reports: name, folder and number of result rows.
    """
    events = checkpointed(incident_events(tables.crime_reports(spark, base_dir), ["block", "beat"], with_time=False))
    top = checkpointed(top_locations(events.select("report_id", "block", "year")))
    pairs = checkpointed(area_correlation(events.select("report_id", "beat", "year"), "beat")
                         .select(F.concat_ws("-", "beat_a", "beat_b").alias("pair"), "beat_a", "beat_b", "r"))
    periods = checkpointed(period_comparison(events.select("report_id", "year")))
    paths = {
        "top_block_prefixes": fresh_path(spark, "report_top_block_prefixes"),
        "beat_pair_correlation": fresh_path(spark, "report_beat_pair_correlation"),
        "period_chi_square": fresh_path(spark, "report_period_chi_square"),
    }
    write_top_locations_report(top, paths["top_block_prefixes"])
    write_pairs_report(pairs, paths["beat_pair_correlation"])
    write_period_report(periods, paths["period_chi_square"])
    rows = [(name, path, {"top_block_prefixes": top, "beat_pair_correlation": pairs,
                          "period_chi_square": periods}[name].count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "report string, path string, result_rows bigint")

# --------------------------------------------------------------------------- rates and densities


def arrest_rate_by_beat_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per beat and recorded year: current reports, arrests among them and the arrest share."""
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat", "arrest"], with_time=False)
    located = events.where(F.col("beat").isNotNull())
    agg = located.groupBy("beat", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(lenient_flag("arrest"), F.lit(1))).alias("arrests"))
    return agg.withColumn("arrest_rate", F.col("arrests") / F.col("n"))


ARREST_RATE_BY_BEAT_YEAR_SQL = f"""
WITH {CURRENT_REPORTS_SQL}
SELECT beat, yr AS year, count(*) AS n, count(*) FILTER (WHERE is_arrest) AS arrests,
       count(*) FILTER (WHERE is_arrest) / count(*) AS arrest_rate
FROM events WHERE beat IS NOT NULL GROUP BY ALL
"""


def beat_incident_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reference beat and recorded year: current reports per square kilometre of beat area.

    Beats without an area (or area 0) keep their count with a NULL density.
    The beat reference is a few hundred rows; Spark's size-checked planner
    broadcasts it.
    """
    events = incident_events(tables.crime_reports(spark, base_dir), ["beat"], with_time=False)
    counts = count_by(events.where(F.col("beat").isNotNull()), ["beat", "year"])
    ref = tables.beats(spark, base_dir).select("beat", "area_km2")
    joined = counts.join(ref, "beat")
    return joined.select("beat", "year", "n", "area_km2",
                         F.try_divide(F.col("n"), F.col("area_km2")).alias("density"))


BEAT_INCIDENT_DENSITY_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
counts AS (SELECT beat, yr AS year, count(*) AS n FROM events WHERE beat IS NOT NULL GROUP BY ALL)
SELECT c.beat, c.year, c.n, b.area_km2,
       CASE WHEN b.area_km2 <> 0 THEN c.n / b.area_km2 END AS density
FROM counts c JOIN beats b ON b.beat = c.beat
"""
