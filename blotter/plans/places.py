"""Analyses by place: what happens close together, and close to vacant buildings."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.columns import category_flag, normalized_category, parse_date
from blotter.operators.components import connected_components
from blotter.operators.nearby import great_circle, near_pairs, sphere_axes
from blotter.plans.incidents import CURRENT_REPORTS_SQL, incident_events
from blotter.sources import tables
from blotter.sources.sinks import checkpointed, fresh_path, write_table

#: Great-circle distance in metres of two DuckDB aliases with latitude and longitude.
_METRES_SQL = """2 * 6371000.0 * asin(least(1.0, sqrt(
    pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
    + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""


def placed_events(reports: DataFrame) -> DataFrame:
    """Current reports with a readable time and a position."""
    events = incident_events(reports, ["primary_type", "latitude", "longitude"])
    return events.where(F.col("occurred").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


# --------------------------------------------------------------------------- series of burglaries

SERIES_METRES, SERIES_DAYS = 400, 14


def linked_series(events: DataFrame, metres: float = SERIES_METRES, days: int = SERIES_DAYS) -> DataFrame:
    """Series of ``events`` (report_id, occurred, latitude, longitude) that follow each other closely.

    Two events are linked when they are at most ``metres`` and ``days`` times 24 hours apart, and a
    series is what links connect. Single events are left out.

    Events of one small cell and period are all linked, since the cell's diagonal and the
    period are within the limits. So these cells are the nodes of the graph, however many
    events they hold. Of a position's events in a period only the first and last count for
    links to others: there is no gap between them that another event would fit in unlinked.
    """
    spark, limit = events.sparkSession, days * 86_400
    day = F.unix_date(F.to_date("occurred")).cast("long")
    second = day * 86_400 + F.hour("occurred") * 3600 + F.minute("occurred") * 60 + F.second("occurred")
    side = metres / 3 ** 0.5 * 0.999
    cell = {f"cell_{axis}": F.floor(value / side) for axis, value in sphere_axes("latitude", "longitude").items()}
    cells = ["period", *cell]
    located = events.select("report_id", "latitude", "longitude", second.alias("second"), F.floor(second / limit).alias("period"),
                            *[value.alias(name) for name, value in cell.items()])
    located = write_table(located, fresh_path(spark, "series_events"))
    nodes = write_table(located.groupBy(*cells).agg(F.min("report_id").alias("node"), F.count(F.lit(1)).alias("n")),
                        fresh_path(spark, "series_nodes"))
    places = located.groupBy(*cells, "latitude", "longitude").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    places = write_table(places.join(nodes, cells).select("node", "period", "latitude", "longitude", "first", "last"),
                         fresh_path(spark, "series_places")).withColumns(sphere_axes("latitude", "longitude"))
    names = {c: f"other_{c}" for c in ("node", "latitude", "longitude", "first", "last")}
    pairs = near_pairs(places, places.withColumnsRenamed(names), {"x": metres, "y": metres, "z": metres, "period": 1})
    links = pairs.where(
        (F.col("node") < F.col("other_node"))
        & (F.col("other_first") <= F.col("last") + limit) & (F.col("first") <= F.col("other_last") + limit)
        & (great_circle(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude"))) <= metres))
    found = connected_components(links.select(F.col("node").alias("a"), F.col("other_node").alias("b")))
    series = nodes.join(found, "node", "left").withColumn("series_id", F.coalesce("component", "node"))
    sizes = series.groupBy("series_id").agg(F.sum("n").alias("n_reports")).where("n_reports > 1")
    return located.join(series.join(sizes, "series_id").select(*cells, "series_id", "n_reports"), cells).select(
        "report_id", "series_id", "n_reports")


def burglary_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Burglaries that are connected by steps of at most 400 m and 14 days, with the size of their series."""
    events = placed_events(tables.crime_reports(spark, base_dir))
    return linked_series(events.where(normalized_category("primary_type") == "BURGLARY"))


BURGLARY_SERIES_SQL = f"""
WITH RECURSIVE {CURRENT_REPORTS_SQL},
burglaries AS MATERIALIZED (
    SELECT report_id, occurred, latitude, longitude FROM events
    WHERE upper(trim(primary_type)) = 'BURGLARY' AND occurred IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.report_id AS a, b.report_id AS b FROM burglaries a JOIN burglaries b
      ON a.report_id <> b.report_id AND abs(epoch(a.occurred) - epoch(b.occurred)) <= 14 * 86400
    WHERE {_METRES_SQL.format(a="a", b="b")} <= 400
),
reached(start, report_id) AS (
    SELECT DISTINCT a, a FROM links
    UNION
    SELECT r.start, l.b FROM reached r JOIN links l ON l.a = r.report_id
)
SELECT start AS report_id, min(report_id) AS series_id, count(*) AS n_reports FROM reached GROUP BY start
"""

# --------------------------------------------------------------------------- around vacant buildings

RINGS = (250, 500)
DAYS_AROUND = 90


def incidents_around_requests(events: DataFrame, requests: DataFrame, rings: tuple[int, ...] = RINGS,
                              days: int = DAYS_AROUND) -> DataFrame:
    """Pairs of a request and an incident nearby, counted by year of the request, ring and class of the incident.

    ``n_before`` and ``n_after`` count incidents 1 to ``days`` days before and after the day the
    request was received. A ring reaches from the one before it to its own distance in metres.
    Incidents of one position, day and class are counted first, and so are requests, so
    thousands of reports at one address meet its neighbours as one row a day. Pairs are
    only added up, never stored.
    """
    spark = events.sparkSession
    incidents = events.groupBy("latitude", "longitude", F.unix_date(F.to_date("occurred")).alias("day"),
                               category_flag("primary_type").alias("violent")).agg(F.count(F.lit(1)).alias("incidents"))
    incidents = write_table(incidents, fresh_path(spark, "incidents_by_place_and_day"))
    received = parse_date("received_date")
    known = requests.where(F.col("request_number").isNotNull() & received.isNotNull()
                           & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    asked = known.groupBy(F.col("latitude").alias("at_latitude"), F.col("longitude").alias("at_longitude"),
                          F.unix_date(received).alias("day"), F.year(received).alias("year")).agg(F.count(F.lit(1)).alias("requests"))
    asked = write_table(asked, fresh_path(spark, "requests_by_place_and_day"))
    far = rings[-1]
    pairs = near_pairs(
        incidents.withColumns(sphere_axes("latitude", "longitude") | {"incident_day": F.col("day")}),
        asked.withColumns(sphere_axes("at_latitude", "at_longitude") | {"request_day": F.col("day")}),
        {"x": far, "y": far, "z": far, "day": days})
    metres = great_circle(*map(F.col, ("latitude", "longitude", "at_latitude", "at_longitude")))
    ring = F.coalesce(*[F.when(metres <= r, F.lit(r)) for r in rings])
    later, both = F.col("incident_day") - F.col("request_day"), F.col("incidents") * F.col("requests")
    counts = pairs.where(later.between(-days, days) & (later != 0)).withColumn("ring", ring).where("ring IS NOT NULL").groupBy(
        "year", "ring", "violent").agg(F.sum(F.when(later < 0, both)).alias("before"), F.sum(F.when(later > 0, both)).alias("after"))
    years = asked.groupBy("year").agg(F.sum("requests").alias("n_requests"))
    cells = years.withColumn("ring", F.explode(F.array(*map(F.lit, rings)))).withColumn("violent", F.explode(F.array(F.lit(0), F.lit(1))))
    return cells.join(counts, ["year", "ring", "violent"], "left").select(
        "year", "ring", "violent", "n_requests", F.coalesce("before", F.lit(0)).cast("long").alias("n_before"),
        F.coalesce("after", F.lit(0)).cast("long").alias("n_after"))


def incidents_near_vacant_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents within 250 m and 500 m of a vacant building in the 90 days before and after its report."""
    return incidents_around_requests(placed_events(tables.crime_reports(spark, base_dir)), tables.service_requests(spark, base_dir))


INCIDENTS_NEAR_VACANT_BUILDINGS_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
incidents AS (
    SELECT CAST(occurred AS DATE) AS day, violent, latitude, longitude FROM events
    WHERE occurred IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
requests AS (
    SELECT day, CAST(year(day) AS INTEGER) AS year, latitude, longitude FROM (
        SELECT CASE WHEN regexp_full_match(received_date, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
                    THEN CAST(try_strptime(received_date, '%m/%d/%Y') AS DATE) END AS day, latitude, longitude
        FROM service_requests WHERE request_number IS NOT NULL)
    WHERE day IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
    SELECT r.year, i.violent, i.day - r.day AS later, {_METRES_SQL.format(a="r", b="i")} AS metres
    FROM requests r JOIN incidents i ON i.day BETWEEN r.day - 90 AND r.day + 90
),
years AS (SELECT year, count(*) AS n_requests FROM requests GROUP BY year)
SELECT y.year, t.ring, c.violent, y.n_requests,
       count(*) FILTER (WHERE p.later < 0) AS n_before, count(*) FILTER (WHERE p.later > 0) AS n_after
FROM years y CROSS JOIN (VALUES (250, -1), (500, 250)) t(ring, above) CROSS JOIN (VALUES (0), (1)) c(violent)
LEFT JOIN pairs p ON p.year = y.year AND p.violent = c.violent AND p.metres > t.above AND p.metres <= t.ring AND p.later <> 0
GROUP BY ALL
"""

# --------------------------------------------------------------------------- hot blocks


def concentration(events: DataFrame) -> DataFrame:
    """How few blocks hold half of each year's reports, and how many of them did so the year before.

    Reports are counted per block first, so a window sorts the blocks of a year, not its reports.
    """
    block = F.upper(F.trim(F.regexp_replace("block", " +", " ")))
    counts = events.select("year", block.alias("block")).where("block != ''").groupBy("year", "block").agg(F.count(F.lit(1)).alias("n"))
    year = Window.partitionBy("year")
    above = year.orderBy(F.desc("n"), "block").rowsBetween(Window.unboundedPreceding, -1)
    ranked = checkpointed(counts.withColumn("hot", 2 * F.coalesce(F.sum("n").over(above), F.lit(0)) < F.sum("n").over(year)))
    before = ranked.where("hot").select((F.col("year") + 1).alias("year"), "block", F.lit(1).alias("kept"))
    years = ranked.select((F.col("year") + 1).alias("year"), F.lit(True).alias("follows")).distinct()
    figures = ranked.join(before, ["year", "block"], "left").groupBy("year").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_blocks"), F.count_if("hot").alias("n_hot"),
        F.count_if(F.col("hot") & F.col("kept").isNotNull()).alias("kept"))
    return figures.join(years, "year", "left").select(
        "year", "n", "n_blocks", "n_hot", (F.col("n_hot") / F.col("n_blocks")).alias("hot_share"),
        F.when(F.col("follows"), F.col("kept")).alias("n_kept"))


def hot_block_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, the fewest blocks that hold half of the reports, and how many of them stayed hot."""
    return concentration(incident_events(tables.crime_reports(spark, base_dir), ["block"], with_time=False))


HOT_BLOCK_CONCENTRATION_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
counts AS (
    SELECT yr AS year, upper(trim(regexp_replace(block, ' +', ' ', 'g'))) AS block, count(*) AS n
    FROM events WHERE trim(block) <> '' GROUP BY ALL
),
ranked AS (
    SELECT *, 2 * coalesce(sum(n) OVER (PARTITION BY year ORDER BY n DESC, block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              < sum(n) OVER (PARTITION BY year) AS hot
    FROM counts
)
SELECT r.year, CAST(sum(r.n) AS BIGINT) AS n, count(*) AS n_blocks, count(*) FILTER (WHERE r.hot) AS n_hot,
       count(*) FILTER (WHERE r.hot) / count(*) AS hot_share,
       CASE WHEN r.year - 1 IN (SELECT year FROM counts) THEN count(*) FILTER (WHERE r.hot AND p.hot) END AS n_kept
FROM ranked r LEFT JOIN ranked p ON p.year = r.year - 1 AND p.block = r.block GROUP BY r.year
"""

# --------------------------------------------------------------------------- missing beats

#: Cells are divided until none holds more places than this.
FEW = 32


def _cell(side: float, name: str = "cell") -> list[Column]:
    """The cell with sides of that length that holds a position (x, y)."""
    return [F.floor(F.col(axis) / F.lit(side)).alias(f"{name}_{axis}") for axis in ("x", "y")]


def _length(x: Column, y: Column) -> Column:
    return F.sqrt(F.pow(x, F.lit(2)) + F.pow(y, F.lit(2)))


def cells_to_search(positions: DataFrame, places: DataFrame, few: int = FEW) -> tuple[DataFrame, float]:
    """Every position (x, y) with the cells that may hold the nearest of ``places`` (x, y), and the length of their sides.

    The search goes from wide cells to ever smaller ones. A cell stays in it while its places
    begin no farther from the position than some place that is already known, so each step
    compares a position with a few cells, however many places there are and however far away.
    """
    low, high = places.agg(F.min(F.least("x", "y")), F.max(F.greatest("x", "y"))).first()
    sides = [float("inf"), *(max(high - low, 1.0) / 4 ** n for n in range(27))]  # a double tells no smaller cells apart
    search = positions.select("x", "y", *_cell(sides[0]))
    box = [f(axis).alias(f"{name}_{axis}") for axis in ("x", "y") for name, f in (("low", F.min), ("high", F.max))]
    gaps = [F.greatest(F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"), F.lit(0.0)) for axis in ("x", "y")]
    known = F.min(_length(F.col("known.x") - F.col("x"), F.col("known.y") - F.col("y"))).over(Window.partitionBy("x", "y"))
    for wider, side in pairwise(sides):
        cells = write_table(places.groupBy(*_cell(wider, "wide"), *_cell(side)).agg(
            *box, F.min(F.struct("x", "y")).alias("known"), F.count(F.lit(1)).alias("n")), fresh_path(places.sparkSession, "cells_of_places"))
        pairs = search.withColumnsRenamed({"cell_x": "wide_x", "cell_y": "wide_y"}).join(cells, ["wide_x", "wide_y"])
        search = pairs.withColumn("known", known).where(_length(*gaps) <= F.col("known")).select("x", "y", "cell_x", "cell_y")
        if cells.agg(F.max("n")).first()[0] <= few:
            break
    return search, side


def nearest_places(wanted: DataFrame, places: DataFrame) -> DataFrame:
    """For every position in ``wanted`` (x, y) the nearest of ``places`` (x, y, ``what``), ties by the smallest ``what``.

    Adds ``distance`` and ``what``, which are null without places.
    """
    positions = wanted.select("x", "y").distinct()
    if not places.take(1):
        return positions.withColumns({"distance": F.lit(None).cast("double"), "what": F.lit(None).cast(places.schema["what"].dataType)})
    search, side = cells_to_search(positions, places)
    inside = places.select(*_cell(side), F.col("x").alias("place_x"), F.col("y").alias("place_y"), "what")
    distance = _length(F.col("place_x") - F.col("x"), F.col("place_y") - F.col("y")).alias("distance")
    return search.join(inside, ["cell_x", "cell_y"]).groupBy("x", "y").agg(
        F.min(F.struct(distance, "what")).alias("nearest")).select("x", "y", "nearest.*")


def repaired_beats(reports: DataFrame, beats: DataFrame) -> DataFrame:
    """Reports without a valid beat, each with the beat of the nearest report that has one.

    Reports of one position count as one place, so neither side grows with what happened there.
    """
    x, y = F.col("x_coordinate"), F.col("y_coordinate")
    placed = F.coalesce((x != 0) & (y != 0) & (F.abs(x) < float("inf")) & (F.abs(y) < float("inf")), F.lit(False))
    events = incident_events(reports, ["beat", "x_coordinate", "y_coordinate"], with_time=False)
    events = events.select("report_id", "beat", F.when(placed, x).alias("x"), F.when(placed, y).alias("y"))
    events = write_table(events.join(beats.select("beat", F.lit(True).alias("valid")), "beat", "left"), fresh_path(events.sparkSession, "beats_of_reports"))
    source = F.min(F.struct(F.col("report_id").alias("source_report_id"), "beat")).alias("what")
    places = events.where("valid AND x IS NOT NULL").groupBy("x", "y").agg(source)
    broken = events.where("valid IS NULL").select("report_id", F.col("beat").alias("old_beat"), "x", "y")
    nearest = nearest_places(broken.where("x IS NOT NULL"), write_table(places, fresh_path(events.sparkSession, "places_with_beats")))
    return broken.join(nearest, ["x", "y"], "left").select(
        "report_id", "old_beat", "what.beat", F.col("distance").alias("distance_ft"), "what.source_report_id")


def missing_beat_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports with a missing or unknown beat, and the beat of the nearest report with a valid one."""
    return repaired_beats(tables.crime_reports(spark, base_dir), tables.beats(spark, base_dir))


MISSING_BEAT_REPAIR_SQL = f"""
WITH {CURRENT_REPORTS_SQL},
placed AS (
    SELECT report_id, beat, beat IN (SELECT beat FROM beats) AS valid,
           CASE WHEN x_coordinate <> 0 AND y_coordinate <> 0 THEN x_coordinate END AS x,
           CASE WHEN x_coordinate <> 0 AND y_coordinate <> 0 THEN y_coordinate END AS y
    FROM current
),
pairs AS (
    SELECT a.report_id, b.report_id AS source_report_id, b.beat, sqrt(pow(b.x - a.x, 2) + pow(b.y - a.y, 2)) AS distance_ft
    FROM placed a JOIN placed b ON b.valid AND b.x IS NOT NULL WHERE a.valid IS NOT TRUE AND a.x IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.report_id ORDER BY distance_ft, b.report_id) = 1
)
SELECT a.report_id, a.beat AS old_beat, p.beat, p.distance_ft, p.source_report_id
FROM placed a LEFT JOIN pairs p USING (report_id) WHERE a.valid IS NOT TRUE
"""
