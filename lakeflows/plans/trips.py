"""Bike-share queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflows.operators import trips as tr
from lakeflows.plans.common import lines, start, store_rejects
from lakeflows.session import broadcast_if_small, new_output_dir
from lakeflows.sinks import merge_stored, write_tuple_lines

# Largest station list that is broadcast to trip joins; a bike network has
# at most a few thousand docking stations.
MAX_BROADCAST_STATIONS = 200_000


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips, _ = tr.parse_trips(lines(spark, tables_dir, "trip_lines"))
    return trips


def _unique_trips(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return tr.unique_trips(_trips(spark, tables_dir), columns)


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = tr.parse_stations(lines(spark, tables_dir, "station_lines"))
    return tr.upsert_stations(valid).select(*tr.STATION_COLUMNS)


def _station_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcast_if_small(_stations(spark, tables_dir), MAX_BROADCAST_STATIONS)


def trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip records of every valid trip line (headers dropped, repeats kept); the rest go to a quarantine folder."""
    start(spark)
    trips, rejects = tr.parse_trips(lines(spark, tables_dir, "trip_lines"))
    store_rejects(spark, rejects, "trip_ingest")
    return trips


def trip_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip lines that do not parse, with the reason."""
    start(spark)
    _, rejects = tr.parse_trips(lines(spark, tables_dir, "trip_lines"))
    return rejects


def station_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station lines that do not parse, with the reason."""
    start(spark)
    _, rejects = tr.parse_stations(lines(spark, tables_dir, "station_lines"))
    return rejects


def station_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored station table keyed by id, each station holding its latest listing."""
    start(spark)
    folder = new_output_dir(spark, "stations")
    return merge_station_lines(spark, lines(spark, tables_dir, "station_lines"), folder).select(*tr.STATION_COLUMNS)


def merge_station_lines(spark: SparkSession, station_lines: DataFrame, folder: str) -> DataFrame:
    """Merge station files into the table at ``folder/table``; returns the merged table.

    Lines that do not parse go to ``folder/rejects``, in place of earlier ones of the same
    files.  Merging the same files again changes neither table.
    """
    valid, rejects = tr.parse_stations(station_lines)

    def replace_files(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            return rejects
        return existing.join(station_lines.select("path").distinct(), "path", "left_anti").unionByName(rejects)

    merge_stored(spark, f"{folder}/rejects", replace_files)
    return merge_stored(spark, f"{folder}/table", lambda existing: tr.upsert_stations(valid, existing))


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored station table with every version of each station, to read past trips against."""
    start(spark)
    return merge_station_history(spark, lines(spark, tables_dir, "station_lines"), new_output_dir(spark, "station_history"))


def merge_station_history(spark: SparkSession, station_lines: DataFrame, folder: str) -> DataFrame:
    """Merge new station files into the stored versions at ``folder``; returns the merged table."""
    valid, _ = tr.parse_stations(station_lines)
    return merge_stored(spark, folder, lambda existing: tr.merge_station_versions(valid, existing))


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other stations of each station, where riders find a free dock."""
    start(spark)
    return tr.nearest_stations(_stations(spark, tables_dir))


def trip_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, distance)`` for every valid trip line."""
    start(spark)
    return tr.trip_distances(_trips(spark, tables_dir), _station_dim(spark, tables_dir))


def trip_distance_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip distances written as ``(id,distance)`` text lines to a new folder, read back from it."""
    out = new_output_dir(spark, "trip_distances")
    write_tuple_lines(trip_distances(spark, tables_dir), ["id", "distance"], out)
    return spark.read.text(out).select(
        F.regexp_extract("value", r"\A\(([^,]*),", 1).cast("int").alias("id"),
        F.regexp_extract("value", r",(.*)\)\z", 1).cast("double").alias("distance"),
    )


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and round trips per terminal, with the station name if known."""
    start(spark)
    trips = _unique_trips(spark, tables_dir, "start_terminal", "end_terminal")
    return tr.station_activity(trips, _stations(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most travelled start-to-end terminal pairs with trip counts and durations."""
    start(spark)
    trips = _unique_trips(spark, tables_dir, "start_terminal", "end_terminal", "duration")
    return tr.top_routes(trips, k)


def hourly_trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration by weekday and hour of start, per subscriber type."""
    start(spark)
    trips = _unique_trips(spark, tables_dir, "start_date", "duration", "subscriber_type")
    return tr.hourly_trip_profile(trips)


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time a bike was moved between terminals without a trip."""
    start(spark)
    trips = _unique_trips(spark, tables_dir, "bike", "start_terminal", "end_terminal", "start_date", "end_date")
    return tr.bike_relocations(trips)


def last_arrival_before_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each trip, the last bike that reached its start terminal before it, to see how long terminals wait for bikes."""
    start(spark)
    return tr.last_arrivals(_unique_trips(spark, tables_dir, "start_terminal", "end_terminal", "start_date", "end_date"))


def station_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily departures, arrivals and net inflow per terminal, for rebalancing."""
    start(spark)
    trips = _unique_trips(spark, tables_dir, "start_terminal", "end_terminal", "start_date", "end_date")
    return tr.station_daily_net_flow(trips)


def trip_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed of each trip between two different known stations."""
    start(spark)
    trips = _unique_trips(spark, tables_dir, "start_terminal", "end_terminal", "duration")
    return tr.trip_speeds(trips, _station_dim(spark, tables_dir))


def trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration quartiles and 95th percentile per start terminal."""
    start(spark)
    trips = _unique_trips(spark, tables_dir, "start_terminal", "duration")
    return tr.trip_duration_quantiles(trips)


def unknown_terminal_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips referring to terminals missing from the station list, per missing terminal."""
    start(spark)
    trips = _unique_trips(spark, tables_dir, "start_terminal", "end_terminal")
    return tr.unknown_terminal_trips(trips, _station_dim(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) for checking the jobs.

# Valid trip lines (all repeats), unique trips (first line per id) and latest stations.
_TRIPS_AND_STATIONS_CTE = """
WITH trip_split AS (
  SELECT path, line_no,
         CASE WHEN length(value) > 0 AND length(rtrim(value, ',')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM trip_lines
  WHERE value <> 'Trip ID,Duration,Start Date,Start Station,Start Terminal,End Date,End Station,End Terminal,Bike #,Subscriber Type,Zip Code'
), trip_typed AS (
  SELECT path, line_no, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS duration,
         f[3] AS start_date, f[4] AS start_station,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS start_terminal,
         f[6] AS end_date, f[7] AS end_station,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS end_terminal,
         CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS bike,
         f[10] AS subscriber_type,
         CASE WHEN len(f) = 11 THEN f[11] END AS zip_code
  FROM trip_split
), trip_rows AS (
  SELECT * FROM trip_typed
  WHERE n >= 10 AND id IS NOT NULL AND duration IS NOT NULL AND start_terminal IS NOT NULL
    AND end_terminal IS NOT NULL AND bike IS NOT NULL
), trips AS (
  SELECT * FROM trip_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY path, line_no) = 1
), station_split AS (
  SELECT path, line_no,
         CASE WHEN length(value) > 0 AND length(rtrim(value, ',')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM station_lines
  WHERE value <> 'station_id,name,lat,long,dockcount,landmark,installation,notes'
), station_rows AS (
  SELECT path, line_no, TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS name,
         TRY_CAST(f[3] AS DOUBLE) AS lat, TRY_CAST(f[4] AS DOUBLE) AS lon,
         TRY_CAST(f[5] AS INTEGER) AS docks, f[6] AS landmark, f[7] AS install_date
  FROM station_split
  WHERE len(f) >= 7
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    AND regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
), stations AS (
  SELECT * FROM station_rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY path DESC, line_no DESC) = 1
)
"""

# Typed trip lines, repeats kept.
TRIP_INGEST_SQL = _TRIPS_AND_STATIONS_CTE + """
SELECT path, line_no, id, duration, start_date, start_station, start_terminal, end_date,
       end_station, end_terminal, bike, subscriber_type, zip_code
FROM trip_rows
"""

# One station per id, its last valid listing.
STATION_UPSERT_SQL = _TRIPS_AND_STATIONS_CTE + """
SELECT id, name, lat, lon, docks, landmark, install_date FROM stations
"""

# Every version of a station, by the file that opened it.
STATION_HISTORY_SQL = _TRIPS_AND_STATIONS_CTE + """
, listed AS (
  SELECT * EXCLUDE (line_no), {'n': name, 'la': lat, 'lo': lon, 'd': docks, 'm': landmark, 'i': install_date} AS listing
  FROM station_rows
  QUALIFY row_number() OVER (PARTITION BY id, path ORDER BY line_no DESC) = 1
), opened AS (
  SELECT * FROM listed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY path) = 1
    OR listing IS DISTINCT FROM lag(listing) OVER (PARTITION BY id ORDER BY path)
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY path) AS INTEGER) AS version,
       name, lat, lon, docks, landmark, install_date,
       path AS from_path, lead(path) OVER (PARTITION BY id ORDER BY path) AS to_path
FROM opened
"""

# Distance of every valid trip line; unknown stations sit at (0, 0).
TRIP_DISTANCES_SQL = _TRIPS_AND_STATIONS_CTE + """
, ends AS (
  SELECT t.id, coalesce(s.lat, 0.0) AS lat1, coalesce(s.lon, 0.0) AS lon1,
         coalesce(e.lat, 0.0) AS lat2, coalesce(e.lon, 0.0) AS lon2
  FROM trip_rows t
  LEFT JOIN stations s ON t.start_terminal = s.id
  LEFT JOIN stations e ON t.end_terminal = e.id
)
SELECT id,
       (3963 - 13 * sin(lat1)) * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance
FROM (
  SELECT id, lat1,
         pow(sin(radians(lat2 - lat1) / 2), 2)
           + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2) AS a
  FROM ends
)
"""

# Departures, arrivals and round trips per terminal, with station names.
STATION_ACTIVITY_SQL = _TRIPS_AND_STATIONS_CTE + """
, moves AS (
  SELECT start_terminal AS terminal, 1 AS dep, 0 AS arr,
         CASE WHEN start_terminal = end_terminal THEN 1 ELSE 0 END AS rnd FROM trips
  UNION ALL
  SELECT end_terminal, 0, 1, 0 FROM trips
), counts AS (
  SELECT terminal, sum(dep) AS departures, sum(arr) AS arrivals, sum(rnd) AS round_trips
  FROM moves GROUP BY terminal
)
SELECT coalesce(c.terminal, s.id) AS terminal, s.name, s.id IS NOT NULL AS known,
       coalesce(c.departures, 0) AS departures, coalesce(c.arrivals, 0) AS arrivals,
       coalesce(c.round_trips, 0) AS round_trips
FROM counts c FULL OUTER JOIN stations s ON c.terminal = s.id
"""

# The 20 most travelled routes.
TOP_ROUTES_SQL = _TRIPS_AND_STATIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_terminal, end_terminal) AS INTEGER) AS rank,
       start_terminal, end_terminal, trips, mean_duration, max_duration
FROM (
  SELECT start_terminal, end_terminal, count(*) AS trips, avg(duration) AS mean_duration,
         max(duration) AS max_duration
  FROM trips GROUP BY start_terminal, end_terminal
)
QUALIFY rank <= 20
"""

# Trips by weekday (1 = Sunday) and hour of start, per subscriber type.
HOURLY_TRIP_PROFILE_SQL = _TRIPS_AND_STATIONS_CTE + """
SELECT CAST(dayofweek(t) + 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, subscriber_type,
       count(*) AS trips, avg(duration) AS mean_duration
FROM (SELECT try_strptime(start_date, '%m/%d/%Y %H:%M') AS t, subscriber_type, duration FROM trips)
WHERE t IS NOT NULL
GROUP BY 1, 2, 3
"""

# Terminals missing from the station list, with the trips using them.
UNKNOWN_TERMINAL_TRIPS_SQL = _TRIPS_AND_STATIONS_CTE + """
, uses AS (
  SELECT id, start_terminal AS terminal, 1 AS s, 0 AS e FROM trips
  UNION ALL
  SELECT id, end_terminal, 0, 1 FROM trips
)
SELECT terminal, sum(s) AS as_start, sum(e) AS as_end, list(DISTINCT id ORDER BY id) AS trip_ids
FROM uses
WHERE terminal NOT IN (SELECT id FROM stations)
GROUP BY terminal
"""

# Daily departures, arrivals and net inflow per terminal.
STATION_DAILY_NET_FLOW_SQL = _TRIPS_AND_STATIONS_CTE + """
, dated AS (
  SELECT start_terminal, end_terminal, try_strptime(start_date, '%m/%d/%Y %H:%M') AS st,
         try_strptime(end_date, '%m/%d/%Y %H:%M') AS et
  FROM trips
), moves AS (
  SELECT CAST(st AS DATE) AS day, start_terminal AS terminal, 1 AS dep, 0 AS arr FROM dated
  WHERE st IS NOT NULL AND et IS NOT NULL
  UNION ALL
  SELECT CAST(et AS DATE), end_terminal, 0, 1 FROM dated WHERE st IS NOT NULL AND et IS NOT NULL
)
SELECT day, terminal, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net
FROM moves GROUP BY day, terminal
"""

# Trips that start elsewhere than the bike's previous trip ended.
BIKE_RELOCATIONS_SQL = _TRIPS_AND_STATIONS_CTE + """
, dated AS (
  SELECT *, try_strptime(start_date, '%m/%d/%Y %H:%M') AS st, try_strptime(end_date, '%m/%d/%Y %H:%M') AS et
  FROM trips
), ordered AS (
  SELECT id, bike, start_terminal, st, lag(id) OVER w AS previous_id, lag(end_terminal) OVER w AS previous_end,
         lag(et) OVER w AS previous_time
  FROM dated WHERE st IS NOT NULL AND et IS NOT NULL
  WINDOW w AS (PARTITION BY bike ORDER BY st, et, id)
)
SELECT id AS trip_id, bike, previous_id AS previous_trip_id, previous_end AS from_terminal,
       start_terminal AS to_terminal, previous_time AS last_seen, st AS next_seen
FROM ordered WHERE previous_end <> start_terminal
"""

# Of all other trips that ended at a trip's start terminal before it started, the last one.
LAST_ARRIVALS_SQL = _TRIPS_AND_STATIONS_CTE + """
, dated AS (
  SELECT id, start_terminal, end_terminal,
         try_strptime(start_date, '%m/%d/%Y %H:%M') AS st, try_strptime(end_date, '%m/%d/%Y %H:%M') AS et
  FROM trips
), whole AS (SELECT * FROM dated WHERE st IS NOT NULL AND et IS NOT NULL)
SELECT t.id AS trip_id, t.start_terminal AS terminal, t.st AS start_time,
       max(struct_pack(et := a.et, id := a.id)).id AS arrival_trip_id, max(a.et) AS arrival_time
FROM whole t LEFT JOIN whole a ON a.end_terminal = t.start_terminal AND a.et < t.st AND a.id <> t.id
GROUP BY ALL
"""

# Speed of trips between two different known stations with a positive duration.
TRIP_SPEEDS_SQL = _TRIPS_AND_STATIONS_CTE + """
, pairs AS (
  SELECT t.id, t.start_terminal, t.end_terminal, t.duration, s.lat AS lat1, s.lon AS lon1, e.lat AS lat2, e.lon AS lon2
  FROM trips t JOIN stations s ON t.start_terminal = s.id JOIN stations e ON t.end_terminal = e.id
  WHERE t.start_terminal <> t.end_terminal AND t.duration > 0
), d AS (
  SELECT *, (3963 - 13 * sin(lat1)) * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance
  FROM (SELECT *, pow(sin(radians(lat2 - lat1) / 2), 2)
                  + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2) AS a
        FROM pairs)
)
SELECT id, start_terminal, end_terminal, distance, duration, distance / (duration / 3600.0) AS mph FROM d
"""

# The five nearest other stations of each station.
NEAREST_STATIONS_SQL = _TRIPS_AND_STATIONS_CTE + """
, pairs AS (
  SELECT s.id, o.id AS near_id, s.lat AS lat1,
         pow(sin(radians(o.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - s.lon) / 2), 2) AS a
  FROM stations s JOIN stations o ON s.id <> o.id
), near AS (
  SELECT id, near_id, (3963 - 13 * sin(lat1)) * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance FROM pairs
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance, near_id) AS INTEGER) AS rank, near_id, distance
FROM near
QUALIFY rank <= 5
"""
