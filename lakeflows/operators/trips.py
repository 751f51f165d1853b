"""Bike-share jobs: parse trip and station files, trip distances, station activity.

Trip and station files are comma-separated without quoting rules: a line is
split on every comma with trailing empty fields dropped.  Header lines are
dropped wherever they occur (files are concatenated upstream, so a header can
appear mid-stream).  Dates stay as unparsed text in the typed tables.

The station list is a small dimension (one row per docking station) and is
broadcast to the trip joins after its size is checked; trips are the fact
table and are never shuffled for a station lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflows.functions import (
    with_split,
    parse_decimal_number,
    parse_int32,
    parse_trip_time,
    trip_distance_miles,
    utc_date_of_timestamp,
)
from lakeflows.operators.common import first_by_key, last_by_key, top_k, top_k_per_group

TRIP_HEADER = (
    "Trip ID,Duration,Start Date,Start Station,Start Terminal,End Date,End Station,"
    "End Terminal,Bike #,Subscriber Type,Zip Code"
)
STATION_HEADER = "station_id,name,lat,long,dockcount,landmark,installation,notes"

TRIP_COLUMNS = (
    "id", "duration", "start_date", "start_station", "start_terminal", "end_date",
    "end_station", "end_terminal", "bike", "subscriber_type", "zip_code",
)
#: How often the cubes that stations are placed in are halved; the smallest have sides of about 12 metres.
CUBE_HALVINGS = 20
STATION_COLUMNS = ("id", "name", "lat", "lon", "docks", "landmark", "install_date")


def _quarantine(parsed: DataFrame, checks: list[tuple[Column, str]]) -> Column:
    """The first failed check's reason, or null for a valid line."""
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def classify_trip_lines(lines: DataFrame) -> DataFrame:
    """Every trip line with ``is_header``, typed fields and a rejection ``reason``."""
    f = F.col("_f")
    n = F.size(f)
    typed = with_split(lines, "value", ",", "_f").select(
        "path",
        "line_no",
        "value",
        (F.col("value") == TRIP_HEADER).alias("is_header"),
        n.alias("n_fields"),
        parse_int32(F.get(f, 0)).alias("id"),
        parse_int32(F.get(f, 1)).alias("duration"),
        F.get(f, 2).alias("start_date"),
        F.get(f, 3).alias("start_station"),
        parse_int32(F.get(f, 4)).alias("start_terminal"),
        F.get(f, 5).alias("end_date"),
        F.get(f, 6).alias("end_station"),
        parse_int32(F.get(f, 7)).alias("end_terminal"),
        parse_int32(F.get(f, 8)).alias("bike"),
        F.get(f, 9).alias("subscriber_type"),
        F.when(n == 11, F.get(f, 10)).alias("zip_code"),
    )
    reason = _quarantine(
        typed,
        [
            (F.col("n_fields") < 10, "fewer than ten fields"),
            (F.col("id").isNull(), "trip id is not an integer"),
            (F.col("duration").isNull(), "duration is not an integer"),
            (F.col("start_terminal").isNull(), "start terminal is not an integer"),
            (F.col("end_terminal").isNull(), "end terminal is not an integer"),
            (F.col("bike").isNull(), "bike is not an integer"),
        ],
    )
    return typed.withColumn("reason", F.when(~F.col("is_header"), reason))


def parse_trips(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed trips and the quarantine of invalid lines.

    Header lines are dropped wherever they occur.  A line is valid with at
    least ten fields whose id, duration, start terminal, end terminal and bike
    fields are 32-bit integers.  The zip code is set only when exactly eleven
    fields remain.  Returns ``(trips, rejects)``.
    """
    checked = classify_trip_lines(lines).where(~F.col("is_header"))
    trips = checked.where(F.col("reason").isNull()).select("path", "line_no", *TRIP_COLUMNS)
    rejects = checked.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")
    return trips, rejects


def unique_trips(trips: DataFrame, columns: Sequence[str] = TRIP_COLUMNS[1:]) -> DataFrame:
    """``id`` and ``columns`` of each trip's first line by path, then line_no; only these are shuffled."""
    return first_by_key(trips, ["id"], ["path", "line_no"], columns)


def classify_station_lines(lines: DataFrame) -> DataFrame:
    """Every station line with ``is_header``, typed fields and a rejection ``reason``."""
    f = F.col("_f")
    typed = with_split(lines, "value", ",", "_f").select(
        "path",
        "line_no",
        "value",
        (F.col("value") == STATION_HEADER).alias("is_header"),
        F.size(f).alias("n_fields"),
        parse_int32(F.get(f, 0)).alias("id"),
        F.get(f, 1).alias("name"),
        parse_decimal_number(F.get(f, 2)).alias("lat"),
        parse_decimal_number(F.get(f, 3)).alias("lon"),
        parse_int32(F.get(f, 4)).alias("docks"),
        F.get(f, 5).alias("landmark"),
        F.get(f, 6).alias("install_date"),
    )
    reason = _quarantine(
        typed,
        [
            (F.col("n_fields") < 7, "fewer than seven fields"),
            (F.col("id").isNull(), "station id is not an integer"),
            (F.col("lat").isNull(), "latitude is not a number"),
            (F.col("lon").isNull(), "longitude is not a number"),
            (F.col("docks").isNull(), "dock count is not an integer"),
        ],
    )
    return typed.withColumn("reason", F.when(~F.col("is_header"), reason))


def parse_stations(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid station lines (with position) and the quarantine of invalid ones; headers dropped."""
    checked = classify_station_lines(lines).where(~F.col("is_header"))
    valid = checked.where(F.col("reason").isNull()).select("path", "line_no", *STATION_COLUMNS)
    rejects = checked.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")
    return valid, rejects


def upsert_stations(stations: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per station id with the values of its last listing (by path, then line_no)."""
    rows = stations
    if existing is not None:
        rows = existing.select(*stations.columns).unionByName(stations)
    values = [c for c in STATION_COLUMNS if c != "id"]
    return last_by_key(rows, ["id"], ["path", "line_no"], values + ["path", "line_no"])


def merge_station_versions(stations: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every version of each station, from listings merged file by file in path order.

    A file counts with its last line for a station, and opens a new version if any value
    differs from the version in force.  Returns the station columns with ``version`` (from
    1), ``from_path`` (the file that opened it) and ``to_path`` (the one that replaced it,
    null while in force).  ``existing`` is an earlier result; files up to the one that
    opened a station's current version are taken as merged, so a rerun changes nothing.
    """
    values = [c for c in STATION_COLUMNS if c != "id"]
    listed = last_by_key(stations, ["id", "path"], ["line_no"], values).withColumn("known", F.lit(None).cast("int"))
    if existing is not None:
        current = existing.where("to_path is null")
        newer = listed.join(current.select("id", "from_path"), "id", "left").where("from_path is null or path > from_path")
        listed = newer.drop("from_path").unionByName(current.select("id", F.col("from_path").alias("path"), *values, F.col("version").alias("known")))
    by_path = Window.partitionBy("id").orderBy("path")
    now, before = F.struct(*values), F.lag(F.struct(*values)).over(by_path)
    opened = listed.withColumn("opened", before.isNull() | ~now.eqNullSafe(before)).where("opened")
    first = F.coalesce(F.first("known").over(by_path), F.lit(1))
    versions = opened.select(
        "id",
        (first + F.row_number().over(by_path) - 1).cast("int").alias("version"),
        *values,
        F.col("path").alias("from_path"),
        F.lead("path").over(by_path).alias("to_path"),
    )
    return versions if existing is None else existing.where("to_path is not null").unionByName(versions)


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other stations of each station, however far away, or all others if they are fewer.

    Stations lie on the unit sphere, in cubes of side 2 that are halved again and again.
    If the cube of a station holds ``k`` others, its nearest ones are no farther than the
    cube's diagonal, so it is compared only with stations in and next to its cube of twice
    that side, also at the date line.  The largest cubes all touch, so a remote station is
    compared with every other one.  Equal distances are ranked by id.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    halved = F.explode(F.sequence(F.lit(0), F.lit(CUBE_HALVINGS))).alias("halved")
    placed = stations.select("id", "lat", "lon", halved).select(
        "*", *[F.floor(c * F.pow(F.lit(2.0), F.col("halved") - 1)).alias(f"c{i}") for i, c in enumerate(point)]
    )
    cube = ["halved", "c0", "c1", "c2"]
    full = placed.groupBy(*cube).count().where(F.col("count") > k)
    smallest = placed.join(full, cube, "left_semi").groupBy("id").agg(F.max("halved").alias("smallest"))
    around = placed.join(smallest, "id", "left").where(F.col("halved") == F.greatest(F.coalesce("smallest", F.lit(0)) - 1, F.lit(0)))
    for i in range(3):
        around = around.withColumn(f"c{i}", F.explode(F.array(*[F.col(f"c{i}") + step for step in (-1, 0, 1)])))
    other = placed.withColumnsRenamed({"id": "near_id", "lat": "near_lat", "lon": "near_lon"})
    distance = trip_distance_miles(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    near = around.join(other, cube).where("id <> near_id").select("id", "near_id", distance.alias("distance"))
    return top_k_per_group(near, ["id"], [F.asc("distance"), F.asc("near_id")], k).select("id", "rank", "near_id", "distance")


def _ends(trips: DataFrame, stations: DataFrame, fields: list[str]) -> DataFrame:
    """Trips with ``start_*`` and ``end_*`` station fields looked up (left joins)."""
    start = stations.select(
        F.col("id").alias("_sid"), *[F.col(c).alias(f"start_{c}") for c in fields]
    )
    end = stations.select(F.col("id").alias("_eid"), *[F.col(c).alias(f"end_{c}") for c in fields])
    return (
        trips.join(start, trips.start_terminal == start._sid, "left")
        .join(end, trips.end_terminal == end._eid, "left")
        .drop("_sid", "_eid")
    )


def trip_distances(trips: DataFrame, stations: DataFrame, unknown_at_origin: bool = True) -> DataFrame:
    """``(id, distance)`` for every trip line.

    A terminal missing from the stations is placed at latitude 0, longitude 0
    (so one miss gives thousands of miles and two give 0), as historical
    reports did; with ``unknown_at_origin=False`` the distance is null instead.
    """
    joined = _ends(trips, stations, ["lat", "lon"])
    coords = [F.col(c) for c in ("start_lat", "start_lon", "end_lat", "end_lon")]
    if unknown_at_origin:
        coords = [F.coalesce(c, F.lit(0.0)) for c in coords]
    return joined.select("id", trip_distance_miles(*coords).alias("distance"))


def station_activity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, arrivals and round trips per terminal, with the station name if known."""
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_terminal").alias("terminal"), F.lit(1).alias("dep"),
                         F.lit(0).alias("arr"),
                         (F.col("start_terminal") == F.col("end_terminal")).cast("int").alias("rnd")),
                F.struct(F.col("end_terminal").alias("terminal"), F.lit(0).alias("dep"),
                         F.lit(1).alias("arr"), F.lit(0).alias("rnd")),
            )
        ).alias("e")
    ).select("e.*")
    counts = ends.groupBy("terminal").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        F.sum("rnd").cast("bigint").alias("round_trips"),
    )
    known = stations.select(F.col("id").alias("terminal"), "name", F.lit(True).alias("known"))
    joined = counts.join(known, "terminal", "full")
    return joined.select(
        "terminal",
        "name",
        F.coalesce("known", F.lit(False)).alias("known"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("departures", "arrivals", "round_trips")],
    )


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most travelled ``(start, end)`` terminal pairs with durations."""
    routes = trips.groupBy("start_terminal", "end_terminal").agg(
        F.count("*").alias("trips"),
        F.avg("duration").alias("mean_duration"),
        F.max("duration").alias("max_duration"),
    )
    ranked = top_k(routes, [F.desc("trips"), F.asc("start_terminal"), F.asc("end_terminal")], k)
    return ranked.select("rank", "start_terminal", "end_terminal", "trips", "mean_duration", "max_duration")


def hourly_trip_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean duration by weekday (1 = Sunday) and hour of start, per subscriber type."""
    started = trips.select("duration", "subscriber_type", parse_trip_time(F.col("start_date")).alias("t"))
    return (
        started.where(F.col("t").isNotNull())
        .groupBy(
            F.dayofweek("t").alias("weekday"), F.hour("t").alias("hour"), "subscriber_type"
        )
        .agg(F.count("*").alias("trips"), F.avg("duration").alias("mean_duration"))
    )


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per day and terminal."""
    dated = trips.select(
        "start_terminal",
        "end_terminal",
        parse_trip_time(F.col("start_date")).alias("st"),
        parse_trip_time(F.col("end_date")).alias("et"),
    ).where(F.col("st").isNotNull() & F.col("et").isNotNull())
    moves = dated.select(
        F.explode(
            F.array(
                F.struct(utc_date_of_timestamp(F.col("st")).alias("day"),
                         F.col("start_terminal").alias("terminal"),
                         F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(utc_date_of_timestamp(F.col("et")).alias("day"),
                         F.col("end_terminal").alias("terminal"),
                         F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("m")
    ).select("m.*")
    return (
        moves.groupBy("day", "terminal")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Trips that start at another terminal than the one where the bike's previous trip ended.

    Trips of a bike are ordered by start, end and id; those with an unreadable date are
    left out.  Where two trips overlap, ``next_seen`` lies before ``last_seen``.
    """
    dated = trips.select(
        "id", "bike", "start_terminal", "end_terminal",
        parse_trip_time(F.col("start_date")).alias("next_seen"),
        parse_trip_time(F.col("end_date")).alias("ended"),
    ).where(F.col("next_seen").isNotNull() & F.col("ended").isNotNull())
    by_bike = Window.partitionBy("bike").orderBy("next_seen", "ended", "id")
    previous = F.lag(F.struct("id", "end_terminal", "ended")).over(by_bike)
    return dated.withColumn("previous", previous).where("previous.end_terminal <> start_terminal").select(
        F.col("id").alias("trip_id"),
        "bike",
        F.col("previous.id").alias("previous_trip_id"),
        F.col("previous.end_terminal").alias("from_terminal"),
        F.col("start_terminal").alias("to_terminal"),
        F.col("previous.ended").alias("last_seen"),
        "next_seen",
    )


def last_arrivals(trips: DataFrame) -> DataFrame:
    """For each trip, the last other trip that ended at its start terminal before it started, however long ago.

    The departures and arrivals of a terminal are put in order hour by hour, so a busy terminal
    is spread over many tasks.  The last two arrivals before an hour come from a table with one
    row per terminal and hour; two, since a trip dated to end before it starts is not its own
    arrival.  Arrivals at one time are ranked by id.  Trips with an unreadable date are left out.
    """
    dated = trips.select(
        "id", "start_terminal", "end_terminal",
        parse_trip_time(F.col("start_date")).alias("started"),
        parse_trip_time(F.col("end_date")).alias("ended"),
    ).where(F.col("started").isNotNull() & F.col("ended").isNotNull())
    move = [
        F.struct(F.col(f"{end}_terminal").alias("terminal"), F.col(time).alias("time"), F.lit(arrives).alias("arrives"), "id")
        for end, time, arrives in (("start", "started", False), ("end", "ended", True))
    ]
    moves = dated.select(F.explode(F.array(*move)).alias("m")).select("m.*", F.date_trunc("hour", "m.time").alias("hour"))

    before = Window.partitionBy("terminal", "hour").orderBy("time", "arrives", "id").rowsBetween(Window.unboundedPreceding, -1)
    arrival = F.struct("time", "id")
    moves = moves.withColumn("last", F.last(F.when(F.col("arrives"), arrival), ignorenulls=True).over(before))
    moves = moves.withColumn("second", F.last(F.when(F.col("arrives"), F.col("last")), ignorenulls=True).over(before))

    earlier = Window.partitionBy("terminal").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moves.groupBy("terminal", "hour").agg(F.max(F.when(F.col("arrives"), F.struct("time", "id", "last"))).alias("end"))
    hours = hours.withColumn("newest", F.when(F.col("end").isNotNull(), F.struct("end.time", "end.id")))
    hours = hours.withColumn("next", F.coalesce("end.last", F.last("newest", ignorenulls=True).over(earlier)))
    both = F.when(F.col("end").isNotNull(), F.struct("newest", "next"))
    hours = hours.select("terminal", "hour", F.last(both, ignorenulls=True).over(earlier).alias("carried"))

    last = F.coalesce("last", "carried.newest")
    second = F.coalesce("second", F.when(F.col("last").isNotNull(), F.col("carried.newest")).otherwise(F.col("carried.next")))
    found = F.when(last["id"] == F.col("id"), second).otherwise(last)
    departures = moves.where(~F.col("arrives")).join(hours, ["terminal", "hour"]).withColumn("found", found)
    return departures.select(
        F.col("id").alias("trip_id"),
        "terminal",
        F.col("time").alias("start_time"),
        F.col("found.id").alias("arrival_trip_id"),
        F.col("found.time").alias("arrival_time"),
    )


def trip_speeds(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Average speed in miles per hour of trips between two different known stations."""
    joined = _ends(trips, stations, ["lat", "lon"]).where(
        F.col("start_lat").isNotNull()
        & F.col("end_lat").isNotNull()
        & (F.col("start_terminal") != F.col("end_terminal"))
        & (F.col("duration") > 0)
    )
    distance = trip_distance_miles(F.col("start_lat"), F.col("start_lon"), F.col("end_lat"), F.col("end_lon"))
    return joined.select(
        "id", "start_terminal", "end_terminal", distance.alias("distance"), "duration"
    ).withColumn("mph", F.col("distance") / (F.col("duration") / F.lit(3600.0)))


def trip_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of duration per start terminal."""
    qs = [0.25, 0.5, 0.75, 0.95]
    agg = trips.groupBy("start_terminal").agg(
        F.count("*").alias("n"), F.percentile_approx("duration", qs, accuracy).alias("q")
    )
    return agg.select(
        "start_terminal", "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def unknown_terminal_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per terminal missing from the stations: trips using it as start, as end, and their ids."""
    uses = trips.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.col("start_terminal").alias("terminal"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("end_terminal").alias("terminal"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        ).alias("u"),
    ).select("id", "u.*")
    known = stations.select(F.col("id").alias("terminal"))
    unknown = uses.join(known, "terminal", "left_anti")
    return unknown.groupBy("terminal").agg(
        F.sum("s").cast("bigint").alias("as_start"),
        F.sum("e").cast("bigint").alias("as_end"),
        F.array_sort(F.collect_set("id")).alias("trip_ids"),
    )


def enrich_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip lines with start and end station name, coordinates and landmark (null if unknown)."""
    fields = ["name", "lat", "lon", "landmark"]
    joined = _ends(trips, stations, fields)
    return joined.select(
        "path", "line_no", "id", "start_terminal", "end_terminal",
        *[f"start_{c}" for c in fields], *[f"end_{c}" for c in fields],
    )


