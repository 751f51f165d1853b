"""Merges into stored tables, and nearest stations where coordinates wrap around."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from lakeflows.functions import trip_distance_miles
from lakeflows.operators import trips as tr
from lakeflows.plans import trips
from lakeflows.sinks import merge_stored, read_stored
from tests.conftest import normalized_rows
from tests.test_plans import plan_text

LINES = "path string, line_no long, value string"


def fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="stored-"), "stations")


def merged(spark, rows, folder):
    table = trips.merge_station_lines(spark, spark.createDataFrame(rows, LINES), folder)
    return normalized_rows(table.collect()), normalized_rows(read_stored(spark, f"{folder}/rejects").collect())


def test_station_files_merge_into_the_stored_table(spark):
    # Station lines made up for the test.
    first = [("a", 1, "1,Old,37.1,-122.1,10,City,1/1/2013"), ("a", 2, "2,Two,37.2,-122.2,10,City,1/1/2013"), ("a", 3, "bad")]
    second = [("b", 1, "1,New,37.1,-122.1,12,City,1/1/2014"), ("b", 2, "worse")]
    steps, once = fresh(), fresh()
    merged(spark, first, steps)
    both = merged(spark, second, steps)
    assert both == merged(spark, first + second, once)
    assert merged(spark, second, steps) == both
    assert [row[1] for row in both[0]] == ["New", "Two"] and len(both[1]) == 2
    corrected = merged(spark, [("b", 1, "3,Three,37.3,-122.3,9,City,1/1/2014")], steps)
    assert len(corrected[0]) == 3 and len(corrected[1]) == 1


def test_station_versions_merge_in_steps(spark):
    # Station lines made up for the test; file c goes back to older values, and d changes nothing.
    old, new = "1,Old,37.1,-122.1,10,City,1/1/2013", "1,New,37.1,-122.1,12,City,1/1/2014"
    files = {
        "a": [old, "2,Two,37.2,-122.2,10,City,1/1/2013"],
        "b": [old, new],
        "c": ["bad", old.replace("37.1,", "37.10,"), "3,Three,37.3,-122.3,9,City,1/1/2014"],
        "d": [old],
    }
    rows = [(path, n, value) for path, values in files.items() for n, value in enumerate(values)]

    def merge(folder, paths):
        table = trips.merge_station_history(spark, spark.createDataFrame([r for r in rows if r[0] in paths], LINES), folder)
        return sorted((row.id, row.version, row.name, row.from_path, row.to_path) for row in table.collect())

    once, steps = fresh(), fresh()
    want = [(1, 1, "Old", "a", "b"), (1, 2, "New", "b", "c"), (1, 3, "Old", "c", None), (2, 1, "Two", "a", None), (3, 1, "Three", "c", None)]
    assert merge(once, "abcd") == sorted(want, key=str) == merge(once, "abcd")
    for paths in ("a", "b", "b", "cd", "d"):
        got = merge(steps, paths)
    assert got == merge(once, "cd")


def test_an_unfinished_version_is_not_read(spark):
    folder = fresh()
    merge_stored(spark, folder, lambda existing: spark.range(3))
    os.makedirs(f"{folder}/v2")
    assert read_stored(spark, folder).count() == 3
    assert merge_stored(spark, folder, lambda existing: existing.union(spark.range(2))).count() == 5
    assert os.path.exists(f"{folder}/v3/_SUCCESS")


def test_nearest_stations_across_the_date_line_and_at_a_pole(spark):
    # Places made up for the test: two at the date line, two at the pole, one alone.
    rows = [(1, 10.0, 179.999), (2, 10.0, -179.999), (3, 89.999, 0.0), (4, 89.999, 180.0), (5, 0.0, 0.0)]
    found = tr.nearest_stations(spark.createDataFrame(rows, "id int, lat double, lon double")).collect()
    first = {row.id: row.near_id for row in found if row["rank"] == 1}
    assert {i: first[i] for i in (1, 2, 3, 4)} == {1: 2, 2: 1, 3: 4, 4: 3}
    assert sorted((row.id, row["rank"]) for row in found) == [(i, rank) for i in range(1, 6) for rank in range(1, 5)]


def test_nearest_stations_are_found_however_far_away(spark):
    # Places made up for the test: two towns, three stations at one spot, and some anywhere on earth.
    rng = random.Random(2)
    towns = [(lat + rng.gauss(0, 0.02), lon + rng.gauss(0, 0.02)) for lat, lon in ((37.8, -122.4), (-17.0, 179.99)) for _ in range(40)]
    places = towns + [(51.5, 0.0)] * 3 + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    stations = spark.createDataFrame([(i, *place) for i, place in enumerate(places)], "id int, lat double, lon double").cache()
    pairs = stations.crossJoin(stations.toDF("near_id", "near_lat", "near_lon")).where("id <> near_id")
    expected: dict[int, list[tuple[float, int]]] = {}
    for row in pairs.select("id", trip_distance_miles(*map(F.col, ("lat", "lon", "near_lat", "near_lon"))).alias("d"), "near_id").collect():
        expected.setdefault(row.id, []).append((row.d, row.near_id))
    found = {(row.id, row["rank"]): (row.distance, row.near_id) for row in tr.nearest_stations(stations).collect()}
    assert found == {(i, n + 1): near for i, all_near in expected.items() for n, near in enumerate(sorted(all_near)[:5])}


def test_trip_reports_shuffle_only_their_columns(spark, data_root):
    plan = plan_text(trips.top_routes(spark, f"{data_root}/sf0.001"))
    assert "zip_code" not in plan and "start_station" not in plan
