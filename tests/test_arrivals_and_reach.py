"""Arrivals before trips, movies liked together and page reach, against plain counts."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict
from itertools import combinations

import pytest

from lakeflows.operators import pageviews as pv
from lakeflows.operators import ratings as rt
from lakeflows.operators import trips as tr
from lakeflows.plans import pageviews

LINES = "path string, line_no long, value string"


def test_last_arrivals_equal_a_scan_of_all_trips(spark):
    # Trips made up for the test: few minutes and terminals, so that times tie, hours stay empty
    # and many trips are dated to end before they start.
    rng = random.Random(5)
    moments = [(day, hour, minute) for day in (1, 2, 9) for hour in (0, 7, 23) for minute in (0, 1, 59)]
    rows = [(n, rng.randint(1, 3), rng.randint(1, 4), rng.choice(moments), rng.choice(moments)) for n in range(150)]
    text = [(n, a, b, "1/%d/2014 %d:%02d" % s, "1/%d/2014 %d:%02d" % e) for n, a, b, s, e in rows]
    trips = spark.createDataFrame(text + [(999, 1, 1, "soon", "1/1/2014 0:00")], "id int, start_terminal int, end_terminal int, start_date string, end_date string")
    got = {r.trip_id: r.arrival_trip_id for r in tr.last_arrivals(trips).collect()}
    want = {}
    for n, terminal, _, started, _ in rows:
        earlier = [(e, m) for m, _, b, _, e in rows if b == terminal and e < started and m != n]
        want[n] = max(earlier)[1] if earlier else None
    assert got == want
    assert any(b == a and e < s for _, a, b, s, e in rows) and None in want.values()


def frequent_sets(liked: dict[int, set[int]], needed: int) -> dict[tuple[int, ...], int]:
    counts: dict[tuple[int, ...], int] = defaultdict(int)
    for movies in liked.values():
        for size in range(2, len(movies) + 1):
            for group in combinations(sorted(movies), size):
                counts[group] += 1
    return {group: n for group, n in counts.items() if n >= needed}


@pytest.mark.parametrize("users", [2, 40, 900])
def test_sets_liked_together_equal_a_count_of_all_sets(spark, users):
    rng = random.Random(users)
    liked = {u: {m for m in range(9) if rng.random() < 0.8 / (1 + m)} | {100 + u} for u in range(users)}
    rows = [(u, m) for u, movies in liked.items() for m in movies]
    found = rt.sets_liked_together(spark.createDataFrame(rows, "userid long, movieid long"))
    got = {tuple(r.movies): r.users for r in found.collect()}
    assert got == frequent_sets(liked, max(3, -(-users // 200)))
    assert bool(got) == (users > 2)


def test_only_current_ratings_from_four_to_five_are_likes(spark):
    ratings = [(1, 1, 4.0), (1, 2, 5.0), (1, 3, 3.5), (1, 4, 5.5), (1, 5, None)]
    latest = spark.createDataFrame(ratings, "userid long, movieid long, rating double")
    assert {r.movieid for r in rt.liked_movies(latest).collect()} == {1, 2}
    assert rt.sets_liked_together(rt.liked_movies(latest.limit(0))).collect() == []


def test_page_reach_grows_file_by_file(spark):
    # Dump lines made up for the test; pages recur in other months, and one page has no name.
    def dump(period, pages, extra=()):
        path = f"{pv.DUMP_ROOT}/{period}/pages.combined"
        values = [f"en{'.m' if n % 3 else ''} P{n} 1 2" for n in pages] + list(extra)
        return [(path, n, value) for n, value in enumerate(values)]

    files = [dump("2015-03", range(3000), ["de  1 2", "bad"]), dump("2015-04", range(2000, 6000)), dump("2016-01", range(10)), dump("some", [0], ["bad"])]
    exact = {
        ("en", "2015-03"): 3000, ("en", "2015-04"): 4000, ("en", "2016-01"): 10, ("en", "none"): 1, ("en", "2015"): 6000,
        ("en", "2016"): 10, ("en", "all"): 6000, ("de", "2015-03"): 1, ("de", "2015"): 1, ("de", "all"): 1,
    }
    folder = os.path.join(tempfile.mkdtemp(prefix="reach-"), "sketches")

    def reach(rows):
        stored = pageviews.add_page_sketches(spark, spark.createDataFrame(rows, LINES), folder)
        return {(r.project, r.span): r.pages_estimate for r in pv.page_reach(stored).collect()}

    for rows in (files[2], files[0] + files[3], files[1]):
        got = reach(rows)
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - n) <= 0.1 * n for key, n in exact.items())
    assert reach(files[1] + files[1]) == got
    emptied = reach([(files[2][0][0], 0, "bad")])
    assert ("en", "2016") not in emptied and ("en", "2015") in emptied
