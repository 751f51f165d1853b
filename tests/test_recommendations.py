"""Movie recommendations on ratings made up for the tests, and on the test tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from lakeflows.plans import movies
from tests.conftest import tables


def two_tastes(spark, users: int = 60, items: int = 40):
    """Users of odd and even number like opposite halves of the movies; each rates about half of all."""
    rng = np.random.default_rng(3)
    rows = [
        (10**10 + user, item, 4.5 if (user + item) % 2 else 1.5)
        for user in range(users)
        for item in range(items)
        if rng.random() < 0.5
    ]
    return spark.createDataFrame(rows, "userid long, movieid long, rating double")


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_recommendations_of_the_rating_log(spark, data_root, sf):
    folder = tables(data_root, sf) if sf != "odd" else f"{data_root}/odd"
    rows = movies.movie_recommendations(spark, folder).collect()
    log = {(row.userid, row.movieid) for row in spark.read.parquet(f"{folder}/movie_ratings.parquet").collect()}
    titles = {row.movie_id: row.title for row in movies.movie_catalog_upsert(spark, folder).collect()}
    ranks: dict[int, list] = {}
    for row in sorted(rows, key=lambda row: (row.userid, row.rank)):
        assert (row.userid, row.movie_id) not in log and titles[row.movie_id] == row.title
        ranks.setdefault(row.userid, []).append((row.rank, row.movie_id, row.predicted_rating))
    for own in ranks.values():
        assert [rank for rank, _, _ in own] == list(range(1, 11)) and len({movie for _, movie, _ in own}) == 10
        assert [x for _, _, x in own] == sorted((x for _, _, x in own), reverse=True)
    report = movies.recommendation_error(spark, folder).first()
    assert report.model_error <= 1.05 * report.mean_error
