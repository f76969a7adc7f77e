"""Ratings compared block by block, against the SQL and by what is moved between tasks."""

import pytest

from tessera.operators import overlap
from tessera.operators.neighbors import msd_similarity, squared_difference, top_neighbors
from tessera.plans import ratings as rp
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["user_co_ratings", "user_similarity_msd", "item_similarity_pearson_baseline", "user_neighbors",
                                  "knn_basic_ratings", "knn_baseline_ratings", "item_knn_baseline_ratings", "slope_one_ratings"])
def test_many_small_blocks_give_the_same_rows(spark, small_dir, monkeypatch, name):
    monkeypatch.setattr(overlap, "BLOCK_ROWS", 60)
    monkeypatch.setattr(overlap, "STEP", 50)
    assert_same(getattr(rp, name)(spark, small_dir), getattr(rp, f"{name.upper()}_SQL"), small_dir)


def test_pairs_are_added_up_where_they_are_made(spark, small_dir):
    """Pairs grow with the square of a film's raters, so they must not be shuffled."""
    similar = msd_similarity(rp.ratings(spark, small_dir), "movie", "user_id")
    assert "Aggregate" not in similar._jdf.queryExecution().executedPlan().toString()


def test_equal_likeness_goes_to_the_smaller_name(spark):
    """Made-up ratings: 30 users give one film the same stars."""
    rows = spark.createDataFrame([(f"u{i:02}", "film", 3.0) for i in range(30)] + [(None, "film", 3.0)], "user_id string, movie string, rating double")
    near = top_neighbors(rows, "movie", "user_id", "rating", squared_difference, 3, blocks=7).collect()
    assert len(near) == 90
    assert sorted((r["rank"], r["y"]) for r in near if r["x"] == "u01") == [(1, "u00"), (2, "u02"), (3, "u03")]
