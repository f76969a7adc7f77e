import pytest

from tessera.plans import ratings as rp
from tests.oracle import assert_same

SQL_CASES = [
    ("rating_holdout_split", rp.RATING_HOLDOUT_SPLIT_SQL),
    ("rating_kfold_assignment", rp.RATING_KFOLD_ASSIGNMENT_SQL),
    ("sequential_batches", rp.SEQUENTIAL_BATCHES_SQL),
    ("minibatch_sampling", rp.MINIBATCH_SAMPLING_SQL),
    ("rating_statistics", rp.RATING_STATISTICS_SQL),
    ("item_co_ratings", rp.ITEM_CO_RATINGS_SQL),
    ("user_co_ratings", rp.USER_CO_RATINGS_SQL),
    ("item_similarity_msd", rp.ITEM_SIMILARITY_MSD_SQL),
    ("user_similarity_msd", rp.USER_SIMILARITY_MSD_SQL),
    ("user_neighbors", rp.USER_NEIGHBORS_SQL),
    ("baseline_only_ratings", rp.BASELINE_ONLY_RATINGS_SQL),
    ("cold_start_predictions", rp.COLD_START_PREDICTIONS_SQL),
    ("item_similarity_pearson_baseline", rp.ITEM_SIMILARITY_PEARSON_BASELINE_SQL),
    ("movie_neighbors", rp.MOVIE_NEIGHBORS_SQL),
    ("knn_basic_ratings", rp.KNN_BASIC_RATINGS_SQL),
    ("knn_means_ratings", rp.KNN_MEANS_RATINGS_SQL),
    ("knn_zscore_ratings", rp.KNN_ZSCORE_RATINGS_SQL),
    ("knn_baseline_ratings", rp.KNN_BASELINE_RATINGS_SQL),
    ("item_knn_baseline_ratings", rp.ITEM_KNN_BASELINE_RATINGS_SQL),
    ("slope_one_ratings", rp.SLOPE_ONE_RATINGS_SQL),
    ("ratings_normalize", rp.RATINGS_NORMALIZE_SQL),
    ("user_name_lookup", rp.USER_NAME_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, small_dir, name, sql):
    assert_same(getattr(rp, name)(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,sql", SQL_CASES[:12], ids=[c[0] for c in SQL_CASES[:12]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(rp, name)(spark, odd_dir), sql, odd_dir)


def test_item_knn_on_odd_rows(spark, odd_dir):
    assert_same(rp.item_knn_baseline_ratings(spark, odd_dir), rp.ITEM_KNN_BASELINE_RATINGS_SQL, odd_dir)
