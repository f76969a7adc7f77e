import pytest
from pyspark.sql import functions as F

from tessera.functions.text import char_tokens, clean_title
from tessera.plans import text as tp
from tests.oracle import assert_same


def test_clean_and_split_characters(spark):
    df = spark.createDataFrame([("新 闻12，A!&amp;quot;",), ("a\\b１",)], "t string")
    got = [r[0] for r in df.select(char_tokens(clean_title(F.col("t")))).collect()]
    assert got == ["新 闻 A", "a \\ b １"]


@pytest.mark.parametrize("name", ["title_clean_tokenize", "text_dataset_preparation", "text_dataset_profile",
                                  "transformer_inputs"])
def test_matches_sql(spark, small_dir, name):
    assert_same(getattr(tp, name)(spark, small_dir), getattr(tp, name.upper() + "_SQL"), small_dir)


@pytest.mark.parametrize("name", ["title_clean_tokenize", "text_dataset_preparation"])
def test_matches_sql_odd(spark, odd_dir, name):
    assert_same(getattr(tp, name)(spark, odd_dir), getattr(tp, name.upper() + "_SQL"), odd_dir)
