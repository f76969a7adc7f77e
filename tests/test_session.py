"""Job folders follow the data, and tables are found in any file system."""

import os

from tessera.operators.ngram import ngram_counts
from tessera.session import data_version, table_exists
from tessera.sources.tables import read_stream


def test_new_data_gets_new_job_output(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    before = data_version(spark, str(tmp_path))
    assert before == data_version(spark, str(tmp_path))
    spark.range(300).write.mode("overwrite").parquet(f"{tmp_path}/t.parquet")
    assert before != data_version(spark, str(tmp_path))


def test_table_exists_once_written(spark, tmp_path):
    assert not table_exists(spark, f"file://{tmp_path}/none")
    spark.range(3).write.parquet(f"{tmp_path}/t")
    assert table_exists(spark, f"file://{tmp_path}/t")


def test_stream_reads_a_table_folder_by_uri(spark, small_dir, tmp_path):
    table = spark.read.parquet(os.path.join(small_dir, "movie_ratings.parquet"))
    table.repartition(2).write.parquet(f"{tmp_path}/movie_ratings.parquet")
    query = (read_stream(spark, f"file://{tmp_path}", "movie_ratings").writeStream.format("memory")
             .queryName("uri_ratings").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("uri_ratings").count() == table.count()


def test_adjusted_counts_keep_tokens_with_line_separators(spark):
    from pyspark.sql import functions as F

    from tessera.operators.ngram import adjusted_counts

    words = spark.createDataFrame([("x y b",)], "text string").select(F.split("text", " ").alias("tokens"))
    found = {r["ngram"]: r["a"] for r in adjusted_counts(ngram_counts(words, 2, "tokens"), 2).collect()}
    assert found["x y"] == 1 and found["x y b"] == 1
