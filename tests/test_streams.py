from tessera.plans import conversion, ratings, streams
from tests.oracle import assert_same

RATING_UPSERT_SQL = streams.RATING_STREAM_UPSERT_SQL


def test_click_stream_equals_batch_rates(spark, small_dir):
    first = streams.click_stream_app_rates(spark, small_dir)
    assert_same(first, conversion.APP_CONVERSION_RATES_SQL, small_dir)
    # a rerun resumes from the checkpoint and counts nothing twice
    assert_same(streams.click_stream_app_rates(spark, small_dir), conversion.APP_CONVERSION_RATES_SQL, small_dir)


def test_click_stream_on_odd_rows(spark, odd_dir):
    assert_same(streams.click_stream_app_rates(spark, odd_dir), conversion.APP_CONVERSION_RATES_SQL, odd_dir)


def test_rating_upsert_keeps_latest(spark, odd_dir):
    assert_same(streams.rating_stream_upsert(spark, odd_dir), RATING_UPSERT_SQL, odd_dir)
    assert_same(streams.rating_stream_upsert(spark, odd_dir), RATING_UPSERT_SQL, odd_dir)


def _split_files(src: str, name: str, order: str, parts: int, dest: str) -> None:
    """Write table ``name`` as ``parts`` files in folder ``dest/name.parquet``, in ``order``."""
    import os
    import time

    import duckdb
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder)
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY {order}) AS _part
                    FROM read_parquet('{os.path.join(src, name + ".parquet")}')""")
    for k in range(1, parts + 1):
        path = os.path.join(folder, f"part{k}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (_part) FROM t WHERE _part = {k}) TO '{path}' (FORMAT parquet)")
        os.utime(path, (time.time() + k, time.time() + k))


def test_streams_over_several_batches(spark, small_dir, tmp_path):
    import os
    import shutil

    from tessera.streaming.clicks import run_app_rates_stream
    from tessera.streaming.ratings import run_rating_upserts
    dest = str(tmp_path / "tables")
    os.makedirs(dest)
    shutil.copy(os.path.join(small_dir, "ad_catalog.parquet"), dest)
    # clicks arrive in log order over three batches; ratings arrive shuffled, so older records come late
    _split_files(small_dir, "ad_clicks", "log_time, click_id", 3, dest)
    _split_files(small_dir, "movie_ratings", "hash(line_no)", 3, dest)
    rates = run_app_rates_stream(spark, dest, str(tmp_path / "rates"), max_files_per_trigger=1)
    assert_same(rates, conversion.APP_CONVERSION_RATES_SQL, small_dir)
    table = run_rating_upserts(spark, dest, str(tmp_path / "ratings"), max_files_per_trigger=1)
    assert_same(table, RATING_UPSERT_SQL, small_dir)


def test_click_state_is_kept_without_a_call_per_click(spark, small_dir):
    from tessera.sources.tables import read_table
    from tessera.streaming.clicks import current_clicks
    plan = current_clicks(read_table(spark, small_dir, "ad_clicks"))._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Pandas" not in plan
