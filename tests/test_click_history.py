"""Past conversion rates against each day's history selected on its own, in SQL."""

import datetime as dt

import pytest

from tessera.plans import click_history
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_features_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same(click_history.click_history_features(spark, base), click_history.CLICK_HISTORY_FEATURES_SQL, base)


def test_a_late_conversion_counts_from_its_own_day(spark):
    def at(day, hour=1):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    # made-up log: one click converts, which is logged two days later
    rows = [(1, at(1), at(1), 7, 0), (1, at(1), at(3), 7, 1), *((day, at(day), at(day), 7, None) for day in range(2, 6))]
    clicks = spark.createDataFrame([(*r[:4], 0, 5, 1, 1, r[4], None) for r in rows],
                                   "click_id long, click_time timestamp, log_time timestamp, creative_id long, user_id long, position_id long, "
                                   "connection_type int, telecom_operator int, label int, conversion_time timestamp")
    catalog = spark.createDataFrame([(7, None)], "creative_id long, app_id long")
    got = {r["click_id"]: (r["creative_clicks"], r["creative_conversions"], r["app_clicks"], r["app_cvr"])
           for r in click_history.click_history(clicks, catalog).collect()}
    assert got == {1: (0, 0, 0, None), 2: (1, 0, 0, 0.0), 3: (1, 0, 0, 0.0), 4: (1, 1, 0, 1.0), 5: (1, 1, 0, 1.0)}
