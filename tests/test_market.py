import pytest

from marketlake.operators import market
from marketlake.plans import market_reports
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (market_reports.top_volume_items, market.TOP_VOLUME_ITEMS_SQL, True),
    (market_reports.widest_spreads, market.WIDEST_SPREADS_SQL, True),
    (market_reports.price_volatility, market.PRICE_VOLATILITY_SQL, True),
    (market_reports.volume_change, market.VOLUME_CHANGE_SQL, True),
    (market_reports.volume_by_hour_of_day, market.VOLUME_BY_HOUR_OF_DAY_SQL, True),
    (market_reports.slot_volume_stats, market.SLOT_VOLUME_STATS_SQL, True),
    (market_reports.price_trend, market.PRICE_TREND_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_dir, job, sql, ordered):
    got = rows_of_spark(job(spark, sf_dir))
    want = rows_of_sql(duck(sf_dir), sql)
    assert got, "the report should not be empty at this scale"
    assert_same(got, want, ordered=ordered)
