"""Candles, index, margins, drift, catalog changes and incidents. All rows here are made up for the tests."""

import datetime as dt
import json

import pytest

from marketlake import schemas
from marketlake.operators import catalog, comovement, errors, forecast, gaps, market, trading
from marketlake.plans import collector_jobs, market_reports
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

T0 = dt.datetime(2024, 3, 5, 8, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def naive(minutes):
    return at(minutes).replace(tzinfo=None)


def _prices(spark, *rows):
    """(minutes after T0, item, high price, low price, volume on either side)"""
    return spark.createDataFrame([(at(m), item, high, low, n, n, at(m)) for m, item, high, low, n in rows], schemas.PRICES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (market_reports.hourly_candles, trading.HOURLY_CANDLES_SQL),
    (market_reports.market_price_index, trading.MARKET_PRICE_INDEX_SQL),
    (market_reports.resale_margins, trading.RESALE_MARGINS_SQL),
    (market_reports.resale_backtest, trading.RESALE_BACKTEST_SQL),
    (market_reports.co_moving_items, comovement.CO_MOVING_ITEMS_SQL),
], ids=["candles", "index", "margins", "backtest", "comovement"])
def test_matches_expected_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(rows_of_spark(job(spark, root)), rows_of_sql(duck(root), sql))


def test_candles_carry_the_close_over_unpriced_hours(spark):
    rows = _prices(spark, (5, 1, None, 4, 9), (60, 1, 30, None, 1), (75, 1, 10, None, 1), (80, 1, 20, None, 1),
                   (130, 1, None, 3, 7), (250, 1, 0, None, None), (310, 1, None, 5, 2), (0, 2, None, 1, 1))
    got = sorted(tuple(r) for r in trading.hourly_candles(rows).collect())
    assert got == [(1, naive(60), 30, 30, 10, 20, 6, False), (1, naive(120), 20, 20, 20, 20, 14, True),
                   (1, naive(180), 20, 20, 20, 20, 0, True), (1, naive(240), 0, 0, 0, 0, 0, False)]


def test_index_chains_days_over_a_hole(spark):
    day = 24 * 60
    rows = _prices(spark, (0, 1, 10, None, 3), (0, 2, 100, None, 1), (3 * day, 1, 20, None, 1), (3 * day, 2, 100, None, 1),
                   (4 * day, 3, 7, None, 1))
    got = [(r.matched_items, r.day_ratio, r.price_index) for r in trading.market_price_index(rows).collect()]
    assert got == [(0, None, 100.0), (2, 320 / 260, pytest.approx(100 * 320 / 260)), (0, None, pytest.approx(100 * 320 / 260))]


def test_margins_are_bounded_by_limit_and_both_sides(spark):
    latest = spark.createDataFrame([(i, at(0), high, low, at(0)) for i, high, low in [(1, 12, 10), (2, 5, 0), (3, 4, 4), (4, 9, 1)]],
                                   schemas.LATEST_PRICES)
    items = spark.createDataFrame([(1, "tin", 3), (2, "ash", None), (3, "oak", 1)], "item_id bigint, name string, buy_limit int")
    rows = trading.resale_margins(latest, items, _prices(spark, (0, 1, 1, 1, 8), (5, 1, 1, 1, 8)), at(30)).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "tin", 2, 20.0, 30.0, 3, 6), (2, "ash", 5, None, 30.0, 0, 0)]


def test_drift_counts_repeated_quotes_once(spark):
    quotes = spark.createDataFrame([(1, at(1), 11, None), (1, at(1), 11, None), (1, at(2), 8, 3), (2, at(1), 5, 5)],
                                   "item_id bigint, timestamp timestamp, avg_high_price bigint, avg_low_price bigint")
    [row] = trading.quote_vs_bar_drift(quotes, _prices(spark, (0, 1, 10, 0, 1), (5, 1, 10, None, 1), (0, 3, 1, 1, 1))).collect()
    assert tuple(row) == (1, naive(0), 2, 2, 10.0, pytest.approx(15.0), 0.0, None)


def test_drift_job_covers_the_landed_quotes(spark, sf_dir):
    rows = market_reports.quote_vs_bar_drift(spark, sf_dir).collect()
    assert rows and all(r.quotes > 0 and r.bars > 0 and (r.high_drift_pct or 0) >= 0 for r in rows)


def test_catalog_changes_compare_with_the_last_entry_held(spark):
    def fetched(day, entries, source="primary"):
        return (day * 10, "metadata_collector", "mapping", source, at(day * 1440), json.dumps(entries))

    payloads = spark.createDataFrame([
        fetched(1, {"4": {"name": "Reed", "cost": 3}, "5": {"name": "Moss"}}), fetched(2, {"5": {"name": "Moss", "examine": None}}),
        fetched(3, {"4": {"name": "reed", "cost": 4}, "5": {"name": "Moss"}}), fetched(4, {"4": {"name": "Reed", "cost": 4}}),
    ], "arrival bigint, feed string, kind string, source string, received_at timestamp, body string")
    got = sorted((r.item_id, r.change_date.day, r.changed_attributes) for r in catalog.catalog_changes_history(payloads).collect())
    assert got == [(4, 8, ["cost", "name"]), (4, 9, ["name"])]


def test_incidents_set_errors_against_empty_slots(spark):
    log = spark.createDataFrame([(i, name, at(m), "made-up failure", category) for i, (name, m, category) in enumerate([
        ("b", 10, "NETWORK"), ("a", 20, "API"), ("a", -90, None)])],
        "error_id bigint, collector_name string, error_timestamp timestamp, error_message string, error_category string")
    bars = _prices(spark, *[(m, item, 1, 1, 1) for m in range(0, 121, 5) if m not in (70, 75) for item in (1, 2)])
    got = sorted(tuple(r) for r in errors.incident_timeline(bars.union(bars), log).collect())
    assert got == [(naive(-120), 1, "UNKNOWN", ["a"], None, 0), (naive(0), 2, "API", ["a", "b"], 0, 24),
                   (naive(60), 0, None, [], 2, 20)]
    assert errors.incident_timeline(bars.limit(0), log).count() == 2


def test_incident_job_counts_every_error(spark, sf_dir):
    from marketlake.sources.tables import Warehouse

    rows = collector_jobs.incident_timeline(spark, sf_dir).collect()
    assert sum(r.errors for r in rows) == Warehouse(spark, sf_dir).collection_errors.count()


def test_refresh_log_judges_each_payload_by_the_catalog_before_it(spark, tmp_path):
    from marketlake.plans import ingest_jobs
    from marketlake.sources.versioned import read_current

    bodies = [{"4": {"name": "Reed"}}, {"4": {"name": "Reed"}}, {"error": "made up"}, {"4": {"name": "Rush"}, "5": {"name": "Moss"}, "6": {}}]
    rows = [(i, "metadata_collector", "mapping", "primary", at(i), json.dumps(body)) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "arrival bigint, feed string, kind string, source string, received_at timestamp, body string").write.parquet(str(tmp_path / "catalog_payloads.parquet"))
    spark.createDataFrame([], schemas.ITEM_CATALOG).write.parquet(str(tmp_path / "item_catalog.parquet"))
    target = str(tmp_path / "catalog")

    def run():
        log = ingest_jobs.catalog_refresh_log(spark, str(tmp_path), catalog_root=target).orderBy("arrival").collect()
        return [tuple(r)[3:] for r in log]

    assert run() == [(1, 0, 0, 1), (0, 1, 0, 1), (0, 0, 0, 1), (1, 1, 1, 2)]
    assert sorted((r.item_id, r.name) for r in read_current(spark, target).collect()) == [(4, "Rush"), (5, "Moss")]
    assert run() == [(0, 1, 1, 2), (0, 1, 0, 2), (0, 0, 0, 2), (0, 2, 1, 2)]


def test_daily_rollup_counts_a_repeated_bar_once(spark):
    # T0 is 08:00, so 16 hours later the next day begins.
    rows = _prices(spark, (0, 1, 10, None, 2), (5, 1, 20, 4, None), (16 * 60, 1, None, None, 3), (0, 2, 0, 0, 0))
    again = rows.filter("item_id = 1").selectExpr("timestamp", "item_id", "99 avg_high_price", "99 avg_low_price",
                                                  "99 high_price_volume", "99 low_price_volume", "inserted_at + interval 1 hour inserted_at")
    day = T0.date()
    got = sorted(tuple(r) for r in market.item_daily_rollup(rows.unionByName(again)).collect())
    assert got == [(1, day, 2, naive(0), naive(5), 15.0, 4.0, 4), (1, day + dt.timedelta(days=1), 1, naive(960), naive(960), None, None, 6),
                   (2, day, 1, naive(0), naive(0), 0.0, 0.0, 0)]


def test_only_a_far_off_spread_of_an_often_priced_item_is_an_outlier(spark):
    usual = [(5 * i, item, 100 + i % 2, 90, 1) for i in range(40) for item in (1, 2)]
    rows = _prices(spark, *usual, (200, 1, 500, 90, 1), (200, 2, None, 90, 1), *[(5 * i, 3, 10, 9, 1) for i in range(8)], (40, 3, 999, 1, 1))
    got = market.spread_outliers(rows, at(300)).collect()
    assert [(r.timestamp, r.item_id, r.spread) for r in got] == [(naive(200), 1, 410)]
    assert got[0].z_score == pytest.approx((410 - got[0].mean_spread) / got[0].spread_stddev) and got[0].z_score > 6
    assert market.spread_outliers(rows, at(200 + 24 * 60)).count() == 0


def test_ledger_trend_keeps_statuses_apart(spark):
    ledger = [(1, 7, 10, "open", 2, 0), (2, 7, 15, "open", None, 1), (3, None, 5, "open", 1, 2), (4, 8, 5, "Open", 1, 3), (5, 8, 5, None, 1, 960)]
    rows = [dict(gap_id=g, item_id=item, duration_minutes=length, status=status, missing_intervals=missing, detected_at=at(minute))
            for g, item, length, status, missing, minute in ledger]
    got = {(str(r.day), r.status): tuple(r)[2:] for r in gaps.gap_ledger_trend(spark.createDataFrame(rows, schemas.DATA_GAPS)).collect()}
    assert got == {("2024-03-05", "open"): (3, 1, 3, 30), ("2024-03-05", "Open"): (1, 1, 1, 5), ("2024-03-06", None): (1, 1, 1, 5)}


def test_backtest_sells_in_the_very_next_period(spark):
    # Periods start at 08:00, 12:00 and so on; the fourth one is missing.
    rows = _prices(spark, (0, 1, 9, 10, 5), (240, 1, 13, 20, 3), (480, 1, 15, None, 9), (960, 1, 99, 1, 9),
                   (0, 2, 5, 5, 5), (240, 2, 5, 5, 0), (0, 3, 1, 0, 4), (240, 3, 2, 0, 4))
    items = spark.createDataFrame([(1, "tin ", 4), (2, "ash", None), (3, "oak", None)], "item_id bigint, name string, buy_limit int")
    got = sorted(tuple(r) for r in trading.resale_backtest(rows, items).collect())
    assert got == [(1, "tin ", 2, 1, 6, 3 * 3.0 - 3 * 5.0, -15.0), (3, "oak", 1, 1, 4, 8.0, 8.0)]


def test_comovement_is_the_same_for_any_tiling(spark):
    # Items 1 and 2 move alike at different prices, 3 moves against them, 4 stands still.
    steps = [0, 1, 3, 2, 4, 3, 6, 5]
    rows = _prices(spark, *[(60 * h, item, price(s), None, 1) for h, s in enumerate(steps) for item, price in
                            [(1, lambda s: 100 * 2 ** s), (2, lambda s: 700 * 2 ** s), (3, lambda s: 2 ** (20 - s)), (4, lambda s: 8)]])
    expected = [(1, 1, 2, 7, 1.0), (1, 2, 3, 7, -1.0), (2, 1, 1, 7, 1.0), (2, 2, 3, 7, -1.0), (3, 1, 1, 7, -1.0), (3, 2, 2, 7, -1.0)]
    for tile_items in (1, 2, 100):
        got = comovement.co_moving_items(rows, min_hours=7, tile_items=tile_items).collect()
        assert sorted(tuple(r) for r in got) == expected
    assert comovement.co_moving_items(rows, min_hours=8).count() == 0


def test_forecast_knows_nothing_of_the_day_it_forecasts(spark):
    past = [(-60 * 24 * 300, 1, 50, None, 1), (-120, 2, 100, None, 1), (-5, 2, 400, None, 1), (-1, 2, None, 7, 1), (-5, 3, 0, None, 1)]
    future = [(0, 2, 10, None, 1), (30, 2, 20, None, 1), (23 * 60, 1, 5, None, 1), (24 * 60, 1, 9, None, 1), (0, 4, 5, None, 1)]
    known = forecast.price_forecast(_prices(spark, *past, *future), T0).collect()
    blind = forecast.price_forecast(_prices(spark, *past), T0).collect()
    key = ["item_id", "hour", "forecast_price", "last_price"]
    assert sorted([r[c] for c in key] for r in known) == sorted([r[c] for c in key] for r in blind)
    assert len(known) == 48 and {r.last_price for r in known if r.item_id == 2} == {400}
    assert {(r.item_id, r.hour, r.actual_price) for r in known if r.actual_price} == {(2, naive(0), 15.0), (1, naive(23 * 60), 5.0)}
    assert all(r.forecast_price == pytest.approx(50) for r in known if r.item_id == 1)
    assert all(100 < r.forecast_price < 400 for r in known if r.item_id == 2)


@pytest.mark.parametrize("folder,allowed", [("sf0.01", 1.05), ("sf0.1", 0.98)])
def test_forecasts_beat_the_last_price(spark, data_dir, folder, allowed):
    rows = market_reports.price_forecast(spark, f"{data_dir}/{folder}").filter("actual_price is not null")
    error, last = rows.selectExpr("avg(abs(forecast_price - actual_price) / actual_price)",
                                  "avg(abs(last_price - actual_price) / actual_price)").first()
    assert rows.count() >= 1000 and error <= allowed * last
