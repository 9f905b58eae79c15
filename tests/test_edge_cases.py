"""Hand-built edge cases. All payload bodies, messages and ids here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import errors, feeds, market
from marketlake.operators.bars import with_measures
from marketlake.sources import payloads as P

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 15, 10, 0, tzinfo=UTC)  # epoch 1705312800


def _naive(x):
    return x.astimezone(UTC).replace(tzinfo=None)


def _payloads(spark, rows):
    data = [Row(arrival=a, feed=f, kind=k, requested_ts=rq, received_at=rc, body=b) for a, f, k, rq, rc, b in rows]
    return spark.createDataFrame(data, schemas.PAYLOADS)


def _catalog(spark, rows):
    data = [Row(arrival=a, feed="metadata_collector", kind="mapping", source=s, received_at=T0, body=b)
            for a, s, b in rows]
    return spark.createDataFrame(data, schemas.CATALOG_PAYLOADS)


def test_bar_decoding_keeps_zero_and_drops_all_null(spark):
    body = json.dumps({"timestamp": 1705312800, "data": {
        "811": {"avgHighPrice": 734, "avgLowPrice": 691, "highPriceVolume": 37, "lowPriceVolume": 58},
        "2": {"avgHighPrice": None, "avgLowPrice": None, "highPriceVolume": 3, "lowPriceVolume": 4},
        "3": {"avgHighPrice": 0, "avgLowPrice": None, "highPriceVolume": 5, "lowPriceVolume": None},
        "x9": {"avgHighPrice": 1, "avgLowPrice": 1},
        "5": 17}})
    bars = P.decode_bars(_payloads(spark, [(1, "realtime", "5m", T0, T0, body)]))
    got = {r.item_id: r for r in bars.collect()}
    assert set(got) == {811, 3}
    assert (got[811].avg_high_price, got[811].low_price_volume, got[811].slot) == (734, 58, _naive(T0))
    as_prices = bars.select(F.col("slot").alias("timestamp"), "item_id", *schemas.MEASURES,
                            F.col("received_at").alias("inserted_at"))
    row = with_measures(as_prices).filter("item_id = 3").first()
    assert (row.spread, row.total_volume) == (None, 5)


def test_quote_time_falls_back_past_zero(spark):
    body = json.dumps({"data": {"7": {"high": 10, "highTime": 0, "low": 9, "lowTime": 1705312800},
                                "8": {"high": None, "low": None, "highTime": 1, "lowTime": 1},
                                "9": {"high": 5}}})
    quotes = {r.item_id: r for r in P.decode_quotes(_payloads(spark, [(1, "realtime", "latest", None, T0, body)])).collect()}
    assert set(quotes) == {7, 9}
    assert quotes[7].timestamp == _naive(T0) and quotes[9].timestamp == _naive(T0)
    assert quotes[7].high_price_volume is None


@pytest.mark.parametrize("drift,rule", [(300, "body"), (301, "requested")])
def test_slot_rule_at_the_300_second_edge(spark, drift, rule):
    body = json.dumps({"timestamp": 1705312800 + drift, "data": {}})
    row = P.resolve_slots(_payloads(spark, [(1, "realtime", "5m", T0, T0, body)])).first()
    assert row.rule == rule
    assert row.on_grid is True


def test_backfill_slot_is_requested_time(spark):
    body = json.dumps({"timestamp": 1705312800 + 3600, "data": {"1": {"avgHighPrice": 1, "avgLowPrice": 1}}})
    row = P.resolve_slots(_payloads(spark, [(1, "backfill_collector", "5m", T0, T0, body)])).first()
    assert (row.slot, row.rule) == (_naive(T0), "backfill")


def test_catalog_object_and_list_forms(spark):
    obj = json.dumps({"811": {"name": "Tin lantern", "examine": "Dents and all.", "members": True, "tradeable": True, "limit": 45},
                      "0": {"name": "zero id"}, "abc": {"name": "bad id"},
                      "12": {"name": "Flags", "tradeable": None, "weight": "1.2345", "cost": "15", "release_date": "2024-06-19"}})
    lst = json.dumps([{"id": "811", "name": "Brass lantern"}, {"name": "no id"}, {"id": 0, "name": "zero"},
                      {"id": 5, "name": "first"}, {"id": 5, "name": "second"}])
    failed = json.dumps({"error": "upstream unavailable"})
    rows = P.decode_catalog(_catalog(spark, [(1, "primary", obj), (2, "fallback", lst), (3, "primary", failed)])).collect()
    by_key = {(r.arrival, r.item_id): r for r in rows}
    assert set(by_key) == {(1, 811), (1, 12), (2, 811), (2, 5)}
    lantern = by_key[(1, 811)]
    assert (lantern.name, lantern.description, lantern.buy_limit, lantern.members, lantern.stackable, lantern.tradeable_on_ge) == (
        "Tin lantern", "Dents and all.", 45, True, False, True)
    flags = by_key[(1, 12)]
    assert flags.tradeable is None and flags.tradeable_on_ge is True and flags.members is False
    assert (str(flags.weight), flags.cost, flags.release_date) == ("1.235", 15, dt.date(2024, 6, 19))
    assert by_key[(2, 5)].name == "second"
    huge = json.dumps({"7": {"name": "Anchor", "weight": 123456789.5, "cost": 99999999999}})
    row = P.decode_catalog(_catalog(spark, [(4, "primary", huge)])).first()
    assert (row.weight, row.cost) == (None, None)


def test_catalog_ids_fall_back_when_primary_fails(spark):
    failed = json.dumps({"error": "upstream unavailable"})
    lst = json.dumps([{"id": 1, "name": "a"}, {"id": 2, "name": "b"}])
    ids = P.catalog_ids(_catalog(spark, [(1, "primary", failed), (2, "fallback", lst)])).collect()
    assert sorted((r.item_id, r.source, r.item_count) for r in ids) == [(1, "fallback", 2), (2, "fallback", 2)]


def _log(spark, events):
    rows = [Row(collector_name="c", seq=i, event_ts=T0 + dt.timedelta(minutes=i), event=e, run_id=None, status=s,
                metadata=m, message=f"failure {i}" if e == "error" else None, slot=slot, target_timestamp=None,
                records=None) for i, (e, s, m, slot) in enumerate(events)]
    return spark.createDataFrame(rows, schemas.INGEST_LOG)


def test_error_streak_sets_status_on_the_sixth(spark):
    save = ("save", "running", "{}", T0)
    five = _log(spark, [save] + [("error", None, None, None)] * 5)
    six = _log(spark, [save] + [("error", None, None, None)] * 6)
    cleared = _log(spark, [save] + [("error", None, None, None)] * 6 + [("clear", None, None, None)])
    assert feeds.feed_state(five).first().status == "running"
    assert feeds.feed_state(six).first().status == "error"
    row = feeds.feed_state(cleared).first()
    assert (row.status, row.consecutive_errors, row.last_error_message) == ("error", 0, None)
    assert feeds.feed_state_guarded(six).first().status == "error"


def test_guarded_save_refused_in_error_unless_running(spark):
    events = [("save", "running", '{"mode": "LIVE"}', T0)] + [("error", None, None, None)] * 6 + [
        ("save", "paused", None, T0 + dt.timedelta(hours=1)), ("save", "running", "{}", T0 + dt.timedelta(hours=2))]
    row = feeds.feed_state_guarded(_log(spark, events)).first()
    assert (row.status, row.last_processed_timestamp, row.metadata, row.consecutive_errors) == (
        "running", _naive(T0 + dt.timedelta(hours=2)), '{"mode": "LIVE"}', 0)


def test_guarded_fold_is_incremental(spark):
    events = [("save", "running", '{"a": 1}', T0)] + [("error", None, None, None)] * 3 + [
        ("clear", None, None, None), ("save", "stopped", None, T0 + dt.timedelta(hours=1))]
    log = _log(spark, events)
    whole = feeds.feed_state_guarded(log).collect()
    first = feeds.feed_state_guarded(log.filter("seq < 3"))
    resumed = feeds.feed_state_guarded(log.filter("seq >= 3"), previous=first).collect()
    assert whole == resumed


def test_resume_point_takes_the_earlier_and_overlap(spark):
    log = _log(spark, [("save", "running", None, T0 + dt.timedelta(minutes=30))])
    prices = spark.createDataFrame([Row(timestamp=T0 + dt.timedelta(minutes=20), item_id=1, avg_high_price=1,
                                        avg_low_price=1, high_price_volume=1, low_price_volume=1, inserted_at=T0)],
                                   schemas.PRICES)
    row = feeds.resume_points(log, prices).first()
    assert (row.resume_ts, row.next_slot, row.discrepancy_minutes) == (
        _naive(T0 + dt.timedelta(minutes=15)), _naive(T0 + dt.timedelta(minutes=20)), 10.0)
    nothing = feeds.resume_points(log.withColumn("slot", F.lit(None).cast("timestamp")), prices.limit(0)).first()
    assert nothing.resume_ts is None


def test_backfill_target_clamps_month_end():
    assert feeds.backfill_target(dt.datetime(2024, 8, 31, 12, tzinfo=UTC), 6) == dt.datetime(2024, 2, 29, tzinfo=UTC)


@pytest.mark.parametrize("message,category", [
    ("Database connection lost", "NETWORK"), ("HTTP 429", "RATE_LIMIT"), (None, "UNKNOWN"),
    ("Out of MEMORY", "RESOURCE"), ("bad json", "API"), ("nothing known", "UNKNOWN")])
def test_error_categories(spark, message, category):
    df = spark.createDataFrame([Row(error_id=1, collector_name="c", error_timestamp=T0, error_message=message,
                                    error_category=None, stack_trace=None, api_endpoint=None, http_status_code=None,
                                    retry_count=None, resolved_timestamp=None)], schemas.COLLECTION_ERRORS)
    assert errors.categorize_errors(df).first().error_category == category


def test_error_summary_keeps_a_null_message(spark):
    rows = [Row(error_id=i, collector_name="c", error_timestamp=T0 + dt.timedelta(minutes=i), error_message=m,
                error_category="API", stack_trace=None, api_endpoint=None, http_status_code=None, retry_count=0,
                resolved_timestamp=None) for i, m in enumerate(["b", None, "a", "b", "x" * 150])]
    row = errors.error_summary(spark.createDataFrame(rows, schemas.COLLECTION_ERRORS)).first()
    assert row.sample_messages == ["a", "b", "x" * 100, None] and row.error_count == 5


def test_volatility_needs_min_bars(spark):
    now = T0 + dt.timedelta(hours=1)
    items = spark.createDataFrame([Row(item_id=1, name="a"), Row(item_id=2, name="b")], "item_id bigint, name string")
    rows = [Row(timestamp=T0 + dt.timedelta(minutes=5 * k), item_id=i, avg_high_price=100 + k, avg_low_price=None,
                high_price_volume=None, low_price_volume=None, inserted_at=T0)
            for i, n in ((1, 9), (2, 10)) for k in range(n)]
    got = market.price_volatility(spark.createDataFrame(rows, schemas.PRICES), items, now)
    assert [r.item_id for r in got.collect()] == [2]


def test_payload_tags(spark):
    bodies = ['{"data": {"1": {"avgHighPrice": 1}}, "timestamp": 5}', '{"data": {}, "timestamp": 6}',
              '{"timestamp": 7}', '{"data": null}', '{"data": "text", "timestamp": 8}', '[1]', '{"data": {"1"',
              '  {"data": {"2": 1, "2": 3}}  ']
    df = _payloads(spark, [(i, "realtime", "5m", None, T0, b) for i, b in enumerate(bodies)])
    got = [(r.tag, r.body_timestamp, r.entries) for r in P.payload_tags(df).orderBy("arrival").collect()]
    assert got == [("ok", 5, 1), ("empty", 6, 0), ("no_data", 7, None), ("no_data", None, None),
                   ("corrupt", None, None), ("corrupt", None, None), ("corrupt", None, None), ("ok", None, 1)]


def test_gap_resolution_cases(spark):
    from marketlake.operators import gaps as G

    def bar(minutes, item):
        return Row(timestamp=T0 + dt.timedelta(minutes=minutes), item_id=item, avg_high_price=1, avg_low_price=1,
                   high_price_volume=1, low_price_volume=1, inserted_at=T0)

    prices = spark.createDataFrame([bar(0, 1), bar(5, 1), bar(10, 2)], schemas.PRICES)
    cols = [f.name for f in schemas.DATA_GAPS.fields]

    def gap(gid, item, start, end, status="open"):
        values = {c: None for c in cols}
        values.update(gap_id=gid, item_id=item, gap_start=T0 + dt.timedelta(minutes=start),
                      gap_end=T0 + dt.timedelta(minutes=end), status=status, detected_at=T0, duration_minutes=end - start)
        return Row(**values)

    ledger = spark.createDataFrame([
        gap(1, 1, 0, 10),                      # slots 10:00 and 10:05, both present for item 1
        gap(2, None, 5, 15),                   # any item: 10:05 and 10:10 present
        gap(3, 1, 5, 15),                      # item 1 lacks 10:10
        gap(4, 1, 0, 10 ** 7),                 # runs far past the stored bars: never covered
        gap(5, 1, 0, 10, status="OPEN"),       # status compared exactly
    ], schemas.DATA_GAPS)
    now = T0 + dt.timedelta(hours=1)
    rows = {r.gap_id: r for r in G.resolve_gaps(ledger, prices, now, "tester").collect()}
    assert {g for g, r in rows.items() if r.status == "filled"} == {1, 2}
    assert rows[1].filled_by == "tester" and rows[1].filled_at == _naive(now)
    assert rows[5].status == "OPEN" and rows[4].filled_at is None


def test_collector_uptime_runs_and_first_tries(spark):
    def attempt(i, slot_min, records, name="backfill_collector"):
        return Row(collector_name=name, seq=i, event_ts=T0 + dt.timedelta(seconds=i), event="attempt", run_id=None,
                   status=None, metadata=None, message=None, slot=T0 + dt.timedelta(minutes=slot_min),
                   target_timestamp=None, records=records)

    # Backfill skips a slot on its first empty attempt: slots 5, 10, 15 and 25 are skipped.
    events = [attempt(1, 0, 3), attempt(2, 5, 0), attempt(3, 10, 0), attempt(4, 15, None), attempt(5, 20, 0),
              attempt(6, 20, 4), attempt(7, 25, 0)]
    row = feeds.collector_uptime(spark.createDataFrame(events, schemas.INGEST_LOG)).first()
    assert (row.slots, row.ingested, row.first_try_pct, row.longest_skip_run) == (6, 2, 50.0, 3)


def test_backfill_slots_edges(spark):
    def prices_at(ts_value):
        return spark.createDataFrame([Row(timestamp=ts_value, item_id=1, avg_high_price=1, avg_low_price=1,
                                          high_price_volume=1, low_price_volume=1, inserted_at=ts_value)],
                                     schemas.PRICES)

    now = dt.datetime(2024, 8, 31, 12, tzinfo=UTC)
    target = dt.datetime(2024, 2, 29, tzinfo=UTC)
    close = prices_at(target + dt.timedelta(minutes=10))
    assert feeds.backfill_slots(close, now).count() == 0
    assert feeds.backfill_slots(spark.createDataFrame([], schemas.PRICES), now).count() == 0
    slots = [r.slot for r in feeds.backfill_slots(prices_at(target + dt.timedelta(minutes=22)), now)
             .orderBy("slot").collect()]
    assert slots == [_naive(target + dt.timedelta(minutes=m)) for m in (2, 7, 12, 17, 22)]


def test_state_blocks_stay_bounded_for_bursts(spark):
    from marketlake.operators.state_fold import with_blocks

    # Made-up seq values: a sparse stretch, then a stray event and a burst of 3,000 in a narrow seq range.
    seqs = [i * 1000 for i in range(200)] + [9_700_000] + [10_000_000 + i for i in range(3000)]
    events = spark.createDataFrame([("c", s) for s in seqs], "collector_name string, seq bigint")
    sizes = [r["count"] for r in with_blocks(events, 100).groupBy("block").count().collect()]
    assert sum(sizes) == len(seqs) and max(sizes) <= 100


def test_later_nameless_catalog_entry_keeps_the_item(spark):
    body = json.dumps([{"id": 6, "name": "Slate", "cost": 2}, {"id": 6, "cost": 9}, {"id": 7, "name": None}])
    rows = P.newest_catalog(_catalog(spark, [(1, "primary", body)])).collect()
    assert [(r.item_id, r.name, r.cost) for r in rows] == [(6, "Slate", 2)]


def test_valid_json_beyond_the_parser_limit_is_an_error(spark):
    # A made-up body of 130 MiB, valid or cut short.
    df = _payloads(spark, [(1, "realtime", "5m", None, T0, "")])
    filler = F.repeat(F.lit("x"), 130 << 20)
    cut = P.payload_tags(df.withColumn("body", F.concat(F.lit('{"data": {"1": "'), filler)))
    assert cut.first().tag == "corrupt"
    with pytest.raises(Exception, match="too large to parse"):
        P.payload_tags(df.withColumn("body", F.concat(F.lit('{"data": {"1": "'), filler, F.lit('"}}')))).collect()


def test_gap_duration_of_slots_that_are_no_whole_minutes(spark):
    from marketlake.operators import gaps as G

    bars = [Row(timestamp=T0 + dt.timedelta(seconds=s), item_id=1, avg_high_price=1, avg_low_price=1, high_price_volume=1,
                low_price_volume=1, inserted_at=T0) for s in (0, 270)]
    run = G.item_gap_runs(spark.createDataFrame(bars, schemas.PRICES), T0, T0 + dt.timedelta(seconds=270), T0,
                          step=dt.timedelta(seconds=90)).first()
    assert (run.missing_intervals, run.duration_minutes) == (2, 3)


def test_guarded_state_job_continues_from_its_last_result(spark, tmp_path):
    from marketlake.plans import collector_jobs

    events = [("save", "running", '{"a": 1}', T0)] + [("error", None, None, None)] * 6 + [
        ("save", "paused", None, T0), ("clear", None, None, None), ("save", "running", None, T0 + dt.timedelta(hours=1))]
    log, target = _log(spark, events), str(tmp_path / "state")
    for upto in (4, 8, 99, 99):
        log.filter(F.col("seq") < upto).write.mode("overwrite").parquet(str(tmp_path / "ingest_log.parquet"))
        state = collector_jobs.feed_state_guarded(spark, str(tmp_path), state_root=target)
        assert state.collect() == feeds.feed_state_guarded(log.filter(F.col("seq") < upto)).collect()
