"""Error alerts, in one pass and live. The log events are made up for the tests."""

import datetime as dt
import random

import pytest

from marketlake import schemas
from marketlake.operators import alerts
from marketlake.plans import collector_jobs
from marketlake.streaming.alerts import AlertBook, stream_alerts
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

T0 = dt.datetime(2024, 3, 5, 8, tzinfo=dt.timezone.utc)


def naive(seq):
    return (T0 + dt.timedelta(minutes=seq)).replace(tzinfo=None)


def _log(spark, events):
    """(seq, collector, event, message)"""
    rows = [(name, seq, T0 + dt.timedelta(minutes=seq), event, message) for seq, name, event, message in events]
    log = spark.createDataFrame(rows, "collector_name string, seq bigint, event_ts timestamp, event string, message string")
    return log.selectExpr(*[f.name if f.name in log.columns else f"cast(null as {f.dataType.simpleString()}) {f.name}"
                            for f in schemas.INGEST_LOG])


def _random_events(seed, n=120):
    chance = random.Random(seed)
    return [(seq, chance.choice(["a", "A", "b "]), chance.choices(["error", "clear", "save", "Error"], [8, 1, 2, 1])[0],
             chance.choice([None, "timeout", "503"])) for seq in range(1, n)]


def _expected(events):
    """Alerts by a plain loop."""
    open_now, done = {}, []
    for seq, name, event, message in sorted(events):
        if event == "error":
            alert = open_now.setdefault(name, [name, seq, naive(seq), 0, None, None, None])
            alert[3], alert[4] = alert[3] + 1, message
            if alert[3] == 6:
                alert[5] = naive(seq)
        elif event == "clear" and name in open_now:
            done.append([*open_now.pop(name)[:6], naive(seq)])
    return [tuple(alert) for alert in [*done, *open_now.values()]]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_expected_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(rows_of_spark(collector_jobs.collector_alerts(spark, root)), rows_of_sql(duck(root), alerts.COLLECTOR_ALERTS_SQL))


def test_one_pass_equals_a_plain_loop(spark):
    events = _random_events(1)
    assert_same(rows_of_spark(alerts.error_alerts(_log(spark, events))), _expected(events))


def test_events_may_arrive_in_any_order_and_twice(spark, tmp_path):
    events = _random_events(2, 60)
    random.Random(3).shuffle(events)
    book = AlertBook(spark, str(tmp_path))
    for start in range(0, len(events), 12):
        for _ in range(2 if start == 24 else 1):
            book.apply(_log(spark, events[start:start + 12]))
        assert_same(rows_of_spark(book.read()), _expected(events[:start + 12]))


def test_a_restart_carries_open_streaks_on(spark, tmp_path):
    events = [(seq, "a", "error", str(seq)) for seq in range(1, 8)] + [(8, "a", "clear", None)]
    log, book = str(tmp_path / "log"), str(tmp_path / "book")
    for part in (events[:4], events[4:7], events[7:], []):
        _log(spark, part).coalesce(1).write.mode("append").parquet(log)
        stream = spark.readStream.schema(schemas.INGEST_LOG).parquet(log)
        stream_alerts(stream, book, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
        seen = [event for event in events if event[0] <= (part or events)[-1][0]]
        assert_same(rows_of_spark(AlertBook(spark, book).read()), _expected(seen))
