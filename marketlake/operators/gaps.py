"""Gap and completeness detection over the 5-minute slot grid.

Per-item gaps are found from the bars that are present: an item's distinct
on-grid slots in the range, plus one sentinel slot just outside each end, are
ordered and each step longer than one slot is a run of missing slots. The work
grows with the bars present (and the output), never with items x grid, and the
per-item window holds at most the number of grid slots in the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct
from marketlake.functions.time import (
    collect_times,
    SLOT,
    ceil_value,
    floor_to,
    floor_value,
    minutes_between,
    span_micros,
    to_span,
    to_utc,
    ts,
)
from marketlake.operators.bars import bar_keys, first_arrival, in_last, in_range
from marketlake.operators.health import completeness_grade
from marketlake.operators.merge import BACKFILLED_CTE
from marketlake.operators.sql_parts import BARS_CTE

STATUSES = ["open", "in_progress", "filled", "unfillable"]


def _us(value: dt.datetime) -> int:
    value = to_utc(value)
    return int(value.timestamp()) * 1_000_000 + value.microsecond


def grid(spark, start, end, step=SLOT, column: str = "slot") -> DataFrame:
    """Slots start + n x step <= end as a one-column DataFrame (empty when end < start)."""
    start_us, end_us, step_us = _us(start), _us(end), span_micros(step)
    count = 0 if end_us < start_us else (end_us - start_us) // step_us + 1
    return spark.range(count).select(
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_us).cast("bigint")).alias(column))


def slot_grid(spark, start, end, step="5 minutes") -> DataFrame:
    """Timestamps start, start + step, ... up to end inclusive, as column `slot`; empty when end < start."""
    return grid(spark, start, end, to_span(step))


def _present_timestamps(prices: DataFrame, lo, hi) -> DataFrame:
    return in_range(prices, lo, hi).select(F.col("timestamp").alias("slot")).distinct()


def _missing_runs(prices: DataFrame, start, end, step) -> DataFrame:
    """Per item: runs of consecutive missing grid slots as (item_id, run_start, run_len).

    Items are those with any row in [start, end]. The grid starts at `start`.
    """
    start_us, step_us = _us(start), span_micros(step)
    end_us = _us(end)
    if end_us < start_us:
        return prices.sparkSession.createDataFrame([], "item_id bigint, run_start timestamp, run_len int")
    last_us = start_us + (end_us - start_us) // step_us * step_us
    rows = in_range(prices, start, end)
    micros = F.unix_micros("timestamp")
    present = (rows.filter(F.pmod(micros - F.lit(start_us), F.lit(step_us).cast("bigint")) == 0)
               .select("item_id", micros.alias("us")).distinct())
    sentinels = rows.select("item_id").distinct().select(
        "item_id", F.explode(F.array(F.lit(start_us - step_us), F.lit(last_us + step_us))).alias("us"))
    marks = present.unionByName(sentinels)
    prev = F.lag("us").over(Window.partitionBy("item_id").orderBy("us"))
    steps = marks.select("item_id", "us", prev.alias("prev_us")).filter(
        F.col("us") - F.col("prev_us") > F.lit(step_us).cast("bigint"))
    return steps.select(
        "item_id",
        F.timestamp_micros(F.col("prev_us") + F.lit(step_us).cast("bigint")).alias("run_start"),
        ((F.col("us") - F.col("prev_us")) / F.lit(step_us).cast("bigint") - 1).cast("int").alias("run_len"),
    )


def item_gap_runs(prices: DataFrame, start, end, now, step=SLOT) -> DataFrame:
    """Maximal runs of an item's missing slots in [start, end] as open ledger rows."""
    runs = _missing_runs(prices, start, end, step)
    step_us = span_micros(step)
    gap_end = F.timestamp_micros(F.unix_micros("run_start") + F.col("run_len") * F.lit(step_us).cast("bigint"))
    return runs.select(
        "item_id",
        F.col("run_start").alias("gap_start"),
        gap_end.alias("gap_end"),
        F.floor(F.col("run_len").cast("bigint") * F.lit(step_us) / F.lit(60_000_000)).cast("int").alias("duration_minutes"),
        F.col("run_len").alias("expected_intervals"),
        F.col("run_len").alias("missing_intervals"),
        F.lit("open").alias("status"),
        ts(now).alias("detected_at"),
    )


def item_missing_slots(prices: DataFrame, start, end, step=SLOT) -> DataFrame:
    """One row per (item, missing slot); gap_end is the item's next missing slot.

    The last missing slot of an item ends at slot + step. Slots are produced by
    expanding each run, so the output size, not items x grid, bounds the work.
    """
    step_us = span_micros(step)
    runs = _missing_runs(prices, start, end, step)
    next_run = F.lead("run_start").over(Window.partitionBy("item_id").orderBy("run_start"))
    runs = runs.withColumn("next_run", next_run)
    slots = runs.select("item_id", "run_start", "run_len", "next_run",
                        F.explode(F.sequence(F.lit(0), F.col("run_len") - 1)).alias("i"))
    slot_us = F.unix_micros("run_start") + F.col("i") * F.lit(step_us).cast("bigint")
    following = F.timestamp_micros(slot_us + F.lit(step_us).cast("bigint"))
    return slots.select(
        "item_id",
        F.timestamp_micros(slot_us).alias("gap_start"),
        F.when(F.col("i") < F.col("run_len") - 1, following)
        .otherwise(F.coalesce(F.col("next_run"), following)).alias("gap_end"),
        F.lit(1).cast("bigint").alias("missing_intervals"),
    )


def missing_slots_day(prices: DataFrame, now) -> DataFrame:
    """Slots from the hour of now - 24h to the hour of now (289) with no bar at all."""
    lo = floor_value(to_utc(now) - dt.timedelta(hours=24), "1 hour")
    hi = floor_value(now, "1 hour")
    slots = grid(prices.sparkSession, lo, hi)
    missing = slots.join(_present_timestamps(prices, lo, hi), "slot", "left_anti")
    return missing.select(F.col("slot").alias("expected_time"),
                          F.lit(0).cast("bigint").alias("records_found")).orderBy("expected_time")


def missing_slots_recent(prices: DataFrame, now, k: int = 50) -> DataFrame:
    """Empty slots from the hour of now - 1h up to before now, newest k, with spacing."""
    lo = floor_value(to_utc(now) - dt.timedelta(hours=1), "1 hour")
    hi = floor_value(to_utc(now) + dt.timedelta(hours=1), "1 hour")
    slots = grid(prices.sparkSession, lo, hi).filter(F.col("slot") < ts(now))
    missing = slots.join(_present_timestamps(prices, lo, hi), "slot", "left_anti")
    # At most 24 candidate slots: the window over them is tiny by construction.
    prev = F.lag("slot").over(Window.orderBy("slot"))
    return (missing.select(
        F.col("slot").alias("missing_timestamp"),
        F.lit("GAP").alias("status"),
        minutes_between(F.col("slot"), prev).alias("minutes_since_previous"))
        .orderBy(F.desc("missing_timestamp")).limit(k))


def missing_slots_range(prices: DataFrame, start, end, align: bool = False) -> DataFrame:
    """Grid slots in [start, end] with no bar for any item, oldest first."""
    first = ceil_value(start, SLOT) if align else to_utc(start)
    slots = grid(prices.sparkSession, first, end)
    missing = slots.join(_present_timestamps(prices, first, end), "slot", "left_anti")
    return missing.select(F.col("slot").alias("time"), F.lit(1).alias("gap"),
                          F.lit("Missing Data").alias("status")).orderBy("time")


def slot_record_series(prices: DataFrame, start, end, dense: bool = False) -> DataFrame:
    """Stored rows per 5-minute bucket in [start, end]; with dense, empty buckets too."""
    counts = (in_range(prices, start, end).groupBy(floor_to("timestamp", SLOT).alias("time"))
              .agg(F.count("*").alias("records")))
    if dense:
        buckets = grid(prices.sparkSession, floor_value(start, SLOT), floor_value(end, SLOT), column="time")
        counts = buckets.join(counts, "time", "left")
    return counts.select("time", "records",
                         F.when(F.col("records").isNull(), 1).otherwise(0).alias("gap_indicator")).orderBy("time")


def completeness(prices: DataFrame, now, span="1 hour", exact: bool = False) -> DataFrame:
    """Distinct bar timestamps against expected slots over the trailing span, graded."""
    expected = span_micros(span) // span_micros(SLOT) + 1 - (1 if exact else 0)
    actual = in_last(prices, now, span).agg(F.countDistinct("timestamp").alias("total_actual"))
    exp = F.lit(expected).cast("bigint")
    return actual.select(
        exp.alias("total_expected"),
        "total_actual",
        pct(F.col("total_actual"), exp).alias("completeness_percentage"),
        completeness_grade(F.col("total_actual"), exp).alias("status"),
    )


def outages(prices: DataFrame, now, span="6 hours", min_gap="10 minutes", k: int = 10,
            exact: bool = False) -> DataFrame:
    """Neighbouring distinct bar timestamps more than min_gap apart, newest k.

    Reduced to distinct timestamps first (at most one per slot plus off-grid
    ones), so the ordered window runs over a span-bounded set.
    """
    stamps = in_last(prices, now, span).select("timestamp").distinct()
    nxt = F.lead("timestamp").over(Window.orderBy("timestamp"))
    pairs = stamps.select(F.col("timestamp").alias("outage_start"), nxt.alias("outage_end"))
    duration = minutes_between(F.col("outage_end"), F.col("outage_start"))
    intervals = F.round(duration / F.lit(5.0)).cast("bigint") - F.lit(1 if exact else 0)
    return (pairs.filter(F.unix_micros("outage_end") - F.unix_micros("outage_start") > F.lit(span_micros(min_gap)))
            .select("outage_start", "outage_end", duration.alias("duration_minutes"),
                    intervals.alias("missing_intervals"))
            .orderBy(F.desc("outage_start")).limit(k))


def _bucket_presence(rows: DataFrame) -> DataFrame:
    """Per 5-minute bucket: bars (distinct keys) and distinct items.

    Three aggregations, each combined map-side before its shuffle: distinct bar
    keys, then (bucket, item) bar counts, then per-bucket sums. Copies of one
    key, a hot item or a crowded bucket are all reduced within each task before
    anything is shuffled, so no task receives a hot group whole.
    """
    per_item = (bar_keys(rows).groupBy(floor_to("timestamp", SLOT).alias("bucket"), "item_id")
                .agg(F.count("*").alias("bars")))
    return per_item.groupBy(F.col("bucket").alias("time_interval")).agg(
        F.sum("bars").alias("record_count"), F.count("*").alias("unique_items"))


def presence_heatmap(prices: DataFrame, now, span="6 hours") -> DataFrame:
    """Bars and distinct items per 5-minute bucket, newest first."""
    return _bucket_presence(in_last(prices, now, span)).orderBy(F.desc("time_interval"))


def presence_heatmap_approx(prices: DataFrame, start, end) -> DataFrame:
    """Bars and distinct items per 5-minute bucket over a long range, newest first.

    The distinct-item figure is computed exactly, which is within any estimate's
    error and cheaper here: a HyperLogLog sketch per bucket would only pay off
    when a bucket's distinct items outnumber the sketch's registers (16,384 at 1%
    error), because merging partial sketches ships one sketch per (task, bucket),
    far more data than the (bucket, item) counts that a bucket of a few thousand
    items produces.
    """
    return (_bucket_presence(in_range(prices, start, end))
            .select("time_interval", "record_count",
                    F.col("unique_items").cast("double").alias("unique_items_estimate"))
            .orderBy(F.desc("time_interval")))


def slot_fill_stats(prices: DataFrame, now, span="1 hour", k: int = 12) -> DataFrame:
    """Per bucket: bars, distinct items, bars with a high and with a low price; newest k."""
    bars = first_arrival(in_last(prices, now, span), ["avg_high_price", "avg_low_price"])
    return (bars.groupBy(floor_to("timestamp", SLOT).alias("interval_time"))
            .agg(F.count("*").alias("total_records"), F.countDistinct("item_id").alias("unique_items"),
                 F.count("avg_high_price").alias("with_high_price"), F.count("avg_low_price").alias("with_low_price"))
            .orderBy(F.desc("interval_time")).limit(k))


def stale_items(prices: DataFrame, now, seen="24 hours", quiet="1 hour", k: int = 20) -> DataFrame:
    """Items seen within `seen` whose newest bar is strictly older than `quiet`."""
    last = in_last(prices, now, seen).groupBy("item_id").agg(F.max("timestamp").alias("last_seen"))
    return (last.filter(F.col("last_seen") < ts(to_utc(now) - to_span(quiet)))
            .select("item_id", "last_seen", minutes_between(ts(now), F.col("last_seen")).alias("minutes_ago"))
            .orderBy(F.desc("last_seen"), F.asc("item_id")).limit(k))


def silent_items(items: DataFrame, prices: DataFrame, now, span="1 hour") -> DataFrame:
    """Tradeable catalog items with no bar in the trailing span, never-seen ones included."""
    # Distinct first: a hot item's many recent rows collapse map-side instead of
    # all reaching the one task that owns its join key.
    recent = in_last(prices, now, span).select("item_id").distinct()
    return (items.filter(F.col("tradeable") == F.lit(True)).select("item_id", "name", "tradeable")
            .join(recent, "item_id", "left_anti").orderBy("item_id"))


def item_coverage(prices: DataFrame, items: DataFrame, now, span="7 days", k: int = 30) -> DataFrame:
    """Per catalog item: bars, first and last bar over the span; best covered first."""
    per_item = bar_keys(in_last(prices, now, span)).groupBy("item_id").agg(
        F.count("*").alias("record_count"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    return (per_item.join(items.select("item_id", "name"), "item_id")
            .select("item_id", "name", "record_count", "first_seen", "last_seen")
            .orderBy(F.desc("record_count"), F.asc("item_id")).limit(k))


def recent_gaps(gaps: DataFrame, now, span="7 days", k: int = 50, status: str | None = None) -> DataFrame:
    """Ledger rows detected within the span, newest first; optionally one exact status."""
    rows = in_last(gaps, now, span, col="detected_at")
    if status is not None:
        rows = rows.filter(F.col("status") == F.lit(status))
    return (rows.select("gap_id", "item_id", "gap_start", "gap_end", "duration_minutes", "status", "detected_at",
                        "fill_attempts")
            .orderBy(F.desc("detected_at"), F.asc("gap_id")).limit(k))


def gap_ledger_trend(gaps: DataFrame) -> DataFrame:
    """Per UTC day of detection and status: ledger gaps, distinct items, missing slots and minutes.

    Shows whether backfill keeps up: open gaps should turn into filled ones
    over the following days. A null item_id (a gap for every item) counts as
    no item; statuses are taken exactly as stored.
    """
    return gaps.groupBy(F.to_date("detected_at").alias("day"), "status").agg(
        F.count("*").alias("gaps"),
        F.countDistinct("item_id").alias("items"),
        F.sum("missing_intervals").cast("bigint").alias("missing_intervals"),
        F.sum("duration_minutes").cast("bigint").alias("duration_minutes"),
    )


def _slot_count():
    """The times gap_start + k x 5 minutes before gap_end."""
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return F.greatest(F.ceil(length / F.lit(span_micros(SLOT))), F.lit(0)).cast("bigint")


def _slots_present(gaps: DataFrame, prices: DataFrame) -> DataFrame:
    """For each distinct (item_id, gap_start, gap_end), how many of its slots have a bar, as `present`.

    No gap is expanded into slots. The ends of all gaps are sorted among the stored bars of their item
    that lie on the gap's own 5-minute grid; the running counts of bars at a gap's two ends differ by
    the bars inside it. So a gap of a year costs as much as one of an hour. A gap for every item
    (null item_id) is held against the distinct timestamps of all bars.
    """
    step = F.lit(span_micros(SLOT)).cast("bigint")
    spans = gaps.filter(F.col("gap_end") > F.col("gap_start")).select("item_id", "gap_start", "gap_end").distinct()
    first, last = collect_times(spans, F.min("gap_start"), F.max("gap_end"))
    if first is None:
        return spans.withColumn("present", F.lit(0).cast("bigint"))
    stored = in_range(prices, first, last).select("item_id", F.unix_micros("timestamp").alias("us"))
    wanted = spans.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.unix_micros(F.min("gap_start")).alias("lo"), F.unix_micros(F.max("gap_end")).alias("hi"))
    of_item = stored.distinct().join(wanted, "item_id").filter(F.col("us").between(F.col("lo"), F.col("hi"))).select("item_id", "us")
    of_any = stored.select(F.lit(None).cast("bigint").alias("item_id"), "us").distinct()
    bars = of_item.unionByName(of_any).select("item_id", F.pmod("us", step).alias("phase"), "us", F.lit(1).alias("bar"))
    ends = spans.select("*", F.pmod(F.unix_micros("gap_start"), step).alias("phase"), F.lit(0).alias("bar"), F.explode(F.array(
        F.struct(F.unix_micros("gap_start").alias("us"), F.lit(-1).alias("sign")),
        F.struct(F.unix_micros("gap_end").alias("us"), F.lit(1).alias("sign")))).alias("edge")).select("*", "edge.*").drop("edge")
    # At one time the end of a gap comes before the bar, which lies behind it.
    running = Window.partitionBy("item_id", "phase").orderBy("us", "bar").rowsBetween(Window.unboundedPreceding, 0)
    counted = ends.unionByName(bars, allowMissingColumns=True).withColumn("before", F.sum("bar").over(running))
    return counted.filter("sign is not null").groupBy("item_id", "gap_start", "gap_end").agg(
        F.sum(F.col("sign") * F.col("before")).alias("present"))


def _with_presence(gaps: DataFrame, judged: DataFrame, prices: DataFrame) -> DataFrame:
    """`gaps` with the column `present`, counted for those that are in `judged`, else null."""
    counts = _slots_present(judged, prices).withColumnsRenamed({"item_id": "of", "gap_start": "first", "gap_end": "after"})
    same = gaps["item_id"].eqNullSafe(counts["of"]) & (gaps["gap_start"] == counts["first"]) & (gaps["gap_end"] == counts["after"])
    return gaps.join(counts, same, "left").drop("of", "first", "after")


def resolve_gaps(gaps: DataFrame, prices: DataFrame, now, filled_by: str) -> DataFrame:
    """The whole ledger, with open or in-progress gaps whose slots all hold bars marked filled.

    A gap's slots are gap_start + k x 5 minutes before gap_end; a gap with a
    null item_id is covered by a bar of any item.
    """
    is_open = F.col("status").isin("open", "in_progress")
    hit = F.coalesce(is_open & (F.col("present") == _slot_count()), F.lit(False))
    return _with_presence(gaps, gaps.filter(is_open), prices).select(
        "gap_id", "item_id", "gap_start", "gap_end", "duration_minutes", "expected_intervals", "missing_intervals",
        "detected_at", "detected_by",
        F.when(hit, F.lit("filled")).otherwise(F.col("status")).alias("status"),
        F.when(hit, ts(now)).otherwise(F.col("filled_at")).alias("filled_at"),
        F.when(hit, F.lit(filled_by)).otherwise(F.col("filled_by")).alias("filled_by"),
        "fill_attempts", "last_error_message", "notes",
    )


def remaining_intervals(gaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Every ledger gap with the number of its slots that have no bar yet."""
    return _with_presence(gaps, gaps, prices).select(
        "item_id", "gap_start", "gap_end", "detected_at", "status", "filled_at", "filled_by",
        (_slot_count() - F.coalesce("present", F.lit(0))).alias("remaining_intervals"))


def new_ledger_gaps(prices: DataFrame, gaps: DataFrame, start, end, now, detected_by: str = "gap_scan") -> DataFrame:
    """Gap runs in [start, end] (5-minute grid) not yet in the ledger by (item_id, gap_start)."""
    runs = item_gap_runs(prices, start, end, now, SLOT).withColumn("detected_by", F.lit(detected_by))
    return runs.join(gaps.select("item_id", "gap_start"), ["item_id", "gap_start"], "left_anti").select(
        "item_id", "gap_start", "gap_end", "duration_minutes", "expected_intervals", "missing_intervals",
        "status", "detected_at", "detected_by")


# Expected-result SQL (DuckDB). Range reports cover the day before the reporting time:
# start = now - 1 day, end = now - 5 minutes.
_LAST_DAY = """,
params AS (SELECT now - INTERVAL 1 DAY AS s, now - INTERVAL 5 MINUTE AS e, now FROM as_of),
grid AS (SELECT unnest(generate_series(s, e, INTERVAL 5 MINUTE)) AS slot FROM params),
seen AS (SELECT DISTINCT item_id FROM raw, params WHERE ts BETWEEN s AND e),
missing AS (
    SELECT i.item_id, g.slot FROM seen i CROSS JOIN grid g
    WHERE NOT EXISTS (SELECT 1 FROM raw r WHERE r.item_id = i.item_id AND r.ts = g.slot)
)
"""

ITEM_MISSING_SLOTS_SQL = BARS_CTE + _LAST_DAY + """
SELECT item_id, slot AS gap_start,
       coalesce(lead(slot) OVER (PARTITION BY item_id ORDER BY slot), slot + INTERVAL 5 MINUTE) AS gap_end,
       CAST(1 AS BIGINT) AS missing_intervals
FROM missing
"""

ITEM_GAP_RUNS_SQL = BARS_CTE + _LAST_DAY + """,
numbered AS (
    SELECT item_id, slot,
           (epoch_us(slot) - epoch_us(s)) // 300000000 - row_number() OVER (PARTITION BY item_id ORDER BY slot) AS grp
    FROM missing, params
)
SELECT item_id, min(slot) AS gap_start, max(slot) + INTERVAL 5 MINUTE AS gap_end,
       CAST(count(*) * 5 AS INTEGER) AS duration_minutes, CAST(count(*) AS INTEGER) AS expected_intervals,
       CAST(count(*) AS INTEGER) AS missing_intervals, 'open' AS status, any_value(now) AS detected_at
FROM numbered, as_of GROUP BY item_id, grp
"""

GAP_LEDGER_SCAN_SQL = BARS_CTE + _LAST_DAY + """,
numbered AS (
    SELECT item_id, slot,
           (epoch_us(slot) - epoch_us(s)) // 300000000 - row_number() OVER (PARTITION BY item_id ORDER BY slot) AS grp
    FROM missing, params
),
runs AS (
    SELECT item_id, min(slot) AS gap_start, max(slot) + INTERVAL 5 MINUTE AS gap_end,
           CAST(count(*) * 5 AS INTEGER) AS duration_minutes, CAST(count(*) AS INTEGER) AS expected_intervals,
           CAST(count(*) AS INTEGER) AS missing_intervals, 'open' AS status, any_value(now) AS detected_at,
           'gap_scan' AS detected_by
    FROM numbered, as_of GROUP BY item_id, grp
)
SELECT * FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM data_gaps g WHERE g.item_id = r.item_id AND timezone('UTC', g.gap_start) = r.gap_start)
"""

MISSING_SLOTS_DAY_SQL = BARS_CTE + """,
grid AS (
    SELECT unnest(generate_series(date_trunc('hour', now - INTERVAL 24 HOUR), date_trunc('hour', now),
                                  INTERVAL 5 MINUTE)) AS slot FROM as_of
)
SELECT slot AS expected_time, CAST(0 AS BIGINT) AS records_found
FROM grid WHERE slot NOT IN (SELECT ts FROM raw) ORDER BY 1
"""

MISSING_SLOTS_RECENT_SQL = BARS_CTE + """,
grid AS (
    SELECT unnest(generate_series(date_trunc('hour', now - INTERVAL 1 HOUR), date_trunc('hour', now + INTERVAL 1 HOUR),
                                  INTERVAL 5 MINUTE)) AS slot FROM as_of
),
m AS (SELECT slot FROM grid, as_of WHERE slot < now AND slot NOT IN (SELECT ts FROM raw))
SELECT slot AS missing_timestamp, 'GAP' AS status,
       (epoch_us(slot) - epoch_us(lag(slot) OVER (ORDER BY slot))) / 6e7 AS minutes_since_previous
FROM m ORDER BY slot DESC LIMIT 50
"""

MISSING_SLOTS_RANGE_SQL = BARS_CTE + """,
params AS (SELECT now - INTERVAL 1 DAY AS s, now - INTERVAL 5 MINUTE AS e FROM as_of),
grid AS (SELECT unnest(generate_series(s, e, INTERVAL 5 MINUTE)) AS slot FROM params)
SELECT slot AS "time", 1 AS gap, 'Missing Data' AS status
FROM grid WHERE slot NOT IN (SELECT ts FROM raw) ORDER BY 1
"""

SLOT_RECORD_SERIES_SQL = BARS_CTE + """,
params AS (SELECT now - INTERVAL 1 DAY AS s, now - INTERVAL 5 MINUTE AS e FROM as_of),
buckets AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, s, TIMESTAMP '1970-01-01'),
                                  time_bucket(INTERVAL 5 MINUTE, e, TIMESTAMP '1970-01-01'),
                                  INTERVAL 5 MINUTE)) AS "time" FROM params
),
counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') AS "time", count(*) AS records
    FROM raw, params WHERE ts BETWEEN s AND e GROUP BY 1
)
SELECT b."time", c.records, CASE WHEN c.records IS NULL THEN 1 ELSE 0 END AS gap_indicator
FROM buckets b JOIN counts c ON c."time" = b."time" ORDER BY 1
"""

COMPLETENESS_SQL = BARS_CTE + """,
a AS (SELECT count(DISTINCT ts) AS n FROM raw, as_of WHERE ts > now - INTERVAL 1 HOUR)
SELECT CAST(13 AS BIGINT) AS total_expected, n AS total_actual,
       CAST(round(CAST(100 * n AS DECIMAL(38, 6)) / 13, 2) AS DOUBLE) AS completeness_percentage,
       CASE WHEN n = 13 THEN 'COMPLETE' WHEN n >= 0.95 * 13 THEN 'NEAR_COMPLETE'
            WHEN n >= 0.80 * 13 THEN 'PARTIAL' ELSE 'CRITICAL' END AS status
FROM a
"""

OUTAGES_SQL = BARS_CTE + """,
d AS (SELECT DISTINCT ts FROM raw, as_of WHERE ts > now - INTERVAL 6 HOUR),
p AS (SELECT ts AS outage_start, lead(ts) OVER (ORDER BY ts) AS outage_end FROM d)
SELECT outage_start, outage_end, (epoch_us(outage_end) - epoch_us(outage_start)) / 6e7 AS duration_minutes,
       CAST(round((epoch_us(outage_end) - epoch_us(outage_start)) / 6e7 / 5) AS BIGINT) AS missing_intervals
FROM p WHERE outage_end - outage_start > INTERVAL 10 MINUTE
ORDER BY outage_start DESC LIMIT 10
"""

PRESENCE_HEATMAP_SQL = BARS_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') AS time_interval, count(*) AS record_count,
       count(DISTINCT item_id) AS unique_items
FROM bars, as_of WHERE ts > now - INTERVAL 6 HOUR GROUP BY 1 ORDER BY 1 DESC
"""

SLOT_FILL_STATS_SQL = BARS_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') AS interval_time, count(*) AS total_records,
       count(DISTINCT item_id) AS unique_items, count(avg_high_price) AS with_high_price,
       count(avg_low_price) AS with_low_price
FROM bars, as_of WHERE ts > now - INTERVAL 1 HOUR GROUP BY 1 ORDER BY 1 DESC LIMIT 12
"""

STALE_ITEMS_SQL = BARS_CTE + """
SELECT item_id, max(ts) AS last_seen, (epoch_us(any_value(now)) - epoch_us(max(ts))) / 6e7 AS minutes_ago
FROM raw, as_of WHERE ts > now - INTERVAL 24 HOUR
GROUP BY item_id HAVING max(ts) < any_value(now) - INTERVAL 1 HOUR
ORDER BY last_seen DESC, item_id LIMIT 20
"""

SILENT_ITEMS_SQL = BARS_CTE + """
SELECT item_id, name, tradeable FROM item_catalog
WHERE tradeable AND item_id NOT IN (SELECT item_id FROM raw, as_of WHERE ts > now - INTERVAL 1 HOUR)
ORDER BY item_id
"""

ITEM_COVERAGE_SQL = BARS_CTE + """
SELECT b.item_id, c.name, count(*) AS record_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM bars b JOIN item_catalog c ON c.item_id = b.item_id, as_of
WHERE ts > now - INTERVAL 7 DAY GROUP BY b.item_id, c.name
ORDER BY record_count DESC, b.item_id LIMIT 30
"""

RECENT_GAPS_SQL = BARS_CTE + """
SELECT gap_id, item_id, timezone('UTC', gap_start) AS gap_start, timezone('UTC', gap_end) AS gap_end,
       duration_minutes, status, timezone('UTC', detected_at) AS detected_at, fill_attempts
FROM data_gaps, as_of WHERE timezone('UTC', detected_at) > now - INTERVAL 7 DAY
ORDER BY detected_at DESC, gap_id LIMIT 50
"""

GAP_RESOLUTION_SQL = BARS_CTE + """,
c AS (
    SELECT gap_id, item_id, timezone('UTC', gap_start) AS gs, timezone('UTC', gap_end) AS ge FROM data_gaps
    WHERE status IN ('open', 'in_progress') AND gap_end > gap_start
),
slots AS (SELECT gap_id, item_id, unnest(range(gs, ge, INTERVAL 5 MINUTE)) AS slot FROM c),
covered AS (
    SELECT gap_id FROM slots s
    GROUP BY gap_id
    HAVING bool_and(EXISTS (SELECT 1 FROM raw r WHERE r.ts = s.slot AND (s.item_id IS NULL OR r.item_id = s.item_id)))
)
SELECT g.gap_id, g.item_id, timezone('UTC', g.gap_start) AS gap_start, timezone('UTC', g.gap_end) AS gap_end,
       g.duration_minutes, g.expected_intervals, g.missing_intervals, timezone('UTC', g.detected_at) AS detected_at,
       g.detected_by,
       CASE WHEN cv.gap_id IS NOT NULL THEN 'filled' ELSE g.status END AS status,
       CASE WHEN cv.gap_id IS NOT NULL THEN as_of.now ELSE timezone('UTC', g.filled_at) END AS filled_at,
       CASE WHEN cv.gap_id IS NOT NULL THEN 'gap_check' ELSE g.filled_by END AS filled_by,
       g.fill_attempts, g.last_error_message, g.notes
FROM data_gaps g LEFT JOIN covered cv ON cv.gap_id = g.gap_id, as_of
"""

GAP_LEDGER_TREND_SQL = """
SELECT CAST(timezone('UTC', detected_at) AS DATE) AS day, status, count(*) AS gaps, count(DISTINCT item_id) AS items,
       CAST(sum(missing_intervals) AS BIGINT) AS missing_intervals, CAST(sum(duration_minutes) AS BIGINT) AS duration_minutes
FROM data_gaps GROUP BY ALL
"""

# After a repair cycle over the last day: the old ledger and the day's new gaps, resolved against the
# stored bars and those of the backfill payloads (`appended`, see `merge.BACKFILL_LOAD_SQL`).
_REPAIRED_LEDGER = """,
as_of AS (SELECT date_trunc('hour', max(ts)) + INTERVAL 1 HOUR AS now FROM stored),
params AS (SELECT now - INTERVAL 1 DAY AS s, now - INTERVAL 5 MINUTE AS e, now FROM as_of),
missing AS (
    SELECT i.item_id, g.slot
    FROM (SELECT DISTINCT item_id FROM stored, params WHERE ts BETWEEN s AND e) i
    CROSS JOIN (SELECT unnest(generate_series(s, e, INTERVAL 5 MINUTE)) AS slot FROM params) g
    WHERE NOT EXISTS (SELECT 1 FROM stored r WHERE r.item_id = i.item_id AND r.ts = g.slot)
),
numbered AS (
    SELECT item_id, slot, epoch_us(slot) // 300000000 - row_number() OVER (PARTITION BY item_id ORDER BY slot) AS grp
    FROM missing
),
found AS (
    SELECT item_id, min(slot) AS gap_start, max(slot) + INTERVAL 5 MINUTE AS gap_end FROM numbered GROUP BY item_id, grp
),
ledger AS (
    SELECT item_id, timezone('UTC', gap_start) AS gap_start, timezone('UTC', gap_end) AS gap_end,
           timezone('UTC', detected_at) AS detected_at, status, timezone('UTC', filled_at) AS filled_at, filled_by
    FROM data_gaps
    UNION ALL
    SELECT item_id, gap_start, gap_end, now, 'open', NULL, NULL FROM found f, as_of
    WHERE NOT EXISTS (SELECT 1 FROM data_gaps g WHERE g.item_id = f.item_id AND timezone('UTC', g.gap_start) = f.gap_start)
),
numbered_gaps AS (SELECT *, row_number() OVER () AS n FROM ledger),
final_bars AS (SELECT ts, item_id FROM stored UNION SELECT "timestamp", item_id FROM appended),
slots AS (SELECT n, item_id, unnest(range(gap_start, gap_end, INTERVAL 5 MINUTE)) AS slot FROM numbered_gaps WHERE gap_end > gap_start),
open_slots AS (
    SELECT n, count(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM final_bars b WHERE b.ts = slot AND (slots.item_id IS NULL OR b.item_id = slots.item_id))) AS remaining
    FROM slots GROUP BY n
)
SELECT item_id, gap_start, gap_end, detected_at,
       CASE WHEN closed THEN 'filled' ELSE status END AS status, CASE WHEN closed THEN now ELSE filled_at END AS filled_at,
       CASE WHEN closed THEN 'gap_check' ELSE filled_by END AS filled_by, coalesce(remaining, 0) AS remaining_intervals
FROM (SELECT g.*, o.remaining, coalesce(g.status IN ('open', 'in_progress') AND o.remaining = 0, false) AS closed
      FROM numbered_gaps g LEFT JOIN open_slots o ON o.n = g.n), as_of
"""
GAP_REPAIR_CYCLE_SQL = BACKFILLED_CTE + _REPAIRED_LEDGER
