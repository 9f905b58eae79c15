"""Collector state under the guarded save rule, as a block-parallel scan over ingest_log control events.

A collector's state row is a left fold over its save, error and clear events in
seq order. The fold's choices depend on history only through a small control
state: whether the status is 'error', and the error streak capped at the limit
(five), plus "not started yet". That gives 13 control states, so the fold runs
as a parallel prefix scan:

1. Events are cut into contiguous seq blocks of about BLOCK_EVENTS events per
   collector (bursts are split until they fit; see `with_blocks`).
   For every (collector, block), in parallel, the block is simulated from all
   13 start states at once, giving its transition table.
2. Per collector, the tables of its blocks (one small row per block) are chained
   in order to find each block's start state.
3. Every block is replayed from its start state, tagging each event: the save
   that starts the state, accepted saves, errors (and whether they set the
   status to 'error'), clears, or ignored.
4. The state row is one aggregation of the tagged events (`max_by`, `min_by`,
   `count`), which Spark combines map-side. The exact error streak is carried
   through steps 1-3 (resets and error counts per block), so no second pass
   over the events is needed.

No task ever holds more than one block of one collector, however much of the
log a single collector writes.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas

# The per-block functions below run in Python workers. Pickling this module's
# functions by value ships them with each task, so executors do not need the
# marketlake package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STREAK_LIMIT = 5
NOT_STARTED = 2 * (STREAK_LIMIT + 1)
STATES = NOT_STARTED + 1
# Target events per block; a block is the unit of work of one task.
BLOCK_EVENTS = 50_000

START, ACCEPT, ERROR, ERROR_SETS, CLEAR = "start", "accept", "error", "error_sets", "clear"


def _encode(in_error: bool, streak: int) -> int:
    return (STREAK_LIMIT + 1) * int(in_error) + min(streak, STREAK_LIMIT)


def step(state: int, event: str, status) -> tuple[int, str | None]:
    """One transition: (next control state, tag of the event or None when it has no effect)."""
    status = None if status is None or (isinstance(status, float) and pd.isna(status)) else status
    if state == NOT_STARTED:
        if event == "save" and status is not None:
            return _encode(status == "error", 0), START
        return state, None
    in_error, streak = divmod(state, STREAK_LIMIT + 1)
    if event == "save":
        if status is None or (in_error and status != "running"):
            return state, None
        return _encode(status == "error", 0), ACCEPT
    if event == "error":
        sets = streak >= STREAK_LIMIT
        return _encode(bool(in_error) or sets, streak + 1), ERROR_SETS if sets else ERROR
    if event == "clear":
        return _encode(bool(in_error), 0), CLEAR
    return state, None


def resets_streak(tag: str | None) -> bool:
    """Whether an event with this tag ends the error streak."""
    return tag in (START, ACCEPT, CLEAR)


def _status_class(status):
    """The only distinctions `step` makes between statuses."""
    if status is None or (isinstance(status, float) and pd.isna(status)):
        return None
    return status if status in ("running", "error") else "other"


def _transition_arrays(event: str, status_class):
    """For one kind of event: next state, reset flag and error flag for each of the 13 current states."""
    status = {"other": "paused"}.get(status_class, status_class)
    nxt, resets, errors = [], [], []
    for state in range(STATES):
        after, tag = step(state, event, status)
        nxt.append(after)
        resets.append(resets_streak(tag))
        errors.append(tag in (ERROR, ERROR_SETS))
    return np.array(nxt), np.array(resets), np.array(errors, dtype=np.int64)


def _transition_table(key: tuple, events: pd.DataFrame) -> pd.DataFrame:
    events = events.sort_values("seq", kind="stable")
    cache = {}
    state = np.arange(STATES)
    reset = np.zeros(STATES, dtype=bool)
    since = np.zeros(STATES, dtype=np.int64)
    totals = np.zeros(STATES, dtype=np.int64)
    # All 13 start states advance together, one vectorised step per event.
    for event, status in zip(events["event"], events["status"]):
        kind = (event, _status_class(status))
        if kind not in cache:
            cache[kind] = _transition_arrays(event, kind[1])
        nxt, resets, errors = cache[kind]
        hit_reset, hit_error = resets[state], errors[state]
        since = np.where(hit_reset, 0, since + hit_error)
        totals = totals + hit_error
        reset = reset | hit_reset
        state = nxt[state]
    return pd.DataFrame({"collector_name": [key[0]], "block": [key[1]], "ends": [state.tolist()],
                         "resets": [reset.tolist()], "after": [since.tolist()], "totals": [totals.tolist()]})


def _chain(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    """Start control state and exact error streak of each block, in block order."""
    blocks = blocks.sort_values("block", kind="stable")
    state = int(blocks["initial"].iloc[0])
    streak = int(blocks["initial_streak"].iloc[0])
    starts, streaks = [], []
    for ends, resets, after, totals in zip(blocks["ends"], blocks["resets"], blocks["after"], blocks["totals"]):
        starts.append(state)
        streaks.append(streak)
        streak = int(list(after)[state]) if bool(list(resets)[state]) else streak + int(list(totals)[state])
        state = int(list(ends)[state])
    return pd.DataFrame({"collector_name": key[0], "block": blocks["block"].to_numpy(), "start": starts,
                         "start_streak": streaks})


def _replay(key: tuple, events: pd.DataFrame) -> pd.DataFrame:
    events = events.sort_values("seq", kind="stable")
    state = int(events["start"].iloc[0])
    streak = int(events["start_streak"].iloc[0])
    tags, streaks = [], []
    for event, status in zip(events["event"], events["status"]):
        state, tag = step(state, event, status)
        if resets_streak(tag):
            streak = 0
        elif tag in (ERROR, ERROR_SETS):
            streak += 1
        tags.append(tag)
        streaks.append(streak)
    out = events.drop(columns=["start", "start_streak", "block"]).assign(tag=tags, streak=streaks)
    return out[out["tag"].notna()]


_EVENT_COLUMNS = ["collector_name", "seq", "event", "event_ts", "status", "metadata", "message", "slot"]
_TAGGED = ("collector_name string, seq bigint, event string, event_ts timestamp, status string, metadata string, "
           "message string, slot timestamp, tag string, streak int")
_TABLES = ("collector_name string, block bigint, ends array<int>, resets array<boolean>, after array<int>, "
           "totals array<int>")


def with_blocks(events: DataFrame, block_events: int) -> DataFrame:
    """Adds `block`: contiguous seq ranges of at most `block_events` events per collector, named by
    their lower bound.

    Ranges first have equal seq width. As long as some hold too many events (bursts), those are
    split over the span of their own events.
    """
    count, lo, hi = events.agg(F.count("*"), F.min("seq"), F.max("seq")).first()
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // max(1, -(-count // block_events))))
    seq = F.col("seq")
    blocks = events.withColumn("block", seq - F.pmod(seq - F.lit(lo or 0), F.lit(width)))
    while True:
        crowded = (blocks.groupBy("collector_name", "block")
                   .agg(F.count("*").alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last"))
                   .filter((F.col("n") > block_events) & (F.col("first") < F.col("last")))
                   .select("collector_name", "block", "first", F.ceil(
                       (F.col("last") - F.col("first") + 1) / F.ceil(F.col("n") * 2 / F.lit(block_events))).alias("width")))
        if crowded.isEmpty():
            return blocks
        part = seq - F.pmod(seq - F.col("first"), F.col("width"))
        blocks = (blocks.join(crowded, ["collector_name", "block"], "left")
                  .withColumn("block", F.coalesce(part, "block")).drop("first", "width"))


def tag_events(log: DataFrame, previous: DataFrame | None = None, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Control events with the tag the fold gives them and the error streak after each
    (events without effect are dropped)."""
    events = log.filter(F.col("event").isin("save", "error", "clear")).select(*_EVENT_COLUMNS)
    events = with_blocks(events, block_events)
    tables = events.groupBy("collector_name", "block").applyInPandas(_transition_table, _TABLES)
    if previous is not None:
        in_error = F.when(F.col("status") == "error", F.lit(STREAK_LIMIT + 1)).otherwise(F.lit(0))
        streak = F.coalesce("consecutive_errors", F.lit(0))
        initial = previous.select("collector_name", (in_error + F.least(streak, F.lit(STREAK_LIMIT))).alias("initial"),
                                  streak.alias("initial_streak"))
        tables = tables.join(initial, "collector_name", "left").withColumns({
            "initial": F.coalesce("initial", F.lit(NOT_STARTED)),
            "initial_streak": F.coalesce("initial_streak", F.lit(0))})
    else:
        tables = tables.withColumns({"initial": F.lit(NOT_STARTED), "initial_streak": F.lit(0)})
    starts = tables.groupBy("collector_name").applyInPandas(
        _chain, "collector_name string, block bigint, start int, start_streak int")
    return (events.join(starts, ["collector_name", "block"])
            .groupBy("collector_name", "block").applyInPandas(_replay, _TAGGED))


def fold_state(log: DataFrame, previous: DataFrame | None = None, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """State rows (schemas.COLLECTOR_STATE) from the tagged events, in one aggregation."""
    tagged = tag_events(log, previous, block_events).withColumns({
        "started_at": F.lit(None).cast("timestamp"), "updated_at": F.lit(None).cast("timestamp"),
        "last_error_at": F.lit(None).cast("timestamp")})
    if previous is not None:
        tagged = tagged.unionByName(_previous_as_events(previous))
    tag, seq = F.col("tag"), F.col("seq")
    prev = tag == "previous"
    saves = tag.isin(START, ACCEPT, "previous")
    errors = tag.isin(ERROR, ERROR_SETS)
    status_value = F.when(tag == ERROR_SETS, F.lit("error")).otherwise(F.col("status"))
    sets_status = saves | (tag == ERROR_SETS)
    empty = F.col("metadata").isNull() | _empty_object(F.col("metadata"))
    meta_value = F.when(tag == START, F.coalesce("metadata", F.lit("{}"))).otherwise(F.col("metadata"))
    sets_meta = (tag == START) | prev | ((tag == ACCEPT) & ~empty)
    resets = tag.isin(START, ACCEPT, CLEAR)
    touches = saves | errors
    started = F.coalesce(
        F.max_by("started_at", F.when(prev, seq)),
        F.min_by("event_ts", F.when(tag.isin(START, ACCEPT) & (F.col("status") == "running"), seq)))
    # The last error is current only when no reset follows it; the previous state's
    # last error is a candidate that any new reset or error supersedes.
    error_candidate = errors | (prev & (F.col("last_error_at").isNotNull() | F.col("message").isNotNull()))
    last_error_seq = F.max(F.when(error_candidate, seq))
    last_reset_seq = F.max(F.when(resets, seq))
    current = last_reset_seq.isNull() | (last_error_seq > last_reset_seq)
    return (tagged.groupBy("collector_name").agg(
        F.max_by("slot", F.when(saves, seq)).alias("last_processed_timestamp"),
        F.max_by(status_value, F.when(sets_status, seq)).alias("status"),
        F.max_by(meta_value, F.when(sets_meta, seq)).alias("metadata"),
        started.alias("started_at"),
        F.max_by(F.when(prev, F.col("updated_at")).otherwise(F.col("event_ts")), F.when(touches, seq))
        .alias("updated_at"),
        F.when(current, F.max_by("message", F.when(error_candidate, seq))).alias("last_error_message"),
        F.when(current, F.max_by(F.when(prev, F.col("last_error_at")).otherwise(F.col("event_ts")),
                                 F.when(error_candidate, seq))).alias("last_error_at"),
        F.max_by("streak", seq).alias("consecutive_errors"),
        F.count_if(saves).alias("_saves"),
    ).filter(F.col("_saves") > 0).select(*schemas.COLLECTOR_STATE.fieldNames()))


def _empty_object(col):
    obj = F.try_variant_get(F.try_parse_json(col), "$", "map<string,variant>")
    return F.coalesce(obj.isNotNull() & (F.size(obj) == 0), F.lit(False))


def _previous_as_events(previous: DataFrame) -> DataFrame:
    """A previous state row as one pseudo-event that precedes every new event."""
    return previous.select(
        "collector_name", F.lit(-(2 ** 63) + 1).cast("bigint").alias("seq"), F.lit("state").alias("event"),
        F.col("updated_at").alias("event_ts"), "status", "metadata",
        F.col("last_error_message").alias("message"), F.col("last_processed_timestamp").alias("slot"),
        F.lit("previous").alias("tag"), F.coalesce("consecutive_errors", F.lit(0)).alias("streak"),
        "started_at", "updated_at", "last_error_at")
