"""Live collector state: one row per collector, kept by Spark's keyed streaming state.

The log is read as a stream. Each collector has its state row in the stream's state store and folds its
new events onto it in seq order, under the plain save rule. Rows that changed go to a keyed table that
reports can read at any time. After a restart the stream goes on from its checkpoint.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from marketlake import schemas
from marketlake.operators.state_fold import STREAK_LIMIT
from marketlake.session import configure
from marketlake.sources.keyed_table import KeyedTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The state row and the last event it covers.
STATE = StructType([*schemas.COLLECTOR_STATE.fields, StructField("seq", LongType())])
_NAMES = STATE.fieldNames()
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def fold_event(state: dict | None, event: Row) -> dict | None:
    """The state after one save, error or clear; a state begins with its first save."""
    if event.event == "save":
        begun = state or {"started_at": event.event_ts, "last_error_message": None, "last_error_at": None, "consecutive_errors": 0}
        return begun | {"last_processed_timestamp": event.slot, "status": event.status, "updated_at": event.event_ts,
                        "metadata": "{}" if event.metadata is None else event.metadata}
    if state is None:
        return None
    if event.event == "clear":
        return state | {"last_error_message": None, "last_error_at": None, "consecutive_errors": 0}
    status = "error" if state["consecutive_errors"] >= STREAK_LIMIT else state["status"]
    return state | {"last_error_message": event.message, "last_error_at": event.event_ts, "status": status,
                    "consecutive_errors": state["consecutive_errors"] + 1}


class CollectorStates(StatefulProcessor):
    """Holds the state row of each collector; events it has seen before, as after a replay, change nothing."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.row = handle.getValueState("row", STATE)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        held = self.row.get()
        state = dict(zip(_NAMES, held)) if held is not None else None
        seen, before = (state["seq"] if state else None), state
        for event in sorted(rows, key=lambda row: row.seq):
            if seen is None or event.seq > seen:
                seen, state = event.seq, fold_event(state, event)
        if state is not None and state is not before:
            state = state | {"collector_name": key[0], "seq": seen}
            self.row.update(tuple(state[name] for name in _NAMES))
            yield Row(*_NAMES)(*(state[name] for name in _NAMES))

    def close(self) -> None:
        pass


def state_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, STATE, ["collector_name"])


def stream_collector_state(log: DataFrame, state_root: str, checkpoint: str, available_now: bool = False,
                           processing_time: str = "1 minute") -> StreamingQuery:
    """Keeps the table at `state_root` (see `state_table`) current from the collector log, read as a stream.

    A collector's events must reach the stream in seq order, up to the order within a micro-batch. The
    stream keeps its state in RocksDB, whatever the session's other streams use.
    """
    spark = configure(log.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        state_table(batch.sparkSession, state_root).write(batch)

    changed = (log.filter("event in ('save', 'error', 'clear')").groupBy("collector_name")
               .transformWithState(CollectorStates(), STATE, "Update", "None"))
    writer = changed.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    # A stream takes over the session's settings when it starts.
    others = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, others) if others else spark.conf.unset(_PROVIDER)
