"""Live error alerts: opened, escalated and closed while the collector log is still being written.

The stream stores the errors and clears it has seen, and works out again only the alerts that a
micro-batch can change: those from the streak of its earliest event on. So events may arrive in any order,
and a micro-batch that is repeated after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake import schemas
from marketlake.operators.alerts import error_alerts
from marketlake.session import configure
from marketlake.sources.keyed_table import KeyedTable

_EVENT = StructType([schemas.INGEST_LOG[name] for name in ("seq", "collector_name", "event_ts", "event", "message")])


class AlertBook:
    """The alerts below one folder, with the events they come from."""

    def __init__(self, spark: SparkSession, root: str):
        self._events = KeyedTable(spark, f"{root}/events", _EVENT, ["seq"])
        self._alerts = KeyedTable(spark, f"{root}/alerts", schemas.COLLECTOR_ALERTS, ["first_seq"])

    def read(self) -> DataFrame:
        """The current alerts; `closed_at` is null while a streak lasts."""
        return self._alerts.read().filter("errors > 0")

    def apply(self, events: DataFrame) -> None:
        """Takes in log events, in any order."""
        new = events.filter("event in ('error', 'clear')").select(*_EVENT.fieldNames()).dropDuplicates(["seq"]).persist()
        try:
            if new.isEmpty():
                return
            self._events.write(new)
            touched = new.groupBy("collector_name").agg(F.min("seq").alias("earliest"))
            begun = self.read().join(touched, "collector_name").filter("first_seq <= earliest")
            since = (touched.join(begun.groupBy("collector_name").agg(F.max("first_seq").alias("begun")), "collector_name", "left")
                     .select("collector_name", F.coalesce("begun", "earliest").alias("since")))
            # As a literal, the lowest number lets the scan pass over the files of older events.
            lowest = since.agg(F.min("since")).first()[0]
            again = self._events.read().filter(F.col("seq") >= lowest).join(since, "collector_name").filter("seq >= since")
            current = error_alerts(again)
            # An earlier error or clear that arrives late can move a streak's start; the old row then counts no errors.
            moved = (self.read().join(since, "collector_name").filter("first_seq >= since").drop("since")
                     .join(current.select("first_seq"), "first_seq", "left_anti").withColumn("errors", F.lit(0).cast("bigint")))
            self._alerts.write(current.unionByName(moved))
        finally:
            new.unpersist()


def stream_alerts(log: DataFrame, alerts_root: str, checkpoint: str, available_now: bool = False,
                  processing_time: str = "1 minute") -> StreamingQuery:
    """Keeps the AlertBook at `alerts_root` current from the collector log, read as a stream."""
    book = AlertBook(configure(log.sparkSession), alerts_root)
    writer = (log.writeStream.foreachBatch(lambda batch, batch_id: book.apply(batch))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
