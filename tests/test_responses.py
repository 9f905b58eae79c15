"""Raw response files. The responses are copies of landed payloads, written as files by the tests."""

import datetime as dt
import os

from marketlake import schemas
from marketlake.sources.backups import compare_rows
from marketlake.sources.bar_store import BarStore
from marketlake.sources.responses import read_responses, response_path

PAYLOAD_TEXTS = "feed, kind, unix_micros(received_at) received, unix_seconds(requested_ts) requested, body"


def _land(folder, rows):
    for row in rows:
        received = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=row.received)
        requested = None if row.requested is None else dt.datetime.fromtimestamp(row.requested, dt.timezone.utc)
        path = os.path.join(folder, response_path(row.feed, row.kind, received, requested))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(row.body)


def _payloads(spark, data_dir):
    table = spark.read.schema(schemas.PAYLOADS).parquet(f"{data_dir}/sf0.001/payloads.parquet")
    return table.dropDuplicates(["feed", "kind", "received_at", "requested_ts"]).checkpoint()


def test_files_read_like_the_payloads_they_hold(spark, data_dir, tmp_path):
    table = _payloads(spark, data_dir)
    _land(str(tmp_path), table.selectExpr(*PAYLOAD_TEXTS.split(", ")).collect())
    for name in ("notes.json", "realtime/5m/latest.json", "realtime/5m/123.json.part"):
        os.makedirs(os.path.dirname(tmp_path / name), exist_ok=True)
        (tmp_path / name).write_text("{}")
    files = read_responses(spark, str(tmp_path))
    assert files.dtypes == table.dtypes
    assert compare_rows(files.drop("arrival"), table.drop("arrival"))[2] == 0
    assert files.select("arrival").distinct().count() == table.count()
