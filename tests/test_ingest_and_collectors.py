import pytest
from pyspark.sql import functions as F

from marketlake.operators import errors
from marketlake.operators.plain_state import plain_state
from marketlake.operators.state_fold import fold_state
from marketlake.plans import collector_jobs
from marketlake.sources import payloads
from marketlake.sources.tables import Warehouse
from tests.oracle import  rows_of_spark


@pytest.mark.parametrize("fold", [plain_state, fold_state])
def test_state_is_independent_of_blocks_and_increments(spark, sf_dir, fold):
    log = Warehouse(spark, sf_dir).ingest_log
    whole = sorted(rows_of_spark(fold(log)))
    assert whole
    assert sorted(rows_of_spark(fold(log, block_events=7))) == whole
    middle = log.approxQuantile("seq", [0.5], 0.0)[0]
    first = fold(log.filter(F.col("seq") < middle), block_events=5)
    rest = fold(log.filter(F.col("seq") >= middle), previous=first, block_events=5)
    assert sorted(rows_of_spark(rest)) == whole


def test_live_state_goes_on_after_a_restart(spark, sf_dir, tmp_path):
    log = Warehouse(spark, sf_dir).ingest_log
    middle = log.approxQuantile("seq", [0.4], 0.0)[0]
    state = lambda: rows_of_spark(collector_jobs.live_collector_state(spark, str(tmp_path), str(tmp_path / "state"), str(tmp_path / "ckpt")))
    for part, upto in ((f"seq < {middle}", log.filter(f"seq < {middle}")), (f"seq >= {middle}", log)):
        log.filter(part).write.mode("append").parquet(str(tmp_path / "ingest_log.parquet"))
        assert sorted(state(), key=str) == sorted(rows_of_spark(plain_state(upto)), key=str)
