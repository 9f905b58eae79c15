"""Physical-plan checks: pushed filters, pruned columns, broadcast joins, no Python UDFs."""

import pytest

from marketlake.plans import collector_jobs, ingest_jobs, market_reports, monitoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_flagship_pushes_time_filter_and_broadcasts_catalog(spark, sf_dir):
    df = market_reports.top_volume_items(spark, sf_dir)
    text = _formatted(df)
    assert "GreaterThan(timestamp," in text
    assert "ReadSchema: struct<item_id:bigint,name:string>" in text
    assert "inserted_at" in text and "wiki_url" not in text
    assert "BroadcastHashJoin" in text
    assert "HashAggregate" in text and "SortAggregate" not in text


REPORTS = [
    market_reports.top_volume_items, market_reports.widest_spreads, market_reports.volume_change,
    market_reports.resale_backtest, market_reports.price_forecast,
    market_reports.item_daily_rollup, monitoring.presence_heatmap, monitoring.item_gap_runs,
    monitoring.missing_slots_day, monitoring.monitoring_snapshot, ingest_jobs.decode_bars, ingest_jobs.append_prices,
    ingest_jobs.read_payloads, ingest_jobs.check_constraints, collector_jobs.backfill_progress_report,
    collector_jobs.error_summary, collector_jobs.slot_outcomes, collector_jobs.feed_status, collector_jobs.feed_lag,
]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_stay_in_the_jvm(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_gap_runs_have_no_item_grid_cross_join(spark, sf_dir):
    plan = _plan(monitoring.item_missing_slots(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
