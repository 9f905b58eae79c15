"""Property tests for gap detection on small random bar sets built here."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from marketlake.operators import gaps
from marketlake.schemas import PRICES

T0 = dt.datetime(2024, 1, 15, 10, 0, tzinfo=dt.timezone.utc)
SLOTS = 24

bar = st.tuples(st.integers(1, 4), st.integers(0, SLOTS - 1), st.sampled_from([0, 0, 0, 2]), st.integers(0, 2))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=40))
def test_missing_slots_and_runs_agree(spark, bars):
    # Rows: (item, slot index, minutes off the grid, copy number); copies repeat a key.
    rows = [Row(timestamp=T0 + dt.timedelta(minutes=5 * s + off), item_id=i, avg_high_price=1, avg_low_price=1,
                high_price_volume=1, low_price_volume=1, inserted_at=T0 + dt.timedelta(seconds=c))
            for i, s, off, c in bars]
    prices = spark.createDataFrame(rows, PRICES)
    end = T0 + dt.timedelta(minutes=5 * (SLOTS - 1))
    slots = gaps.item_missing_slots(prices, T0, end).collect()
    runs = gaps.item_gap_runs(prices, T0, end, end).collect()
    items = {i for i, _, _, _ in bars}
    present = {(i, s) for i, s, off, _ in bars if off == 0}
    assert len(slots) == sum(r.missing_intervals for r in runs) == len(items) * SLOTS - len(present)
    assert all(r.gap_end > r.gap_start for r in runs)
    missing = {(r.item_id, r.gap_start) for r in slots}
    assert not any((i, (T0 + dt.timedelta(minutes=5 * s)).replace(tzinfo=None)) in missing for i, s in present)
