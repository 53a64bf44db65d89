"""Every job with an exactly stated result against its DuckDB reference SQL (sf0.01)."""

import pytest

from ringload.plans import events, ratings, warehouse
from tests.helpers import assert_same


def test_documented_counts(spark, data_root):
    for sf, latest, live in (("sf0.001", 75, 54), ("sf0.01", 750, 562)):
        d = f"{data_root}/{sf}"
        assert events.latest_event_per_user_type(spark, d).count() == latest
        assert events.events_live_keys(spark, d).count() == live
    assert warehouse.upsert_lineitem_lines(spark, f"{data_root}/sf0.001").count() == 4599


def test_late_writes_across_arrival_buckets(spark, sf001, duck):
    # Tiny buckets force every key across many buckets, exercising the prefix maxima.
    assert_same(ratings.late_write_report(spark, sf001, seq_bucket=7), duck, ratings.LATE_WRITE_REPORT_SQL)
