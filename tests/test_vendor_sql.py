"""Vendor jobs against their reference SQL in DuckDB."""

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tickwise.plans import vendor

PAIRS = {
    "vendor_response_status": (vendor.vendor_response_status, vendor.RESPONSE_STATUS_SQL),
    "vendor_status_summary": (vendor.vendor_status_summary, vendor.STATUS_SUMMARY_SQL),
    "vendor_candle_ingest": (vendor.vendor_candle_ingest, vendor.VENDOR_TICKS_SQL),
    "vendor_ticks_in_zone": (vendor.vendor_ticks_in_zone, vendor.VENDOR_TICKS_NEW_YORK_SQL),
    "vendor_newest_candle": (vendor.vendor_newest_candle, vendor.NEWEST_CANDLE_SQL),
    "vendor_freshness": (vendor.vendor_freshness, vendor.FRESHNESS_SQL),
    "vendor_duplicate_candles": (vendor.vendor_duplicate_candles, vendor.DUPLICATE_CANDLES_SQL),
    "vendor_candle_backfill": (vendor.vendor_candle_backfill, vendor.CANDLE_BACKFILL_SQL),
    "confirm_anomalies": (vendor.confirm_anomalies, vendor.CONFIRMED_ANOMALIES_SQL),
    "vendor_poll_gaps": (vendor.vendor_poll_gaps, vendor.POLL_GAPS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_vendor_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    job, sql = PAIRS[name]
    only_spark, only_sql = diff(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
