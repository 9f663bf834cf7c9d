"""Topic jobs against their reference SQL in DuckDB."""

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tickwise.plans import topic

PAIRS = {
    "read_tick_topic": (topic.read_tick_topic, topic.READ_TOPIC_SQL),
    "decode_tick_messages": (topic.decode_tick_messages, topic.DECODED_TICKS_SQL),
    "reject_tick_messages": (topic.reject_tick_messages, topic.REJECTED_RECORDS_SQL),
    "reject_reason_summary": (topic.reject_reason_summary, topic.REJECT_SUMMARY_SQL),
    "key_symbol_mismatch": (topic.key_symbol_mismatch, topic.KEY_MISMATCH_SQL),
    "replay_topic_metrics": (topic.replay_topic_metrics, topic.MINUTE_METRICS_SQL),
    "window_metrics_hourly": (topic.window_metrics_hourly, topic.HOURLY_METRICS_SQL),
    "latest_minute_summary": (topic.latest_minute_summary, topic.LATEST_MINUTE_SQL),
    "deviation_scores": (topic.deviation_scores, topic.DEVIATION_SCORES_SQL),
    "detect_anomalies": (topic.detect_anomalies, topic.MINUTE_ANOMALIES_SQL),
    "hourly_anomalies": (topic.hourly_anomalies, topic.HOURLY_ANOMALIES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_topic_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    job, sql = PAIRS[name]
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (len(got), len(want), only_spark[:3], only_sql[:3])
