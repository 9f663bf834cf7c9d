"""Replays of the live job's recorded runs: what its tables and the dashboard then showed, and which alerts
it raised, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import reports, runs, serving, ticks
from tickwise.plans import topic
from tickwise.sources.replay import Replay
from tickwise.sources.store import TableStore, ensure_checkpoint_dir, work_root
from tickwise.sources.tables import read_spread, read_table, scan_tasks
from tickwise.streaming.pipeline import ANOMALY_REVISIONS, REVISIONS, TICKS, PipelineSettings, TickPipeline
from tickwise.schemas import ANOMALY_LOG, METRIC_REVISIONS, TICK_LOG

#: Landed files whose ticks are stored at once.
FILES_PER_BATCH = 1000

# Reference SQL (DuckDB): valid ticks with their run, and the state of each window after each run.
RUN_TICKS_SQL = f"""
WITH runs AS (
  SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS run_no,
         coalesce(lag(started_at) OVER (ORDER BY started_at, run_id), '-infinity'::TIMESTAMPTZ) AS taken_from
  FROM job_runs WHERE finished_at IS NOT NULL),
taken AS (
  SELECT t.*, run_no, to_timestamp((epoch_us(event_time) // 60000000 + 1) * 60) AS window_end
  FROM ({topic.DECODED_RECORDS_SQL}) t LEFT JOIN runs r ON t.timestamp >= r.taken_from AND t.timestamp < r.started_at
  WHERE reason IS NULL),
known AS (
  SELECT run_no, run_id, finished_at, max(max(event_time)) OVER (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM runs LEFT JOIN taken USING (run_no) GROUP BY 1, 2, 3),
gained AS (
  SELECT symbol, window_end, run_no, run_id, finished_at, sum(price) AS total, count(*) AS n, max(price) AS high, min(price) AS low, sum(volume) AS volume
  FROM taken JOIN known USING (run_no) WHERE seen IS NULL OR window_end > seen - INTERVAL 2 MINUTE GROUP BY ALL),
held AS (
  SELECT symbol, window_end, run_no, run_id, finished_at, sum(total) OVER w AS total, CAST(sum(n) OVER w AS BIGINT) AS n,
         max(high) OVER w AS high, min(low) OVER w AS low, CAST(sum(volume) OVER w AS BIGINT) AS volume
  FROM gained WINDOW w AS (PARTITION BY symbol, window_end ORDER BY run_no)),
revisions AS (
  SELECT *, CAST(total AS DOUBLE) / n AS mean, coalesce(abs(CAST(high AS DOUBLE) - mean) / nullif(mean, 0) >= 0.03, false) AS alerts FROM held)
"""
REVIEWED_ALERTS_SQL = f"""
{RUN_TICKS_SQL},
raised AS (SELECT symbol, window_end, min((run_no, run_id, finished_at)) AS first FROM revisions WHERE alerts GROUP BY 1, 2),
final AS (
  SELECT symbol, window_end, CAST(sum(price) AS DOUBLE) / count(*) AS mean,
         coalesce(abs(CAST(max(price) AS DOUBLE) - mean) / nullif(mean, 0) >= 0.03, false) AS justified FROM taken GROUP BY 1, 2)
SELECT symbol, window_end AS event_time, first[2] AS run_id, first[3] AS raised_at,
       (epoch_us(first[3]) - epoch_us(window_end)) / 1e6 AS delay_seconds, justified
FROM final LEFT JOIN raised USING (symbol, window_end) WHERE justified OR first IS NOT NULL
"""
LIVE_DASHBOARD_SQL = f"""
{RUN_TICKS_SQL},
stored AS (SELECT symbol, count(*) AS stored_ticks FROM taken WHERE run_no IS NOT NULL GROUP BY 1),
alerts AS (SELECT symbol, count(*) FILTER (WHERE alerts) AS anomalies FROM revisions GROUP BY 1),
latest AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC, run_no DESC) AS rn FROM revisions)
SELECT symbol, stored_ticks, coalesce(anomalies, 0) AS anomalies, window_end,
       CAST(sign(total) * ((2 * abs(CAST(total * 10000 AS HUGEINT)) + n) // (2 * n)) / 10000 AS DECIMAL(12,4)) AS avg_price,
       low AS min_price, high AS max_price, volume AS total_volume, n AS tick_count
FROM stored LEFT JOIN alerts USING (symbol) LEFT JOIN (SELECT * FROM latest WHERE rn = 1) USING (symbol)
"""


def review_live_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that the recorded runs raised, how late, and whether all ticks justify them."""
    ensure_checkpoint_dir(spark)
    decoded = ticks.decode_records(read_spread(spark, folder, "tick_messages"), ("timestamp",), with_text=False)
    valid = decoded.where("reason IS NULL").select("timestamp", "symbol", "price", "event_time")
    return runs.review_alerts(valid, read_table(spark, folder, "job_runs"))


def replay_runs(spark: SparkSession, folder: str, root: str) -> TickPipeline:
    """Run the tick pipeline over what the recorded runs took, with its tables under `root`.

    Metrics depend on what each run knew, so they are replayed in one batch per run. Storing ticks does
    not, so these are stored first and in large batches. Called again with the same root after a stop, the
    replay goes on where each output left off; a failure of any output ends it.
    """
    records = read_table(spark, folder, "tick_messages")
    taken = runs.with_run(records, read_table(spark, folder, "job_runs")).where("run_no IS NOT NULL")
    replay = Replay(taken.withColumnRenamed("run_no", "slice_no"), root, scan_tasks(records))
    store = TableStore(spark, f"{root}/tables")
    storing = PipelineSettings(run_metrics=False)
    TickPipeline(store, f"{root}/checkpoints", storing).run(replay.all_at_once(FILES_PER_BATCH))
    measuring = PipelineSettings(run_ticks=False, newest_watermark=True, keep_current=False)
    pipeline = TickPipeline(store, f"{root}/checkpoints", measuring)
    pipeline.replay(replay)
    return pipeline


def live_to_dashboard(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replay the recorded runs into stored ticks, metrics and anomalies, and serve the dashboard from
    these tables. Returns one row per symbol: its stored ticks, its anomalies and its latest metrics.

    `root` is where the tables are kept. The served lists are stored beside them: the newest ticks, the
    latest metrics, the history of the symbol with the most revisions, and the newest anomalies.
    """
    store = replay_runs(spark, folder, root or work_root(spark, "live_to_dashboard")).store
    stored, revisions, anomalies = (store.read(name, schema) for name, schema in (
        (TICKS, TICK_LOG), (REVISIONS, METRIC_REVISIONS), (ANOMALY_REVISIONS, ANOMALY_LOG)))
    served = {
        "served_ticks": serving.latest_ticks(stored),
        "served_metrics": serving.latest_metrics(revisions),
        "served_history": serving.symbol_history(revisions, serving.most_revised_symbol(revisions) or ""),
        "served_anomalies": serving.latest_anomalies(anomalies),
    }
    for name, rows in served.items():
        store.replace(rows, name)
    return reports.symbol_totals(stored, anomalies, store.read("served_metrics"))
