"""Replays of recorded runs against reference SQL."""

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tickwise.plans import live
from tickwise.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reviewed_alerts_match_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    only_spark, only_sql = diff(rows_of_spark(live.review_live_alerts(spark, folder)), rows_of_duck(duck(folder), live.REVIEWED_ALERTS_SQL))
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


def test_a_replay_fills_the_dashboard_and_can_be_resumed(spark, data_dir, scratch):
    # Five of the recorded runs, one of them failed, so that the replay is short.
    folder, con = f"{scratch}/tables", duck(f"{data_dir}/odd")
    for name in ("tick_messages", "job_runs"):
        rows = read_table(spark, f"{data_dir}/odd", name)
        (rows.where("run_id IN (1, 2, 9, 10, 30)") if name == "job_runs" else rows).write.parquet(f"{folder}/{name}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    want = rows_of_duck(con, live.LIVE_DASHBOARD_SQL)
    for _ in range(2):
        only_spark, only_sql = diff(rows_of_spark(live.live_to_dashboard(spark, folder, f"{scratch}/run")), want)
        assert want and not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
