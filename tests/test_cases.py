"""Small hand-made cases: window scores, display text, watchlist items, encoding."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickwise.functions.text import clean_symbol_items, money_or_dash, percent_text, thousands_text
from tickwise.operators import anomalies, metrics, ticks, wire

T0 = dt.datetime(2024, 1, 2, 9, 30, 0)

# Made-up windows: prices of one symbol in one minute, and whether they flag at 0.03.
SCORE_CASES = [
    ([100], 0.0, False),
    ([100, 106], 3 / 103, False),
    ([97, 103], 0.03, True),
    (["184.3", "195.7"], 0.02999999999999994, False),
    ([100, 100, 106], 4 / 102, True),
    ([100, 100, 106, 106, 106], 2.4 / 103.6, False),
    ([100, 90], 5 / 95, True),
    ([100] * 9 + [90], 1 / 99, False),
    ([0, 0], None, False),
]


def _ticks(spark, prices):
    rows = [("S%d" % i, Decimal(str(p)), 1, T0 + dt.timedelta(seconds=j))
            for i, (ps, _, _) in enumerate(prices) for j, p in enumerate(ps)]
    return spark.createDataFrame(rows, "symbol string, price decimal(12,4), volume int, event_time timestamp")


def test_scores_and_threshold(spark):
    windows = metrics.window_metrics(_ticks(spark, SCORE_CASES))
    scores = {r.symbol: r.pct_deviation for r in anomalies.deviation_scores(windows).collect()}
    flagged = {r.symbol for r in anomalies.detect(windows).collect()}
    for i, (_, score, flag) in enumerate(SCORE_CASES):
        s = scores["S%d" % i]
        assert (s is None and score is None) or s == pytest.approx(score, abs=1e-15), i
        assert (("S%d" % i) in flagged) == flag, i
    assert scores["S3"] == 0.02999999999999994


def test_mean_is_rounded_once(spark):
    # Three ticks whose exact mean is 1.00004999..., which must round down.
    rows = [("A", Decimal("1.0000"), 1, T0), ("A", Decimal("1.0000"), 1, T0), ("A", Decimal("1.0001"), 1, T0)]
    df = spark.createDataFrame(rows, "symbol string, price decimal(12,4), volume int, event_time timestamp")
    assert metrics.window_metrics(df).first().avg_price == Decimal("1.0000")
    # A tie at the fifth place rounds away from zero.
    df = spark.createDataFrame([("A", Decimal("0.0001"), 1, T0), ("A", Decimal("0.0000"), 1, T0)],
                               "symbol string, price decimal(12,4), volume int, event_time timestamp")
    assert metrics.window_metrics(df).first().avg_price == Decimal("0.0001")


def test_display_text(spark):
    df = spark.createDataFrame([(Decimal("1234.5"), 1234567, Decimal("0.0392")), (None, None, Decimal("0.00005"))],
                               "p decimal(12,4), v bigint, d decimal(8,4)")
    got = df.select(money_or_dash("p"), thousands_text("v"), percent_text("d")).collect()
    assert tuple(got[0]) == ("$1234.50", "1,234,567", "3.92%")
    assert tuple(got[1]) == ("-", "0", "0.01%")


def test_watchlist_items(spark):
    df = spark.createDataFrame([(" aaa, ,Bbb,aaa,",), ("\tx\t,  ",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_symbol_items("s")).collect()]
    assert got == [["AAA", "BBB", "AAA"], ["X"], None]


def test_encoding_round_trips(spark, data_dir):
    from tickwise.sources.tables import read_table

    log = read_table(spark, f"{data_dir}/odd", "tick_log")
    records = wire.encode_ticks(log).select(
        F.col("id").alias("offset"), F.lit(0).alias("partition"), "key", "value")
    back = ticks.decode_records(records, keep=("partition", "offset", "key")).select(
        F.col("offset").alias("id"), "reason", "symbol", "price", "volume", "event_time", F.col("key").cast("string").alias("k"))
    joined = log.join(back, "id")
    assert joined.count() == log.count()
    assert joined.where(F.col("reason").isNotNull()).count() == 0
    same = ((log["symbol"] == back["symbol"]) & (log["price"] == back["price"]) & (log["volume"] == back["volume"])
            & (log["event_time"] == back["event_time"]) & (F.col("k") == log["symbol"]))
    assert joined.where(~same).count() == 0


def test_limits(spark, data_dir):
    from tickwise.operators import serving
    from tickwise.sources.tables import read_table

    log = read_table(spark, f"{data_dir}/sf0.001", "tick_log")
    assert serving.latest_ticks(log, 0).count() == 0
    with pytest.raises(ValueError):
        serving.latest_ticks(log, -1)
