"""Rolling alerts against a plain loop, with made-up ticks around window and block edges."""

import datetime as dt
import random
from decimal import Decimal

from tickwise.operators.rolling import rolling_alerts

START = dt.datetime(2025, 3, 4, 14, 30)


def test_rolling_alerts_match_a_loop(spark):
    random.seed(4)
    # Times on and next to multiples of ten seconds, many of them shared; some prices are zero or negative.
    ticks = [(i, random.choice("AB"), START + dt.timedelta(seconds=10 * random.randrange(150), microseconds=random.choice((0, 0, 1))),
              Decimal(random.choice((0, -50, 100, 101, 104, 107)))) for i in range(400)]
    frame = spark.createDataFrame(ticks, "id long, symbol string, event_time timestamp, price decimal(12,4)")
    want = {}
    for i, symbol, at, price in ticks:
        recent = [p for _, s, t, p in ticks if s == symbol and at - dt.timedelta(minutes=1) < t <= at]
        mean = float(sum(recent)) / len(recent)
        if mean and abs((float(price) - mean) / mean) >= 0.03:
            want[i] = (len(recent), round((float(price) - mean) / mean, 9))
    assert {r.id: (r.rolling_ticks, round(r.pct_deviation, 9)) for r in rolling_alerts(frame).collect()} == want
