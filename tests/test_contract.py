"""The storage contract: typing, half-up rounding and violations."""

from decimal import Decimal

from tickwise.operators.contract import breaking, conform, holding
from tickwise.schemas import ANOMALY


def test_conform_rounds_and_rejects(spark):
    import datetime as dt

    t = dt.datetime(2025, 3, 4, 14, 31)
    # Made-up anomaly rows: one good, then a null symbol, a NaN, an overflowing deviation.
    rows = [("A", 106.00005, 102.0, 0.03921, t), (None, 1.0, 1.0, 0.05, t),
            ("B", float("nan"), 1.0, 0.05, t), ("C", 1.0, 1.0, 123456.0, t)]
    df = spark.createDataFrame(rows, "symbol string, price double, avg_price double, pct_deviation double, event_time timestamp")
    out = conform(df, ANOMALY)
    good = holding(out).collect()
    assert len(good) == 1 and good[0].price == Decimal("106.0001") and good[0].pct_deviation == Decimal("0.0392")
    assert sorted(r.violation for r in breaking(out).collect()) == ["pct_deviation_invalid", "price_invalid", "symbol_missing"]


def test_columns_of_the_stored_type_are_not_cast_again(spark):
    # Made-up anomaly rows that have their stored types, one without a price.
    df = spark.createDataFrame([("A", Decimal("1.5")), ("B", None)], "symbol string, price decimal(12,4)")
    typed = df.selectExpr("symbol", "price", "price AS avg_price", "CAST(0.05 AS decimal(8,4)) AS pct_deviation", "current_timestamp() AS event_time")
    out = conform(typed, ANOMALY)
    assert [(r.symbol, r.price, r.violation) for r in out.orderBy("symbol").collect()] == [
        ("A", Decimal("1.5000"), None), ("B", None, "price_missing")]
    assert "round(" not in out._jdf.queryExecution().optimizedPlan().toString()
