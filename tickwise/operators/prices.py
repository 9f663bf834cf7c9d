"""Starting prices and compounded price paths.

A path follows p_i = max(floor, p_(i-1) * (1 + r_i)), where a null return leaves the price
unchanged. The recurrence looks sequential but has a closed form: with S_i the running sum
of log1p(r) and m_i the least S_k over the steps k <= i that have a return,

    p_i = exp(S_i + max(ln p_0, ln floor - m_i)).

Running sums and minima are associative, so they are computed as a two-level prefix scan:
each symbol's steps are cut into chunks of consecutive seq numbers, scanned in parallel,
and stitched together with a small scan over the chunk totals. A hot symbol is thereby
spread over many tasks instead of sorting its whole history in one. A return of -1 or less
takes any price to the floor, as does the finite fall that stands for it in the sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


#: Logarithm of a fall that takes any double to below any floor.
TOTAL_LOSS = -1000.0


def start_prices(returns: DataFrame, listings: DataFrame, default_start: float = 100.0) -> DataFrame:
    """symbol, start_price, defaulted for each distinct symbol of `returns`: the listed
    start price when present and not null, else `default_start`."""
    symbols = returns.select("symbol").distinct()
    listed = listings.select("symbol", F.col("start_price").alias("_listed"))
    return symbols.join(listed, "symbol", "left").select(
        "symbol",
        F.coalesce("_listed", F.lit(float(default_start))).alias("start_price"),
        F.col("_listed").isNull().alias("defaulted"),
    )


def compound(returns: DataFrame, listings: DataFrame, default_start: float = 100.0, floor: float = 1.0,
             chunk_size: int = 1 << 16) -> DataFrame:
    """symbol, seq, price: each symbol's returns compounded in ascending seq from its start
    price, floored at every step. Rows equal in (symbol, seq) are one step."""
    # One shuffle by (symbol, chunk) serves the de-duplication of steps, the scans within
    # chunks and the chunk totals: each needs rows clustered by keys that include those two.
    chunked = returns.withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_size))).repartition("symbol", "chunk")
    steps = chunked.groupBy("symbol", "chunk", "seq").agg(F.max("ret").alias("ret"))
    steps = steps.select(
        "symbol", "seq", "chunk",
        F.when(F.col("ret") <= -1, F.lit(TOTAL_LOSS)).when(F.col("ret").isNotNull(), F.log1p("ret")).otherwise(F.lit(0.0)).alias("x"),
        F.col("ret").isNotNull().alias("has_ret"),
    )
    # Level 1: prefix sums and minima within each chunk, chunks in parallel.
    within = Window.partitionBy("symbol", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    local = steps.withColumn("s_local", F.sum("x").over(within))
    local = local.withColumn("m_local", F.min(F.when(F.col("has_ret"), F.col("s_local"))).over(within))
    # Level 2: a scan over chunk totals, one row per chunk.
    totals = local.groupBy("symbol", "chunk").agg(
        F.sum("x").alias("t"), F.min(F.when(F.col("has_ret"), F.col("s_local"))).alias("m"))
    before = Window.partitionBy("symbol").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("offset", F.coalesce(F.sum("t").over(before), F.lit(0.0)))
    totals = totals.withColumn("prior_min", F.min(F.col("offset") + F.col("m")).over(before))
    # Start prices join the chunk totals, one row per chunk, rather than every step: no join
    # on the symbol alone touches the steps, so a symbol with most of the rows is never
    # gathered into one task.
    starts = start_prices(returns, listings, default_start).select("symbol", F.col("start_price").alias("p0"))
    totals = totals.join(starts, "symbol")
    rows = local.join(totals.select("symbol", "chunk", "offset", "prior_min", "p0"), ["symbol", "chunk"])
    s = F.col("offset") + F.col("s_local")
    run_min = F.least(F.col("prior_min"), F.col("offset") + F.col("m_local"))
    log_p0 = F.when(F.col("p0") > 0, F.log(F.col("p0"))).otherwise(F.lit(float("-inf")))
    log_floor = math.log(floor)
    price = F.when(run_min.isNull(), F.col("p0")).otherwise(F.exp(s + F.greatest(log_p0, F.lit(log_floor) - run_min)))
    return rows.select("symbol", "seq", price.alias("price"))


def continue_paths(paths: DataFrame, returns: DataFrame, listings: DataFrame, default_start: float = 100.0, floor: float = 1.0) -> DataFrame:
    """Price paths carried on by new returns. `paths` has one row per symbol so far: symbol, steps, last_seq,
    price, lowest_price, highest_price; so has the result. Only steps after a symbol's last one count, so returns
    that are loaded twice change nothing, and a symbol without new steps keeps its row."""
    reached = paths.select("symbol", "last_seq")
    new = returns.join(reached, "symbol", "left").where("last_seq IS NULL OR seq > last_seq").drop("last_seq")
    starts = listings.select("symbol", F.col("start_price").alias("_listed")).join(paths.select("symbol", "price"), "symbol", "full")
    steps = compound(new, starts.select("symbol", F.coalesce("price", "_listed").alias("start_price")), default_start, floor)
    ahead = steps.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_steps"), F.max("seq").alias("_seq"), F.max(F.struct("seq", "price"))["price"].alias("_price"),
        F.min("price").alias("_lowest"), F.max("price").alias("_highest"))
    return paths.join(ahead, "symbol", "full").select(
        "symbol", (F.coalesce("steps", F.lit(0)) + F.coalesce("_steps", F.lit(0))).alias("steps"),
        F.coalesce("_seq", "last_seq").alias("last_seq"), F.coalesce("_price", "price").alias("price"),
        F.least("lowest_price", "_lowest").alias("lowest_price"), F.greatest("highest_price", "_highest").alias("highest_price"))
