"""tickwise: market-tick analytics on Spark.

Topic records and vendor candle responses become validated, typed ticks; ticks become
per-symbol windowed price and volume metrics; metric windows whose peak strays from their
mean become anomalies; and stored ticks, metric revisions and anomalies answer serving,
report and audit queries. Every operator is a DataFrame-to-DataFrame function built from
Spark's own expressions, so the same code runs in batch jobs and in Structured Streaming.
"""

__version__ = "0.1.0"
