"""Jobs: each reads a table folder and returns the DataFrame of one query.

Every job is a function of (spark, folder) that reads the named input tables of that
folder. Jobs that must also write (a store, a topic, a stream's sinks) do so under a fresh
folder beneath the shared `spark.checkpoint.dir`, and return what they wrote, read back.
"""
