"""Readers and writers: table folders, the tick topic, vendor responses and the table store."""
