"""Structured Streaming versions of the jobs.

Rows arrive up to a month late and some are dated decades ahead, so any watermark would drop data,
and without one Spark's state store would grow unbounded. The jobs therefore keep their state in
their output tables, and each micro-batch writes only the rows that it changes.
"""
