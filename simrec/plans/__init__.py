"""Runnable jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler calls.  Each reads the raw tables it
needs with explicit schemas, composes operators from :mod:`simrec.operators`
into one plan and returns the result DataFrame; jobs that publish tables
write them first and return what they wrote.
"""
