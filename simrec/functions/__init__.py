"""Column-expression builders shared by batch and streaming jobs.

Each function takes and returns ``pyspark.sql.Column`` objects built only from
Spark's own expressions, so they run inside whole-stage codegen on executors.
"""
