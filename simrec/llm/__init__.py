"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface: it takes DataFrames
and parameters and returns a DataFrame.  :mod:`simrec.llm.jobs` applies them to
a folder of tables.  Columns an operator does not name are never read, so extra
columns of any name do no harm.
"""
