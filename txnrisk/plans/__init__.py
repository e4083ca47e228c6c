"""Jobs: each reads a folder of input tables and returns a result DataFrame.

A job's first two arguments are the session and the folder that holds
``payments.parquet``, ``reports.parquet`` and ``score_feed.parquet``.
"""
