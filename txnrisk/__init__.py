"""Card-payment fraud analytics on Spark.

The package labels payments with fraud reports, profiles the data, derives
time-ordered splits and exact samples, encodes features, trains class-balanced
MLlib classifiers and measures how much fraud a fixed review budget catches.
Every operator is a function from DataFrames to a DataFrame; the jobs in
``txnrisk.plans`` read a folder of tables and return result tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
