"""stockwave: warehouse-stock and retweet-cascade analytics as Spark jobs.

Every operator is a function from DataFrames to DataFrames built from Spark's
DataFrame API, so Catalyst plans it and the same code runs on a laptop or a
cluster.  ``stockwave.plans`` holds the end-to-end jobs that read a folder of
tables; ``stockwave.operators`` the reusable building blocks;
``stockwave.sources`` readers and writers; ``stockwave.streaming`` the
Structured Streaming jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "schemas", "session"]
