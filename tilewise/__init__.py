"""tilewise: vehicle-position analytics on Spark.

Validates JSON position reports, indexes them by Web Mercator tile, counts
distinct vehicles per tile over sliding windows, expands tiles and bounding
boxes into neighbours and covers, and delivers results to message topics and
keyed tables. Every operator is a DataFrame transformation built from Spark
built-ins, so the same code runs on batch tables and on Structured Streaming.
"""

__version__ = "0.1.0"
