"""Forum activity analytics on Spark.

DataFrame-in, DataFrame-out operators over a forum's account and event
tables: validation and quarantine, login sessions, daily health metrics,
audit lookups, integrity checks, month-partitioned storage, incremental
ingestion, streaming variants and repeatable synthetic data.
"""

__all__ = ["schemas"]
