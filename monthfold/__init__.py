"""monthfold: monthly indicator time series on Spark.

Landed API responses are parsed with a declared schema, cleaned, gated,
enriched with period-over-period windows and merged into a year-partitioned
store.  Analytical views, run audits and streaming variants are plain
DataFrame functions over those tables.
"""

__all__ = ["schema", "session"]
