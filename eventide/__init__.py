"""eventide: event analytics for taxi, telemetry, trade and card streams on Apache Spark.

Every job is a function from DataFrames to DataFrames built from Spark's own
operators, so Catalyst plans it and the same code serves batch tables and, where
noted, Structured Streaming. The submodules:

- ``sources``: reading tables, parsing landed text feeds, codecs and sinks.
- ``functions``: column expressions for the city grid, distances and times,
  and their registration as SQL functions.
- ``operators``: generic building blocks (deduplication, skew-safe running
  aggregates, arrival watermarks, as-of and sequence joins).
- ``plans``: the named jobs over rides, fares, cars, trades and transactions.
- ``streaming``: Structured Streaming forms of the jobs.
"""

__all__ = ["session"]
