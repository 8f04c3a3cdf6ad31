"""tickerpulse: forum-sentiment and price analytics for stock tickers, built on Spark.

The package turns landed forum posts, a watchlist and landed daily price payloads into
staged, scored and rolled-up tables. Every job is a composition of DataFrame operations
(scans, broadcast and shuffle joins, aggregations, windows and higher-order array
functions), so it runs unchanged from ``local[*]`` to a large cluster.

Sub-packages:

- ``functions``: column expressions (time conversion, text cleaning, sort keys).
- ``sources``: table readers, payload readers and sinks.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs and the catalogue of named queries.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
