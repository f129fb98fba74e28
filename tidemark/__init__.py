"""tidemark: event-log analytics on Spark.

Trending items and URLs, page views and visitors, marketing and ad-click
counts with click-flood filtering, failed-login detection, order timeouts,
payment reconciliation and water-level alarms, together with the windows,
running aggregates, lateness handling, sources and sinks beneath them.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes them down; the
``streaming`` package runs the same logic under Structured Streaming.
"""

__version__ = "0.1.0"
