"""clicklake: clickstream analytics for an online shop, written as Spark jobs.

The package turns raw shop events into bronze, silver and gold tables, merges
correction batches while keeping row history, reports on revenue, conversion
and funnels, lays tables out for fast lookups, builds feature tables and
regression models with Spark ML, scores review texts, and runs the ingest and
counting jobs as Structured Streaming queries.

Layout:

* ``sources``   -- reading event tables and raw feeds; sinks that write them.
* ``functions`` -- column expressions (product names, calendar parts, rates).
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, joins,
  reports, running totals, upserts, row history, file layout, sketches).
* ``plans``     -- the multi-step jobs: medallion layers, gold metrics,
  features and models, text scoring.
* ``streaming`` -- Structured Streaming versions of ingest and aggregation.
* ``jobs``      -- one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
