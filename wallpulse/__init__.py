"""Campaign event analytics on Spark.

Marketing events from embeddable content walls (impressions, clicks, posts)
arrive as JSON lines in hourly lake folders.  This package turns them into
typed events and computes the campaign reports on top of them: wall
impressions, product click-through rate, engagement rate and day-over-day
change per brand, wall, wall group and campaign, in batch or as streams, with
idempotent document output.

Layout:

* ``schema``      -- event columns, the result key and event-type names
* ``functions``   -- column expressions (folders, day filters, JSON decoding)
* ``sources``     -- table and lake readers, batch and streaming
* ``operators``   -- reusable DataFrame -> DataFrame building blocks
* ``plans``       -- the reports themselves
* ``sinks``       -- document shapes and the versioned collection store
* ``streaming``   -- Structured Streaming jobs
* ``jobs``        -- one ``(spark, root)`` entry point per report
"""

__all__ = ["schema"]
