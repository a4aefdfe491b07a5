"""reelscope: ratings analytics on Spark DataFrames.

Loads the movie catalog, raters, the ratings feed, tags and raw catalog
deliveries, and answers ranking, activity, data-quality, tag, model and
streaming questions over them as Spark jobs. Modules:

* ``reelscope.functions``  column expressions (rating parsing, UTC calendar, text)
* ``reelscope.sources``    table readers, the '::' text reader, table sinks
* ``reelscope.operators``  reusable DataFrame operators (joins, top-k, shares, ...)
* ``reelscope.plans``      the reports, as DataFrame-in / DataFrame-out functions
* ``reelscope.streaming``  Structured Streaming jobs over the ratings and tags feeds
* ``reelscope.jobs``       runnable jobs taking (spark, tables_dir)
"""

__version__ = "0.1.0"
