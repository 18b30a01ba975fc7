"""editlake: load and analyse page-edit event feeds with Spark.

The library validates and enriches raw JSON change records, routes them to
human, bot and dead-letter tables, archives them as JSON lines for replay,
keeps the latest row per event, and reports on the resulting tables.

Layout:

* ``functions``  column helpers (whitespace, rounding, JSON typing, labels)
* ``operators``  DataFrame -> DataFrame transforms (validate, enrich, route, dedupe, rank)
* ``sources``    table storage, feed pages, the JSON-lines archive
* ``plans``      reports and the batch load jobs built from the operators
* ``streaming``  Structured Streaming versions of the loads and running reports
* ``jobs``       one ``(spark, tables_dir)`` entry point per query
"""

__version__ = "0.1.0"
