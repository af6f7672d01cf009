"""ovenbird: order-fulfilment and inventory analytics for a made-to-order food shop, on Spark.

The shop sells one product per order (a pizza) made of exactly one mandatory component (a dough)
and several skippable ones (ingredients).  Stock is kept as one row per physical unit; supply
targets say how many free units of each item should be on the shelf.

Layout:

* ``schemas``      declared table schemas
* ``sources``      reading, publishing, exporting and database connectors
* ``functions``    reusable column expressions and the distributed ranking helper
* ``operators``    DataFrame-to-DataFrame operators (quality, inventory, allocation, reports ...)
* ``plans``        multi-table jobs that write new table versions (intake, fulfilment, cycle ...)
* ``streaming``    Structured Streaming jobs
* ``jobs``         one function per named report or job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
