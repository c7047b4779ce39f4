"""Customer purchase and review analytics on Spark.

The package is organised by layer:

* ``functions`` -- ``Column -> Column`` building blocks (text, numbers, dates).
* ``operators`` -- ``DataFrame -> DataFrame`` transformations.
* ``sources`` -- reading and writing files, catalog tables and JDBC tables.
* ``plans`` -- end-to-end jobs and reports built from the layers above.
* ``streaming`` -- Structured Streaming versions of the ingest and metric jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
