"""nightlog: batch and streaming analytics for telescope observation logs and
line-oriented text, written as Spark DataFrame jobs.

Sub-packages:

* ``functions`` -- Column -> Column building blocks (angle, time and token parsing).
* ``operators`` -- DataFrame -> DataFrame transformations (ETL, sky grid, summaries).
* ``sources`` / ``sinks`` -- reading and writing files, tables and the catalog.
* ``plans`` -- whole jobs that take ``(spark, data_dir)`` and return a DataFrame.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
