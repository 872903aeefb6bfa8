"""salescope: sales-data quality, reporting, segmentation and forecasting on Spark.

Every operator takes and returns a :class:`pyspark.sql.DataFrame`; the work runs
as Spark SQL / MLlib jobs, so the same code scales from a laptop to a cluster.

Sub-packages:

* ``functions``  – column expressions (white-space trimming, title-casing,
  date parsing, seeded hash draws).
* ``sources``    – table loading with declared schemas, CSV round trips.
* ``operators``  – DataFrame-in / DataFrame-out building blocks: profiling,
  cleaning, fault injection, reporting, segmentation, regression, forecasting.
* ``plans``      – the registered jobs: each takes ``(spark, data_dir)`` and
  returns the job's result DataFrame.
* ``streaming``  – Structured Streaming jobs over delivered feed files.
"""

__version__ = "0.1.0"
