"""enerlake: electricity-metering analytics on Spark.

The library turns raw meter deliveries (interval readings, cumulative
registers, published aggregate load curves, contracts and weather) into
clean, typed tables and the reports built on them. Every job is a plain
function over Spark DataFrames; Catalyst plans the work, so filters and
column pruning reach the Parquet scans and every shuffle is keyed on the
business key of the result.

Layout:

* ``enerlake.sources``    readers and writers (Parquet tables, delimited text)
* ``enerlake.functions``  column expressions (local time, value parsing, sums)
* ``enerlake.operators``  DataFrame-to-DataFrame jobs, one module per subject
* ``enerlake.plans``      whole jobs over a folder of tables, ``(spark, path)``
* ``enerlake.streaming``  Structured Streaming jobs with checkpoints
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
