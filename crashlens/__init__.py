"""crashlens: road-crash analytics on Spark.

The library loads five related crash tables (units, persons, damages,
restrictions, charges) and answers questions about fatalities, casualties by
vehicle make, demographics, alcohol involvement, insured damage and speeding.
Every analysis is a lazy function from DataFrames to a DataFrame built from
Spark's own filters, joins, aggregations and windows, so Catalyst plans it and
the work is spread over the cluster.

Sub-packages:

* ``sources``   -- readers and writers: Parquet/CSV tables, CSV and text reports.
* ``functions`` -- column expressions shared by the analyses.
* ``operators`` -- schema-independent building blocks: ranks, distinct counts,
  size-checked lookup joins, approximate counts.
* ``plans``     -- the analyses themselves, data-quality profiles and the report.
* ``streaming`` -- Structured Streaming jobs over arriving extract files.
* ``jobs``      -- one entry point per query, taking a session and a data folder.
"""

__version__ = "0.1.0"
