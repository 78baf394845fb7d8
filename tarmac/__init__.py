"""tarmac: airline on-time performance analytics on Apache Spark.

The package turns raw monthly flight extracts and the airport and carrier
reference files into typed tables, keeps mergeable delay statistics, ranks
airports, carriers, routes and weekdays by punctuality, studies the
distribution of airport popularity and finds the least-delayed two-leg trips.

Layout:

* ``functions``  column expressions shared by every job (flags, trimming,
  delay statistics, report formatting).
* ``sources``    readers and writers: extract lines, code files, the airport
  master and carrier decode, zipped code files, text summaries, published
  answer tables.
* ``operators``  DataFrame-to-DataFrame building blocks (statistics, traffic,
  rankings, percentiles, trips, distribution fits, lookups, maintenance,
  data quality, paging).
* ``plans``      the named jobs, each a function ``(spark, data_dir, ...)``
  returning a DataFrame.
* ``streaming``  Structured Streaming versions of the ingest and the running
  statistics.

``python -m tarmac list`` lists the jobs and ``python -m tarmac JOB DATA_DIR``
runs one.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
