"""tern: a Spark-native warehouse and analytics library for travel-arrival data.

The library turns raw arrival records, airport and census lists, temperature
series, listening logs, web server logs, forum posts and payments into checked
fact, dimension and summary tables.  Everything is written as DataFrame and
Spark SQL transformations so that Catalyst plans the work and it scales out
with the cluster.

Layout:

* ``tern.schemas``     declared table schemas and column contracts
* ``tern.sources``     readers and writers (CSV, JSON, text, Parquet, SAS)
* ``tern.functions``   column expressions (date decoding, coordinates, parsing)
* ``tern.operators``   reusable DataFrame operators (lookups, pivots, windows,
                       quality checks, top-k)
* ``tern.plans``       the jobs: warehouse builds, marts and analyses
* ``tern.streaming``   Structured Streaming versions of incremental jobs
* ``tern.jobs``        one callable per job taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
