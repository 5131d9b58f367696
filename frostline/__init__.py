"""frostline: cold-chain sensor analytics on Apache Spark.

Sensors in warehouses measure temperature or humidity. Their registry arrives
as Parquet, their readings either as Parquet files or as JSON messages on a
topic. frostline loads both into catalog tables (materialized views and
append-only streaming tables with checkpointed resume, selective refresh and
full refresh) and computes the maximum temperature per warehouse location,
plus the monitoring, data-quality and modelling jobs built around it.

Layout:

* ``frostline.functions``  column expressions (payload codec, time parsing, checks)
* ``frostline.sources``    Parquet tables, topic folders and Kafka topics
* ``frostline.operators``  DataFrame-to-DataFrame transforms
* ``frostline.plans``      table lifecycle and the batch/stream jobs that write tables
* ``frostline.streaming``  Structured Streaming jobs
* ``frostline.jobs``       one callable per named query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
